"""Jobs over the person list: dropping personal columns and labelling codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.labels import threshold_label as threshold_label_expr
from cohortkit.sources.tables import Tables

# Columns that identify a person and must not travel further.
PERSONAL_COLUMNS = ["FirstName", "LastName"]


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person list without its personal columns."""
    return Tables(spark, tables_dir).people.drop(*PERSONAL_COLUMNS)


def threshold_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's code read as a dose count and labelled Vaccinated or Not Vaccinated."""
    people = Tables(spark, tables_dir).people
    return people.select("ID", "Code", threshold_label_expr(F.col("Code")).alias("vaccineStatus"))


# ---------------------------------------------------------------------------
# DuckDB SQL stating what these jobs return
# ---------------------------------------------------------------------------

DROP_COLUMNS_SQL = "SELECT ID, Code FROM people"

THRESHOLD_LABEL_SQL = r"""
SELECT ID, Code,
  CASE WHEN regexp_matches(regexp_replace(Code, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
        AND TRY_CAST(regexp_replace(Code, '^\s+|\s+$', '', 'g') AS INTEGER) > 0
       THEN 'Vaccinated' ELSE 'Not Vaccinated' END AS vaccineStatus
FROM people
"""
