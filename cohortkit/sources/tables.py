"""Access to the job's input tables and their declared schemas.

Tables are stored one Parquet dataset per name under a folder. Reading goes
through ``spark.read.parquet`` so that Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NAMES_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("year_of_birth", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("ethnicity", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

LOCATIONS_SCHEMA = T.StructType(
    [
        T.StructField("iso_code", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("vaccines", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

PEOPLE_SCHEMA = T.StructType(
    [
        T.StructField("FirstName", T.StringType()),
        T.StructField("LastName", T.StringType()),
        T.StructField("ID", T.StringType()),
        T.StructField("Code", T.StringType()),
    ]
)

# The five count columns of a country report, in report order.
REPORT_COUNTS = ["affected", "dead", "recovered", "not_vaccinated", "vaccinated"]

REPORT_DROPS_SCHEMA = T.StructType(
    [
        T.StructField("drop_id", T.LongType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
    + [T.StructField(c, T.LongType()) for c in REPORT_COUNTS]
)

COUNTRY_STORE_SCHEMA = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("continent", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in REPORT_COUNTS]
    + [T.StructField("loaded_at", T.TimestampNTZType())]
)

INBOUND_FILES_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("run_date", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Named access to the tables of one folder: ``Tables(spark, d).baby_names``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
