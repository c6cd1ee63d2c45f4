"""Keep the country report up to date as names files land.

The report counts pairs of a location and a distinct name, and a name's health
attributes depend on the name alone. So a new file changes the report only
through names never seen before. Each batch pairs just these with the locations
and adds their counts to those of earlier batches::

    <state>/names/step=<batch>    names first seen in the batch
    <state>/counts/step=<batch>   their counts per country
    <state>/locations             which locations list the counts belong to

A batch that runs again finds what it had finished, so it counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortkit.plans.cohort import (
    REPORT_STATUS_COLUMNS,
    REPORT_VACCINATION_COLUMNS,
    cohort_of,
    distinct_names,
    report_of,
    usable_locations,
)
from cohortkit.sources import files
from cohortkit.sources.attempts import finished_steps, once, read_attempts
from cohortkit.sources.tables import NAMES_SCHEMA
from cohortkit.streaming.ingest import landed_files

_COUNTS = [*REPORT_STATUS_COLUMNS, *REPORT_VACCINATION_COLUMNS]


def _check_locations(locations: DataFrame, state_dir: str) -> None:
    """Raise if the counts in ``state_dir`` belong to another locations list."""
    spark = locations.sparkSession
    rows = usable_locations(locations).agg(F.count(F.lit(1)), F.sum(F.xxhash64("continent", "country").cast("decimal(38,0)"))).first()
    own = f"{rows[0]} {rows[1]}"
    if not files.publish_text(spark, f"{state_dir}/locations", own) and files.read_text(spark, f"{state_dir}/locations") != own:
        raise ValueError(f"the locations changed since {state_dir} was begun; start anew with all names files")


def unseen_names(names: DataFrame, seen: DataFrame) -> DataFrame:
    """The distinct names of ``names`` that aren't among the ``userName`` of ``seen``.

    ``seen`` grows with all names counted so far, so it is joined by sort-merge
    and never collected for a broadcast, however small it still is.
    """
    before = seen.select(F.col("userName").alias("seen")).hint("merge")
    return distinct_names(names).join(before, F.col("userName").eqNullSafe(F.col("seen")), "left_anti")


def add_names(names: DataFrame, locations: DataFrame, state_dir: str, step: str) -> None:
    """Count the names that ``names`` brings for the first time. One writer at a time."""
    spark = names.sparkSession
    _check_locations(locations, state_dir)

    def unseen() -> DataFrame:
        if not finished_steps(spark, f"{state_dir}/names"):
            return distinct_names(names)
        return unseen_names(names, read_attempts(spark, f"{state_dir}/names"))

    new = once(spark, f"{state_dir}/names", step, unseen)
    as_rows = new.select(F.col("userName").alias("first_name"), F.lit(None).cast("string").alias("gender"))
    once(spark, f"{state_dir}/counts", step, lambda: report_of(cohort_of(locations, as_rows)))


def current_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """The country report over all names counted so far."""
    schema = "continent string, country string, " + ", ".join(f"`{c}` bigint" for c in _COUNTS)
    counts = read_attempts(spark, f"{state_dir}/counts", schema)
    totals = [F.nullif(F.sum(F.col(f"`{c}`")), F.lit(0)).alias(c) for c in _COUNTS]
    merged = counts.groupBy("country").agg(F.min("continent").alias("continent"), *totals)
    return merged.select("continent", "country", *_COUNTS)


def start_report_updates(
    spark: SparkSession,
    landing_dir: str,
    locations: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    file_format: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start counting landed names files into the report at ``state_dir``; stops when all are counted."""
    names = landed_files(spark, landing_dir, NAMES_SCHEMA, file_format, options, max_files_per_trigger)
    count = lambda batch, number: add_names(batch, locations, state_dir, f"batch-{number:012d}")
    return names.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
