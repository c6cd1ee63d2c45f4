"""Track each distinct user name as names files land: when and where it first appeared.

Each micro-batch is reduced to one entry per exact first name, with its earliest
(landed_at, source_file) and its row count in the batch, and appended to a log
of Parquet folders. The current table merges the entries of each name: the
earliest first sighting and the sum of the rows. So a batch costs what its own
files cost, however many names earlier batches brought.

A batch that runs again after a failure counts once: each write goes to a fresh
folder, only folders whose write completed (``_SUCCESS``) are read, and of each
batch only one. No file is ever overwritten or deleted.

:func:`compact_first_seen` folds the log into a snapshot that stands for
every batch up to its number; readers then take the newest snapshot and only
the batches after it, so reading stays proportional to the table, not to the
length of the stream's history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortkit.sources import files
from cohortkit.streaming.ingest import landed_files

# Batches after which the stream folds its log into a snapshot.
COMPACT_EVERY = 50

FIRST_SEEN_COLUMNS = ["userName", "first_landed_at", "first_file", "rows"]


def first_seen(names: DataFrame) -> DataFrame:
    """Per exact first name: earliest landing, its file (smallest path on ties), row count."""
    agg = names.groupBy(F.col("first_name").alias("userName")).agg(
        F.min(F.struct(F.col("landed_at").alias("at"), F.col("source_file").alias("file"))).alias("first"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        "userName",
        F.col("first.at").alias("first_landed_at"),
        F.col("first.file").alias("first_file"),
        "rows",
    )


def _append_batch(log_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{log_dir}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}"
        first_seen(batch).write.mode("errorifexists").parquet(path)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact_first_seen(batch.sparkSession, log_dir)

    return write


def start_first_seen(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    log_dir: str,
    checkpoint_dir: str,
    file_format: str = "parquet",
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start tracking first sightings of names from files landing in ``landing_dir``."""
    names = landed_files(spark, landing_dir, schema, file_format, options)
    return (
        names.writeStream.foreachBatch(_append_batch(log_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def _committed(spark: SparkSession, log_dir: str, pattern: str) -> list[tuple[int, str]]:
    """(number, folder) of every committed write matching ``pattern`` (``batch`` or ``snapshot``)."""
    found = []
    for folder in files.committed_folders(spark, f"{log_dir}/{pattern}=*/attempt=*"):
        number = int(folder.rstrip("/").split("/")[-2].split("=", 1)[1])
        found.append((number, folder))
    return found


def _merged_entries(log: DataFrame) -> DataFrame:
    """One row per name from the entries of several batches."""
    merged = log.groupBy("userName").agg(
        F.min(F.struct("first_landed_at", "first_file")).alias("first"), F.sum("rows").alias("rows")
    )
    return merged.select("userName", "first.first_landed_at", "first.first_file", "rows")


def _current_log(spark: SparkSession, log_dir: str) -> tuple[DataFrame | None, int]:
    """The log entries a reader needs, and the newest batch they cover."""
    snapshots = _committed(spark, log_dir, "snapshot")
    covered = max((n for n, _ in snapshots), default=-1)
    paths = [p for n, p in snapshots if n == covered][:1]
    batches = {n: p for n, p in _committed(spark, log_dir, "batch") if n > covered}
    paths += batches.values()
    if not paths:
        return None, covered
    return spark.read.parquet(*paths).select(*FIRST_SEEN_COLUMNS), max([covered, *batches])


def read_first_seen(spark: SparkSession, log_dir: str) -> DataFrame:
    """The current first-seen table, merged from the log."""
    log, _ = _current_log(spark, log_dir)
    if log is None:
        schema = "userName string, first_landed_at timestamp_ntz, first_file string, rows bigint"
        return spark.createDataFrame([], schema)
    return _merged_entries(log)


def compact_first_seen(spark: SparkSession, log_dir: str) -> int | None:
    """Write a snapshot of the current table covering every batch logged so far.

    Returns the newest batch the snapshot covers, or None when there is
    nothing to compact. Safe to run while the stream runs: batches that land
    after the snapshot's number are still read on top of it.
    """
    log, newest = _current_log(spark, log_dir)
    if log is None:
        return None
    path = f"{log_dir}/snapshot={newest:012d}/attempt={uuid.uuid4().hex}"
    _merged_entries(log).write.mode("errorifexists").parquet(path)
    return newest
