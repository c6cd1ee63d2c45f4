"""Take in files as they land, each file once, into a table.

A file-source stream with a declared schema feeds a Parquet file sink. The
source records in its checkpoint which files it has read, and the sink
commits each micro-batch through its own log, so a stop and restart from the
checkpoint neither loses nor repeats a file, and readers of the table never
see a half-written batch. A file that lands late is simply picked up by the
next trigger after it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

# Spark skips files that are older than this against the newest one it has seen.
MAX_FILE_AGE = "36500d"
# Spark looks up the files of a batch in Spark jobs, by default with a task for each file.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _share_listing(spark: SparkSession) -> None:
    """Let each listing task look up many files, unless the session says how many tasks to use.

    A source reads this setting from the session for every batch, so it stays set.
    """
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, str(max(32, 2 * spark.sparkContext.defaultParallelism)))


def landed_files(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    file_format: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the rows of files landing in ``landing_dir``, oldest files first.

    A file counts as new however old its modification time is. For that, the
    stream's checkpoint remembers the names of all files it has read. Headed
    CSV files must have the schema's columns in its order.
    """
    _share_listing(spark)
    reader = spark.readStream.schema(schema).format(file_format).option("maxFileAge", MAX_FILE_AGE)
    if file_format == "csv":
        reader = reader.option("enforceSchema", "false")
    if options:
        reader = reader.options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir)


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    table_dir: str,
    checkpoint_dir: str,
    file_format: str = "parquet",
    options: dict[str, str] | None = None,
    run_once: bool = True,
    processing_time: str = "30 seconds",
) -> StreamingQuery:
    """Start copying landed files into the Parquet table at ``table_dir``.

    With ``run_once`` the query takes in everything that has landed and
    stops (``availableNow``), which suits a scheduled run; otherwise it polls
    every ``processing_time``.
    """
    rows = landed_files(spark, landing_dir, schema, file_format, options)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if run_once else writer.trigger(processingTime=processing_time)
    return writer.start(table_dir)


def ingest_available(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    table_dir: str,
    checkpoint_dir: str,
    file_format: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Take in every file that has landed so far, then return."""
    query = start_ingest(spark, landing_dir, schema, table_dir, checkpoint_dir, file_format, options)
    query.awaitTermination()


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested table; only committed batches are visible."""
    return spark.read.parquet(table_dir)


def start_manifest(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    key: str,
    table_dir: str,
    checkpoint_dir: str,
    file_format: str = "parquet",
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Take in landed notice files, keeping each ``key`` once however often it is delivered.

    The keys seen so far live in the stream's state store, so a copy that
    arrives in a later micro-batch, or after a restart, is still dropped.
    Arrival order does not matter: copies are identical, so whichever comes
    first is the row kept. State grows with the number of distinct keys,
    one small entry each.
    """
    rows = landed_files(spark, landing_dir, schema, file_format, options).dropDuplicates([key])
    return (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(table_dir)
    )
