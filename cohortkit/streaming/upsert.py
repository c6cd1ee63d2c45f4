"""Load report files into the country-keyed store as they arrive.

Report drops are read as a file stream with a declared schema; every
micro-batch is upserted into the versioned store by the same rule as the
batch load (see :mod:`cohortkit.plans.reports`). Because that rule keeps the
maximum by (published_at, drop_id, ...), an old drop that arrives late never
overwrites a newer one, a replayed batch changes nothing, and the final store
equals the batch load over all drops whatever the batch boundaries.

Rows without a country go to a rejects log, tagged with the batch id. Read it
with :func:`cohortkit.sources.attempts.read_attempts`, which takes each batch
once however often it ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortkit.plans.reports import upsert_into_store
from cohortkit.sources.keyed_store import KeyedStore
from cohortkit.sources.tables import REPORT_DROPS_SCHEMA
from cohortkit.streaming.ingest import landed_files


def _apply_batch(store: KeyedStore, rejects_dir: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
        try:
            upsert_into_store(store, batch, rejects_dir, step=f"batch-{batch_id:012d}")
        finally:
            batch.unpersist()

    return apply


def start_triggered_upsert(
    spark: SparkSession,
    landing_dir: str,
    store: KeyedStore,
    rejects_dir: str,
    checkpoint_dir: str,
    file_format: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    run_once: bool = True,
    processing_time: str = "30 seconds",
) -> StreamingQuery:
    """Start loading landed report files into ``store``, one version per micro-batch."""
    drops = landed_files(spark, landing_dir, REPORT_DROPS_SCHEMA, file_format, options, max_files_per_trigger)
    writer = drops.writeStream.foreachBatch(_apply_batch(store, rejects_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if run_once else writer.trigger(processingTime=processing_time)
    return writer.start()
