"""Session-level helpers: the shared work folder and checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest table we are willing to ship to every executor as a broadcast, by
# rows and by bytes of its values. A location list is a few hundred rows and
# some kilobytes; anything past either bound takes the non-broadcast path.
DEFAULT_BROADCAST_ROWS = 100_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Bytes charged per value of a column that is not text or binary.
_FIXED_VALUE_BYTES = 16


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the directory set through
    ``SparkContext.setCheckpointDir``). Jobs that write intermediate tables,
    stream checkpoints or store versions put them under this folder, which on
    a cluster is shared storage every executor can reach.

    Only when nothing is set and Spark runs in local mode, where driver and
    executors share one machine, a fresh local folder is set as the
    checkpoint folder. On a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder so that "
            "jobs can write their intermediate tables and stream checkpoints"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/cohortkit/{job}/{uuid.uuid4().hex}"


def _value_bytes(df: DataFrame):
    sizes = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.dataType.typeName() in ("string", "binary"):
            sizes.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif field.dataType.typeName() in ("array", "map", "struct"):
            sizes.append(F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0)))
        else:
            sizes.append(F.lit(_FIXED_VALUE_BYTES))
    return sum(sizes, F.lit(0)).cast("bigint")


def fits_in_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> bool:
    """True when ``df`` is proven to have at most ``max_rows`` rows and ``max_bytes`` of values.

    One aggregation over at most ``max_rows + 1`` rows measures both, so the
    check costs little whatever the size of ``df``.
    """
    stats = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(_value_bytes(df)), F.lit(0)).alias("bytes")
    ).first()
    return stats["rows"] <= max_rows and stats["bytes"] <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast only if its size is proven to be within the bounds.

    Returns the (possibly hinted) frame and whether the hint was applied.
    """
    if fits_in_broadcast(df, max_rows, max_bytes):
        return F.broadcast(df), True
    return df, False


def scale_settings(total_cores: int, advisory_partition_mb: int = 128) -> dict[str, str]:
    """Session settings suited to running these jobs on a cluster.

    Adaptive execution re-plans at run time: it merges small shuffle
    partitions, splits skewed ones in joins, and turns a join into a
    broadcast when a side turns out small. The initial shuffle partition
    count starts at a few per core so that large shuffles spill little.
    Streaming state (notice ids) is kept in RocksDB, off the JVM heap, since
    it grows with the number of distinct keys.
    Apply with ``SparkSession.builder.config(map=scale_settings(n))``.
    """
    return {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{advisory_partition_mb}m",
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": f"{advisory_partition_mb}m",
        "spark.sql.session.timeZone": "UTC",
    }
