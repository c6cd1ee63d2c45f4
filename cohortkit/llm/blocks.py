"""Deal rows that share a key into blocks of bounded size, so that tasks can compare them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that a task compares at once. A key with more rows is split
# into parts, and each pair of parts becomes a block.
PART_ROWS = 2048
# Rows of many small keys that go to one Python call together.
POOL_ROWS = 40_000


def comparison_blocks(rows: DataFrame, keys: list[str], row_id: str, part_rows: int = PART_ROWS) -> DataFrame:
    """Add ``block``, ``side`` and ``pool``, repeating a row once per block that it belongs to.

    Two rows with equal ``keys`` meet in exactly one block: rows of one part
    in a block with ``side`` 0 throughout, rows of two parts in a block where
    they have sides 0 and 1. Work on a hot key is spread over many blocks and
    no pair is lost. ``pool`` bundles blocks into groups for
    ``groupBy("pool")``.
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("key_rows"))
    large = counts.where(F.col("key_rows") > part_rows)
    parts = F.coalesce(F.ceil(F.col("key_rows") / part_rows), F.lit(1)).cast("int")
    dealt = rows.join(large, keys, "left").withColumn("parts", parts)
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(row_id), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    blocks = dealt.select(
        *rows.columns,
        F.xxhash64(*keys, low, high).alias("block"),
        F.when(low == high, 0).otherwise((F.col("part") == high).cast("int")).alias("side"),
    )
    pools = max(1, -(-rows.count() // POOL_ROWS))
    return blocks.withColumn("pool", F.pmod("block", F.lit(pools)))
