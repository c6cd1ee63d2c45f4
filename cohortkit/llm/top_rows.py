"""The first rows of each group, with a group that holds most rows spread over many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts that a group's rows are dealt into before its first rows are sought.
PARTS = 64


def first_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int, parts: int = PARTS) -> DataFrame:
    """Up to ``limit`` rows of each group in ``order``, with their ``place`` from 1.

    Spark limits a window's rows before the shuffle only for small limits. Here
    each group's rows are dealt into parts by a hash, and only the first rows
    of each part meet in one task, at most ``parts * limit``. ``order`` should
    be a total order; rows that tie in it get places in any order.
    """
    dealt = rows.withColumn("__part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)))
    within = F.row_number().over(Window.partitionBy(*keys, "__part").orderBy(*order))
    near = dealt.withColumn("place", within).where(F.col("place") <= limit).drop("__part", "place")
    overall = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return near.withColumn("place", overall).where(F.col("place") <= limit)
