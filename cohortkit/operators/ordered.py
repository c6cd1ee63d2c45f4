"""Ordered look-back per key without sending a whole key to one task.

``lag`` or ``last`` over ``Window.partitionBy(key)`` sorts every row of a key
in one task, so a key that holds a large share of the rows becomes a
straggler. :func:`last_before` gives the same answer in two levels:

1. Rows are split further by a *segment*, a coarse function of the leading
   order column (the day of a timestamp, say). Within each (key, segment)
   the look-back is an ordinary window, and those windows spread over many
   tasks.
2. Each segment's last value is carried into the later segments of its key
   by a second window over one row per (key, segment), a table much smaller
   than the input, and joined back.

The result is exact whatever the segment width; the width only decides how
the work is spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _renamed(df: DataFrame, cols: Sequence[str], prefix: str) -> tuple[DataFrame, list[str]]:
    """``df`` with ``cols`` renamed apart, so it can be joined back to a frame it came from."""
    names = [f"{prefix}{i}" for i in range(len(cols))]
    others = [c for c in df.columns if c not in cols]
    return df.select(*[F.col(c).alias(n) for c, n in zip(cols, names)], *others), names


def _join_on(left: DataFrame, right: DataFrame, left_cols: Sequence[str], right_cols: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for a, b in zip(left_cols, right_cols):
        cond = cond & F.col(a).eqNullSafe(F.col(b))
    return left.join(right, cond, "left").drop(*right_cols)


def last_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    segment: Column,
    value: Column,
    out: str,
) -> DataFrame:
    """``df`` plus column ``out``: the last non-NULL ``value`` among earlier rows of the same keys.

    "Earlier" is strictly before in ``order``, which should be a total order
    within each key. ``segment`` must not decrease along ``order`` (for
    example a truncation of its first column). Keys compare NULL-safely.
    """
    seg, val = "__segment", "__value"
    d = df.withColumn(seg, segment).withColumn(val, value)
    earlier = Window.partitionBy(*keys, seg).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("__inner", F.last(val, ignorenulls=True).over(earlier))

    # One aggregation lists every (key, segment) with its last non-NULL value:
    # rows whose value is NULL get a NULL rank, which max_by passes over.
    rank = F.when(F.col(val).isNotNull(), F.struct(*[F.col(c) for c in order]))
    group = [*keys, seg]
    seg_tails = d.groupBy(*group).agg(F.max_by(val, rank).alias("__tail"))
    previous = Window.partitionBy(*keys).orderBy(seg).rowsBetween(Window.unboundedPreceding, -1)
    carry = seg_tails.select(*group, F.last("__tail", ignorenulls=True).over(previous).alias("__carry"))
    carry, carry_cols = _renamed(carry, group, "__c")

    joined = _join_on(d, carry, group, carry_cols)
    return joined.select(*df.columns, F.coalesce(F.col("__inner"), F.col("__carry")).alias(out))
