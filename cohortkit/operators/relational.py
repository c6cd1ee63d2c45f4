"""Relational building blocks: keyed deduplication, crossing, slicing, counting.

Where Spark's own operator already is the operation (``select``,
``withColumnsRenamed``, ``drop``, ``distinct``, outer joins) the jobs call it
directly; this module holds the compositions that need a little more care to
stay repeatable and skew-proof.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.session import DEFAULT_BROADCAST_BYTES, DEFAULT_BROADCAST_ROWS, broadcast_if_small


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keep_first_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    nulls_last: bool = True,
) -> DataFrame:
    """One row per distinct ``keys``: the row that is smallest by ``order``.

    NULL keys form one group. With ``nulls_last`` a NULL in an ordering
    column sorts after every value. All columns of the surviving row are kept
    together, so the result is one real input row per key, and it is the same
    whatever the partitioning.

    Implemented as ``min(struct(order..., row...))`` per key: the aggregate
    runs partially on each map task before the shuffle, so a key holding a
    large share of all rows is collapsed where it lies instead of being sent
    whole to one reducer, as a window ``row_number`` would.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    sort_fields = []
    for i, c in enumerate(order):
        if nulls_last:
            sort_fields.append(F.col(f"`{c}`").isNull().alias(f"__o{i}_null"))
        sort_fields.append(F.col(f"`{c}`").alias(f"__o{i}"))
    payload = [F.col(f"`{c}`").alias(c) for c in rest]
    winner = F.min(F.struct(*sort_fields, *payload)).alias("__first")
    picked = df.groupBy(*[F.col(f"`{c}`") for c in keys]).agg(winner)
    first = F.col("__first")
    kept = [F.col(f"`{c}`") for c in keys] + [first.getField(c).alias(c) for c in rest]
    return picked.select(*kept).select(*[F.col(f"`{c}`") for c in df.columns])


def cross_with_small(
    large: DataFrame,
    small: DataFrame,
    condition: Column | None = None,
    max_small_rows: int = DEFAULT_BROADCAST_ROWS,
    max_small_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Pair every row of ``large`` with every row of ``small`` that meets ``condition``.

    ``small`` is broadcast only after a bounded pass proves it has at most
    ``max_small_rows`` rows and ``max_small_bytes`` of values. Each task of
    ``large`` then streams its own rows against the broadcast copy and
    evaluates ``condition`` as it pairs, so the unfiltered pairs are never
    materialised or shuffled. Past the bounds, no hint is given and Spark's
    planner picks the join (a cartesian product or a nested-loop join).
    """
    small, _ = broadcast_if_small(small, max_small_rows, max_small_bytes)
    if condition is None:
        return large.crossJoin(small)
    return large.join(small, on=condition, how="inner")


def slice_rows(df: DataFrame, order: Sequence[str | Column], skip: int, take: int) -> DataFrame:
    """Rows ``skip + 1`` to ``skip + take`` of ``df`` in ``order``.

    Plans as a top-k (``TakeOrderedAndProject``): each task keeps only its
    best ``skip + take`` rows, so no full sort or shuffle of the table.
    """
    if skip < 0 or take < 0:
        raise ValueError("skip and take must be non-negative")
    return df.orderBy(*[_col(c) for c in order]).offset(skip).limit(take)


def distinct_count(*cols: str) -> Column:
    """Number of distinct values of ``cols`` in which NULL counts as one value.

    A bare ``count(DISTINCT x)`` skips NULL; counting distinct one-field
    structs keeps it, because the struct itself is never NULL.
    """
    return F.count_distinct(F.struct(*[F.col(c) for c in cols]))
