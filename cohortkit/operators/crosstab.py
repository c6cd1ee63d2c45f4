"""Per-group category counts with one column per listed category.

Spark's ``pivot`` without a value list runs an extra job to discover the
values and yields columns that depend on the data. Here the categories are
always declared, so the result has a fixed schema and the whole count is a
single aggregation: one partial count per category on each map task, then a
final merge after the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_where(condition: Column, zero_as_null: bool = True) -> Column:
    """Rows meeting ``condition``; an empty cell is NULL rather than 0 by default."""
    n = F.count(F.when(condition, F.lit(1)))
    return F.nullif(n, F.lit(0)) if zero_as_null else n


def category_counts(
    df: DataFrame,
    group_by: Sequence[str],
    columns: Mapping[str, Column],
    zero_as_null: bool = True,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Count rows per group for each named condition in ``columns``.

    ``extra`` adds further aggregate columns (such as ``min(continent)``)
    that are computed in the same pass, placed before the counts.
    """
    aggs = list(extra) + [count_where(cond, zero_as_null).alias(name) for name, cond in columns.items()]
    return df.groupBy(*group_by).agg(*aggs)


def pivot_count(
    df: DataFrame,
    group_by: Sequence[str],
    pivot_column: str,
    values: Sequence,
    zero_as_null: bool = True,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """``groupBy(group_by).pivot(pivot_column, values).count()``.

    Each value becomes a column named by its text and matches exactly
    (NULL-safe, so a NULL value has a column named ``null``). Groups with no
    matching row in any column still appear. ``zero_as_null=False`` writes 0
    in empty cells.
    """
    columns = {
        ("null" if v is None else str(v)): F.col(pivot_column).eqNullSafe(F.lit(v)) for v in values
    }
    return category_counts(df, group_by, columns, zero_as_null, extra)
