"""Values that were valid at a row's time, found without sending a whole key to one task.

A history holds one row per key and version, each valid from one time until
another. Joined on the key alone, every row of a key would meet all its versions
in one task. :func:`join_valid` cuts time into bins of whole days. A version is
copied into each bin it touches and a row belongs to one bin, so rows and
versions meet per (key, bin). Since versions of a key don't overlap, a key has
at most as many copies as it has versions and bins together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bin(time: Column, days: int) -> Column:
    return F.floor(F.datediff(time, F.lit("1970-01-01")) / F.lit(days)).cast("int")


def join_valid(
    rows: DataFrame,
    at: str,
    history: DataFrame,
    keys: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    days: int = 1,
) -> DataFrame:
    """``rows`` with the version of ``history`` that was valid at the time ``at``, as column ``version_then``.

    A version is valid from ``valid_from`` on and until just before ``valid_to``,
    or for good where that is NULL. ``version_then`` is a struct of the history's
    columns without the keys. It is NULL where nothing was valid, and for rows
    whose time or key is NULL. Where versions overlap, a row comes once with each.
    ``days`` is the width of a bin; it decides how the work is spread, not the result.
    """
    span = rows.agg(F.min(_bin(F.col(at), days)).alias("first"), F.max(_bin(F.col(at), days)).alias("last")).first()
    # Without any time there is nothing to meet; one empty bin keeps the plan the same.
    first, last = (span["first"], span["last"]) if span["first"] is not None else (0, 0)
    begins, ends = _bin(F.col(valid_from), days), F.coalesce(_bin(F.col(valid_to), days), F.lit(last))
    touched = history.where(
        F.col(valid_from).isNotNull()
        & (F.col(valid_to).isNull() | (F.col(valid_from) < F.col(valid_to)))
        & (begins <= last)
        & (ends >= first)
    )
    values = F.struct(*[c for c in history.columns if c not in keys])
    versions = touched.select(
        *[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)],
        F.explode(F.sequence(F.greatest(begins, F.lit(first)), F.least(ends, F.lit(last)))).alias("__version_bin"),
        values.alias("version_then"),
    )
    until = F.col(f"version_then.{valid_to}")
    meets = (
        (F.col("__row_bin") == F.col("__version_bin"))
        & (F.col(f"version_then.{valid_from}") <= F.col(at))
        & (until.isNull() | (F.col(at) < until))
    )
    for i, k in enumerate(keys):
        meets = meets & (F.col(k) == F.col(f"__key{i}"))
    joined = rows.withColumn("__row_bin", _bin(F.col(at), days)).join(versions, meets, "left")
    return joined.select(*rows.columns, "version_then")
