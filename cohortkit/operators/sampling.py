"""Repeatable Bernoulli sampling by keyed hash.

``DataFrame.sample`` draws from a per-partition random stream, so the kept
rows change with the partitioning even under a fixed seed. A keyed sample
decides each row from a hash of its own key columns instead: the same rows are
kept in every run, and rows sharing a key (such as exact copies) are kept or
dropped together. It is a plain filter, so it runs inside the scan's codegen
stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortkit.functions.keyed_hash import DEFAULT_SEED, keyed_sample_predicate


def keyed_sample(
    df: DataFrame,
    fraction: float,
    keys: Sequence[str],
    seed: int = DEFAULT_SEED,
    salt: str = "sample",
) -> DataFrame:
    """Keep each row whose keyed hash over ``keys`` falls below ``fraction`` of the range."""
    return df.where(keyed_sample_predicate(fraction, *keys, salt=salt, seed=seed))
