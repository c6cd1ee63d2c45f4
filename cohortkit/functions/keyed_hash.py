"""The seeded keyed hash and the repeatable draws built on it.

``h(salt, k1, k2, ...)`` is the first 8 hex digits of the MD5 of the UTF-8 text
``seed|salt|k1|k2...`` read as an unsigned 32-bit integer. Keys are cast to
string and a NULL key is written as ``<null>``. Because the value depends only
on the row's own keys, every draw is the same in every run and under every
partitioning, unlike ``rand()`` or ``DataFrame.sample``.

Everything here is a native Spark expression (``md5``, ``substring``, ``conv``),
so it runs inside whole-stage codegen with no Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default seed of every keyed draw.
DEFAULT_SEED = 42
# Text that stands for a NULL key inside the hashed string.
NULL_KEY = "<null>"
# The hash ranges over 0 .. 2^32 - 1.
HASH_RANGE = 2**32


def _as_column(key: str | Column) -> Column:
    return F.col(key) if isinstance(key, str) else key


def key_part(*keys: str | Column) -> Column:
    """The ``|k1|k2...`` tail of a hashed text, NULL keys written as ``<null>``."""
    parts = []
    for k in keys:
        parts += [F.lit("|"), F.coalesce(_as_column(k).cast("string"), F.lit(NULL_KEY))]
    return F.concat(*parts)


def key_text(salt: str, *keys: str | Column, seed: int = DEFAULT_SEED) -> Column:
    """The text ``seed|salt|k1|k2...`` that the keyed hash digests."""
    if not keys:
        raise ValueError("a keyed hash needs at least one key")
    return F.concat(F.lit(f"{seed}|{salt}"), key_part(*keys))


def keyed_hash(salt: str, *keys: str | Column, seed: int = DEFAULT_SEED) -> Column:
    """Unsigned 32-bit keyed hash of ``keys`` under ``salt`` and ``seed`` (a bigint column)."""
    digest = F.md5(key_text(salt, *keys, seed=seed))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def pick(values: Sequence[str], salt: str, *keys: str | Column, seed: int = DEFAULT_SEED) -> Column:
    """Uniform categorical draw: ``values[h(salt, keys) mod len(values)]``."""
    if not values:
        raise ValueError("pick needs at least one value")
    index = (keyed_hash(salt, *keys, seed=seed) % len(values)).cast("int")
    return F.get(F.array(*[F.lit(v) for v in values]), index)


def int_between(low: int, high: int, salt: str, *keys: str | Column, seed: int = DEFAULT_SEED) -> Column:
    """Uniform integer draw from ``low`` to ``high`` inclusive."""
    if high < low:
        raise ValueError("int_between needs low <= high")
    return (F.lit(low) + keyed_hash(salt, *keys, seed=seed) % (high - low + 1)).cast("int")


def sample_threshold(fraction: float) -> int:
    """Hash values below this bound are kept by a keyed sample of ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return int(fraction * HASH_RANGE)


def hash_below(text: Column, fraction: float) -> Column:
    """True when the keyed hash of ``text`` is below ``sample_threshold(fraction)``.

    Compares the MD5 hex digest with the threshold written as 8 lower-case hex
    digits: the digest's first 8 digits are below it exactly when the hash
    is, and an equal prefix makes the longer digest compare greater. This
    skips the hex-to-integer conversion on what is often the hottest
    expression of a job.
    """
    threshold = sample_threshold(fraction)
    if threshold >= HASH_RANGE:
        return F.lit(True)
    return F.md5(text) < F.lit(f"{threshold:08x}")


def keyed_sample_predicate(
    fraction: float, *keys: str | Column, salt: str = "sample", seed: int = DEFAULT_SEED
) -> Column:
    """Boolean column: keep the row in a keyed Bernoulli sample of ``fraction``."""
    return hash_below(key_text(salt, *keys, seed=seed), fraction)
