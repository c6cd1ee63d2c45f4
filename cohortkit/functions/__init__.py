"""Column expressions: keyed hash draws and text labels."""

from cohortkit.functions.keyed_hash import (
    DEFAULT_SEED,
    hash_below,
    key_part,
    key_text,
    keyed_hash,
    keyed_sample_predicate,
    int_between,
    pick,
    sample_threshold,
)
from cohortkit.functions.labels import (
    NOT_VACCINATED,
    VACCINATED,
    dose_label,
    parse_int_strict,
    threshold_label,
)

__all__ = [
    "DEFAULT_SEED",
    "hash_below",
    "key_part",
    "key_text",
    "keyed_hash",
    "keyed_sample_predicate",
    "int_between",
    "pick",
    "sample_threshold",
    "NOT_VACCINATED",
    "VACCINATED",
    "dose_label",
    "parse_int_strict",
    "threshold_label",
]
