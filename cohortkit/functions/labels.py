"""Label expressions over values that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two vaccination labels a dose count maps to.
VACCINATED = "Vaccinated"
NOT_VACCINATED = "Not Vaccinated"

# An optional sign followed by decimal digits, nothing else.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Leading or trailing white space.
_OUTER_SPACE = r"^\s+|\s+$"


def parse_int_strict(text: Column) -> Column:
    """Read text as a 32-bit integer, or NULL.

    Outer white space is ignored; the rest must be an optional sign and decimal
    digits whose value fits an int. Anything else, such as ``#0042``, ``1.5`` or
    an overflowing value, gives NULL instead of an error.
    """
    trimmed = F.regexp_replace(text.cast("string"), _OUTER_SPACE, "")
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast("int"))


def threshold_label(
    value: Column,
    threshold: int = 0,
    above: str = VACCINATED,
    otherwise: str = NOT_VACCINATED,
) -> Column:
    """``above`` when the value, read as an integer, exceeds ``threshold``; else ``otherwise``.

    NULL and unreadable values take the ``otherwise`` label rather than
    failing the job.
    """
    number = parse_int_strict(value)
    return F.when(number > F.lit(threshold), F.lit(above)).otherwise(F.lit(otherwise))


def dose_label(dose_count: Column) -> Column:
    """Vaccination label of an integer dose count: any dose counts as vaccinated."""
    return F.when(dose_count > 0, F.lit(VACCINATED)).otherwise(F.lit(NOT_VACCINATED))
