"""Phone-number normalisation and carrier-prefix checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mobile carrier prefixes accepted in contact graphs (three digits each), in the
# order the carriers' groups list them.
ALLOWED_PREFIXES = (
    "133", "153", "180", "181", "189", "177",
    "130", "131", "132", "155", "156", "185", "186", "176",
    "170",
    "134", "135", "136", "137", "138", "139", "150", "151", "152", "157", "158",
    "159", "178", "182", "183", "184", "187", "188",
)


def normalise_phone(col: Column | str, width: int = 11) -> Column:
    """Last ``width`` characters of a value at least that long, else NULL.

    No trimming and no digit check: switches prepend country codes, so the
    subscriber number is the tail of the field.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) >= width, F.right(c, F.lit(width)))


def has_allowed_prefix(col: Column | str, prefixes=ALLOWED_PREFIXES) -> Column:
    """True when the value's first three characters are an allowed prefix."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, 3).isin(list(prefixes))
