"""Helpers for CAS registry numbers, formatted as <digits>-<two digits>-<check digit>."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wastetrail.functions.text import as_column, strip_leading_zeros, strip_whitespace

# Matches the reversed string: the check digit, any extra characters before a dash, the dash and
# two characters, then any extra characters before the next dash.
_REVERSED_TAIL_PATTERN = r"(?s)^(.)[^-]*(-?.{0,2})[^-]*"


def repair_cas(text: Column | str) -> Column:
    """Strip padding and, scanning from the right, any characters found where a dash is expected.

    '0004321-09-7' and '4321-09-07' both become '4321-09-7'. Check digits aren't verified.
    """
    reversed_text = F.reverse(strip_leading_zeros(strip_whitespace(text)))
    return F.reverse(F.regexp_replace(reversed_text, _REVERSED_TAIL_PATTERN, "$1$2"))


def compact_cas(cas: Column | str) -> Column:
    """Remove the dashes from a CAS number to get the generic id of a single chemical."""
    return F.replace(cas, F.lit("-"), F.lit(""))


def is_cas(text: Column | str) -> Column:
    """Check whether the text matches the CAS number format."""
    return as_column(text).rlike(r"^[0-9]+-[0-9]{2}-[0-9]\z")
