"""String cleaning helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; the highest code point is the ideographic space, U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def as_column(value: Column | str) -> Column:
    """Coerce a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` alone removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_leading_zeros(text: Column | str) -> Column:
    """Remove zero padding. An all-zero string becomes empty."""
    return F.regexp_replace(text, "^0+", "")


def digits_only(text: Column | str) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]+", "")


def capitalise(text: Column | str) -> Column:
    """Upper-case the first character and lower-case the rest (``initcap`` works per word)."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match; null if there is no match or the group is empty."""
    return empty_to_null(F.regexp_extract(text, pattern, group))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def text_array(names: Iterable[str]) -> Column:
    """Build an array literal from strings that need no escaping, such as column names."""
    literals = ", ".join(f"'{name}'" for name in names)
    return F.expr(f"array({literals})")
