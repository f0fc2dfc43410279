"""Number formatting for chart labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wastetrail.functions.text import as_column


def percent_label(percent: Column | str) -> Column:
    """Format a percentage to two decimal places, dropping one trailing zero: '12.35%', '7.0%'."""
    formatted = as_column(percent).cast("decimal(18,2)").cast("string")
    return F.concat(F.regexp_replace(formatted, "0$", ""), F.lit("%"))


def format_magnitude(amount: Column | str) -> Column:
    """Format a decimal as '950', '12 k' or '1,234 m', truncating toward zero."""
    amount = as_column(amount)
    # Truncate as a string, because the largest totals overflow every integer type.
    int_part = F.substring_index(amount.cast("string"), ".", 1)
    millions = F.regexp_replace(
        F.left(int_part, F.length(int_part) - 6), r"\B(?=(\d{3})+$)", ","
    )
    return (
        F.when(amount < 1_000, F.regexp_replace(int_part, "^-0$", "0"))
        .when(
            amount < 1_000_000,
            F.concat(F.left(int_part, F.length(int_part) - 3), F.lit(" k")),
        )
        .otherwise(F.concat(millions, F.lit(" m")))
    )
