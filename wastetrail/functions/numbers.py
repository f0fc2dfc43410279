"""Numeric parsing for dirty text, and deterministic arithmetic that is independent of row order."""

from __future__ import annotations

import math
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from wastetrail.functions.codes import translate
from wastetrail.functions.text import as_column

# Spark's casts also accept 'NaN', 'Infinity' and '1d', which aren't valid numbers in any register.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
ZERO_PATTERN = r"^ *[+-]?(0+\.?0*|\.0+)([eE][+-]?[0-9]+)? *\z"

# One digit below Spark's maximum precision, so that subtraction preserves the scale of 16.
_RATIO_OPERAND_TYPE = "decimal(37,16)"
_FACTOR_TYPE = "decimal(14,10)"


def parse_number(text: Column | str, data_type: str = "double") -> Column:
    """Parse a decimal number, returning null if it is malformed or doesn't fit ``data_type``.

    Surrounding spaces, a sign and an exponent are allowed.
    """
    text = as_column(text)
    number = text.try_cast(data_type)
    if data_type == "double":
        number = F.when(F.abs(number) < math.inf, number)
    return F.when(text.rlike(NUMBER_PATTERN), number)


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a field as its declared type ('string' or numeric), returning null on failure."""
    return text if data_type == "string" else parse_number(text, data_type)


def to_decimal_kg(column: str = "transfer_amount_kg") -> Column:
    """Convert a harmonised amount (at most two decimal places) to a decimal for exact summation.

    Amounts and their sums must stay below 1e36 kg, or Spark fails the job on overflow.
    """
    # Spark casts double to decimal via a string. Integer hundredths are faster, and exact for
    # amounts below 1e12.
    hundredths = f"cast(cast(rint({column} * 100) AS bigint) AS decimal(25,0))"
    return F.expr(
        f"if(abs({column}) < 1e12, {hundredths} * 0.01, cast({column} AS decimal(38,2)))"
    )


def unit_factor(units: Column | str, kg_per_unit: Mapping[str, Decimal]) -> Column:
    """Return the decimal factor that converts ``units`` to kg, or null for unknown units."""
    factors = {unit: Decimal(str(kg)) for unit, kg in kg_per_unit.items()}
    for unit, kg in factors.items():
        if not 0 < kg < 10_000 or kg != round(kg, 10):
            raise ValueError(
                f"the factor of {unit} must be below 10,000, with up to ten places"
            )
    return translate(units, factors).cast(_FACTOR_TYPE)


def rounded_product(number: Column | str, factor: Column) -> Column:
    """Multiply a double by a ``unit_factor`` and round half-even to two decimal places.

    Uses the double's decimal string representation rather than its binary value.
    """
    parts = F.split(as_column(number).cast("string"), "E")
    mantissa = parts[0]
    exponent = F.coalesce(F.get(parts, 1).cast("int"), F.lit(0))
    unscaled = F.replace(mantissa, F.lit(".")).try_cast("decimal(19,0)")
    unscaled *= (factor * 10**10).cast("decimal(14,0)")
    product_exponent = exponent - F.length(F.substring_index(mantissa, ".", -1)) - 10
    product = F.concat(
        unscaled.cast("string"), F.lit("E"), product_exponent.cast("string")
    )

    def round_half_even(text: Column) -> Column:
        # The first decimal type that fits the integer part also fits all the fractional digits.
        rounded = (
            F.bround(text.try_cast(f"decimal(38,{scale})"), 2)
            for scale in range(35, 0, -6)
        )
        return F.coalesce(
            *(value.cast("double") for value in rounded), text.try_cast("double")
        )

    # Wrap the product in a single-element array so that it is evaluated only once.
    return F.transform(F.array(product), round_half_even)[0]


def kg_or_zero(total: Column | str) -> Column:
    """Cast an exact total to double, replacing null with 0."""
    return F.coalesce(as_column(total).cast("double"), F.lit(0.0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null for a zero denominator.

    Dividing high-precision decimals would keep only six decimal places.
    """
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions and round half-even to an integer; null for a zero denominator.

    Rounding uses the exact remainder, since dividing first would double-round near-ties.
    """
    num, den = (
        f"cast(abs({operand}) AS {_RATIO_OPERAND_TYPE})"
        for operand in (numerator, denominator)
    )
    quot = f"({num} div {den})"
    rem = f"({num} % {den})"
    gap = f"{den} - {rem}"
    round_up = (
        f"CASE WHEN {rem} > {gap} THEN 1 WHEN {rem} = {gap} THEN {quot} % 2 ELSE 0 END"
    )
    sign = f"bigint(sign({numerator}) * sign({denominator}))"
    return F.expr(f"CASE WHEN {den} <> 0 THEN {sign} * ({quot} + {round_up}) END")


def rounded_percent(count: str, total: str) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half-even to two decimal places."""
    return rounded_ratio(f"{count} * 10000", total) / 100


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Aggregate ``value`` to its weighted mean; null if the weights are all null or sum to zero."""
    return safe_divide(F.sum(as_column(value) * as_column(weight)), F.sum(weight))
