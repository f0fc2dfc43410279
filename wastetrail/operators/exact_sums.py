"""Exact, arbitrary-precision sums of decimal strings.

Spark decimals are limited to 38 digits, so each number is split into parts of the form
``digits * 10 ** power`` and each power is summed separately. A typical amount is a single part
with power 0, and groups of such amounts are aggregated entirely in Spark. Only groups containing
other powers are combined in a Python UDF, from one row per power.
"""

from __future__ import annotations

import decimal
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wastetrail.operators.joins import join_lookup
from wastetrail.storage.scratch import materialise, snapshot

_DIGITS_TYPE = "decimal(18,6)"
_PART_DIGITS = 12
_PLAIN_DECIMAL_PATTERN = r"^ *[+-]?[0-9]{0,12}(\.[0-9]{0,6})? *\z"
_NUMBER_PARTS_PATTERN = r"([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?"
# The precision covers the range of a double several times over. With ROUND_05UP, terms too small
# to fit still break rounding ties.
_DECIMAL_CONTEXT_OPTIONS = {
    "prec": 4000,
    "rounding": decimal.ROUND_05UP,
    "Emin": decimal.MIN_EMIN,
}


def explode_decimal_parts(df: DataFrame, text_col: str) -> DataFrame:
    """Explode ``text_col`` into one row per part, with part_no (0-based), ``digits`` and ``power``.

    The values must be numeric strings that ``numbers.parse_number`` accepts.
    """
    whole, fraction, exponent = (
        f"regexp_extract(ltrim(' +-', {text_col}), r'{_NUMBER_PARTS_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    shift = f"bigint(greatest(least(coalesce(try_cast({exponent} AS double), 0), 1e5), -1e15))"
    lowest_power = f"({shift} - length({fraction}))"
    fits_shifted = f"length({whole}) + {shift} <= 12 AND {lowest_power} >= -6"
    fits_decimal = f"{text_col} RLIKE r'{_PLAIN_DECIMAL_PATTERN}' OR ({fits_shifted})"
    padding = f"int(pmod({lowest_power}, {_PART_DIGITS}))"
    reversed_digits = f"if({fits_decimal}, NULL, reverse({whole} || {fraction} || repeat('0', {padding})))"
    last_part_no = f"coalesce(int((length(_backwards) - 1) DIV {_PART_DIGITS}), 0)"
    part = f"reverse(substr(_backwards, part_no * {_PART_DIGITS} + 1, {_PART_DIGITS}))"
    signed_part = f"if(startswith(ltrim({text_col}), '-'), '-', '') || {part}"
    power = f"{lowest_power} - {padding} + part_no * {_PART_DIGITS}"
    return (
        df.selectExpr("*", f"{reversed_digits} AS _backwards")
        .selectExpr("*", f"explode_outer(sequence(0, {last_part_no})) AS part_no")
        .selectExpr(
            "* EXCEPT (_backwards)",
            f"cast(if(_backwards IS NULL, {text_col}, {signed_part}) AS {_DIGITS_TYPE}) AS digits",
            f"if(_backwards IS NULL, 0, {power}) AS power",
        )
    )


def add_up_parts(
    parts: DataFrame,
    keys: Sequence[str],
    amounts: Mapping[str, Column],
    counts: Mapping[str, Column],
    results: Mapping[str, Column],
    results_in_python: Callable[..., tuple[Any, ...]],
) -> DataFrame:
    """Sum decimal parts by ``keys`` and return the keys and ``results``, materialised.

    ``amounts`` are multiples of a part's digits and ``counts`` are plain integers; both are summed.
    ``results`` are expressions over those sums. For groups that don't fit Spark's decimals,
    ``results_in_python`` computes the same values, taking the sums as keyword arguments. It must be
    a nested function so that it is pickled by value and sent to the executors.
    """
    sum_exprs = [
        F.sum(value).alias(name) for name, value in {**amounts, **counts}.items()
    ]
    observation = Observation()
    summed_df = parts.groupBy(*keys, "power").agg(*sum_exprs).withColumns(dict(results))
    stored_df = materialise(
        summed_df.observe(observation, F.expr("bool_or(power <> 0) AS any_wide"))
    )
    if not observation.get.get("any_wide"):
        return stored_df.select(*keys, *results)

    amount_names = list(amounts)
    count_names = list(counts)

    @F.udf(returnType=stored_df.select(*results).schema, useArrow=False)
    def combine_partial_sums(partial_sums: list) -> tuple[Any, ...]:
        with decimal.localcontext(**_DECIMAL_CONTEXT_OPTIONS):
            totals = {
                name: sum(row[name] or 0 for row in partial_sums)
                for name in count_names
            }
            for name in amount_names:
                terms = (
                    row[name].scaleb(row.power) for row in partial_sums if row[name]
                )
                totals[name] = sum(terms, Decimal(0))
            return results_in_python(**totals)

    overflow_keys = snapshot(stored_df.where("power <> 0").select(*keys).distinct())
    partial_sums = F.sort_array(
        F.collect_list(F.struct("power", *amounts, *counts)), asc=False
    )
    overflow_df = (
        join_lookup(stored_df, overflow_keys, keys, "left_semi", null_safe=True)
        .groupBy(*keys)
        .agg(combine_partial_sums(partial_sums).alias("_results"))
        .select(*keys, "_results.*")
    )
    native_df = join_lookup(stored_df, overflow_keys, keys, "left_anti", null_safe=True)
    return native_df.select(*keys, *results).unionByName(materialise(overflow_df))
