"""Fact summaries: denormalised facts with the additive measures ``records`` and ``total_kg``.

Most figures only sum these measures, so they accept both row-level and pre-aggregated input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.functions.numbers import to_decimal_kg


def to_fact_summary(facts: DataFrame) -> DataFrame:
    """Add the additive measures at fact grain, counting each fact as one record."""
    return facts.withColumns({"records": F.lit(1), "total_kg": to_decimal_kg()})


def roll_up_summary(summary: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate a fact summary to one row per combination of ``keys``."""
    sums = [F.sum(measure).alias(measure) for measure in ("records", "total_kg")]
    return summary.groupBy(*keys).agg(*sums)
