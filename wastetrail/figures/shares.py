"""Distribution of transfers by score, class and tier, computed from a fact summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wastetrail.facts import CLASS, YEAR, tier
from wastetrail.figures.tally import roll_up_summary
from wastetrail.functions.codes import translate
from wastetrail.functions.labels import percent_label
from wastetrail.functions.numbers import rounded_percent
from wastetrail.operators.reshape import pivot_sum
from wastetrail.operators.screening import all_not_null
from wastetrail.registers import REGISTERS

# Reporting years compared in the figures: the first, an intermediate one and the last.
COMPARED_YEARS = (1987, 2005, 2019)


def reliability_shares(tally: DataFrame) -> DataFrame:
    """Return the percentage of all transfers per score, showing measured versus estimated data."""
    shares = _compute_frequency_percent(
        tally, F.col("reliability_score"), "reliability_score"
    )
    return shares.withColumn("percent_label", percent_label("percent"))


def class_shares(tally: DataFrame) -> DataFrame:
    """Return the percentage of all transfers in each class."""
    return _compute_frequency_percent(tally, F.col(CLASS), CLASS)


def tier_shares(tally: DataFrame) -> DataFrame:
    """Return the percentage of all transfers in each tier."""
    return _compute_frequency_percent(tally, tier(), "hierarchy_name")


def class_shares_by_year(
    tally: DataFrame, years: Sequence[int] = COMPARED_YEARS
) -> DataFrame:
    """Return the percentage of classified transfers in each class, pivoted by year."""
    counts = roll_up_summary(
        tally.where(F.col(YEAR).isin(*years) & all_not_null(CLASS)), YEAR, CLASS
    )
    counts = counts.withColumn(
        "in_year", F.sum("records").over(Window.partitionBy(YEAR))
    )
    shares = counts.withColumn("percent", rounded_percent("records", "in_year"))
    return pivot_sum(
        shares, [CLASS], YEAR, {year: f"percent_{year}" for year in years}, "percent"
    )


def class_shares_by_country(tally: DataFrame) -> DataFrame:
    """Return the unrounded percentage of each country's classified transfers in each class."""
    country_names = {register.country: register.country_name for register in REGISTERS}
    country_total = F.sum("records").over(Window.partitionBy("country"))
    return roll_up_summary(tally.where(all_not_null(CLASS)), "country", CLASS).select(
        translate("country", country_names).alias("country_name"),
        CLASS,
        "records",
        (F.col("records") * 100 / country_total).alias("percent"),
    )


def _compute_frequency_percent(
    tally: DataFrame, key: Column, key_name: str
) -> DataFrame:
    """Return the percentage of all transfers per key; null keys count only in the denominator."""
    counts = roll_up_summary(tally, key.alias(key_name))
    return (
        counts.withColumn("all_records", counts.agg(F.sum("records")).scalar())
        .dropna(subset=key_name)
        .select(
            key_name,
            "records",
            rounded_percent("records", "all_records").alias("percent"),
        )
    )
