"""Distributions of transfer amounts for destruction and recycling, computed from the flat facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.facts import AMOUNT, CLASS, YEAR, filter_positive_amounts
from wastetrail.figures.shares import COMPARED_YEARS
from wastetrail.operators.distributions import exact_quantiles, kernel_density

COMPARED_CLASSES = ("Destruction", "Recycling")
CURVE_POINTS = 100

_QUARTILES = {"ln_min": 0, "ln_q1": 0.25, "ln_median": 0.5, "ln_q3": 0.75, "ln_max": 1}


def log_amount_quartiles(facts: DataFrame) -> DataFrame:
    """Compute the exact min, max and quartiles of the log amounts per compared year and class."""
    quartiles = exact_quantiles(
        _select_log_amounts(facts), [YEAR, CLASS], "ln_kg", _QUARTILES
    )
    return quartiles.withColumnRenamed("value_count", "records")


def estimate_log_amount_density(facts: DataFrame) -> DataFrame:
    """Compute the kernel density estimate of the log amounts for the violin plots."""
    return kernel_density(
        _select_log_amounts(facts), [YEAR, CLASS], "ln_kg", CURVE_POINTS
    )


def _select_log_amounts(facts: DataFrame) -> DataFrame:
    is_compared = F.col(YEAR).isin(*COMPARED_YEARS) & F.col(CLASS).isin(
        *COMPARED_CLASSES
    )
    return (
        filter_positive_amounts(facts)
        .where(is_compared)
        .select(YEAR, CLASS, F.ln(AMOUNT).alias("ln_kg"))
    )
