"""Data drift and concept drift metrics for the facts that models are trained on.

Drift is measured as the total variation distance between two distributions: half the sum of the
absolute differences in their shares, so 0 for identical distributions and 1 for disjoint ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wastetrail.facts import CLASS, SECTOR, SUBSTANCE, YEAR, filter_complete_facts

MONITORED_FEATURES = (CLASS, SUBSTANCE, SECTOR, "reliability_score")
EARLY_YEARS = (2010, 2014)
LATE_YEARS = (2015, 2019)


def compute_data_drift(facts: DataFrame) -> DataFrame:
    """Compute the year-over-year drift in each feature's distribution, per country."""
    stack_args = ", ".join(f"'{name}', string({name})" for name in MONITORED_FEATURES)
    unpivot_expr = f"stack({len(MONITORED_FEATURES)}, {stack_args}) AS (feature, value)"
    group_keys = ["feature", "country", YEAR]
    counts = (
        facts.selectExpr("country", YEAR, unpivot_expr)
        .groupBy(*group_keys, "value")
        .count()
    )
    # Emit each count twice: as "late" for its own year and as "early" for the next year.
    periods_expr = (
        f"stack(2, {YEAR}, 0L, count, {YEAR} + 1, count, 0L) AS ({YEAR}, early, late)"
    )
    paired_counts = (
        counts.selectExpr("feature", "country", "value", periods_expr)
        .repartition(*group_keys)
        .groupBy(*group_keys, "value")
        .agg(F.sum("early").alias("early"), F.sum("late").alias("late"))
    )
    return (
        _with_share_difference(paired_counts, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("late").alias("records"),
            F.sum("early").alias("previous_records"),
            _total_variation_distance(),
            F.count_if(F.col("early") == 0).alias("new_values"),
            F.count_if(F.col("late") == 0).alias("lost_values"),
        )
    )


def compute_concept_drift(
    facts: DataFrame,
    early: tuple[int, int] = EARLY_YEARS,
    late: tuple[int, int] = LATE_YEARS,
) -> DataFrame:
    """Compute the class distribution drift between two year ranges, per substance and sector."""
    in_early = F.col(YEAR).between(*early)
    in_late = F.col(YEAR).between(*late)
    group_keys = [SUBSTANCE, SECTOR]
    counts = (
        filter_complete_facts(facts)
        .where(in_early | in_late)
        .groupBy(*group_keys, CLASS)
        .agg(F.count_if(in_early).alias("early"), F.count_if(in_late).alias("late"))
    )

    def most_frequent_class(period: str) -> Column:
        return F.min_by(CLASS, F.struct(-F.col(period), CLASS)).alias(f"{period}_class")

    return (
        _with_share_difference(counts, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("early").alias("early_records"),
            F.sum("late").alias("late_records"),
            most_frequent_class("early"),
            most_frequent_class("late"),
            _total_variation_distance(),
        )
    )


def _with_share_difference(counts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add the absolute difference between each value's early and late share as ``gap``.

    Groups with no records in one of the two periods are dropped.
    """
    group_window = Window.partitionBy(*group_keys)
    totals = {
        "all_early": F.sum("early").over(group_window),
        "all_late": F.sum("late").over(group_window),
    }
    comparable = counts.withColumns(totals).where("all_early > 0 AND all_late > 0")
    return comparable.withColumn(
        "gap", F.expr("abs(late / all_late - early / all_early)")
    )


def _total_variation_distance() -> Column:
    # Cap at 1, which floating-point error could otherwise exceed for disjoint distributions.
    return F.least(F.sum("gap") / 2, F.lit(1.0)).alias("distance")
