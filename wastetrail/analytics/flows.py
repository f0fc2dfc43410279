"""Substance mass flow analyses, computed from the flat facts.

Every function aggregates first, so window functions never run over raw facts. They only span
classes, sectors or years, whose cardinality is bounded by the code lists.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wastetrail.facts import (
    CLASS,
    SECTOR,
    SUBSTANCE,
    YEAR,
    tier,
    filter_positive_amounts,
)
from wastetrail.functions.numbers import to_decimal_kg, safe_divide, weighted_mean
from wastetrail.operators.ranking import top_n_per_key
from wastetrail.registers import REGISTERS

TOP_SCENARIOS = 3
MIN_TREND_YEARS = 5


def build_flow_diagram_links(facts: DataFrame) -> DataFrame:
    """Build the links per substance and year: step 1 is sector to class, step 2 class to tier."""
    totals = (
        filter_positive_amounts(facts, CLASS, SUBSTANCE, SECTOR)
        .groupBy(SUBSTANCE, YEAR, SECTOR, CLASS)
        .agg(F.sum(to_decimal_kg()).alias("kg"), tier(default="Unknown").alias("tier"))
    )
    steps_expr = f"stack(2, 1, {SECTOR}, {CLASS}, 2, {CLASS}, tier) AS (step, from_node, to_node)"
    link_keys = [SUBSTANCE, YEAR, "step", "from_node", "to_node"]
    # Repartition by substance and year so the aggregation and the window share one shuffle.
    links = totals.repartition(SUBSTANCE, YEAR).selectExpr(
        SUBSTANCE, YEAR, steps_expr, "kg"
    )
    step_kg = F.sum("kg").over(Window.partitionBy(SUBSTANCE, YEAR, "step"))
    return (
        links.groupBy(*link_keys)
        .agg(F.sum("kg").alias("kg"))
        .select(
            *link_keys,
            _as_double("kg", "total_kg"),
            safe_divide("kg", step_kg).alias("share"),
        )
    )


def rank_likely_scenarios(facts: DataFrame) -> DataFrame:
    """Rank the most frequent classes per country, substance and sector.

    The mean reliability is weighted by mass and excludes transfers without a score.
    """
    group_keys = ["country", SUBSTANCE, SECTOR]
    scored_kg = F.when(F.col("reliability_score") != 0, to_decimal_kg())
    class_stats = (
        filter_positive_amounts(facts, CLASS, SUBSTANCE, SECTOR)
        .groupBy(*group_keys, CLASS)
        .agg(
            F.count("*").alias("records"),
            F.sum(to_decimal_kg()).alias("kg"),
            weighted_mean("reliability_score", scored_kg).alias("mean_reliability"),
        )
        .withColumn(
            "case_records", F.sum("records").over(Window.partitionBy(*group_keys))
        )
    )
    order_by = [F.desc("records"), F.desc("kg"), CLASS]
    return top_n_per_key(
        class_stats, group_keys, order_by, TOP_SCENARIOS, "scenario_rank"
    ).select(
        *group_keys,
        "scenario_rank",
        CLASS,
        "records",
        _as_double("kg", "total_kg"),
        safe_divide("records", "case_records").alias("probability"),
        "mean_reliability",
    )


def compare_countries(facts: DataFrame) -> DataFrame:
    """Compare each substance's mass and recycled share per country pair, over years both report.

    The three countries are pivoted into columns, so the pairs are built without a self-join.
    """
    countries = sorted(register.country for register in REGISTERS)
    recycled_kg = F.when(F.col(CLASS) == "Recycling", F.col("kg")).otherwise(0)

    def country_totals(country: str) -> Column:
        is_country = F.col("country") == country
        return F.struct(
            F.lit(country).alias("country"),
            F.sum(F.when(is_country, F.col("kg"))).alias("kg"),
            F.sum(F.when(is_country, recycled_kg)).alias("recycled_kg"),
        ).alias(country)

    facts_with_kg = filter_positive_amounts(facts, SUBSTANCE).withColumn(
        "kg", to_decimal_kg()
    )
    pairs = [f"{a}, {b}" for a, b in combinations(countries, 2)]
    return (
        facts_with_kg.groupBy(SUBSTANCE, YEAR)
        .agg(*map(country_totals, countries))
        .selectExpr(SUBSTANCE, f"stack({len(pairs)}, {', '.join(pairs)}) AS (a, b)")
        .where("a.kg IS NOT NULL AND b.kg IS NOT NULL")
        .groupBy(
            SUBSTANCE,
            F.expr("a.country AS country_a"),
            F.expr("b.country AS country_b"),
        )
        .agg(
            F.count("*").alias("shared_years"),
            F.sum("a.kg").cast("double").alias("kg_a"),
            F.sum("b.kg").cast("double").alias("kg_b"),
            safe_divide(F.sum("a.recycled_kg"), F.sum("a.kg")).alias(
                "recycled_share_a"
            ),
            safe_divide(F.sum("b.recycled_kg"), F.sum("b.kg")).alias(
                "recycled_share_b"
            ),
        )
    )


def build_flow_cube(facts: DataFrame) -> DataFrame:
    """Build a cube of totals over country, year, class and sector.

    ``rollup_mask`` has a bit (8, 4, 2, 1) set for each rolled-up dimension, which distinguishes a
    subtotal from a null in the data. Facts are pre-aggregated, so the cube's 16-fold row expansion
    applies only to the aggregates.
    """
    dimensions = ["country", YEAR, CLASS, SECTOR]
    pre_aggregated = facts.groupBy(*dimensions, SUBSTANCE).agg(
        F.count("*").alias("rows"),
        F.sum(to_decimal_kg()).alias("kg"),
        F.sum("reliability_score").alias("scores"),
    )
    measures = {
        "records": F.sum("rows"),
        "total_kg": F.sum("kg").cast("double"),
        "substances": F.countDistinct(SUBSTANCE),
        "mean_score": F.sum("scores") / F.sum("rows"),
    }
    mask = F.grouping_id().cast("int").alias("rollup_mask")
    cube = pre_aggregated.cube(*dimensions).agg(
        mask, *(expr.alias(name) for name, expr in measures.items())
    )
    return cube.select("rollup_mask", *dimensions, *measures)


def fit_growth_trends(facts: DataFrame) -> DataFrame:
    """Fit an exponential trend to yearly mass per country and substance, and forecast next year."""
    yearly_totals = (
        filter_positive_amounts(facts, SUBSTANCE)
        .groupBy("country", SUBSTANCE, YEAR)
        .agg(F.ln(F.sum(to_decimal_kg())).alias("ln_kg"))
    )
    slope = F.regr_slope("ln_kg", YEAR)
    next_ln_kg = F.avg("ln_kg") + slope * (F.max(YEAR) + 1 - F.avg(YEAR))
    trends = yearly_totals.groupBy("country", SUBSTANCE).agg(
        F.count("*").alias("years"),
        F.max(YEAR).alias("last_year"),
        F.exp(slope).alias("yearly_factor"),
        F.exp(next_ln_kg).alias("next_year_kg"),
    )
    return trends.where(F.col("years") >= MIN_TREND_YEARS)


def _as_double(col_name: str, alias: str) -> Column:
    return F.col(col_name).cast("double").alias(alias)
