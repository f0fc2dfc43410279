"""Data quality checks on the staged records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.facts import AMOUNT, YEAR, filter_positive_amounts
from wastetrail.functions.numbers import to_decimal_kg, safe_divide, kg_or_zero
from wastetrail.harmonise.legacy_class import (
    FIRST_HOLDOUT_YEAR,
    build_imputation_evidence,
    filter_modern_records,
    with_imputed_class,
)
from wastetrail.operators.distributions import exact_quantiles
from wastetrail.operators.joins import join_lookup
from wastetrail.registers import RECORD_COLUMNS
from wastetrail.storage.scratch import materialise

MIN_SERIES_ROWS = 5
OUTLIER_FACTOR = 100

# Each dimension's national column and the generic column that a crosswalk should map it to.
_DIMENSIONS = {
    "sector": ("national_sector_code", "generic_sector_code"),
    "class": ("national_transfer_class_name", "generic_transfer_class_id"),
    "substance": ("national_substance_id", "generic_substance_id"),
}


def find_unmapped_values(conformed_df: DataFrame) -> DataFrame:
    """Return unmapped national sectors, classes and substances with their counts and total mass."""
    stack_args = ", ".join(
        f"'{dimension}', string({national_col}), {generic_col} IS NULL"
        for dimension, (national_col, generic_col) in _DIMENSIONS.items()
    )
    unpivot_expr = f"stack({len(_DIMENSIONS)}, {stack_args}) AS (dimension, national_value, unmapped)"
    return (
        conformed_df.selectExpr("*", unpivot_expr)
        .where("unmapped")
        .groupBy("register", "dimension", "national_value")
        .agg(
            F.count("*").alias("records"),
            F.countDistinct("national_facility_id").alias("facilities"),
            kg_or_zero(F.sum(to_decimal_kg())).alias("total_kg"),
            F.min(YEAR).alias("first_year"),
            F.max(YEAR).alias("last_year"),
        )
    )


def find_duplicate_records(records_df: DataFrame) -> DataFrame:
    """Return duplicate records, excluding the first occurrence (lowest ``line_id``) of each."""
    groups_df = records_df.groupBy(*RECORD_COLUMNS).agg(
        F.min("line_id").alias("kept_line_id"), F.count("*").alias("copies")
    )
    return (
        join_lookup(
            records_df,
            groups_df.where("copies > 1"),
            RECORD_COLUMNS,
            "inner",
            null_safe=True,
        )
        .where("line_id > kept_line_id")
        .select("line_id", "kept_line_id", "copies", "country", YEAR, AMOUNT)
    )


def find_amount_outliers(records_df: DataFrame) -> DataFrame:
    """Find amounts at least 100x above or below the median for their facility, substance and class.

    A series can only contain an outlier if its min and max are that far apart, so other series are
    filtered out before sorting.
    """
    series_keys = [
        "country",
        "national_facility_id",
        "national_substance_id",
        "national_transfer_class_name",
    ]
    positive_df = filter_positive_amounts(records_df, *series_keys).select(
        *series_keys, "line_id", YEAR, AMOUNT
    )
    ranges_df = positive_df.groupBy(*series_keys).agg(
        F.count("*").alias("series_rows"),
        F.min(AMOUNT).alias("low"),
        F.max(AMOUNT).alias("high"),
    )
    has_wide_range = F.col("high") / F.col("low") > OUTLIER_FACTOR - 1
    wide_range_df = ranges_df.where(
        (F.col("series_rows") >= MIN_SERIES_ROWS) & has_wide_range
    ).drop("low", "high")
    candidates_df = materialise(
        join_lookup(positive_df, wide_range_df, series_keys, "inner")
    )

    medians_df = exact_quantiles(candidates_df, series_keys, AMOUNT, {"median": 0.5})
    # Twice the median is the sum of two amounts, so it is also exact to two decimal places.
    twice_median = to_decimal_kg("(2 * median)")
    twice_kg = to_decimal_kg() * 2
    is_high = twice_kg >= twice_median * OUTLIER_FACTOR
    is_low = twice_kg * OUTLIER_FACTOR <= twice_median
    median = twice_median.cast("double") / 2
    return (
        join_lookup(candidates_df, medians_df, series_keys, "inner")
        .where(is_high | is_low)
        .select(
            "line_id",
            "country",
            "national_facility_id",
            YEAR,
            AMOUNT,
            "series_rows",
            median.alias("median_kg"),
            safe_divide(AMOUNT, median).alias("ratio"),
            F.when(is_high, "high").otherwise("low").alias("direction"),
        )
    )


def backtest_imputation(
    records_df: DataFrame, first_year: int = FIRST_HOLDOUT_YEAR
) -> DataFrame:
    """Impute known classes from ``first_year`` onwards using earlier years, and count the outcomes."""
    is_holdout = F.col(YEAR) >= first_year
    evidence = build_imputation_evidence(records_df.where(~is_holdout))
    imputed_df = with_imputed_class(
        filter_modern_records(records_df.where(is_holdout)), evidence
    )
    true_class = F.col("national_transfer_class_name").alias("true_class")
    return imputed_df.groupBy("evidence_level", true_class, "imputed_class").agg(
        F.count("*").alias("records"),
        kg_or_zero(F.sum(to_decimal_kg())).alias("total_kg"),
    )
