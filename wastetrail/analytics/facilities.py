"""Facility-level analyses over time, computed from the staged records.

Records are aggregated to one row per year before any window function is applied, so facilities
with many records don't cause data skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wastetrail.facts import AMOUNT, YEAR, filter_positive_amounts
from wastetrail.functions.numbers import to_decimal_kg, safe_divide
from wastetrail.operators.ranking import first_per_key, top_n_per_key
from wastetrail.operators.screening import all_not_null

TOP_FACILITIES = 5

_FACILITY_KEY = ["country", "national_facility_id"]
_SERIES_KEY = [*_FACILITY_KEY, "national_substance_id"]


def compute_yearly_changes(records: DataFrame) -> DataFrame:
    """Compare each facility's yearly total per substance with its previous reported year."""
    year_window = Window.partitionBy(*_SERIES_KEY).orderBy(YEAR)
    previous_year = F.col("previous_year")
    previous_kg = F.col("previous_kg")
    status = (
        F.when(previous_year.isNull(), "first")
        .when(previous_year == F.col(YEAR) - 1, "continued")
        .otherwise("resumed")
    )
    return (
        records.where(all_not_null(AMOUNT))
        .groupBy(*_SERIES_KEY, YEAR)
        .agg(F.sum(to_decimal_kg()).alias("total_kg"))
        .withColumn("previous_year", F.lag(YEAR).over(year_window))
        .withColumn("previous_kg", F.lag("total_kg").over(year_window))
        .withColumns(
            {
                "total_kg": F.col("total_kg").cast("double"),
                "previous_kg": previous_kg.cast("double"),
                "change_kg": (F.col("total_kg") - previous_kg).cast("double"),
                "status": status,
            }
        )
    )


def build_sector_periods(records: DataFrame) -> DataFrame:
    """Collapse each facility's reported years into periods with the same most frequent sector."""
    sector_col = "national_sector_code"
    main_sectors = _get_top_value_by_year(
        records.where(all_not_null(sector_col)), _FACILITY_KEY, sector_col, F.count("*")
    )
    year_window = Window.partitionBy(*_FACILITY_KEY).orderBy(YEAR)
    period_flags = {
        "starts": ~F.lag(sector_col).over(year_window).eqNullSafe(F.col(sector_col)),
        "is_latest": F.lead(YEAR).over(year_window).isNull(),
    }
    return (
        main_sectors.withColumns(period_flags)
        .withColumn("period_no", F.count_if("starts").over(year_window).cast("int"))
        .groupBy(*_FACILITY_KEY, "period_no", sector_col)
        .agg(
            F.min(YEAR).alias("first_year"),
            F.max(YEAR).alias("last_year"),
            F.count("*").alias("reported_years"),
            F.bool_or("is_latest").alias("is_current"),
        )
    )


def rank_top_facilities(records: DataFrame, top_n: int = TOP_FACILITIES) -> DataFrame:
    """Rank the top facilities by mass per generic substance and year, with their mass shares."""
    group_keys = ["generic_substance_id", YEAR]
    facility_totals = (
        filter_positive_amounts(records, *group_keys)
        .groupBy(*group_keys, *_FACILITY_KEY)
        .agg(F.sum(to_decimal_kg()).alias("kg"))
    )
    substance_totals = facility_totals.groupBy(*group_keys).agg(
        F.sum("kg").alias("flow_kg")
    )
    top_facilities = top_n_per_key(
        facility_totals,
        group_keys,
        [F.desc("kg"), *_FACILITY_KEY],
        top_n,
        "facility_rank",
    )
    running_kg = F.sum("kg").over(
        Window.partitionBy(*group_keys).orderBy("facility_rank")
    )
    return top_facilities.join(substance_totals, group_keys).select(
        *group_keys,
        "facility_rank",
        *_FACILITY_KEY,
        F.col("kg").cast("double").alias("total_kg"),
        safe_divide("kg", "flow_kg").alias("share"),
        safe_divide(running_kg, "flow_kg").alias("cumulative_share"),
    )


def count_main_class_transitions(records: DataFrame) -> DataFrame:
    """Count the transitions between main classes in consecutive years, per country.

    The main class is the one with the largest mass for a facility, substance and year.
    """
    class_col = "generic_transfer_class_id"
    main_classes = _get_top_value_by_year(
        filter_positive_amounts(records, class_col),
        _SERIES_KEY,
        class_col,
        F.sum(to_decimal_kg()),
    )
    year_window = Window.partitionBy(*_SERIES_KEY).orderBy(YEAR)
    is_consecutive_year = F.lag(YEAR).over(year_window) == F.col(YEAR) - 1
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("country", "from_class_id")
    )
    return (
        main_classes.withColumn(
            "from_class_id",
            F.when(is_consecutive_year, F.lag(class_col).over(year_window)),
        )
        .where(all_not_null("from_class_id"))
        .groupBy("country", "from_class_id", F.col(class_col).alias("to_class_id"))
        .agg(F.count("*").alias("transitions"))
        .withColumn("probability", safe_divide("transitions", outgoing_total))
    )


def _get_top_value_by_year(
    records: DataFrame, keys: Sequence[str], value_col: str, metric: Column
) -> DataFrame:
    """Return the value with the highest ``metric`` per key and year; ties go to the smallest."""
    aggregated = records.groupBy(*keys, YEAR, value_col).agg(metric.alias("size"))
    # Repartition by key so this ranking and the downstream year windows share one shuffle.
    return first_per_key(
        aggregated.repartition(*keys), [*keys, YEAR], [-F.col("size"), value_col]
    )
