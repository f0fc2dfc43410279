"""Streaming aggregations. State size is bounded by the number of time periods and distinct codes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.facts import AMOUNT, YEAR, filter_positive_amounts
from wastetrail.functions.numbers import to_decimal_kg, kg_or_zero, weighted_mean
from wastetrail.harmonise.tri_totals import REPORT_KEY
from wastetrail.operators.ranking import last_per_key
from wastetrail.operators.screening import all_not_null
from wastetrail.standardise.conform import with_generic_class
from wastetrail.storage.workspace import Workspace
from wastetrail.streaming.change_log import ChangeLog
from wastetrail.streaming.feed import (
    LARGE_STATE_CONFIG,
    SMALL_STATE_CONFIG,
    StreamConsumer,
)

SCENARIO_KEY = (
    "country",
    "national_substance_id",
    "national_sector_code",
    "national_transfer_class_name",
)

_SECONDS_PER_DAY = 24 * 60 * 60


def track_yearly_totals(
    records: DataFrame, crosswalk: DataFrame, workspace: Workspace
) -> StreamConsumer:
    """Maintain running totals per country, reporting year and generic class.

    Mean reliability is weighted by the positive amounts, and falls back to the unweighted mean for
    groups that have none.
    """
    positive_kg = F.when(F.col(AMOUNT) > 0, to_decimal_kg())
    score_col = "reliability_score"
    totals = (
        with_generic_class(records, crosswalk)
        .groupBy("country", YEAR, "generic_transfer_class_id")
        .agg(
            F.count("*").alias("records"),
            kg_or_zero(F.sum(to_decimal_kg())).alias("total_kg"),
            F.coalesce(weighted_mean(score_col, positive_kg), F.avg(score_col)).alias(
                "mean_reliability"
            ),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    return _build_complete_mode_consumer("yearly_totals", totals, workspace)


def track_weekly_arrivals(reports: DataFrame, workspace: Workspace) -> StreamConsumer:
    """Count US report lines per week: all lines, late lines and lines with a null key column.

    A report is due in the year after its reporting year.
    """
    is_late = _utc_year("landed_at") - 1 > F.col(YEAR)
    weekly_counts = reports.groupBy(
        F.window("landed_at", "7 days")["start"].alias("window_start")
    ).agg(
        F.count("*").alias("report_rows"),
        F.count_if(is_late).alias("late_rows"),
        F.count_if(~all_not_null(*REPORT_KEY)).alias("incomplete_rows"),
        F.min(YEAR).alias("oldest_year"),
    )
    return _build_complete_mode_consumer("weekly_arrivals", weekly_counts, workspace)


def track_scenarios(records: DataFrame, workspace: Workspace) -> StreamConsumer:
    """Track the first record and the record count per country, substance, sector and class.

    Each batch appends its new and updated scenarios to the ``scenario_changes`` change log. Counts
    increase monotonically, so a scenario's entry with the highest count is the current one.
    """
    name = "scenario_changes"
    first_record = F.min(F.struct("landed_at", "line_id", YEAR, "national_facility_id"))
    first_record_cols = [
        f"first.{field}"
        for field in ("line_id", "landed_at", YEAR, "national_facility_id")
    ]
    scenarios = (
        filter_positive_amounts(
            records, "national_sector_code", "national_transfer_class_name"
        )
        .groupBy(*SCENARIO_KEY)
        .agg(first_record.alias("first"), F.count("*").alias("records"))
        .select(*SCENARIO_KEY, *first_record_cols, "records")
    )
    keep_latest = partial(last_per_key, keys=SCENARIO_KEY, order=["records"])
    change_log = ChangeLog(workspace, name, SCENARIO_KEY, keep_latest)
    return StreamConsumer(
        name,
        workspace,
        scenarios,
        change_log.merge,
        change_log.current,
        "update",
        LARGE_STATE_CONFIG,
    )


def _build_complete_mode_consumer(
    name: str, aggregated: DataFrame, workspace: Workspace
) -> StreamConsumer:
    table = workspace.table(name)
    return StreamConsumer(
        name,
        workspace,
        aggregated,
        table.replace,
        table.read,
        "complete",
        SMALL_STATE_CONFIG,
    )


def _utc_year(timestamp_col: str) -> Column:
    """Extract the UTC year from a timestamp, regardless of the session time zone."""
    epoch_day = F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    return F.year(F.date_from_unix_date(epoch_day))
