"""Edge-case tests for figures, analyses and data quality checks.

Covers ties, gaps and boundary values, which generated data rarely exercises.
"""

import math

from tests.support import assert_same_rows, create_df, collect_rows, table
from wastetrail.analytics import drift, facilities, inventory
from wastetrail.analytics.flows import (
    build_flow_cube,
    compare_countries,
    fit_growth_trends,
)
from wastetrail.facts import AMOUNT, CLASS, SECTOR, SUBSTANCE, YEAR
from wastetrail.figures import flows, shares
from wastetrail.figures.tally import to_fact_summary
from wastetrail.quality import records as checks
from wastetrail.quality.profile import profile_columns

SERIES_DEFAULTS = {
    "country": "USA",
    "national_facility_id": "f",
    "national_substance_id": "s",
    "national_transfer_class_name": "c",
}


def make_facts(spark, columns, *rows):
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return table(
        spark, "transfer_facts", records, country="USA", **{YEAR: 2019, AMOUNT: 1.0}
    )


def test_null_class_transfers_count_only_towards_total(spark):
    summary_df = to_fact_summary(
        make_facts(spark, [CLASS], ["Landfill"], ["Storage"], ["Other"], [None])
    )
    assert collect_rows(shares.tier_shares(summary_df)) == [("Disposal", 2, 50.0)]
    assert collect_rows(shares.class_shares(summary_df))[0] == ("Landfill", 1, 25.0)
    assert collect_rows(shares.class_shares_by_year(summary_df))[0] == (
        "Landfill",
        None,
        None,
        33.33,
    )


def test_sector_ranking_detects_ties_using_exact_sums(spark):
    amounts = [("b", 0.1), ("b", 0.2), ("a", 0.3), (None, 9.0)]
    summary_df = to_fact_summary(make_facts(spark, [SECTOR, AMOUNT], *amounts))
    assert collect_rows(flows.rank_top_sectors(summary_df, count=1)) == [
        (1, "a", 0.3, "0")
    ]


def test_heatmap_computes_log_only_for_positive_cells(spark):
    cells = [
        ("a", "x", 0.1),
        ("a", "x", 0.2),
        ("a", "x", -0.3),
        ("b", "y", 1.0),
        ("c", None, 5.0),
    ]
    summary_df = to_fact_summary(make_facts(spark, [SECTOR, CLASS, AMOUNT], *cells))
    heatmap_df = flows.largest_sectors_by_class(summary_df)
    assert collect_rows(heatmap_df) == [
        ("a", "x", 0.0, None),
        ("a", "y", None, None),
        ("b", "x", None, None),
        ("b", "y", 1.0, 0.0),
    ]


def test_substance_flows_fill_missing_years_with_zero(spark):
    summary_df = to_fact_summary(
        make_facts(spark, [SUBSTANCE, YEAR], ("lead", 2000), (None, 2001))
    )
    assert collect_rows(flows.substance_flows(summary_df, {"lead": "Pb"})) == [
        ("lead", "Pb", 2000, 0.0, 0.0, 1.0),
        ("lead", "Pb", 2001, 0.0, 0.0, 0.0),
    ]


def test_drift_is_measured_only_between_consecutive_years(spark):
    facts_df = make_facts(
        spark, [YEAR, CLASS], (1, "a"), (1, None), (2, None), (2, "b"), (4, "a")
    )
    drift_df = drift.compute_data_drift(facts_df).where(f"feature = '{CLASS}'")
    assert collect_rows(drift_df) == [(CLASS, "USA", 2, 2, 2, 0.5, 1, 1)]


def test_growth_trend_handles_missing_years(spark):
    doubling_rows = [
        ("s", 2000 + offset, float(2**offset)) for offset in (0, 1, 2, 5, 6)
    ]
    trends_df = fit_growth_trends(
        make_facts(spark, [SUBSTANCE, YEAR, AMOUNT], *doubling_rows, ("s", 2007, -1.0))
    )
    assert_same_rows(collect_rows(trends_df), [("USA", "s", 5, 2006, 2.0, 128.0)])


def test_countries_are_compared_only_over_overlapping_years(spark):
    rows = [
        ("AUS", 1, "Recycling", 1.0),
        ("AUS", 1, None, 3.0),
        ("USA", 1, "Landfill", 5.0),
    ]
    rows += [("USA", 2, "Recycling", 9.0), ("CAN", 2, "Recycling", 0.0)]
    facts_df = make_facts(
        spark, [SUBSTANCE, "country", YEAR, CLASS, AMOUNT], *(("s", *r) for r in rows)
    )
    assert collect_rows(compare_countries(facts_df)) == [
        ("s", "AUS", "USA", 1, 4.0, 5.0, 0.25, 0.0)
    ]


def test_cube_distinguishes_null_class_from_subtotal(spark):
    cube_df = build_flow_cube(
        make_facts(spark, [CLASS, SUBSTANCE], ("a", "s"), (None, "s"), (None, None))
    )
    by_class_df = cube_df.where("rollup_mask IN (13, 15)")
    assert collect_rows(by_class_df, "rollup_mask", CLASS, "records", "substances") == [
        (13, None, 2, 1),
        (13, "a", 1, 1),
        (15, None, 3, 1),
    ]


def test_member_flows_ignore_duplicate_and_self_memberships(spark):
    substance_ddl = "generic_substance_id string"
    amounts = [("1111", 2019, 1.0), ("G", 2019, 10.0), ("H", 2019, 100.0)]
    records_df = create_df(
        spark, f"{substance_ddl}, {YEAR} int, {AMOUNT} double", amounts
    )
    pairs = [
        ("G", "1-11-1"),
        ("G", "1-11-1"),
        ("1111", "1-11-1"),
        ("G", "2-22-2"),
        ("H", "2-22-2"),
    ]
    memberships_df = create_df(
        spark, f"{substance_ddl}, chemical_in_category_cas string", pairs
    )
    assert collect_rows(
        inventory.aggregate_member_flows(records_df, memberships_df)
    ) == [
        ("1-11-1", 2019, 1.0, 10.0, 1),
        ("2-22-2", 2019, 0.0, 110.0, 2),
    ]


def test_reverting_to_previous_sector_starts_new_period(spark):
    sector_history = [(1, 7), (3, 7), (3, 8), (4, 8), (5, None), (6, 7)]
    rows = [{YEAR: year, "national_sector_code": code} for year, code in sector_history]
    periods_df = facilities.build_sector_periods(
        table(spark, "staged_records", rows, **SERIES_DEFAULTS)
    )
    assert [row[2:] for row in collect_rows(periods_df)] == [
        (1, 7, 1, 3, 2, False),
        (2, 8, 4, 4, 1, False),
        (3, 7, 6, 6, 1, True),
    ]


def test_outlier_threshold_of_100x_median_is_inclusive(spark):
    amounts = [0.01, 0.02, 1.1, 1.11, 110.49, 110.5, 0.0, None]
    records_df = table(
        spark,
        "staged_records",
        [{AMOUNT: amount} for amount in amounts],
        **SERIES_DEFAULTS,
    )
    outliers_df = checks.find_amount_outliers(records_df)
    assert collect_rows(
        outliers_df, AMOUNT, "series_rows", "median_kg", "direction"
    ) == [
        (0.01, 6, 1.105, "low"),
        (110.5, 6, 1.105, "high"),
    ]
    assert math.isclose(collect_rows(outliers_df, "ratio")[1][0], 100)


def test_duplicate_detection_is_null_safe(spark):
    records_df = table(
        spark, "staged_records", [{}, {AMOUNT: 1.0}, {}, {}], **SERIES_DEFAULTS
    )
    duplicates_df = checks.find_duplicate_records(records_df)
    assert collect_rows(duplicates_df, "line_id", "kept_line_id", "copies") == [
        (3, 1, 3),
        (4, 1, 3),
    ]


def test_profiles_empty_table(spark):
    profile = collect_rows(profile_columns(make_facts(spark, [])))
    assert [row[1:] for row in profile] == [(0, 0, 0, None, None)] * 7
