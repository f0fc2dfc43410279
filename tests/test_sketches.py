"""Tests comparing sketch estimates with exact results on inputs large enough to be approximated."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows, run_sql, table, collect_values
from wastetrail.analytics import jobs, sketches


def test_facility_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    records_df = spark.range(0, 120_000, 1, 1).selectExpr(
        "'USA' AS country",
        "string(id % 2) AS national_substance_id",
        "int(id div 60000) AS reporting_year",
        "string(id % 80000) AS national_facility_id",
    )

    def estimate_counts(df):
        return sketches.estimate_facility_counts(sketches.facility_sketches(df))

    expected = {
        "year": (30_000, 30_000),
        "substance": (60_000, 40_000),
        "country": (120_000, 80_000),
    }
    actual = collect_rows(estimate_counts(records_df), "scope", "records", "facilities")
    assert len(actual) == 7
    for scope, record_count, facility_count in actual:
        assert record_count == expected[scope][0]
        assert facility_count == pytest.approx(expected[scope][1], rel=0.05)
    duplicated_df = records_df.union(records_df).repartition(7)
    assert collect_rows(estimate_counts(duplicated_df), "scope", "facilities") == [
        row[::2] for row in actual
    ]


def test_empty_facility_id_is_counted(spark):
    records_df = table(spark, "staged_records", [{"national_facility_id": ""}] * 2)
    estimates_df = sketches.estimate_facility_counts(
        sketches.facility_sketches(records_df)
    )
    assert collect_values(estimates_df, "facilities") == [1, 1, 1]


def test_facility_estimates_approximate_exact_counts_on_staged_records(
    spark, dirty_data
):
    exact_counts = run_sql(
        """SELECT country, national_substance_id, reporting_year, count(*) AS records,
            count(DISTINCT national_facility_id) AS facilities
        FROM staged_records GROUP BY country, ROLLUP (national_substance_id, reporting_year)""",
        dirty_data,
    )
    expected = {
        tuple(row.values())[:4]: row["facilities"] for row in exact_counts.to_pylist()
    }
    actual = {
        row[1:5]: row[5]
        for row in collect_rows(jobs.approx_facility_counts(spark, dirty_data))
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percentage_point(spark):
    facts_df = spark.range(0, 150_000, 1, 9).selectExpr(
        "int(log(4, id + 1)) AS reporting_year",
        "'class' AS generic_transfer_class_name",
        "if(id % 3 = 0, 5, double(pmod(hash(id), 100000) - 100)) AS transfer_amount_kg",
    )
    positive_by_year = facts_df.where("transfer_amount_kg > 0").groupBy(
        "reporting_year"
    )
    amounts = dict(
        positive_by_year.agg(
            F.sort_array(F.collect_list("transfer_amount_kg"))
        ).collect()
    )
    estimates = collect_rows(sketches.estimate_amount_quantiles(facts_df))
    assert len(estimates) == 6 * len(amounts)
    for year, _, percentile, record_count, amount in estimates:
        lower_rank = bisect_left(amounts[year], amount)
        upper_rank = bisect_right(amounts[year], amount)
        assert record_count == len(amounts[year]) and lower_rank < upper_rank
        assert 100 * lower_rank / record_count <= percentile + 0.5
        assert 100 * upper_rank / record_count >= percentile - 0.5


@pytest.mark.parametrize("partitions", [1, 7])
def test_frequent_receivers_are_detected_in_long_tailed_data(spark, partitions):
    reports_df = spark.range(0, 600_000, 1, partitions).selectExpr(
        """CASE WHEN id % 3 = 0 THEN -1 WHEN id % 50 = 1 THEN NULL
        WHEN id % 7 = 0 THEN bigint(sqrt(pmod(hash(id), 10000))) ELSE id END AS receiver_site_id"""
    )
    non_null_df = reports_df.dropna()
    total = non_null_df.count()
    exact_counts = dict(
        non_null_df.groupBy("receiver_site_id").count().where("count > 1").collect()
    )
    estimates = collect_rows(sketches.estimate_frequent_receivers(reports_df))
    heavy_hitters = {
        site for site, count in exact_counts.items() if count >= total / 1000
    }
    assert len(heavy_hitters) > 10 and heavy_hitters <= {
        site for site, _, _ in estimates
    }
    for site, estimate, total_rows in estimates:
        assert total_rows == total and exact_counts[site] >= total / 2000
        assert abs(estimate - exact_counts[site]) <= total / 2000
    null_receivers_df = reports_df.where("receiver_site_id IS NULL")
    assert collect_rows(sketches.estimate_frequent_receivers(null_receivers_df)) == []
