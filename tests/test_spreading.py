"""Tests for shuffling and partitioning in the harmonisers and the release comparison."""

import re

from pyspark.sql import functions as F

from tests.support import (
    get_executed_plan,
    create_df,
    collect_rows,
    table,
    collect_values,
)
from tests.test_harmonise import (
    FACILITY,
    NAME,
    SECTOR,
    YEAR,
    run_harmonise_npri,
    tri_reports,
)
from wastetrail.harmonise.tri_totals import yearly_totals
from wastetrail.operators.joins import BROADCAST_LIMIT_SETTING
from wastetrail.operators.spreading import TASK_ROWS_SETTING, plan_yearly_partitions
from wastetrail.plans import comparisons
from wastetrail.registers import RECORD_COLUMNS


def test_partitions_are_balanced_and_ordered_by_year(spark, configure):
    configure(TASK_ROWS_SETTING, "100")
    years = [None, -5, 99_999] * 10 + [1990] * 70 + [2000] * 1900
    df = create_df(spark, "id int, year int", enumerate(years))
    partitions = plan_yearly_partitions(df, "year", "id")
    partitioned_df = partitions.gather(df)
    assert partitions.count >= 20 and set(
        collect_values(partitioned_df, "slice")
    ) <= set(range(partitions.count))
    assert max(collect_values(partitioned_df.groupBy("slice").count(), "count")) < 150
    slice_ids = [
        slice_id
        for _, slice_id in collect_rows(
            partitioned_df.where("year IN (1990, 2000)"), "year", "slice"
        )
    ]
    assert slice_ids == sorted(slice_ids)


def test_partition_count_scales_with_row_weight(spark, configure):
    configure(TASK_ROWS_SETTING, "1")
    df = spark.range(1000).selectExpr("id", "2000 AS year")
    assert plan_yearly_partitions(df, "year", "id", weight=2).count == 2000


def test_hot_key_stays_distributed_for_partial_aggregation(spark, as_if_large):
    df = spark.range(0, 300, 1, 3).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "2000 AS year"
    )
    partitions = plan_yearly_partitions(df, "year", "key")
    hot_key_df = (
        partitions.gather(df)
        .withColumn("task", F.spark_partition_id())
        .where("key = 0")
    )
    assert not partitions.are_even and set(collect_values(hot_key_df, "task")) == {
        0,
        1,
        2,
    }


def test_totals_files_are_clustered_by_year(spark):
    base_line = {"incineration": "1000"}
    lines = [base_line | {YEAR: 2000 + n % 4, FACILITY: str(n)} for n in range(400)]
    totals_df = yearly_totals(tri_reports(spark, *lines)).rows
    assert collect_values(totals_df, "transfer_amount_kg") == [1.0] * 400
    years_per_file_df = totals_df.groupBy(F.input_file_name()).agg(
        F.countDistinct(YEAR).alias("years")
    )
    assert max(collect_values(years_per_file_df, "years")) <= 2


def test_facilities_with_one_known_sector_cause_no_shuffle(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, "1000")
    single_sector = [(f"plain {n:03}", 7) for n in range(100)]
    edge_cases = [
        ("none", None),
        ("two", 1),
        ("two", 2),
        ("unknown", 0),
        ("unknown", 3),
    ]
    records_df = run_harmonise_npri(
        spark, *({FACILITY: f, SECTOR: code} for f, code in single_sector + edge_cases)
    ).rows
    fanned_out = [("two", 1)] * 2 + [("two", 2)] * 2 + [("unknown", 3)] * 4
    assert collect_rows(records_df, FACILITY, SECTOR) == single_sector + fanned_out
    assert "SortMergeJoin" not in get_executed_plan(records_df)


def test_release_diff_does_not_shuffle_on_substance_name(spark):
    def make_release(*substances):
        rows = [{NAME: name, "cas_number": cas} for name, cas in substances]
        return table(spark, "staged_records", rows).select(*RECORD_COLUMNS)

    before_df = make_release(("a", None), ("same", "1"), ("", None), (None, None))
    after_df = make_release((None, "a"), ("same", "1"), (None, None), (None, None))
    diff_df = comparisons._diff_records(before_df, after_df)
    assert collect_rows(
        diff_df, NAME, "cas_number", "copies_before", "copies_after"
    ) == [
        (None, None, 1, 2),
        (None, "a", 0, 1),
        ("", None, 1, 0),
        ("a", None, 1, 0),
    ]
    assert not re.search(
        rf"(Exchange hash|Aggregate).*{NAME}", get_executed_plan(diff_df)
    )
