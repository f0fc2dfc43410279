"""Tests that results are unchanged after an executor loses its shuffle files and cached blocks."""

import pytest

from tests.support import assert_same_rows, collect_rows
from wastetrail.cli import discover_jobs


def simulate_executor_data_loss(spark):
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "name", ["records_conformed", "duplicate_records", "inventory_factors"]
)
def test_result_is_unchanged_after_executor_data_loss(
    spark, dirty_data, as_if_large, name
):
    result_df = discover_jobs()[name](spark, dirty_data)
    expected = collect_rows(result_df)
    simulate_executor_data_loss(spark)
    assert_same_rows(collect_rows(result_df), expected)
