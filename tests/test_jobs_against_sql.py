"""Compare each job that has an exact result with its independent reference SQL query."""

import pytest

from tests.support import assert_matches_sql
from wastetrail import sql
from wastetrail.cli import discover_jobs

JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in discover_jobs().items() if name in sql.names()
}


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, dirty_data, name):
    assert (
        assert_matches_sql(
            JOBS_WITH_REFERENCE_SQL[name](spark, dirty_data), name, dirty_data
        )
        > 0
    )


@pytest.mark.parametrize("name", ["transform_all_registers", "flat_fact_export"])
def test_job_matches_reference_sql_on_large_data_code_paths(
    spark, data_root, as_if_large, name
):
    data_dir = str(data_root / "sf0.001")
    assert (
        assert_matches_sql(
            JOBS_WITH_REFERENCE_SQL[name](spark, data_dir), name, data_dir
        )
        > 0
    )
