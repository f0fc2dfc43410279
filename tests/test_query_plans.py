"""Tests for physical plan properties that results on small datasets would not reveal."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from wastetrail.cli import discover_jobs

# The JVM does not JIT-compile methods above this size, which makes a stage several times slower.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def explain(spark, data_root):
    def get_plan(job_name, mode="formatted"):
        with redirect_stdout(StringIO()) as output:
            discover_jobs()[job_name](spark, str(data_root / "sf0.001")).explain(mode)
        return output.getvalue()

    return get_plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("tri_file_inventory", {"source_file", "document_id"}),
        ("class_frequency", {"generic_transfer_class_name"}),
        ("top_sectors", {"generic_sector_name", "transfer_amount_kg"}),
        (
            "pending_lookup_requests",
            {"cas_number", "source", "request_key", "http_status"},
        ),
    ],
)
def test_unused_columns_are_pruned(explain, name, columns):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", explain(name))
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("class_share_by_year", "In(reporting_year, [1987,2005,2019])"),
        ("legacy_class_evidence", "EqualTo(country,USA)"),
        ("chemical_flow_analysis", "GreaterThan(transfer_amount_kg,0.0)"),
        ("npri_fan_out", "In(units, [grams,kg,tonnes])"),
    ],
)
def test_filters_are_pushed_down(explain, name, pushed):
    assert pushed in re.search(r"PushedFilters: .*", explain(name))[0]


@pytest.mark.parametrize(
    "name",
    ["class_frequency", "top_sectors", "top_sector_class_heatmap", "records_conformed"],
)
def test_totals_ranks_and_grids_avoid_cross_joins_and_global_windows(explain, name):
    plan = explain(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|Window", plan)


def test_unused_files_are_filtered_before_explode(explain):
    operators = re.findall(
        r"Generate|BroadcastHashJoin", explain("tri_unpivot_pairs", "simple")
    )
    assert operators == ["Generate", "BroadcastHashJoin"]


@pytest.mark.parametrize("name", ["tri_unpivot_pairs", "raw_row_reconciliation"])
def test_wide_report_codegen_stays_below_jit_limit(explain, configure, name):
    configure("spark.sql.adaptive.enabled", "false")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(name, "codegen"))
    assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES
