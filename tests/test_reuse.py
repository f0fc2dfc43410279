"""Tests that shared computations run once and do not change results. All rows are synthetic."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.small_world import DELIVERED, PUBLISHED, TABLES
from tests.support import (
    create_data_dir,
    get_executed_plan,
    collect_rows,
    stopped_before_publishing,
    table,
)
from tests.test_harmonise import AMOUNT, FACILITY, SUBSTANCE, YEAR, tri_reports
from tests.test_reports_by_hand import US_LINE
from wastetrail.harmonise import tri, tri_totals
from wastetrail.plans import transform
from wastetrail.plans.jobs import delivery_restatements, transform_all_registers
from wastetrail.sources.inputs import CodeLists, read_input
from wastetrail.standardise import codes_in_use, sectors, substances, vintages
from wastetrail.warehouse import dimensions
from wastetrail.warehouse.normalise import normalise


def spy_on(monkeypatch, module, name):
    spy = Mock(wraps=getattr(module, name))
    monkeypatch.setattr(module, name, spy)
    return spy


def line(landed_at, layout, year, **cells):
    return {
        "landed_at": landed_at,
        "source_file": f"US_{layout}_{year}.txt",
        YEAR: year,
        **cells,
    }


EDGE_CASE_LINES = [
    # A column that is all zeros until another facility's row is delivered.
    line(PUBLISHED, "3a", 2000, injection="0", injection_basis="M"),
    line(DELIVERED, "3a", 2000, injection="5000", **{FACILITY: "other"}),
    # One column that is zero only in the delivery, and one that is zero in both batches.
    line(PUBLISHED, "3a", 2001, injection="7000", land_other="0", land_other_basis="M"),
    line(DELIVERED, "3a", 2001, injection="0", injection_basis="M", land_other="0"),
    # A sewage file whose main file arrives with the delivery, and vice versa.
    line(PUBLISHED, "3b", 2002, potw_total="1000"),
    line(DELIVERED, "3a", 2002, **{SUBSTANCE: "MIXTURE"}),
    line(PUBLISHED, "3a", 2003),
    line(DELIVERED, "3b", 2003, potw_total="1000"),
    # Amounts that exceed Spark's decimal precision or scale, in both releases.
    line(
        PUBLISHED, "3a", 2004, injection="125", injection_basis="M", land_other="3E20"
    ),
    line(DELIVERED, "3a", 2004, injection="1E-30", land_other="1", storage_only="2E18"),
    # Duplicates, invalid units, and nulls in the timestamp, source file and key.
    *[
        line(landed_at, "3a", 2005, injection="1000")
        for landed_at in (PUBLISHED, PUBLISHED, DELIVERED, None)
    ],
    *[
        line(landed_at, "3a", 2005, injection="1", units="tons")
        for landed_at in (PUBLISHED, DELIVERED)
    ],
    line(DELIVERED, "3a", 2005, injection="1", units=None),
    line(PUBLISHED, "3a", 2005, injection="1000", source_file=None),
    line(PUBLISHED, "3a", 2005, injection="1000", **{FACILITY: None}),
]


@pytest.mark.parametrize(("lines", "sizes"), [(EDGE_CASE_LINES, [4, 9]), ([], [0, 0])])
def test_release_totals_match_separate_aggregations(spark, lines, sizes):
    reports_df = tri_reports(spark, *lines)
    before_delivery = F.col("landed_at") < F.lit(DELIVERED)
    release_totals = tri_totals.compute_release_totals(reports_df, before_delivery)
    for actual, release_df, row_count in zip(
        release_totals, [reports_df.where(before_delivery), reports_df], sizes
    ):
        expected = tri_totals.yearly_totals(release_df)
        assert (
            collect_rows(actual.rows) == collect_rows(expected.rows)
            and actual.rows.count() == row_count
        )
        assert collect_rows(actual.quarantine) == collect_rows(expected.quarantine)


def test_releases_share_one_unpivot_across_restart(
    spark, workspace, tmp_path, monkeypatch
):
    tri_rows = [
        US_LINE | {"landed_at": landed_at} for landed_at in (PUBLISHED, DELIVERED)
    ]
    data_dir = create_data_dir(tmp_path, tri_reports=tri_rows)
    unpivot_spy = spy_on(monkeypatch, tri_totals, "unpivot_transfers")
    mapping_spy = spy_on(monkeypatch, vintages, "edition_mapping")
    with stopped_before_publishing("record_changes"):
        delivery_restatements(spark, data_dir, workspace.root, "yearly")
    changes_df = delivery_restatements(spark, data_dir, workspace.root, "yearly")
    assert collect_rows(changes_df, AMOUNT, "copies_before", "copies_after") == [
        (1.0, 1, 0),
        (2.0, 0, 1),
    ]
    assert (unpivot_spy.call_count, mapping_spy.call_count) == (1, 2)


def test_mappings_and_dimensions_share_one_scan_of_records(
    spark, tmp_path, monkeypatch
):
    snapshot_spy = spy_on(monkeypatch, codes_in_use, "snapshot")
    consumer_spies = [
        spy_on(monkeypatch, sectors, "standardise_sectors"),
        spy_on(monkeypatch, substances, "standardise_substances"),
        spy_on(monkeypatch, dimensions, "facility_dimension"),
        spy_on(monkeypatch, dimensions, "class_dimension"),
        spy_on(monkeypatch, dimensions, "register_dimension"),
    ]
    assert (
        transform_all_registers(
            spark, create_data_dir(tmp_path, tri_reports=[US_LINE])
        ).count()
        == 1
    )
    assert [spy.call_args.args[0].inputFiles() for spy in consumer_spies] == [[]] * 5
    assert snapshot_spy.call_count == 1


@pytest.mark.parametrize(
    "rows", [TABLES["staged_records"] * 2 + [{"country": "CAN"}] * 2, []]
)
def test_codes_in_use_produce_same_tables_as_full_records(
    spark, workspace, tmp_path, rows
):
    data_dir = create_data_dir(tmp_path, **TABLES | {"staged_records": rows})
    records_df = read_input(spark, data_dir, "staged_records")
    code_lists = CodeLists.read(spark, data_dir)
    workspace.publish(transform.COMMON_RECORDS, records_df)
    transform.standardise_records(code_lists, workspace)
    transform.normalise_records(code_lists, workspace)

    mappings = {
        sectors.SECTOR_MAP_TABLE: sectors.read_sector_map(spark, data_dir),
        substances.SUBSTANCE_MAP_TABLE: substances.read_substance_map(spark, data_dir),
    }
    numbered_df = records_df.withColumn("transfer_record_id", F.col("line_id"))
    for name, expected_df in (
        mappings | normalise(numbered_df, *mappings.values(), code_lists)
    ).items():
        assert collect_rows(workspace.read(name)) == collect_rows(expected_df), name


def test_quarantine_does_not_recompute_imputation(spark):
    reports_df = tri_reports(spark, {"landfill_or_impoundment": "1000"})
    code_lists = table(spark, "substance_registry", []), table(
        spark, "sector_concordance", []
    )
    quarantine_df = tri.harmonise_tri(reports_df, *code_lists).quarantine
    assert collect_rows(quarantine_df, "reason") == [("no_evidence",)]
    assert "Join" not in get_executed_plan(quarantine_df)
