"""Tests for end-to-end pipeline runs and the CLI."""

import inspect
import json
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import small_world
from tests.support import (
    assert_matches_sql,
    create_data_dir,
    collect_rows,
    stopped_before_publishing,
    table,
    collect_values,
)
from tests.test_sources import make_download, tri_file, make_tri_header, make_tri_line
from wastetrail import cli
from wastetrail.configuration import DEFAULTS, read_configuration
from wastetrail.figures.jobs import figure_datasets
from wastetrail.harmonise import npi, npri, tri
from wastetrail.operators import numbering
from wastetrail.plans import transform
from wastetrail.plans.jobs import (
    PROPOSED_CONFIGURATION,
    configuration_change_impact,
    downloads_to_figures,
    full_rebuild,
)
from wastetrail.plans.rebuild import STAGES
from wastetrail.registers import RECORD_COLUMNS
from wastetrail.sources.tri_layouts import MAIN_LAYOUT
from wastetrail.warehouse.constraints import list_violations
from wastetrail.warehouse.model import TABLES
from wastetrail.warehouse.stores import ParquetStore


def test_rebuild_resumes_after_interruption_in_each_stage(spark, data_root, workspace):
    data_dir = str(data_root / "sf0.01")

    def rebuild():
        return full_rebuild(spark, data_dir, workspace.root, run_id="yearly")

    for name in (
        "extract_manifest",
        "common_records",
        "database/facility",
        "transfer_facts",
    ):
        with stopped_before_publishing(name):
            rebuild()
    assert assert_matches_sql(rebuild(), "full_rebuild", data_dir) > 0

    # Only the load stage, which was interrupted partway through, may have republished tables.
    root = Path(workspace.root)
    history_dirs = (
        file.parents[1].relative_to(root) for file in root.rglob("versions/*2.json")
    )
    republished = {
        str(history_dir).replace("_history/", "") for history_dir in history_dirs
    }
    assert {name for name in republished if not name.startswith("database/")} == {
        "quarantine/load"
    }
    stages = {
        row.stage for row in workspace.quarantine().select("stage").distinct().collect()
    }
    assert stages >= {"extract", "harmonise", "load"}
    store = ParquetStore.within(workspace)
    assert list_violations({name: store.read(name) for name in TABLES}).count() == 0


@pytest.fixture
def wider_downloads(tmp_path):
    """Create synthetic downloads with a 113-field sewage file, a new unit and new codes."""
    wide_layout = read_configuration(PROPOSED_CONFIGURATION).tri.layouts["3c"]
    key = {
        "national_facility_id": "f",
        "national_sector_code": "300",
        "reporting_year": "2019",
    }
    key |= {
        "national_substance_id": "50",
        "national_substance_name": "n",
        "units": "POUNDS",
    }
    incineration_line = make_tri_line(
        MAIN_LAYOUT, **key, incineration="1000000", incineration_basis="m"
    )
    record = {"report_period": "2018/2019", "national_facility_id": "f", "basis": "9"}
    record |= {"national_substance_id": 1, "national_transfer_class_name": "Off-site"}
    payload = json.dumps({"result": {"records": [record]}})
    downloads = [
        tri_file("US_3a_2019.txt", make_tri_header(MAIN_LAYOUT), incineration_line),
        tri_file(
            "US_3c_2019.txt",
            make_tri_header(wide_layout),
            make_tri_line(wide_layout, **key, potw_estimated="100"),
        ),
        make_download(
            "npri_file",
            "NPRI_transfers.csv",
            "header\n2019,f,,,300,,1,,,,,c,,2,Tonnes,NI",
        ),
        *(
            make_download(source, "page", payload)
            for source in ("npi_transfers", "npi_substances")
        ),
    ]
    incineration, burning, *_ = small_world.TABLES["class_crosswalk"]
    (formaldehyde,) = small_world.TABLES["substance_registry"]
    code_lists = {
        "class_crosswalk": [
            incineration,
            burning | {"national_transfer_class_name": "potw_total"},
        ],
        "substance_registry": [formaldehyde | {"substance_name": "n"}],
    }
    return create_data_dir(
        tmp_path, **small_world.TABLES | code_lists, landed_files=downloads
    )


def test_stages_run_separately_and_rerun_overwrites_output(
    spark, wider_downloads, workspace
):
    first_run_df = full_rebuild(spark, wider_downloads, workspace.root)
    assert collect_values(first_run_df, "transfer_amount_kg") == [453592.0]

    follow_labels_config = DEFAULTS.updated({"tri": {"follow_labels": True}})
    for stage in STAGES:
        points_df = downloads_to_figures(
            spark,
            wider_downloads,
            workspace.root,
            configuration=follow_labels_config,
            stages=[stage],
        )
    exported_df = spark.read.csv(f"{workspace.root}/transfer_facts", header=True)
    assert exported_df.columns == first_run_df.columns
    assert collect_values(exported_df, "transfer_amount_kg") == ["45.36", "453592.0"]
    assert spark.read.parquet(f"{workspace.root}/database/transfer_record").count() == 2
    assert ("top_sector_yearly_flows", "2019", "Chemicals", 453637.36) in collect_rows(
        points_df
    )
    assert collect_rows(figure_datasets(spark, workspace.root)) == collect_rows(
        points_df
    )


def test_revised_configuration_is_compared_with_defaults(
    spark, wider_downloads, workspace
):
    assert collect_rows(
        configuration_change_impact(spark, wider_downloads, workspace.root)
    ) == [
        ("AUS", 2019, "Off-site", 5, 0, 1, 0.0, 0.0),
        ("CAN", 2019, "c", 5, 0, 1, 0.0, 2000.0),
        ("USA", 2019, "incineration", 1, 0, 1, 0.0, 453592.37),
        ("USA", 2019, "incineration", 5, 1, 0, 453592.0, 0.0),
        ("USA", 2019, "potw_total", 5, 0, 1, 0.0, 45.36),
    ]
    reasons = collect_values(workspace.child("default").quarantine(), "reason")
    assert reasons == ["too_many_fields", "unknown_basis", "unknown_units"]
    assert workspace.child("revised").quarantine().count() == 0


@pytest.mark.parametrize(
    "changes",
    [
        {"usa": {}},
        {"npi": {"scores": {}}},
        {"npri": {"positions": {"weight": 1}}},
        {"tri": {"layouts": {"3c": {"positions": {"potw_misspelt": 1}}}}},
        {"tri": {"layouts": {"3c": {"positions": {"potw_air": 105}}}}},
    ],
)
def test_invalid_configuration_raises_value_error(changes):
    with pytest.raises(ValueError):
        DEFAULTS.updated(changes)


def test_numbering_distributes_duplicate_records_across_tasks(
    spark, workspace, as_if_large
):
    record_df = table(spark, "staged_records", [{"country": "AUS"}]).select(
        *RECORD_COLUMNS
    )
    duplicates_df = record_df.selectExpr(
        "*", "explode(sequence(1, 4000)) AS copy"
    ).drop("copy")
    workspace.publish_all(
        dict.fromkeys([npi.TABLE, npri.TABLE, tri.TABLE], duplicates_df)
    )
    transform.combine_records(workspace)
    combined_df = workspace.read(transform.COMMON_RECORDS)
    assert collect_values(combined_df, "line_id") == list(range(1, 12_001))
    assert (
        max(collect_values(combined_df.groupBy(F.input_file_name()).count(), "count"))
        < 6000
    )


def test_numbering_does_not_materialise_sorted_copy(spark, workspace, monkeypatch):
    facilities = [
        "",
        "A",
        "a",
        "abc",
        "abcd",
        "abce",
        "abd",
        "é",
        "\uffff",
        "\U0001f600",
        None,
    ]
    sort_keys = [
        "country",
        "reporting_year",
        "national_facility_id",
        "transfer_amount_kg",
    ]
    sorted_rows = list(
        product(["AUS", "USA"], [1999, 2000, None], facilities, [-1.0, 2.0, None])
    )
    records_df = table(
        spark,
        "staged_records",
        [dict(zip(sort_keys, row)) for row in reversed(sorted_rows)],
    )
    register_tables = dict.fromkeys(
        [npi.TABLE, npri.TABLE, tri.TABLE], records_df.select(*RECORD_COLUMNS)
    )
    workspace.publish_all(register_tables)
    monkeypatch.setattr(
        numbering, "materialise", lambda df: pytest.fail("wrote a sorted copy")
    )
    transform.combine_records(workspace)
    expected_rows = (row for row in sorted_rows for _ in register_tables)
    assert collect_rows(
        workspace.read(transform.COMMON_RECORDS), "line_id", *sort_keys
    ) == [(line_id, *row) for line_id, row in enumerate(expected_rows, start=1)]


def test_cli_runs_job(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    data_dir = str(data_root / "sf0.001")
    result_dir = str(tmp_path / "result")
    cli.main(
        [
            "npi_harmonise",
            data_dir,
            "--output-dir",
            str(tmp_path),
            "--result-dir",
            result_dir,
        ]
    )
    assert (
        assert_matches_sql(spark.read.parquet(result_dir), "npi_harmonise", data_dir)
        > 0
    )
    assert (tmp_path / "npi_records").is_dir()


@pytest.mark.parametrize("listing", ["help", "readme"])
def test_every_job_is_documented(listing):
    readme = Path(cli.__file__).parents[1] / "README.md"
    text = cli.build_parser().format_help() if listing == "help" else readme.read_text()
    for name, job in cli.discover_jobs().items():
        assert name in text and inspect.getdoc(job)
