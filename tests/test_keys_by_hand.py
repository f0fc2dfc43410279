"""Test the warehouse jobs on a small synthetic dataset against hand-computed results."""

from pathlib import Path

import duckdb
import pytest

from tests import small_world
from tests.support import create_data_dir, collect_rows, stopped_before_publishing
from wastetrail.warehouse import dump, jobs
from wastetrail.warehouse.constraints import list_violations
from wastetrail.warehouse.model import TABLES, get_foreign_keys


@pytest.fixture
def world(tmp_path):
    return create_data_dir(tmp_path, **small_world.TABLES)


def test_sector_keys_are_ordered_by_code_and_only_mapped_sectors_are_linked(
    spark, world, workspace
):
    assert collect_rows(jobs.sector_keys(spark, world, workspace.root)) == [
        (1, 40, "USA_NAICS", None, None, None, None),
        (2, 300, "CAN_NAICS", "Ores", 1, 7, "Mining"),
        (3, 300, "USA_NAICS", "Paints", 2, 20, "Chemicals"),
        (4, 1000, "ANZSIC", "Soap", 3, 20, "Chemicals"),
    ]
    assert collect_rows(workspace.read("generic_sector")) == [
        (7, "Mining"),
        (20, "Chemicals"),
    ]


def test_substance_keys_use_string_order_and_first_register_takes_precedence(
    spark, world
):
    formaldehyde = ("50000", "Formaldehyde", "50-00-0")
    assert collect_rows(jobs.substance_keys(spark, world)) == [
        (1, "TRI", "100", "mystery", None, None, None, None, False),
        (2, "TRI", "50", "FORMALIN", 1, *formaldehyde, False),
        (3, "NPI", "7", "Méth'anal\\\n", 2, *formaldehyde, True),
        (4, "NPRI", "NA", "Zinc salts", 3, "ZN", "Zinc", None, True),
    ]


def test_transfer_classes_sharing_a_key_take_first_used_name(spark, world, workspace):
    classes = jobs.transfer_class_keys(spark, world, workspace.root)
    assert [row[:7] for row in collect_rows(classes)] == [
        (1, 4, "TRI", "M50", "incineration", 3, 11),
        (2, 3, "TRI", "M50", "burning", 3, 12),
        (3, 2, "NPRI", "9", "Recycled", 2, 13),
        (4, 1, "NPI", "10", "Reuse", 1, 14),
    ]
    assert collect_rows(workspace.read("national_transfer_class"))[-1][:3] == (
        3,
        "M50",
        "burning",
    )
    assert collect_rows(workspace.read("generic_transfer_class"))[0][:2] == (
        "G1",
        "Burning",
    )


def test_facility_has_one_key_per_mapped_sector(spark, world):
    expected = [(1, "10", 2), (2, "10", 3), (3, "9", 1), (4, "9", 2)]
    assert collect_rows(jobs.facility_keys(spark, world)) == expected


def test_members_of_reported_categories_keep_first_listed_name_even_if_null(
    spark, world
):
    expected = [(1, "10-2", "ZN", "oxide"), (2, "7-1", "ZN", None)]
    assert collect_rows(jobs.category_bridge(spark, world)) == expected


def test_record_ids_span_countries_and_unmatched_foreign_keys_are_null(spark, world):
    assert collect_rows(jobs.snowflake_normalise(spark, world)) == [
        (1, 2019, 2, 2, 14, 0.2, 4),
        (2, 2019, 3, 3, 13, 0.1, 3),
        (3, 2018, 1, 4, 12, 10.0, 1),
        (4, 2019, 1, 4, 11, 30.0, 2),
        (5, 2019, None, None, None, None, 5),
        (6, 2019, 1, 1, 11, 100.0, 1),
        (7, 2017, None, None, None, 5.0, 5),
    ]


def test_mass_balance_distinguishes_invalid_from_blocked_records(spark, tmp_path):
    first, mining, *others = small_world.TABLES["sector_concordance"]
    concordance = [first, mining | {"from_title": "x" * 251}, *others]
    data_dir = create_data_dir(
        tmp_path, **small_world.TABLES | {"sector_concordance": concordance}
    )
    assert collect_rows(jobs.load_mass_balance(spark, data_dir)) == [
        (2017, "invalid", 1, 5.0),
        (2018, "loaded", 1, 10.0),
        (2019, "blocked", 1, 0.1),
        (2019, "invalid", 1, 0.0),
        (2019, "loaded", 3, 130.2),
    ]


def test_merge_preserves_published_keys_and_is_restartable_and_idempotent(
    spark, world, workspace
):
    def run_merge():
        return jobs.warehouse_delivery_merge(spark, world, workspace.root)

    with stopped_before_publishing("merged_database/facility", after=1):
        run_merge()
    # Substance 50 has no CAS number under its published name, so only the name variant in the
    # new delivery links to a generic substance.
    expected = [
        (1, 3, False, 2019, 1, 2, 13, 0.1, 3),
        (2, 2, False, 2019, None, 3, 11, 30.0, 2),
        (3, 6, False, 2019, None, 1, 11, 100.0, 1),
        (4, 4, True, 2019, 3, 4, 14, 0.2, 4),
        (5, 1, True, 2018, 2, 3, 12, 10.0, 1),
        (6, 5, True, 2019, None, None, None, None, 5),
        (7, 7, True, 2017, None, None, None, 5.0, 5),
    ]
    assert collect_rows(run_merge()) == expected
    assert collect_rows(run_merge()) == expected
    tables = {name: workspace.read(f"merged_database/{name}") for name in TABLES}
    assert [row[:2] for row in collect_rows(tables["national_sector"])] == [
        (1, 300),
        (2, 300),
        (3, 40),
        (4, 1000),
    ]
    assert collect_rows(tables["national_generic_substance"]) == [
        (1, 2, "ZN"),
        (2, 1, "50000"),
        (3, 4, "50000"),
    ]
    assert collect_rows(tables["national_generic_transfer_class"]) == [
        (11, "G1", 2),
        (12, "G1", 2),
        (13, "G2", 1),
        (14, "G2", 3),
    ]
    assert collect_rows(tables["generic_transfer_class"])[0][:2] == (
        "G1",
        "Destruction",
    )
    assert list_violations(tables).where("rule IN ('duplicate', 'orphan')").count() == 0


def test_sql_dump_restores_loaded_rows(spark, world, workspace):
    order = dump.SCRIPT_TABLE_ORDER
    assert all(
        order.index(parent) < order.index(t)
        for t in TABLES
        for parent in get_foreign_keys(t).values()
    )
    statements = jobs.database_dump(spark, world, workspace.root)
    assert collect_rows(statements)[0] == (
        *(1, "generic_sector", "20"),
        "INSERT INTO generic_sector (generic_sector_code, generic_sector_name) "
        "VALUES (20, 'Chemicals');",
    )
    dump.write_script(statements, workspace)
    files = sorted(Path(workspace.root, dump.SCRIPT_FOLDER).glob("*/part-*"))
    script = "".join(file.read_text(encoding="utf-8") for file in files)
    with duckdb.connect() as conn:
        conn.execute(script.replace(" ON DELETE CASCADE ON UPDATE CASCADE", ""))
        for name, columns in TABLES.items():
            restored = conn.sql(
                f"SELECT {', '.join(columns)} FROM {name} ORDER BY 1"
            ).fetchall()
            assert restored and restored == collect_rows(
                workspace.read(f"database/{name}"), *columns
            )
