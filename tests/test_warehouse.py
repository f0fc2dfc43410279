"""Tests for constraints, loading, export and yearly refresh. Rows and credentials are synthetic."""

import json
from dataclasses import dataclass, field
from unittest.mock import Mock

import duckdb
import pytest
from py4j.protocol import Py4JJavaError

from tests.support import (
    create_df,
    collect_rows,
    stopped_before_publishing,
    table,
    collect_values,
)
from wastetrail.warehouse import constraints, export, load, refresh, stores
from wastetrail.warehouse.model import (
    FIELDS,
    TABLES,
    get_foreign_keys,
    group_tables_by_dependency,
)

VALID_VALUES_BY_TYPE = {"string": "1", "int": 1, "bigint": 1, "double": 1.0}


def database(spark, **extra_rows):
    """Build every table with one valid row, plus extra rows given as overrides of that row."""
    tables = {}
    for name, columns in TABLES.items():
        valid_row = {
            column: VALID_VALUES_BY_TYPE[FIELDS[column].data_type] for column in columns
        }
        rows = [
            tuple((valid_row | overrides).values())
            for overrides in [{}, *extra_rows.get(name, [])]
        ]
        schema = ", ".join(f"{column} {FIELDS[column].data_type}" for column in columns)
        tables[name] = create_df(spark, schema, rows)
    return tables


def test_parent_tables_are_ordered_before_children():
    level_by_table = {
        name: level
        for level, group in enumerate(group_tables_by_dependency())
        for name in group
    }
    assert len(level_by_table) == 14
    assert all(
        level_by_table[parent] < level_by_table[name]
        for name in TABLES
        for parent in get_foreign_keys(name).values()
    )


def test_detects_duplicate_null_orphan_and_length_violations(spark):
    assert collect_rows(constraints.list_violations(database(spark))) == []
    tables = database(
        spark,
        register_system=[{"register": "ééééé"}, {"register": "2", "country": "US  "}],
        generic_sector=[{"generic_sector_name": None}],
        generic_substance=[{"generic_substance_id": "2", "cas_number": None}],
        national_substance=[{"national_substance_register_id": 2, "register": "none"}],
        transfer_record=[
            {},
            {"transfer_record_id": 2, "national_generic_substance_id": 9},
        ],
    )
    assert collect_rows(constraints.list_violations(tables)) == [
        ("generic_sector", "1", "generic_sector_code", "duplicate"),
        ("generic_sector", "1", "generic_sector_name", "null"),
        ("national_substance", "2", "register", "orphan"),
        ("register_system", "2", "country", "length"),
        ("transfer_record", "1", "transfer_record_id", "duplicate"),
        ("transfer_record", "2", "national_generic_substance_id", "orphan"),
    ]


def test_load_quarantines_invalid_rows_and_their_dependants(spark, workspace):
    facility_key = "national_facility_and_generic_sector_id"
    tables = database(
        spark,
        register_system=[{"register": "bad", "country": None, "classification": "2"}],
        national_substance=[{"national_substance_register_id": 2, "register": "bad"}],
        generic_substance=[{"generic_substance_id": "2", "generic_substance_name": ""}],
        national_generic_substance=[
            {"national_generic_substance_id": 2, "generic_substance_id": "2"}
        ],
        generic_sector=[{"generic_sector_code": 2, "generic_sector_name": "x" * 251}],
        national_generic_sector=[
            {"national_generic_sector_id": 2, "generic_sector_code": 2}
        ],
        facility=[{facility_key: 2, "national_generic_sector_id": 2}],
        transfer_record=[
            {"transfer_record_id": 2, facility_key: 2},
            {
                "transfer_record_id": 3,
                facility_key: 2,
                "transfer_amount_kg": float("nan"),
            },
            {"transfer_record_id": 4, "national_generic_substance_id": 2},
        ],
    )
    store = Mock(wraps=stores.ParquetStore.within(workspace))
    with stopped_before_publishing("database/facility"):
        load.load_tables(tables, store, workspace)
    assert not workspace.table("database/facility").exists()

    store.reset_mock()
    load.load_tables(tables, store, workspace)
    report = {
        row[0]: row[1:]
        for row in collect_rows(load.publish_load_report(tables, store, workspace))
    }
    assert report["generic_sector"] == (2, 1, 0, 1)
    assert report["facility"] == (2, 0, 1, 1)
    assert report["transfer_record"] == (4, 1, 1, 2)
    assert report["national_substance"] == (2, 0, 0, 2)
    assert len(report) == 14 and all(
        input_count == sum(outcome_counts)
        for input_count, *outcome_counts in report.values()
    )

    rejected_rows = (
        workspace.quarantine().where("table_name = 'transfer_record'").collect()
    )
    reasons = {
        json.loads(row.record)["transfer_record_id"]: row.reason
        for row in rejected_rows
    }
    assert reasons == {2: "blocked by facility", 3: "null transfer_amount_kg"}

    calls = [(method, args[0]) for method, args, _ in store.method_calls]
    for child in TABLES:
        for parent in get_foreign_keys(child).values():
            expected_order = [
                ("drop", child),
                ("drop", parent),
                ("load", parent),
                ("load", child),
            ]
            assert sorted(expected_order, key=calls.index) == expected_order

    stores.register_views(store)
    assert spark.sql("SELECT count(created_at) FROM transfer_record").first()[0] == 2
    export.export_facts(store, workspace)
    assert collect_rows(workspace.read(export.EXPORT_TABLE)) == [
        (1, 1.0, 1, "1", "", "1", "1"),
        (1, 1.0, 1, "1", "1", "1", "1"),
    ]


@dataclass(frozen=True)
class InProcessStore(stores.JdbcStore):
    """JdbcStore test double backed by DuckDB.

    Strips cascade clauses, which DuckDB does not support, and inserts every row twice to simulate
    task retries.
    """

    engine: duckdb.DuckDBPyConnection = field(default_factory=duckdb.connect)

    def execute(self, statement):
        self.engine.execute(
            statement.replace(" ON DELETE CASCADE ON UPDATE CASCADE", "")
        )

    def append(self, name, df):
        placeholders = ", ".join("?" * len(df.columns))
        self.engine.executemany(
            f"INSERT INTO {name} VALUES ({placeholders})", df.collect() * 2
        )


def test_jdbc_load_is_atomic_and_exactly_once(spark):
    store = InProcessStore(spark, "unused")
    orphan_row = {"national_generic_sector_id": 2, "generic_sector_code": 9}
    tables = database(spark, national_generic_sector=[orphan_row])

    def load_table(name):
        store.load(name, tables[name].selectExpr("*", "now() AS created_at"))

    load_table("generic_sector")
    load_table("national_sector")
    with pytest.raises(duckdb.ConstraintException):
        load_table("national_generic_sector")
    table_names = [name for (name,) in store.engine.sql("SHOW TABLES").fetchall()]
    row_counts = {
        name: len(store.engine.sql(f"FROM {name}").fetchall()) for name in table_names
    }
    assert row_counts == {
        "generic_sector": 1,
        "national_sector": 1,
        "national_generic_sector": 0,
    }


def test_every_table_can_be_created_in_load_order(spark):
    store = InProcessStore(spark, "unused")
    for group in group_tables_by_dependency():
        for name in group:
            store.execute(stores.build_create_statement(name))
    assert len(store.engine.sql("SHOW TABLES").fetchall()) == 14


def test_jdbc_read_is_partitioned_by_surrogate_key():
    session = Mock()
    session.read.jdbc.return_value.first.return_value = [5000]
    store = stores.JdbcStore(
        session, "jdbc:none", {"user": "u"}, connections_per_table=4
    )
    store.read("transfer_record")
    session.read.jdbc.assert_called_with(
        "jdbc:none",
        "transfer_record",
        "transfer_record_id",
        1,
        5000,
        4,
        properties={"user": "u"},
    )


def test_missing_jdbc_driver_raises_error(spark):
    with pytest.raises(Py4JJavaError, match="jdbc:none"):
        stores.JdbcStore(spark, "jdbc:none", {"user": "u"}).drop("facility")


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(spark, workspace):
    rows = [{"reporting_year": year} for year in (2017, 2018, 2018, 2019)]
    records_df = table(
        spark, "staged_records", rows, country="USA", transfer_amount_kg=0.1
    )
    target_table = refresh.get_record_table(workspace)
    delivery_df = records_df.where("line_id > 2")
    target_table.replace(records_df.where("line_id <= 2"))
    files_before = set(target_table.read().inputFiles())

    with stopped_before_publishing("published_records"):
        refresh.upsert_delivery(target_table, delivery_df)
    assert collect_rows(refresh.upsert_delivery(target_table, delivery_df)) == [
        ("USA", 2017, "unchanged", 1, 1, 0.1),
        ("USA", 2018, "replaced", 1, 2, 0.2),
        ("USA", 2019, "added", 0, 1, 0.1),
    ]
    refresh.upsert_delivery(target_table, delivery_df)
    assert collect_values(target_table.read(), "line_id") == [1, 2, 3, 4]
    (unchanged_file,) = files_before & set(target_table.read().inputFiles())
    assert "/reporting_year=2017/" in unchanged_file
