"""Load the tables into a store, quarantining the rows that would violate its constraints."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wastetrail.functions.numbers import to_decimal_kg, kg_or_zero
from wastetrail.functions.text import text_array
from wastetrail.operators.joins import join_lookup
from wastetrail.operators.reshape import union_by_name
from wastetrail.operators.screening import row_as_json
from wastetrail.parallel import run_in_parallel
from wastetrail.storage.scratch import Snapshot, snapshot
from wastetrail.storage.workspace import QUARANTINE_FOLDER, Workspace
from wastetrail.warehouse.constraints import with_violations
from wastetrail.warehouse.model import (
    FIELDS,
    PRIMARY_KEYS,
    TABLES,
    get_foreign_keys,
    group_tables_by_dependency,
)
from wastetrail.warehouse.stores import Store

REPORT_TABLE = "load_report"

_REJECTED_TABLE = f"{QUARANTINE_FOLDER}/load"


def load_tables(
    tables: Mapping[str, DataFrame], store: Store, workspace: Workspace
) -> None:
    """Overwrite the store's tables with the valid rows of ``tables``, adding ``created_at``.

    A row is invalid if it violates a constraint, and blocked if it depends on an invalid row. Both
    are written to the workspace's quarantine. Tables are dropped children first and loaded parents
    first, so referential integrity holds throughout the load.
    """
    spark = workspace.spark
    validated = _validate_tables(tables)
    created_at = F.lit(datetime.now(UTC))

    def load_table(table: str) -> None:
        valid_rows = validated[table].where("verdict IS NULL").drop("verdict", "reason")
        store.load(table, valid_rows.withColumn("created_at", created_at))

    def reload_tables() -> None:
        for level in reversed(group_tables_by_dependency()):
            for table in level:
                store.drop(table)
        for level in group_tables_by_dependency():
            run_in_parallel(spark, *(partial(load_table, table) for table in level))

    def write_quarantine() -> None:
        workspace.publish(
            _REJECTED_TABLE,
            union_by_name(_get_rejected_rows(*entry) for entry in validated.items()),
        )

    run_in_parallel(spark, reload_tables, write_quarantine)


def publish_load_report(
    input_tables: Mapping[str, DataFrame], store: Store, workspace: Workspace
) -> DataFrame:
    """Publish each table's input (``rows_offered``), invalid, blocked and loaded row counts.

    The input, the quarantine and the store are counted independently after a load, so the report
    can be used for reconciliation.
    """

    def label_rows(table: str, df: DataFrame, status: str) -> DataFrame:
        return df.selectExpr(f"'{table}' AS table_name", f"'{status}' AS verdict")

    table_names = workspace.spark.tvf.explode(text_array(TABLES)).toDF("table_name")
    status_dfs = [
        table_names,
        workspace.read(_REJECTED_TABLE).select("table_name", "verdict"),
    ]
    for table, df in input_tables.items():
        status_dfs += [
            label_rows(table, df, "offered"),
            label_rows(table, store.read(table), "loaded"),
        ]
    counts = [
        F.expr(f"count_if(verdict = '{status}') AS rows_{status}")
        for status in ("offered", "invalid", "blocked", "loaded")
    ]
    return workspace.publish(
        REPORT_TABLE, union_by_name(status_dfs).groupBy("table_name").agg(*counts)
    )


def compute_mass_balance(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the record count and mass per year that would be loaded, invalid or blocked."""
    status = F.coalesce("verdict", F.lit("loaded")).alias("verdict")
    return (
        _validate_tables(tables)["transfer_record"]
        .groupBy("reporting_year", status)
        .agg(
            F.count("*").alias("records"),
            kg_or_zero(F.sum(to_decimal_kg())).alias("total_kg"),
        )
    )


def _cast_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Cast to the declared types. NaN becomes null, as databases reject it or sort it inconsistently."""
    columns = []
    for name in TABLES[table]:
        data_type = FIELDS[name].data_type
        value = f"nanvl({name}, NULL)" if data_type == "double" else name
        columns.append(f"cast({value} AS {data_type}) AS {name}")
    return df.selectExpr(*columns)


def _validate_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add ``verdict`` and ``reason`` to each table in dependency order, joining only rejected keys."""
    checked = with_violations(
        {table: _cast_to_schema(table, df) for table, df in tables.items()}
    )
    levels = group_tables_by_dependency()
    validated, rejected_keys = {}, {}
    for level in levels:
        validated |= {
            table: _with_validation_status(table, checked[table], rejected_keys)
            for table in level
        }
        if level is not levels[-1]:
            rejected_keys |= _snapshot_rejected_keys(
                {table: validated[table] for table in level}
            )
    return validated


def _snapshot_rejected_keys(validated: Mapping[str, DataFrame]) -> dict[str, Snapshot]:
    """Map each table with rejected rows to a shared snapshot of their keys, built in one pass."""
    keys = union_by_name(
        df.where("verdict IS NOT NULL").select(PRIMARY_KEYS[t])
        for t, df in validated.items()
    )
    counts = Observation()
    key_snapshot = snapshot(
        keys.distinct().observe(
            counts, *(F.count(PRIMARY_KEYS[t]).alias(t) for t in validated)
        )
    )
    return {
        table: key_snapshot
        for table in validated
        if key_snapshot.row_count and counts.get[table]
    }


def _with_validation_status(
    table: str, df: DataFrame, rejected_keys: Mapping[str, Snapshot]
) -> DataFrame:
    reason_cols = []
    for key, parent in get_foreign_keys(table).items():
        if parent not in rejected_keys:
            continue
        reason_cols.append(f"_{parent}")
        rejected_parents = rejected_keys[parent].select(
            key, f"'blocked by {parent}' AS _{parent}"
        )
        df = join_lookup(df, rejected_parents, [key])
    blocked_reason = f"concat_ws(', ', array({', '.join(reason_cols)}))"
    return df.selectExpr(
        *TABLES[table],
        f"if(violations <> '', 'invalid', if({blocked_reason} <> '', 'blocked', NULL)) AS verdict",
        f"if(violations <> '', violations, {blocked_reason}) AS reason",
    )


def _get_rejected_rows(table: str, validated: DataFrame) -> DataFrame:
    rejected = validated.where("verdict IS NOT NULL").withColumn(
        "record", row_as_json(*TABLES[table])
    )
    return rejected.selectExpr(
        "'load' AS stage", "reason", "record", f"'{table}' AS table_name", "verdict"
    )
