"""Merge a delivery into the 14 published tables, preserving their existing rows and keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.operators.joins import Lookup, join_lookups, join_null_safe
from wastetrail.operators.numbering import with_row_numbers
from wastetrail.parallel import run_in_parallel
from wastetrail.sources.inputs import CodeLists
from wastetrail.standardise.classes import deduplicate_classes
from wastetrail.standardise.conform import (
    RECORD_ORDER,
    build_class_lookup,
    with_register,
)
from wastetrail.standardise.sectors import SECTOR_KEY
from wastetrail.standardise.substances import SUBSTANCE_KEY
from wastetrail.storage.scratch import snapshot_from_stored, scratch_scope
from wastetrail.storage.workspace import Workspace
from wastetrail.warehouse.dimensions import FACILITY_KEY
from wastetrail.warehouse.model import (
    FACT_TABLE,
    PRIMARY_KEYS,
    TABLES,
    get_foreign_keys,
    group_tables_by_dependency,
)
from wastetrail.warehouse.normalise import build_dimension_tables

# Natural key columns of the tables whose primary key is a surrogate key.
_NATURAL_KEYS = {
    "national_sector": SECTOR_KEY,
    "national_generic_sector": ["national_sector_id"],
    "facility": FACILITY_KEY,
    "national_substance": SUBSTANCE_KEY,
    "national_generic_substance": ["national_substance_register_id"],
    "generic_substance_chemical_in_category": [
        "chemical_in_category_cas",
        "generic_substance_id",
    ],
    "national_transfer_class": ["national_transfer_class_id", "register"],
}


def merge_records(
    records: DataFrame, code_lists: CodeLists, workspace: Workspace, delivered: bool
) -> None:
    """Normalise all ``records`` and append the rows that are missing from each table.

    Dimension rows are matched on their natural key, and records on line_id. New surrogate keys
    continue from the table's maximum key, and new records are flagged with ``delivered``. On an
    empty workspace this is equivalent to a full normalisation. Parent tables are appended to before
    their children, each in a single write, so an interrupted merge can safely be rerun.
    """
    with scratch_scope(workspace.spark):
        dimension_tables, key_mappings = build_dimension_tables(records, code_lists), {}
        for table_group in group_tables_by_dependency()[:-1]:
            tasks = (
                partial(
                    _append_missing_rows,
                    name,
                    dimension_tables[name],
                    key_mappings,
                    workspace,
                )
                for name in table_group
            )
            key_mappings = key_mappings | dict(
                zip(table_group, run_in_parallel(workspace.spark, *tasks))
            )
        _append_new_records(
            records.withColumn("delivered", F.lit(delivered)), code_lists, workspace
        )


def _append_missing_rows(
    table: str,
    rows: DataFrame,
    renumbered: Mapping[str, DataFrame],
    workspace: Workspace,
) -> DataFrame:
    """Append the ``rows`` missing from ``table``; map every input key to its ``merged_key``."""
    primary_key = PRIMARY_KEYS[table]
    target_table = workspace.table(table)
    for foreign_key, parent in get_foreign_keys(table).items():
        if parent in _NATURAL_KEYS:
            joined_df = join_lookups(rows, Lookup(renumbered[parent], [foreign_key]))
            rows = joined_df.withColumn(foreign_key, F.col("merged_key")).drop(
                "merged_key"
            )
    natural_key = _NATURAL_KEYS.get(table, [primary_key])
    missing_df = rows
    if target_table.exists():
        missing_df = join_null_safe(
            rows, target_table.read().select(*natural_key), natural_key, "left_anti"
        )
        if table in _NATURAL_KEYS:
            missing_df = missing_df.withColumnRenamed(primary_key, "place")
            missing_df = _assign_next_keys(missing_df, ["place"], table, workspace)
    target_table.append(missing_df.select(*TABLES[table]))
    merged_df = target_table.read().select(
        *natural_key, F.col(primary_key).alias("merged_key")
    )
    return join_null_safe(rows, merged_df, natural_key, "inner").select(
        primary_key, "merged_key"
    )


def _append_new_records(
    records: DataFrame, code_lists: CodeLists, workspace: Workspace
) -> None:
    target_table = workspace.table(FACT_TABLE)
    records = records.drop("landed_at", "national_substance_name", "cas_number")
    if target_table.exists():
        records = records.join(
            target_table.read().select("line_id"), "line_id", "left_anti"
        )

    def build_bridge_lookup(
        national_table: str, bridge_table: str, natural_key: list[str]
    ) -> Lookup:
        joined_df = workspace.read(national_table).join(
            workspace.read(bridge_table), PRIMARY_KEYS[national_table]
        )
        return Lookup(
            joined_df.select(*natural_key, PRIMARY_KEYS[bridge_table]), natural_key
        )

    fact_df = join_lookups(
        with_register(_assign_next_keys(records, RECORD_ORDER, FACT_TABLE, workspace)),
        build_class_lookup(deduplicate_classes(code_lists.class_crosswalk)),
        build_bridge_lookup(
            "national_substance", "national_generic_substance", SUBSTANCE_KEY
        ),
        build_bridge_lookup("national_sector", "national_generic_sector", SECTOR_KEY),
        Lookup(snapshot_from_stored(workspace.read("facility")), FACILITY_KEY),
    )
    primary_key, *other_columns = TABLES[FACT_TABLE]
    target_table.append(
        fact_df.select(primary_key, "line_id", "delivered", *other_columns)
    )


def _assign_next_keys(
    rows: DataFrame, order: list[str], table: str, workspace: Workspace
) -> DataFrame:
    """Assign sequential surrogate keys, continuing from the table's current maximum."""
    primary_key = PRIMARY_KEYS[table]
    target_table = workspace.table(table)
    max_key = (
        target_table.read().agg(F.max(primary_key)).first()[0]
        if target_table.exists()
        else None
    )
    return with_row_numbers(rows, order, primary_key).withColumn(
        primary_key, F.col(primary_key) + (max_key or 0)
    )
