"""Jobs that build the normalised database and its export from the staged records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wastetrail.sources.inputs import CodeLists, read_input
from wastetrail.standardise.sectors import read_sector_map
from wastetrail.standardise.substances import read_substance_map
from wastetrail.storage.workspace import Workspace
from wastetrail.warehouse import (
    constraints,
    dimensions,
    dump,
    export,
    load,
    merge,
    normalise,
    refresh,
)
from wastetrail.warehouse.model import FACT_TABLE
from wastetrail.warehouse.refresh import DELIVERY_START
from wastetrail.warehouse.stores import ParquetStore, Store


def sector_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the three sector tables and return each reported sector with its keys."""
    sectors = dimensions.build_sector_dimension(read_sector_map(spark, data_dir))
    return sectors.publish(Workspace.at(spark, output_dir))


def substance_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the three substance tables and return each reported substance with its keys."""
    substances = dimensions.build_substance_dimension(
        read_substance_map(spark, data_dir)
    )
    return substances.publish(Workspace.at(spark, output_dir))


def transfer_class_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the three transfer class tables and return each class in use with its keys."""
    records = read_input(spark, data_dir, "staged_records")
    classes = dimensions.class_dimension(
        records, read_input(spark, data_dir, "class_crosswalk")
    )
    classes.publish(Workspace.at(spark, output_dir))
    return dimensions.with_first_record_ids(classes, records)


def facility_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the facility table, with one surrogate key per facility and sector."""
    sectors = dimensions.build_sector_dimension(read_sector_map(spark, data_dir))
    records = read_input(spark, data_dir, "staged_records")
    return dimensions.facility_dimension(records, sectors).publish(
        Workspace.at(spark, output_dir)
    )


def category_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the member chemicals of the reported substance groups and their bridge table."""
    categories = dimensions.build_category_dimension(
        read_input(spark, data_dir, "category_members"),
        read_substance_map(spark, data_dir),
    )
    return categories.publish(Workspace.at(spark, output_dir))


def snowflake_normalise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all 14 tables and return the transfer records."""
    return _publish_tables(data_dir, Workspace.at(spark, output_dir))["transfer_record"]


def constraint_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all primary key, not-null, foreign key and length violations in the 14 tables."""
    workspace = Workspace.at(spark, output_dir)
    violations = constraints.list_violations(_publish_tables(data_dir, workspace))
    return workspace.publish("constraint_violations", violations)


def load_mass_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the records and kilograms per year that a load would accept or reject."""
    return load.compute_mass_balance(
        _publish_tables(data_dir, Workspace.at(spark, output_dir))
    )


def database_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Load the valid rows of the 14 tables into a store and return the row counts per table."""
    workspace = Workspace.at(spark, output_dir)
    store = store or ParquetStore.within(workspace)
    tables = _publish_tables(data_dir, workspace)
    load.load_tables(tables, store, workspace)
    return load.publish_load_report(tables, store, workspace)


def flat_fact_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Load the database, export the denormalised facts as CSV, and read the export back."""
    workspace = Workspace.at(spark, output_dir)
    store = store or ParquetStore.within(workspace)
    load.load_tables(_publish_tables(data_dir, workspace), store, workspace)
    export.export_facts(store, workspace)
    return workspace.read(export.EXPORT_TABLE)


def database_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the loaded tables as an SQL script and return its INSERT statements."""
    workspace = Workspace.at(spark, output_dir)
    store = ParquetStore.within(workspace)
    load.load_tables(_publish_tables(data_dir, workspace), store, workspace)
    statements = dump.build_insert_statements(store)
    dump.write_script(statements, workspace)
    return statements


def warehouse_delivery_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_start: datetime = DELIVERY_START,
) -> DataFrame:
    """Merge a delivery into the 14 tables, preserving existing keys; return the transfer records.

    If nothing is published yet, an initial load first publishes the records that landed before
    ``delivery_start``.
    """
    records = read_input(spark, data_dir, "staged_records")
    code_lists = CodeLists.read(spark, data_dir)
    workspace = Workspace.at(spark, output_dir).child("merged_database")
    if not workspace.table(FACT_TABLE).exists():
        initial_records = records.where(F.col("landed_at") < F.lit(delivery_start))
        merge.merge_records(initial_records, code_lists, workspace, delivered=False)
    merge.merge_records(records, code_lists, workspace, delivered=True)
    return workspace.read(FACT_TABLE)


def annual_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_start: datetime = DELIVERY_START,
) -> DataFrame:
    """Upsert the records that landed since ``delivery_start`` into the published records.

    If nothing is published yet, an initial load first publishes the records that landed earlier.
    """
    records = read_input(spark, data_dir, "staged_records")
    in_delivery = F.col("landed_at") >= F.lit(delivery_start)
    table = refresh.get_record_table(Workspace.at(spark, output_dir))
    if not table.exists():
        table.replace(records.where(~in_delivery))
    return refresh.upsert_delivery(table, records.where(in_delivery))


def _publish_tables(data_dir: str, workspace: Workspace) -> dict[str, DataFrame]:
    records = read_input(workspace.spark, data_dir, "staged_records")
    code_lists = CodeLists.read(workspace.spark, data_dir)
    return workspace.publish_all(normalise.normalise_staged(records, code_lists))
