"""Export the denormalised fact table as CSV for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wastetrail.operators.joins import Lookup, join_lookups
from wastetrail.storage.table import CSV, FileFormat
from wastetrail.storage.workspace import Workspace
from wastetrail.warehouse.model import PRIMARY_KEYS
from wastetrail.warehouse.stores import Store

FACT_COLUMNS = (
    "reporting_year",
    "transfer_amount_kg",
    "reliability_score",
    "generic_transfer_class_name",
    "generic_substance_name",
    "generic_sector_name",
    "country",
)
EXPORT_TABLE = "transfer_facts"

# The export has no nulls, so an empty field is read back as an empty string.
_FACT_CSV_FORMAT = FileFormat(CSV.name, {**CSV.options, "nullValue": "\0"})


def flatten(store: Store) -> DataFrame:
    """Enrich each loaded record with its country and generic class, substance and sector names.

    The three snowflaked dimensions are denormalised first, so the fact table needs three joins
    instead of nine.
    """

    def build_lookup(table: str, df: DataFrame, *columns: str) -> Lookup:
        return Lookup(df.select(PRIMARY_KEYS[table], *columns), [PRIMARY_KEYS[table]])

    def join_parent(mapping_table: str, parent_table: str) -> DataFrame:
        return store.read(mapping_table).join(
            store.read(parent_table), PRIMARY_KEYS[parent_table]
        )

    classes = join_parent("national_generic_transfer_class", "generic_transfer_class")
    substances = join_parent("national_generic_substance", "generic_substance")
    sectors = (
        join_parent("national_generic_sector", "generic_sector")
        .join(store.read("national_sector"), "national_sector_id")
        .join(store.read("register_system"), "classification")
    )
    sector_cols = ("generic_sector_name", "country")
    sector_lookup = build_lookup("national_generic_sector", sectors, *sector_cols)
    facilities = join_lookups(store.read("facility"), sector_lookup)
    return join_lookups(
        store.read("transfer_record"),
        build_lookup("facility", facilities, *sector_cols),
        build_lookup(
            "national_generic_transfer_class", classes, "generic_transfer_class_name"
        ),
        build_lookup(
            "national_generic_substance", substances, "generic_substance_name"
        ),
    ).select(*FACT_COLUMNS)


def export_facts(store: Store, workspace: Workspace) -> None:
    """Overwrite the workspace's denormalised fact export, a set of CSV files with headers."""
    workspace.table(EXPORT_TABLE, file_format=_FACT_CSV_FORMAT).replace(flatten(store))
