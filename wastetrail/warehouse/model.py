"""Warehouse table schemas. A column name has the same meaning and constraints in every table."""

from __future__ import annotations

from dataclasses import dataclass
from graphlib import TopologicalSorter


@dataclass(frozen=True)
class FieldSpec:
    """A column's Spark type and constraints."""

    data_type: str
    max_length: int | None = None
    required: bool = True


def _string_field(max_length: int, required: bool = True) -> FieldSpec:
    return FieldSpec("string", max_length, required)


# Each column's data type and, for strings, its maximum length in characters.
FIELDS = {
    "register": _string_field(5),
    "country": _string_field(3),
    "classification": _string_field(10),
    "generic_sector_code": FieldSpec("int"),
    "generic_sector_name": _string_field(250),
    "national_sector_id": FieldSpec("bigint"),
    "national_sector_code": FieldSpec("int"),
    "national_sector_name": _string_field(250),
    "national_generic_sector_id": FieldSpec("bigint"),
    "national_facility_and_generic_sector_id": FieldSpec("bigint"),
    "national_facility_id": _string_field(20),
    "generic_substance_id": _string_field(20),
    "generic_substance_name": _string_field(300),
    "cas_number": _string_field(20, required=False),
    "national_substance_register_id": FieldSpec("bigint"),
    "national_substance_id": _string_field(20),
    "national_substance_name": _string_field(150),
    "national_generic_substance_id": FieldSpec("bigint"),
    "chemical_in_category_cas": _string_field(20),
    "chemical_in_category_name": _string_field(300),
    "generic_substance_chemical_in_category_id": FieldSpec("bigint"),
    "generic_transfer_class_id": _string_field(3),
    "generic_transfer_class_name": _string_field(250),
    "hierarchy_name": _string_field(20),
    "generic_comment": _string_field(150, required=False),
    "national_transfer_class_register_id": FieldSpec("bigint"),
    "national_transfer_class_id": _string_field(6),
    "national_transfer_class_name": _string_field(150),
    "register_comment": _string_field(200, required=False),
    "national_generic_transfer_class_id": FieldSpec("bigint"),
    "transfer_record_id": FieldSpec("bigint"),
    "reporting_year": FieldSpec("int"),
    "transfer_amount_kg": FieldSpec("double"),
    "reliability_score": FieldSpec("int"),
    "created_at": FieldSpec("timestamp"),
}

# Each table's columns, with the primary key first.
TABLES = {
    "register_system": ("register", "country", "classification"),
    "generic_sector": ("generic_sector_code", "generic_sector_name"),
    "national_sector": (
        "national_sector_id",
        "national_sector_code",
        "national_sector_name",
        "classification",
    ),
    "national_generic_sector": (
        "national_generic_sector_id",
        "national_sector_id",
        "generic_sector_code",
    ),
    "facility": (
        "national_facility_and_generic_sector_id",
        "national_facility_id",
        "national_generic_sector_id",
    ),
    "generic_substance": (
        "generic_substance_id",
        "generic_substance_name",
        "cas_number",
    ),
    "national_substance": (
        "national_substance_register_id",
        "national_substance_id",
        "national_substance_name",
        "register",
    ),
    "national_generic_substance": (
        "national_generic_substance_id",
        "national_substance_register_id",
        "generic_substance_id",
    ),
    "chemical_in_category": ("chemical_in_category_cas", "chemical_in_category_name"),
    "generic_substance_chemical_in_category": (
        "generic_substance_chemical_in_category_id",
        "chemical_in_category_cas",
        "generic_substance_id",
    ),
    "generic_transfer_class": (
        "generic_transfer_class_id",
        "generic_transfer_class_name",
        "hierarchy_name",
        "generic_comment",
    ),
    "national_transfer_class": (
        "national_transfer_class_register_id",
        "national_transfer_class_id",
        "national_transfer_class_name",
        "register",
        "register_comment",
    ),
    "national_generic_transfer_class": (
        "national_generic_transfer_class_id",
        "generic_transfer_class_id",
        "national_transfer_class_register_id",
    ),
    "transfer_record": (
        "transfer_record_id",
        "reporting_year",
        "national_generic_substance_id",
        "national_facility_and_generic_sector_id",
        "national_generic_transfer_class_id",
        "transfer_amount_kg",
        "reliability_score",
    ),
}

FACT_TABLE = "transfer_record"
PRIMARY_KEYS = {table: columns[0] for table, columns in TABLES.items()}
_TABLE_BY_PRIMARY_KEY = {key: table for table, key in PRIMARY_KEYS.items()}

# The register column is informational: it is validated, but not enforced as a foreign key.
_UNENFORCED_REFERENCES = ("register",)


def get_references(table: str) -> dict[str, str]:
    """Map each column that references another table's primary key to the referenced table."""
    return {
        column: _TABLE_BY_PRIMARY_KEY[column]
        for column in TABLES[table][1:]
        if column in _TABLE_BY_PRIMARY_KEY
    }


def get_foreign_keys(table: str) -> dict[str, str]:
    """Return the enforced references, for which a row is loaded only if its parent row is."""
    return {
        column: parent
        for column, parent in get_references(table).items()
        if column not in _UNENFORCED_REFERENCES
    }


def group_tables_by_dependency() -> list[tuple[str, ...]]:
    """Group the tables in topological order, so each table's parents are in earlier groups."""
    sorter = TopologicalSorter(
        {table: get_foreign_keys(table).values() for table in TABLES}
    )
    sorter.prepare()
    table_groups = []
    while sorter.is_active():
        table_groups.append(sorter.get_ready())
        sorter.done(*table_groups[-1])
    return table_groups
