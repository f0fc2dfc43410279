"""Enrich the staged records with their generic sector, class and substance.

Each mapping is deduplicated to its first match per join key, so the joins neither duplicate nor
drop records. An analysis that needs only one of the three mappings computes only that one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wastetrail.operators.joins import Lookup, join_lookups
from wastetrail.operators.numbering import with_row_numbers
from wastetrail.registers import classification_for_country, register_for_country
from wastetrail.sources.inputs import CodeLists
from wastetrail.standardise.classes import TRANSFER_CLASS_KEY, deduplicate_classes
from wastetrail.standardise.sectors import SECTOR_KEY, standardise_sectors
from wastetrail.standardise.substances import (
    SUBSTANCE_KEY,
    deduplicate_substances,
    standardise_substances,
)

RECORD_ORDER = ["country", "line_id"]


def conform_records(records: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Assign record ids and return the records with both their national and generic codes."""
    national_columns = [
        "reporting_year",
        "national_facility_id",
        "national_sector_code",
        "national_substance_id",
        "national_transfer_class_name",
        "transfer_amount_kg",
        "reliability_score",
    ]
    numbered = with_register(
        assign_record_ids(records.select("line_id", "country", *national_columns))
    )
    return join_lookups(numbered, *_build_lookups(records, code_lists)).select(
        "transfer_record_id",
        "line_id",
        "country",
        "register",
        "classification",
        *national_columns,
        "generic_sector_code",
        "national_generic_transfer_class_id",
        "generic_transfer_class_id",
        "generic_substance_id",
    )


def assign_record_ids(records: DataFrame) -> DataFrame:
    """Add a sequential ``transfer_record_id``, starting at 1 and ordered by country and line id."""
    return with_row_numbers(records, RECORD_ORDER, "transfer_record_id")


def with_register(records: DataFrame) -> DataFrame:
    """Add the ``register`` and ``classification`` columns. An unknown country fails the job."""
    return records.withColumns(
        {
            "register": register_for_country("country"),
            "classification": classification_for_country("country"),
        }
    )


def with_generic_codes(records: DataFrame, code_lists: CodeLists) -> DataFrame:
    """Add the generic sector, class and substance."""
    return join_lookups(with_register(records), *_build_lookups(records, code_lists))


def with_generic_class(records: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add the generic class. ``records`` may be a streaming DataFrame."""
    return join_lookups(
        with_register(records), build_class_lookup(deduplicate_classes(crosswalk))
    )


def with_generic_substance(records: DataFrame, substance_map: DataFrame) -> DataFrame:
    """Add the generic substance, given the result of ``standardise_substances``."""
    return join_lookups(with_register(records), _build_substance_lookup(substance_map))


def build_class_lookup(classes: DataFrame) -> Lookup:
    """Build a null-safe lookup of generic ids from classes deduplicated by register and name."""
    id_columns = ["national_generic_transfer_class_id", "generic_transfer_class_id"]
    return Lookup(
        classes.select(*TRANSFER_CLASS_KEY, *id_columns),
        TRANSFER_CLASS_KEY,
        null_safe=True,
    )


def _build_substance_lookup(substance_map: DataFrame) -> Lookup:
    deduplicated = deduplicate_substances(substance_map)
    return Lookup(
        deduplicated.select(*SUBSTANCE_KEY, "generic_substance_id"), SUBSTANCE_KEY
    )


def _build_lookups(records: DataFrame, code_lists: CodeLists) -> list[Lookup]:
    sectors = standardise_sectors(records, code_lists.sector_concordance).where(
        "match_rank = 1"
    )
    substances = standardise_substances(
        records, code_lists.substance_crosswalk, code_lists.substance_registry
    )
    return [
        Lookup(sectors.select(*SECTOR_KEY, "generic_sector_code"), SECTOR_KEY),
        build_class_lookup(deduplicate_classes(code_lists.class_crosswalk)),
        _build_substance_lookup(substances),
    ]
