"""Build the dimension tables and assign their surrogate keys.

Surrogate keys follow the sort order of the natural keys, so they are deterministic regardless of
input order or partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.operators.joins import Lookup, join_lookups, join_null_safe
from wastetrail.operators.numbering import with_row_numbers, assign_surrogate_keys
from wastetrail.operators.ranking import first_per_key
from wastetrail.operators.screening import all_not_null
from wastetrail.standardise.classes import TRANSFER_CLASS_KEY, deduplicate_classes
from wastetrail.standardise.conform import RECORD_ORDER, with_register
from wastetrail.standardise.sectors import SECTOR_KEY
from wastetrail.standardise.substances import (
    deduplicate_substances,
    filter_reported_memberships,
)
from wastetrail.storage.scratch import snapshot
from wastetrail.storage.workspace import Workspace
from wastetrail.warehouse.model import PRIMARY_KEYS, TABLES

FACILITY_KEY = ["national_facility_id", "national_generic_sector_id"]


@dataclass(frozen=True)
class Dimension:
    """A dimension's members with all their keys, and the normalised tables derived from them."""

    members: DataFrame
    tables: dict[str, DataFrame]

    def publish(self, workspace: Workspace) -> DataFrame:
        """Overwrite the dimension's tables and return its members."""
        workspace.publish_all(self.tables)
        return self.members


def build_sector_dimension(sector_map: DataFrame) -> Dimension:
    """Build the national sector and generic sector (division) tables and their mapping table."""
    natural_key = ["national_sector_code", "classification"]
    members = with_row_numbers(
        sector_map.where("match_rank = 1"),
        natural_key,
        "national_sector_id",
        national_generic_sector_id=all_not_null("generic_sector_code"),
    ).select(
        "national_sector_id",
        *natural_key,
        "national_sector_name",
        "national_generic_sector_id",
        *TABLES["generic_sector"],
    )
    return Dimension(
        members,
        _extract_table(members, "national_sector")
        | _extract_table(members, "national_generic_sector")
        | _extract_table(members, "generic_sector", first_by="national_sector_id"),
    )


def build_substance_dimension(substance_map: DataFrame) -> Dimension:
    """Build the national substance and generic substance tables and their mapping table.

    A generic substance takes its name and CAS number from the member flagged ``leads_generic``.
    """
    natural_key = ["national_substance_id", "register"]
    substances = deduplicate_substances(substance_map)
    canonical_lines = substances.groupBy("generic_substance_id").agg(
        F.min(F.struct("register", "first_line_id"))["first_line_id"].alias(
            "leading_line_id"
        )
    )
    members = with_row_numbers(
        substances.join(canonical_lines, "generic_substance_id", "left"),
        natural_key,
        "national_substance_register_id",
        national_generic_substance_id=all_not_null("generic_substance_id"),
    ).select(
        "national_substance_register_id",
        "register",
        "national_substance_id",
        "national_substance_name",
        "national_generic_substance_id",
        *TABLES["generic_substance"],
        F.col("first_line_id")
        .eqNullSafe(F.col("leading_line_id"))
        .alias("leads_generic"),
    )
    return Dimension(
        members,
        _extract_table(members, "national_substance")
        | _extract_table(members, "national_generic_substance")
        | _extract_table(members.where("leads_generic"), "generic_substance"),
    )


def class_dimension(records: DataFrame, crosswalk: DataFrame) -> Dimension:
    """Build the tables of transfer classes in use, keeping the first-used row for each key."""
    first_uses = (
        with_register(records)
        .groupBy(*TRANSFER_CLASS_KEY, "country")
        .agg(F.min("line_id").alias("line_id"))
        .select(*TRANSFER_CLASS_KEY, F.struct(*RECORD_ORDER).alias("first_use"))
    )
    classes = deduplicate_classes(crosswalk)
    used_classes = snapshot(
        join_null_safe(classes, first_uses, TRANSFER_CLASS_KEY, "inner")
    ).rows
    natural_key = ["national_transfer_class_id", "register"]
    surrogate_keys = assign_surrogate_keys(
        used_classes, natural_key, "national_transfer_class_register_id"
    )
    members = used_classes.join(surrogate_keys, natural_key, "left").select(
        "line_no",
        "first_use",
        "register",
        "national_transfer_class_id",
        "national_transfer_class_name",
        "national_transfer_class_register_id",
        "national_generic_transfer_class_id",
        *TABLES["generic_transfer_class"],
        "register_comment",
    )
    return Dimension(
        members,
        _extract_table(members, "national_transfer_class", first_by="first_use")
        | _extract_table(
            members, "national_generic_transfer_class", first_by="first_use"
        )
        | _extract_table(members, "generic_transfer_class", first_by="first_use"),
    )


def with_first_record_ids(classes: Dimension, records: DataFrame) -> DataFrame:
    """Replace each class's ``first_use`` (country and line id) with the id of its first record.

    A record's id is its position in ``RECORD_ORDER``. To avoid a global sort, records are bucketed
    in one pass with the first uses (one per crosswalk line) as boundaries. The id is then the
    cumulative record count up to and including the class's bucket.
    """
    members = classes.members
    first_uses = members.agg(F.collect_list("first_use")).scalar()

    def bucket_index(sort_key: Column) -> Column:
        return F.size(
            F.filter("first_uses", lambda boundary: boundary < sort_key)
        ).alias("gap")

    bucketed = records.withColumn("first_uses", first_uses).select(
        bucket_index(F.struct(*RECORD_ORDER))
    )
    bucket_counts = bucketed.groupBy("gap").count()
    included_buckets = F.filter("sizes", lambda bucket: bucket["gap"] <= F.col("gap"))
    record_id = F.aggregate(
        included_buckets["count"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return (
        members.withColumn("first_uses", first_uses)
        .withColumn(
            "sizes",
            bucket_counts.agg(F.collect_list(F.struct("gap", "count"))).scalar(),
        )
        .select("*", bucket_index(F.col("first_use")))
        .withColumn("first_use", record_id)
        .select(*members.columns)
        .withColumnRenamed("first_use", "first_record_id")
    )


def facility_dimension(records: DataFrame, sectors: Dimension) -> Dimension:
    """Build the facility table, with one row per facility and mapped sector it reports under."""
    with_sector_keys = join_lookups(
        with_register(records), build_sector_key_lookup(sectors)
    )
    members = assign_surrogate_keys(
        with_sector_keys, FACILITY_KEY, PRIMARY_KEYS["facility"]
    )
    return Dimension(members, _extract_table(members, "facility"))


def build_category_dimension(
    category_members: DataFrame, substance_map: DataFrame
) -> Dimension:
    """Build the table of chemicals in the reported substance groups, and its bridge table."""
    cas_col, name_col = TABLES["chemical_in_category"]
    memberships = filter_reported_memberships(category_members, substance_map)
    names = memberships.groupBy(cas_col).agg(
        F.min_by(name_col, "line_no").alias(name_col)
    )
    natural_key = [cas_col, "generic_substance_id"]
    surrogate_key = PRIMARY_KEYS["generic_substance_chemical_in_category"]
    members = with_row_numbers(
        memberships.select(*natural_key).distinct().join(names, cas_col),
        natural_key,
        surrogate_key,
    )
    return Dimension(
        members,
        _extract_table(members, "chemical_in_category", first_by=surrogate_key)
        | _extract_table(members, "generic_substance_chemical_in_category"),
    )


def register_dimension(records: DataFrame) -> Dimension:
    """Build the table of registers that have records. An unknown country fails the job."""
    members = with_register(records.select("country").distinct())
    return Dimension(members, _extract_table(members, "register_system"))


def build_sector_key_lookup(sectors: Dimension) -> Lookup:
    """Build a lookup from classification and sector code to the facility table's sector key."""
    return Lookup(
        sectors.members.select(*SECTOR_KEY, "national_generic_sector_id"), SECTOR_KEY
    )


def _extract_table(
    members: DataFrame, table: str, first_by: str | None = None
) -> dict[str, DataFrame]:
    """Select one table's rows. If ``first_by`` is set, keep the first row per key in that order."""
    df = members.where(all_not_null(PRIMARY_KEYS[table]))
    if first_by:
        df = first_per_key(
            df.select(*TABLES[table], first_by), [PRIMARY_KEYS[table]], [first_by]
        )
    return {table: df.select(*TABLES[table])}
