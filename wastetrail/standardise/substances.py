"""Map national substances to generic substances that are comparable across registers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wastetrail.functions.cas import compact_cas, is_cas
from wastetrail.functions.text import empty_to_null, strip_whitespace
from wastetrail.operators.graphs import with_connected_components
from wastetrail.operators.joins import join_null_safe, with_group_aggregates
from wastetrail.operators.ranking import first_per_key
from wastetrail.registers import register_for_country
from wastetrail.sources.inputs import read_input
from wastetrail.storage.scratch import snapshot

SUBSTANCE_MAP_TABLE = "substance_map"
SUBSTANCE_KEY = ["register", "national_substance_id"]


def get_reported_substances(records: DataFrame) -> DataFrame:
    """Return each register's distinct (id, name, CAS number) variants with their first line id."""
    variants = records.groupBy(
        "country", "national_substance_id", "national_substance_name", "cas_number"
    ).agg(F.min("line_id").alias("first_line_id"))
    return variants.select(
        register_for_country("country").alias("register"),
        "national_substance_id",
        "national_substance_name",
        F.col("cas_number").alias("reported_cas"),
        "first_line_id",
    )


def standardise_substances(
    records: DataFrame, crosswalk: DataFrame, registry: DataFrame
) -> DataFrame:
    """Map each reported substance variant to a generic id and name.

    The manually maintained crosswalk is joined by name and takes precedence: if it provides a
    generic name, its CAS number overrides the reported one, even when null. Otherwise the reported
    CAS number is used as the id, and the name comes from the registry.
    """
    name_key = ["register", "national_substance_name"]
    overrides = first_per_key(
        crosswalk.drop("national_substance_id"), name_key, ["line_no"]
    )
    registry_names = registry.groupBy("cas_number").agg(
        F.min_by("systematic_name", "entry_no").alias("systematic_name")
    )
    has_override = F.col("generic_substance_name").isNotNull()
    cas_number = F.when(has_override, F.col("cas_number")).otherwise(
        F.col("reported_cas")
    )
    reported_substances = get_reported_substances(records)
    generic_id = F.coalesce(compact_cas("cas_number"), "generic_substance_id")
    return (
        join_null_safe(reported_substances, overrides, name_key)
        .withColumn("cas_number", cas_number)
        .join(registry_names, "cas_number", "left")
        .select(
            *reported_substances.columns,
            "cas_number",
            generic_id.alias("generic_substance_id"),
            F.coalesce("generic_substance_name", "systematic_name").alias(
                "generic_substance_name"
            ),
        )
    )


def read_substance_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the substance map from the staged records in ``data_dir``."""
    return standardise_substances(
        read_input(spark, data_dir, "staged_records"),
        read_input(spark, data_dir, "substance_crosswalk"),
        read_input(spark, data_dir, "substance_registry"),
    )


def deduplicate_substances(substance_map: DataFrame) -> DataFrame:
    """Keep the first variant per register and id. Its mapping applies to all records with that id."""
    return first_per_key(substance_map, SUBSTANCE_KEY, ["first_line_id"])


def filter_reported_memberships(
    category_members: DataFrame, substance_map: DataFrame
) -> DataFrame:
    """Keep the membership rows that have a member CAS number and belong to a reported group."""
    reported_ids = deduplicate_substances(substance_map).select("generic_substance_id")
    members_with_cas = category_members.where(
        F.col("chemical_in_category_cas").isNotNull()
    )
    return members_with_cas.join(reported_ids, "generic_substance_id", "left_semi")


def build_identity_clusters(substance_map: DataFrame) -> DataFrame:
    """Cluster the national substances that share a CAS number, a group id or a name.

    A cluster that spans several generic substances indicates a gap in the crosswalk. Nodes that
    share a match key are linked only to the lowest node id with that key, avoiding all-pairs edges.
    """
    variants = with_group_aggregates(
        snapshot(substance_map).rows,
        SUBSTANCE_KEY,
        F.min("first_line_id").alias("node"),
    )
    match_keys = [
        ("cas", F.when(is_cas("reported_cas"), F.col("reported_cas"))),
        ("cas", F.when(is_cas("cas_number"), F.col("cas_number"))),
        ("group", F.when(F.col("cas_number").isNull(), F.col("generic_substance_id"))),
        ("name", empty_to_null(F.lower(strip_whitespace("national_substance_name")))),
    ]
    prefixed_keys = F.array(
        *(F.concat(F.lit(f"{kind}:"), value) for kind, value in match_keys)
    )
    node_keys = variants.select("node", F.explode(prefixed_keys).alias("mark")).where(
        "mark IS NOT NULL"
    )
    edges = with_group_aggregates(
        node_keys, ["mark"], F.min("node").alias("first_holder")
    ).drop("mark")
    nodes = with_connected_components(
        variants.select(*SUBSTANCE_KEY, "node").distinct(), "node", edges
    )
    clusters = with_group_aggregates(
        nodes,
        ["component"],
        F.min("node").alias("cluster_id"),
        F.count("*").alias("cluster_nodes"),
        F.countDistinct("register").alias("registers"),
    )
    return clusters.drop("node", "component")
