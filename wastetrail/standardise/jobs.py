"""Jobs that map national codes to generic ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wastetrail.harmonise.jobs import tri_cas_resolution
from wastetrail.sources.inputs import CodeLists, read_input
from wastetrail.standardise import classes, conform, sectors, substances, vintages
from wastetrail.standardise.registry_requests import get_pending_requests
from wastetrail.storage.workspace import Workspace


def sector_vintage_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every industry code through the editions from 1997 to 2017."""
    return vintages.build_edition_chains(
        read_input(spark, data_dir, "sector_concordance")
    )


def sector_vintage_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map industry codes from any edition to their 2017 code."""
    return vintages.edition_mapping(read_input(spark, data_dir, "sector_concordance"))


def sector_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group industry codes into families that are consistent across all editions."""
    return vintages.build_code_families(
        read_input(spark, data_dir, "sector_concordance")
    )


def sector_concordance_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the codes and titles in the national-to-international industry concordance."""
    return sectors.clean_concordance(read_input(spark, data_dir, "sector_concordance"))


def sector_standardise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mapping from reported industry codes to international divisions."""
    mapping = sectors.read_sector_map(spark, data_dir)
    return Workspace.at(spark, output_dir).publish(sectors.SECTOR_MAP_TABLE, mapping)


def substance_standardise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mapping from reported national substances to generic substances."""
    mapping = substances.read_substance_map(spark, data_dir)
    return Workspace.at(spark, output_dir).publish(
        substances.SUBSTANCE_MAP_TABLE, mapping
    )


def substance_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster national substances that are linked by a shared CAS number, group or name."""
    return substances.build_identity_clusters(
        substances.read_substance_map(spark, data_dir)
    )


def transfer_class_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the class crosswalk to mapped classes and backfill each generic class's comment."""
    return classes.prepare_classes(read_input(spark, data_dir, "class_crosswalk"))


def records_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to the staged records and add their generic sector, class and substance."""
    records = read_input(spark, data_dir, "staged_records")
    return conform.conform_records(records, CodeLists.read(spark, data_dir))


def pending_registry_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending registry lookups by id, name and CAS number."""
    return get_pending_requests(
        tri_cas_resolution(spark, data_dir),
        substances.read_substance_map(spark, data_dir),
        read_input(spark, data_dir, "substance_registry"),
    )
