"""Jobs that read the landed downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wastetrail.configuration import DEFAULTS, Configuration
from wastetrail.parallel import run_in_parallel
from wastetrail.sources import links, npi_payloads, npri_files, structures, tri_files
from wastetrail.sources.inputs import read_input
from wastetrail.storage.workspace import Workspace


def source_link_discovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the list of archives and table files that the index pages link to."""
    download_links = links.discover_links(read_input(spark, data_dir, "landed_files"))
    return Workspace.at(spark, output_dir).publish("download_list", download_links)


def tri_files_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    configuration: Configuration = DEFAULTS,
) -> DataFrame:
    """Publish the US files as one wide table; return its rows with non-null cells serialised."""
    landed = read_input(spark, data_dir, "landed_files")
    extracted = tri_files.extract_tri_files(landed, configuration.tri)
    return tri_files.with_serialised_cells(
        extracted.publish(Workspace.at(spark, output_dir))
    )


def tri_files_extract_by_label(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    configuration: Configuration = DEFAULTS,
) -> DataFrame:
    """Publish the US files as one wide table, locating moved columns by their header label."""
    by_label_config = configuration.updated({"tri": {"follow_labels": True}})
    return tri_files_extract(spark, data_dir, output_dir, by_label_config)


def tri_header_audit(
    spark: SparkSession, data_dir: str, configuration: Configuration = DEFAULTS
) -> DataFrame:
    """Report missing or moved columns in the headers of the US files."""
    return tri_files.audit_headers(
        read_input(spark, data_dir, "landed_files"), configuration.tri
    )


def npri_files_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    configuration: Configuration = DEFAULTS,
) -> DataFrame:
    """Publish the Canadian transfer and disposal files as one typed table."""
    landed = read_input(spark, data_dir, "landed_files")
    extracted = npri_files.extract_npri_files(landed, configuration.npri)
    return extracted.publish(Workspace.at(spark, output_dir))


def npi_payload_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the Australian transfers and substances as typed tables; return the transfers."""
    landed = read_input(spark, data_dir, "landed_files")
    workspace = Workspace.at(spark, output_dir)

    def publish(source: str) -> DataFrame:
        return npi_payloads.extract_npi_payloads(landed, source).publish(workspace)

    transfers, _ = run_in_parallel(
        spark,
        lambda: publish(npi_payloads.TRANSFERS),
        lambda: publish(npi_payloads.SUBSTANCES),
    )
    return transfers


def structure_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each chemical's structure as returned by the primary lookup service."""
    lookup_results = structures.look_up_structures(
        read_input(spark, data_dir, "landed_files")
    )
    return Workspace.at(spark, output_dir).publish("structures", lookup_results)


def structure_details_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check the secondary lookup service's structures against the primary service's."""
    return structures.compare_structures(read_input(spark, data_dir, "landed_files"))


def pending_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending structure lookups, so that completed requests are not repeated."""
    records = read_input(spark, data_dir, "staged_records")
    return structures.find_pending_requests(
        records, read_input(spark, data_dir, "landed_files")
    )
