"""Jobs that harmonise the registers, plus standalone jobs for selected intermediate steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wastetrail.configuration import DEFAULTS, Configuration
from wastetrail.harmonise import (
    cas_lookup,
    legacy_class,
    npi,
    npri,
    stage_files,
    tri,
    tri_cells,
    tri_totals,
)
from wastetrail.sources.inputs import read_input
from wastetrail.storage.workspace import Workspace


def tri_harmonise(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    configuration: Configuration = DEFAULTS,
) -> DataFrame:
    """Publish the US reports for all years in the common schema."""
    harmonised = tri.harmonise_tri(
        read_input(spark, data_dir, "tri_reports"),
        read_input(spark, data_dir, "substance_registry"),
        read_input(spark, data_dir, "sector_concordance"),
        configuration.tri,
    )
    return harmonised.publish(Workspace.at(spark, output_dir))


def npri_harmonise(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    configuration: Configuration = DEFAULTS,
) -> DataFrame:
    """Publish the Canadian transfers and off-site disposals in the common schema."""
    harmonised = npri.harmonise_npri(
        read_input(spark, data_dir, "npri_reports"),
        read_input(spark, data_dir, "sector_concordance"),
        configuration.npri,
    )
    return harmonised.publish(Workspace.at(spark, output_dir))


def npi_harmonise(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    configuration: Configuration = DEFAULTS,
) -> DataFrame:
    """Publish the Australian off-site transfers in the common schema."""
    harmonised = npi.harmonise_npi(
        read_input(spark, data_dir, "npi_transfers"),
        read_input(spark, data_dir, "npi_substances"),
        configuration.npi,
    )
    return harmonised.publish(Workspace.at(spark, output_dir))


def tri_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the yearly US files, flagging which are used and which years are complete."""
    return tri_cells.build_file_inventory(read_input(spark, data_dir, "tri_reports"))


def tri_column_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the amount columns of each US file and flag those skipped as empty."""
    return tri_cells.profile_amount_columns(read_input(spark, data_dir, "tri_reports"))


def tri_unpivot_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide US reports to one row per reported transfer, in the reported units."""
    id_columns = ["document_id", "source_file", *tri_totals.REPORT_KEY, "units"]
    reports = read_input(spark, data_dir, "tri_reports")
    return tri_cells.unpivot_transfers(reports, id_columns).drop("amount_text")


def tri_yearly_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish US kg totals and reliability scores per facility, substance, class and year."""
    totals = tri_totals.yearly_totals(read_input(spark, data_dir, "tri_reports"))
    return totals.publish(Workspace.at(spark, output_dir))


def tri_cas_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each reported US substance's CAS number in the registry."""
    transfers = tri_totals.validate_transfers(
        read_input(spark, data_dir, "tri_reports")
    ).kept()
    registry = read_input(spark, data_dir, "substance_registry")
    return cas_lookup.resolve_cas_numbers(transfers, registry)


def cas_cache_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert resolved CAS numbers into the cache, seeding it from staged records on first run."""
    cache = Workspace.at(spark, output_dir).table("cas_cache")
    if not cache.exists():
        cache.replace(
            cas_lookup.get_known_cas_numbers(
                read_input(spark, data_dir, "staged_records")
            )
        )
    return cas_lookup.upsert_cas_cache(cache, tri_cas_resolution(spark, data_dir))


def npri_cas_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired CAS number for each Canadian substance id."""
    return npri.summarise_cas_repairs(read_input(spark, data_dir, "npri_reports"))


def npri_sector_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill unknown Canadian sector codes and report the fan-out of the sector join."""
    return npri.backfill_sectors(read_input(spark, data_dir, "npri_reports"))


def npri_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Canadian records per year added by join fan-out or dropped for a missing sector."""
    valid_reports = npri.validate_npri(
        read_input(spark, data_dir, "npri_reports")
    ).kept()
    return npri.summarise_fan_out(npri.backfill_sectors(valid_reports))


def legacy_class_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each US facility's earliest use of the modern landfill and impoundment classes."""
    return legacy_class.build_imputation_evidence(
        read_input(spark, data_dir, "staged_records")
    )


def legacy_class_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute and publish a modern class for staged records with the legacy US landfill class."""
    imputed = legacy_class.impute_legacy_records(
        read_input(spark, data_dir, "staged_records")
    )
    return imputed.publish(Workspace.at(spark, output_dir))


def stage_files_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the staged records as one CSV dataset per register, then read back their union."""
    workspace = Workspace.at(spark, output_dir)
    stage_files.write_stage_files(
        read_input(spark, data_dir, "staged_records"), workspace
    )
    return stage_files.read_stage_files(workspace)
