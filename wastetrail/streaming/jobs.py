"""Jobs that backfill streaming tables from a data folder. Reuse ``output_dir`` to resume a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wastetrail.harmonise.tri_totals import REPORT_KEY
from wastetrail.sources.inputs import read_input
from wastetrail.storage.workspace import Workspace
from wastetrail.streaming import ingest, monitors, revisions
from wastetrail.streaming.feed import replay_table


def stream_tri_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest US files as they land and return a summary of the raw table per layout and year."""
    workspace = Workspace.at(spark, output_dir)
    landed_files = replay_table(data_dir, "landed_files", workspace)
    return ingest.summarise_tri_lines(
        ingest.ingest_tri_files(landed_files, workspace).catch_up()
    )


def stream_npi_harmonise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and harmonise Australian records as they arrive."""
    workspace = Workspace.at(spark, output_dir)
    transfers = replay_table(data_dir, "npi_transfers", workspace)
    substances = read_input(spark, data_dir, "npi_substances")
    return ingest.harmonise_npi_stream(transfers, substances, workspace).catch_up()


def stream_yearly_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running totals per country, year and generic class."""
    workspace = Workspace.at(spark, output_dir)
    records = replay_table(data_dir, "staged_records", workspace)
    crosswalk = read_input(spark, data_dir, "class_crosswalk")
    return monitors.track_yearly_totals(records, crosswalk, workspace).catch_up()


def stream_revision_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert revisions as they arrive, keeping the latest version of each transfer."""
    workspace = Workspace.at(spark, output_dir)
    records = replay_table(data_dir, "staged_records", workspace)
    return revisions.track_revisions(records, workspace).catch_up()


def stream_arrival_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the weekly arrivals of US report lines."""
    workspace = Workspace.at(spark, output_dir)
    reports = replay_table(
        data_dir, "tri_reports", workspace, columns=["landed_at", *REPORT_KEY]
    )
    return monitors.track_weekly_arrivals(reports, workspace).catch_up()


def stream_new_scenarios(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect the first use of each transfer class per country, substance and sector."""
    workspace = Workspace.at(spark, output_dir)
    records = replay_table(data_dir, "staged_records", workspace)
    return monitors.track_scenarios(records, workspace).catch_up()
