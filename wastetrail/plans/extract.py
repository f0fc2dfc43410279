"""Extract stage: parse landed downloads into the raw tables of all three registers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.configuration import DEFAULTS, Configuration, TriSettings
from wastetrail.operators.reshape import union_by_name
from wastetrail.sources import npi_payloads, npri_files, tri_files
from wastetrail.sources.downloads import (
    ATTEMPT_ORDER,
    HTTP_OK,
    REQUEST_KEY_COLUMNS,
    url_file_name,
)
from wastetrail.sources.inputs import RegisterReports
from wastetrail.sources.npi_payloads import SUBSTANCES, TRANSFERS
from wastetrail.sources.tri_layouts import (
    parse_layout_and_year,
    is_layout_valid_for_year,
)
from wastetrail.storage.workspace import QUARANTINE_FOLDER, Run, Workspace

MANIFEST = "extract_manifest"

_SOURCES = (tri_files.SOURCE, npri_files.SOURCE, TRANSFERS, SUBSTANCES)
_TABLES = (tri_files.TABLE, npri_files.TABLE, TRANSFERS, SUBSTANCES)


def run_extract(
    landed: DataFrame, run: Run, configuration: Configuration = DEFAULTS
) -> None:
    """Publish the four raw tables, their quarantine tables and a manifest of all requests."""
    workspace = run.workspace
    extract_tables(landed, run, configuration)
    build_manifest = partial(_build_manifest, landed, workspace, configuration.tri)
    run.step(MANIFEST, lambda: workspace.publish(MANIFEST, build_manifest()))


def extract_tables(
    landed: DataFrame, run: Run, configuration: Configuration = DEFAULTS
) -> None:
    """Publish the four raw tables and their quarantine tables in parallel steps."""
    extractors = {
        tri_files.TABLE: partial(
            tri_files.extract_tri_files, landed, configuration.tri
        ),
        npri_files.TABLE: partial(
            npri_files.extract_npri_files, landed, configuration.npri
        ),
        TRANSFERS: partial(npi_payloads.extract_npi_payloads, landed, TRANSFERS),
        SUBSTANCES: partial(npi_payloads.extract_npi_payloads, landed, SUBSTANCES),
    }

    def extract_and_publish(table: str) -> None:
        extractors[table]().publish(run.workspace)

    run.steps(
        {
            f"extract_{table}": partial(extract_and_publish, table)
            for table in extractors
        }
    )


def read_extracted_reports(workspace: Workspace) -> RegisterReports:
    """Read the published raw tables as input to the transform stage."""
    # Deduplicate because every API page repeats part of the substance list.
    substances_df = (
        workspace.read(SUBSTANCES)
        .select(*npi_payloads.FIELD_TYPES[SUBSTANCES])
        .distinct()
    )
    return RegisterReports(
        tri_reports=tri_files.to_reports(workspace.read(tri_files.TABLE)),
        npri_reports=workspace.read(npri_files.TABLE),
        npi_transfers=workspace.read(TRANSFERS),
        npi_substances=substances_df,
    )


def _build_manifest(
    landed: DataFrame, workspace: Workspace, settings: TriSettings
) -> DataFrame:
    """Return the outcome of each request, with row counts taken from the published tables."""
    successful_attempt = F.when(
        F.col("http_status") == HTTP_OK, F.struct(*ATTEMPT_ORDER)
    )
    requests_df = (
        landed.where(F.col("source").isin(*_SOURCES))
        .groupBy(*REQUEST_KEY_COLUMNS)
        .agg(
            F.count("*").alias("attempts"),
            F.max(successful_attempt)["file_id"].alias("file_id"),
            F.max("file_id").alias("any_file_id"),
        )
    )
    published_df = union_by_name(
        [workspace.read(table).select("file_id") for table in _TABLES]
        + [
            workspace.read(f"{QUARANTINE_FOLDER}/{t}").select("file_id", "reason")
            for t in _TABLES
        ]
    )
    file_stats_df = published_df.groupBy(F.col("file_id").alias("counted_id")).agg(
        F.count_if(F.col("reason").isNull()).alias("rows_written"),
        F.count_if(F.col("reason") == "too_many_fields").alias("rows_quarantined"),
        F.bool_or(F.col("reason") != "too_many_fields").alias("unreadable"),
    )
    is_valid_layout = is_layout_valid_for_year(settings.layouts)
    outcome = (
        F.when(F.col("file_id").isNull(), "failed")
        .when((F.col("source") == tri_files.SOURCE) & ~is_valid_layout, "skipped")
        .when(F.col("unreadable"), "unreadable")
        .otherwise("extracted")
    )
    # Avoid null-key skew: a failed request joins on one of its own attempt IDs, which has no rows.
    return (
        requests_df.join(
            file_stats_df,
            F.coalesce("file_id", "any_file_id") == F.col("counted_id"),
            "left",
        )
        .withColumns(parse_layout_and_year(url_file_name(), settings.layouts))
        .withColumn("outcome", outcome)
        .select(
            *REQUEST_KEY_COLUMNS,
            "attempts",
            "file_id",
            "outcome",
            "rows_written",
            "rows_quarantined",
        )
        .fillna(0, ["rows_written", "rows_quarantined"])
    )
