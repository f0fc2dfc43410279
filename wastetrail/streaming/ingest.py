"""Streaming ingestion into the raw and harmonised tables, using the same rules as the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wastetrail.harmonise.npi import harmonise_npi
from wastetrail.operators.joins import broadcast_if_small
from wastetrail.operators.ranking import last_per_key
from wastetrail.parallel import run_in_parallel
from wastetrail.sources import tri_files
from wastetrail.sources.downloads import (
    ATTEMPT_ORDER,
    REQUEST_KEY_COLUMNS,
    get_latest_attempts,
    filter_successful_attempts,
)
from wastetrail.storage.scratch import materialise, snapshot
from wastetrail.storage.table import Table
from wastetrail.storage.workspace import QUARANTINE_FOLDER, Workspace
from wastetrail.streaming.feed import LARGE_STATE_CONFIG, StreamConsumer


def ingest_tri_files(landed_files: DataFrame, workspace: Workspace) -> StreamConsumer:
    """Maintain a table of the lines from the latest successful download of each US file.

    The table is partitioned by batch id, so a newer download rewrites only the partition that
    contains the superseded download rather than a whole year.
    """
    name = "streamed_tri_reports"
    lines_table = workspace.table(name, partition_by=["batch_id"], rebalance=False)
    quarantine = workspace.table(f"{QUARANTINE_FOLDER}/{name}")
    downloads_table = workspace.table(f"{name}_downloads")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_id_col = F.lit(batch_id).cast("bigint")
        incoming = get_latest_attempts(batch).withColumn("batch_id", batch_id_col)
        candidates = snapshot(_with_current_downloads(incoming, downloads_table))
        is_new = F.col("batch_id") == batch_id
        is_accepted = is_new & F.col("is_latest")
        is_superseded = ~is_new & ~F.col("is_latest")
        lookup = broadcast_if_small(candidates)

        parsed = tri_files.parse_tri_files(
            batch.join(lookup.where(is_accepted), "file_id", "left_semi")
        )
        rows = parsed.rows.withColumn("batch_id", batch_id_col)
        stale_partitions = lines_table.partitions_of(
            candidates.rows.where(is_superseded)
        )
        if stale_partitions:
            retained = lines_table.read(stale_partitions).join(
                lookup.where(is_superseded), "file_id", "left_anti"
            )
            rows = rows.unionByName(retained)
        run_in_parallel(
            workspace.spark,
            lambda: lines_table.replace_partitions(stale_partitions, rows, batch_id),
            lambda: quarantine.append(parsed.quarantine, batch_id),
        )
        # Record the downloads last, so that a replayed batch accepts and supersedes the same files.
        downloads_table.append(
            candidates.rows.where(is_accepted).drop("is_latest"), batch_id
        )

    return StreamConsumer(
        name,
        workspace,
        filter_successful_attempts(landed_files, tri_files.SOURCE),
        process_batch,
        lines_table.read,
    )


def _with_current_downloads(incoming: DataFrame, downloads_table: Table) -> DataFrame:
    """Union each request's incoming and current downloads, and flag the later as ``is_latest``."""
    candidates = incoming
    if downloads_table.exists():
        existing = downloads_table.read().join(
            broadcast_if_small(incoming), list(REQUEST_KEY_COLUMNS), "left_semi"
        )
        candidates = incoming.unionByName(
            last_per_key(existing, REQUEST_KEY_COLUMNS, ATTEMPT_ORDER)
        )
    next_file_id = F.lead("file_id").over(
        Window.partitionBy(*REQUEST_KEY_COLUMNS).orderBy(*ATTEMPT_ORDER)
    )
    return candidates.withColumn("is_latest", next_file_id.isNull())


def summarise_tri_lines(lines: DataFrame) -> DataFrame:
    """Count the files, rows and facilities in the raw US table per layout and year."""
    return lines.groupBy("layout", "file_year").agg(
        F.countDistinct("file_id").alias("files"),
        F.count("*").alias("report_rows"),
        F.countDistinct("national_facility_id").alias("facilities"),
    )


def harmonise_npi_stream(
    transfers: DataFrame, substances: DataFrame, workspace: Workspace
) -> StreamConsumer:
    """Deduplicate Australian records by ``record_id``, then harmonise and append them.

    Duplicates can arrive arbitrarily late, so the deduplication state must never expire. It is
    stored in RocksDB, where each batch looks up only its own ids.
    """
    name = "streamed_npi_records"
    records_table = workspace.table(name)
    quarantine = workspace.table(f"{QUARANTINE_FOLDER}/{name}")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        harmonised = harmonise_npi(materialise(batch), substances, carry=["record_id"])
        run_in_parallel(
            workspace.spark,
            lambda: records_table.append(harmonised.rows, batch_id),
            lambda: quarantine.append(harmonised.quarantine, batch_id),
        )

    deduplicated = transfers.dropDuplicates(["record_id"])
    return StreamConsumer(
        name,
        workspace,
        deduplicated,
        process_batch,
        records_table.read,
        state_settings=LARGE_STATE_CONFIG,
    )
