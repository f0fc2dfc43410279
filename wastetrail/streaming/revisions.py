"""Streaming upsert of revisions, keeping the latest version of each reported transfer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wastetrail.functions.numbers import to_decimal_kg
from wastetrail.operators.spreading import plan_yearly_partitions
from wastetrail.storage.workspace import Workspace
from wastetrail.streaming.change_log import ChangeLog
from wastetrail.streaming.feed import StreamConsumer

TRANSFER_KEY = (
    "country",
    "reporting_year",
    "national_facility_id",
    "national_substance_id",
    "national_transfer_class_name",
)


def track_revisions(records: DataFrame, workspace: Workspace) -> StreamConsumer:
    """Merge each batch into a persisted change log, at a cost proportional to the batch size.

    Rows with the same transfer key and ``landed_at`` form one version, even across batches. The
    latest version is the current one.
    """
    name = "current_transfers"
    change_log = ChangeLog(workspace, name, TRANSFER_KEY, _latest_versions)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        change_log.merge(batch, batch_id, one_per_key=False)

    def read_current() -> DataFrame:
        return change_log.current().withColumn(
            "total_kg", F.col("total_kg").cast("double")
        )

    versions = records.select(
        *TRANSFER_KEY,
        "landed_at",
        F.lit(1).cast("bigint").alias("version_rows"),
        to_decimal_kg().alias("total_kg"),
        F.lit(0).cast("bigint").alias("superseded_rows"),
    )
    return StreamConsumer(name, workspace, versions, merge_batch, read_current)


def _latest_versions(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates of versions into one row per transfer, for its latest version.

    The result is itself a partial aggregate and can be merged again. Unless the keys are skewed,
    the input is shuffled once, without pre-aggregation, and sorted in small partitions.
    """
    partition_plan = plan_yearly_partitions(
        parts, "reporting_year", *TRANSFER_KEY, weight=2
    )
    if not partition_plan.are_even:
        return _merge_with_preaggregation(parts)
    # The default frame includes ties, so a transfer's first row sums its whole latest version.
    version_window = Window.partitionBy(*TRANSFER_KEY, "slice").orderBy(
        F.desc("landed_at")
    )
    transfer_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_rows = F.sum("version_rows").over(version_window)
    all_rows = F.sum(F.col("version_rows") + F.col("superseded_rows")).over(
        transfer_window
    )
    ranked = partition_plan.gather(parts).select(
        *TRANSFER_KEY,
        "landed_at",
        version_rows.alias("version_rows"),
        F.sum("total_kg").over(version_window).alias("total_kg"),
        (all_rows - version_rows).alias("superseded_rows"),
        F.row_number().over(version_window).alias("place"),
    )
    return ranked.where("place = 1").drop("place")


def _merge_with_preaggregation(parts: DataFrame) -> DataFrame:
    """Compute ``_latest_versions`` in two shuffles, without sending a hot key's rows to one task."""
    versions = parts.groupBy(*TRANSFER_KEY, "landed_at").agg(
        F.sum("version_rows").alias("version_rows"),
        F.sum("total_kg").alias("total_kg"),
        F.sum(F.col("version_rows") + F.col("superseded_rows")).alias("all_rows"),
    )
    transfers = versions.groupBy(*TRANSFER_KEY).agg(
        F.max(F.struct("landed_at", "version_rows", "total_kg")).alias("latest"),
        F.sum("all_rows").alias("all_rows"),
    )
    return transfers.selectExpr(
        *TRANSFER_KEY, "latest.*", "all_rows - latest.version_rows AS superseded_rows"
    )
