"""Incrementally refresh the published record table from yearly deliveries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.functions.numbers import to_decimal_kg, kg_or_zero
from wastetrail.operators.joins import broadcast_if_small
from wastetrail.storage.scratch import snapshot
from wastetrail.storage.table import Table
from wastetrail.storage.workspace import Workspace

PARTITION_COLUMNS = ["country", "reporting_year"]
DELIVERY_START = datetime(2020, 1, 1, tzinfo=UTC)


def get_record_table(workspace: Workspace) -> Table:
    """Return the published record table, partitioned by country and year for partial overwrites."""
    return workspace.table("published_records", PARTITION_COLUMNS)


def upsert_delivery(table: Table, delivery: DataFrame) -> DataFrame:
    """Upsert a delivery, overwriting only the affected country and year partitions.

    A delivered row replaces an existing row with the same line_id, so the upsert is idempotent.
    Returns a per-partition summary of the changes, computed from the stored table.
    """
    counts_before_df = snapshot(
        table.read().groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("rows_before"))
    ).rows
    affected_partitions_df = snapshot(
        delivery.select(*PARTITION_COLUMNS).distinct()
    ).rows
    partitions = table.partitions_of(affected_partitions_df)
    delivered_ids_df = broadcast_if_small(delivery.select("line_id"))
    retained_df = table.read(partitions).join(delivered_ids_df, "line_id", "left_anti")
    table.replace_partitions(partitions, delivery.unionByName(retained_df))

    totals_after_df = (
        table.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("rows_after"),
            kg_or_zero(F.sum(to_decimal_kg())).alias("total_kg"),
        )
    )
    action = (
        F.when(F.col("rows_before").isNull(), "added")
        .when(F.col("touched"), "replaced")
        .otherwise("unchanged")
    )
    return (
        totals_after_df.join(counts_before_df, PARTITION_COLUMNS, "left")
        .join(
            affected_partitions_df.withColumn("touched", F.lit(True)),
            PARTITION_COLUMNS,
            "left",
        )
        .select(
            *PARTITION_COLUMNS,
            action.alias("action"),
            "rows_before",
            "rows_after",
            "total_kg",
        )
        .fillna({"rows_before": 0})
    )
