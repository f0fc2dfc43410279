"""Gapless, ordered row numbering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wastetrail.operators.joins import (
    exceeds_hot_key_threshold,
    is_broadcastable,
    join_lookup,
)
from wastetrail.operators.spreading import estimate_num_partitions
from wastetrail.storage.scratch import materialise, snapshot


def range_partition_sorted(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort rows, adding ``_slice`` (partition ID) and ``_place`` (order in it).

    Range boundaries are sampled and can differ between evaluations, so the result is materialised.
    This keeps downstream results consistent, even after an executor is lost.
    """
    return materialise(_sort_and_tag_partitions(rows, order))


def _sort_and_tag_partitions(
    rows: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return sorted_df.withColumns(position_cols)


def with_row_numbers(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    bucket_by: Sequence[Column] = (),
    **subsets: Column,
) -> DataFrame:
    """Prepend a column ``name`` of 1-based row numbers, sorted by ``order``.

    Each entry in ``subsets`` adds a column, from the same sort, that numbers only the rows matching
    its condition and is null elsewhere. Ties in ``order`` are sorted in one task and numbered
    arbitrarily, so end ``order`` with a tiebreaker column.

    For materialised input, ``bucket_by`` can give a coarser form of ``order`` (ascending, nulls
    last), such as its leading columns. If there are few buckets, none is hot and no subsets are
    requested, offsets are computed from the bucket sizes, which avoids materialising the sorted rows.
    """
    if bucket_by and not subsets:
        bucket_cols = {
            f"_section_{i}": bucket_expr for i, bucket_expr in enumerate(bucket_by)
        }
        bucketed_df = rows.withColumns(bucket_cols)
        bucket_sizes = snapshot(bucketed_df.groupBy(*bucket_cols).count())
        max_size, total_rows = bucket_sizes.rows.agg(
            F.max("count"), F.sum("count")
        ).first()
        if (
            total_rows
            and is_broadcastable(bucket_sizes)
            and not exceeds_hot_key_threshold(rows, max_size)
        ):
            numbered_df = _with_global_position(
                bucketed_df, order, bucket_sizes.rows, total_rows
            )
            return numbered_df.select(F.col("_position").alias(name), *rows.columns)

    window = Window.partitionBy("_slice").orderBy("_place")
    local_ids = {name: F.col("_place")}
    local_ids |= {
        col_name: F.when(cond, F.count_if(cond).over(window))
        for col_name, cond in subsets.items()
    }
    sorted_df = materialise(
        _sort_and_tag_partitions(rows, order).withColumns(local_ids).drop("_place")
    )
    # Safe to collect: one row per shuffle partition, regardless of input size.
    stat_exprs = (
        F.array(F.min(col_name), F.count(col_name)).alias(col_name)
        for col_name in local_ids
    )
    partition_stats = {
        row["_slice"]: row
        for row in sorted_df.groupBy("_slice").agg(*stat_exprs).collect()
    }

    def to_global_number(col_name: str) -> Column:
        offsets, next_number = [], 1
        for index in range(max(partition_stats, default=0) + 1):
            min_local_id, size = (
                partition_stats[index][col_name]
                if index in partition_stats
                else (None, 0)
            )
            offsets.append(f"{next_number - (min_local_id or 0)}L")
            next_number += size
        return F.expr(f"{col_name} + array({', '.join(offsets)})[_slice] AS {col_name}")

    return sorted_df.select(*map(to_global_number, local_ids), *rows.columns)


def _with_global_position(
    rows: DataFrame,
    order: Sequence[Column | str],
    bucket_sizes: DataFrame,
    total_rows: int,
) -> DataFrame:
    """Add ``_position``: the row count of all earlier buckets plus the row number in this bucket."""
    bucket_cols = bucket_sizes.drop("count").columns
    window = Window.orderBy(*map(F.asc_nulls_last, bucket_cols))
    offsets_df = bucket_sizes.select(
        *bucket_cols, (F.sum("count").over(window) - F.col("count")).alias("_start")
    )
    num_partitions = estimate_num_partitions(rows.sparkSession, total_rows)
    bucket_window = Window.partitionBy("_start", "_slice").orderBy(*order)
    return (
        join_lookup(rows, offsets_df, bucket_cols, "inner", null_safe=True)
        .withColumn(
            "_slice", F.expr(f"int(_start * {num_partitions} DIV {total_rows})")
        )
        .repartitionById(num_partitions, "_slice")
        .withColumn("_position", F.col("_start") + F.row_number().over(bucket_window))
    )


def assign_surrogate_keys(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Return the distinct non-null combinations of ``keys``, numbered from 1 in sort order."""
    return with_row_numbers(rows.select(*keys).dropna().distinct(), keys, name)


def find_duplicate_ids(rows: DataFrame, name: str) -> DataFrame:
    """Return the duplicate values of a dense integer ID column, with their ``count``.

    Each bucket of 32,768 IDs is shuffled as one bitmap. A bucket contains duplicates only if it has
    more rows than set bits, so only those buckets are counted per ID.
    """
    ids_df = rows.select(name, F.bitmap_bucket_number(name).alias("block"))
    distinct_count = F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(name)))
    buckets_df = ids_df.groupBy("block").agg(
        (F.count(name) > distinct_count).alias("crowded")
    )
    candidates_df = join_lookup(
        ids_df, buckets_df.where("crowded"), ["block"], "left_semi"
    )
    return candidates_df.groupBy(name).count().where("count > 1")
