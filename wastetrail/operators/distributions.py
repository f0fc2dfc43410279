"""Exact quantiles and kernel density estimates for groups of any size."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wastetrail.operators.joins import join_lookup, join_null_safe
from wastetrail.operators.numbering import range_partition_sorted
from wastetrail.storage.scratch import snapshot

MAX_GROUP_ROWS_PER_TASK = 100_000

# At this many bandwidths, a Gaussian kernel is below 1e-21 of its peak.
_KERNEL_CUTOFF_BANDWIDTHS = 10
_CURVE_MARGIN_BANDWIDTHS = 2


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    max_group_rows: int = MAX_GROUP_ROWS_PER_TASK,
) -> DataFrame:
    """Return each group's ``value_count`` and one column per named quantile.

    Quantile p is linearly interpolated at position p * (count - 1) of the sorted non-null values.
    Spark's ``percentile`` processes a whole group in one task, so it is only used for groups of up
    to ``max_group_rows`` values. Larger groups use a distributed sort that gives the same result.
    """
    values_df = df.select(*keys, F.col(value_col).cast("double").alias("_value"))
    values_df = values_df.where(F.col("_value").isNotNull())
    group_sizes = values_df.groupBy(*keys).agg(F.count("*").alias("value_count"))
    large_groups = snapshot(group_sizes.where(F.col("value_count") > max_group_rows))
    if large_groups.row_count == 0:
        return _local_quantiles(values_df, keys, probabilities)
    small_df = join_lookup(values_df, large_groups, keys, "left_anti", null_safe=True)
    large_df = join_lookup(values_df, large_groups, keys, "inner", null_safe=True)
    return _local_quantiles(small_df, keys, probabilities).unionByName(
        _distributed_quantiles(large_df, keys, probabilities)
    )


def _local_quantiles(
    values_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    stats_df = values_df.groupBy(*keys).agg(
        F.count("*").alias("value_count"),
        F.percentile("_value", [float(p) for p in probabilities.values()]).alias(
            "_quantiles"
        ),
    )
    quantile_cols = [
        F.col("_quantiles")[index].alias(name)
        for index, name in enumerate(probabilities)
    ]
    return stats_df.select(*keys, "value_count", *quantile_cols)


def _distributed_quantiles(
    values_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles from cumulative value counts within and across sorted range partitions."""
    counts_df = values_df.groupBy(*keys, "value_count", "_value").agg(
        F.count("*").alias("_copies")
    )
    sorted_df = range_partition_sorted(counts_df, [*keys, "_value"])
    partition_sizes = sorted_df.groupBy(*keys, "_slice").agg(
        F.sum("_copies").alias("_size")
    )
    cumulative_size = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets_df = partition_sizes.select(
        *keys, "_slice", (cumulative_size - F.col("_size")).alias("_start")
    )
    running_count = F.sum("_copies").over(
        Window.partitionBy(*keys, "_slice").orderBy("_value")
    )
    ranked_df = join_lookup(sorted_df, offsets_df, [*keys, "_slice"], null_safe=True)
    ranked_df = ranked_df.withColumn("_end", F.col("_start") + running_count)

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("_end") > position, F.col("_value")))

    def quantile(probability: float) -> Column:
        position = (F.col("value_count") - 1) * float(probability)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    quantile_cols = [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]
    return ranked_df.groupBy(*keys, "value_count").agg(*quantile_cols)


def kernel_density(
    df: DataFrame, keys: Sequence[str], value_col: str, num_points: int
) -> DataFrame:
    """Estimate each group's Gaussian kernel density at ``num_points`` evenly spaced grid points.

    The bandwidth follows Scott's rule, and the grid extends two bandwidths beyond the minimum and
    maximum. Groups with no variance are omitted. Equal values are pre-aggregated, and each
    contributes only to the grid points within the kernel cutoff.

    Returns the keys, point_no, bandwidth, ``value_col`` and density.
    """
    counts_df = df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    grid_bounds = snapshot(_compute_grid_bounds(df, keys, value_col, num_points))
    start = F.col("_start")
    step = F.col("_step")
    bandwidth = F.col("bandwidth")
    grid_point = start + step * F.col("point_no")

    centre = (F.col(value_col) - start) / step
    radius = bandwidth * _KERNEL_CUTOFF_BANDWIDTHS / step
    first_index = F.greatest(F.floor(centre - radius).cast("int"), F.lit(0))
    last_index = F.least(F.ceil(centre + radius).cast("int"), F.lit(num_points - 1))
    distance = (grid_point - F.col(value_col)) / bandwidth
    kernel_sums = (
        join_lookup(counts_df, grid_bounds, keys, "inner", null_safe=True)
        .withColumn("point_no", F.explode(F.sequence(first_index, last_index)))
        .groupBy(*keys, "point_no")
        .agg(F.sum(F.col("count") * F.exp(distance * distance * -0.5)).alias("_mass"))
    )

    grid_df = grid_bounds.rows.withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
    )
    normaliser = F.col("_rows") * bandwidth * math.sqrt(2 * math.pi)
    density = F.coalesce("_mass", F.lit(0.0)) / normaliser
    return join_null_safe(grid_df, kernel_sums, [*keys, "point_no"]).select(
        *keys,
        "point_no",
        "bandwidth",
        grid_point.alias(value_col),
        density.alias("density"),
    )


def _compute_grid_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str, num_points: int
) -> DataFrame:
    stats_df = df.groupBy(*keys).agg(
        F.count(value_col).alias("_rows"),
        F.min(value_col).alias("_low"),
        F.max(value_col).alias("_high"),
        (F.stddev_samp(value_col) * F.pow(F.count(value_col), -0.2)).alias("bandwidth"),
    )
    margin = F.col("bandwidth") * _CURVE_MARGIN_BANDWIDTHS
    start = F.col("_low") - margin
    end = F.col("_high") + margin
    step = (end - start) / (num_points - 1)
    return stats_df.where(F.col("_low") < F.col("_high")).select(
        *keys, "_rows", "bandwidth", start.alias("_start"), step.alias("_step")
    )
