"""Size shuffles from measured row counts so that each partition fits in memory."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wastetrail.functions.codes import translate
from wastetrail.operators.joins import exceeds_hot_key_threshold

TASK_ROWS_SETTING = "spark.wastetrail.taskRows"

_DEFAULT_TASK_ROWS = 400_000
_BUCKETS_PER_YEAR = 256


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate the partitions needed to aggregate ``row_count`` rows in memory and use all cores."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    return max(ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism)


@dataclass(frozen=True)
class PartitionPlan:
    """A partition count, a zero-based partition ID expression and whether the result is balanced."""

    count: int
    own: Column
    are_even: bool

    def gather(self, df: DataFrame) -> DataFrame:
        """Add the partition ID as ``slice``, a grouping key for aggregations that merge few rows.

        Balanced data is repartitioned by that ID, so the aggregation needs no further shuffle.
        Skewed data is not repartitioned, so partial aggregation can reduce the hot keys first.
        """
        sliced_df = df.withColumn("slice", self.own)
        return (
            sliced_df.repartitionById(self.count, "slice")
            if self.are_even
            else sliced_df
        )


def plan_yearly_partitions(
    df: DataFrame, year_col: str, *key_cols: str, weight: int = 1
) -> PartitionPlan:
    """Plan partitions that are ordered by year and balanced unless there is a hot key.

    Rows with the same ``year_col`` and ``key_cols`` share a partition. A large year spans several
    partitions, and small years share one. Each row counts as ``weight`` rows when sizing them.
    """
    # Group invalid years under one value to bound the statistics collected to the driver.
    period = F.when(F.col(year_col).between(1900, 2200), F.col(year_col)).otherwise(0)
    key_hash = F.xxhash64(year_col, *key_cols)
    buckets_df = df.groupBy(
        period.alias("period"), F.pmod(key_hash, F.lit(_BUCKETS_PER_YEAR))
    ).count()
    period_stats = (
        buckets_df.groupBy("period").agg(F.sum("count"), F.max("count")).collect()
    )
    offsets = {}
    sizes = {}
    total_rows = 0
    max_skew = 0
    for year, size, max_bucket_size in sorted(period_stats) or [(0, 1, 0)]:
        offsets[year], sizes[year] = total_rows, size
        total_rows += size
        max_skew = max(max_skew, max_bucket_size - size // _BUCKETS_PER_YEAR)
    num_partitions = estimate_num_partitions(df.sparkSession, total_rows * weight)
    is_balanced = not exceeds_hot_key_threshold(df, max_skew * weight)
    position = translate(period, offsets, 0) + F.pmod(
        key_hash, translate(period, sizes, 1)
    )
    return PartitionPlan(
        num_partitions,
        F.floor(position * num_partitions / total_rows).cast("int"),
        is_balanced,
    )
