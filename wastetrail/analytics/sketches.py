"""Approximate aggregations using sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.facts import AMOUNT, CLASS, YEAR, filter_positive_amounts
from wastetrail.operators.reshape import union_by_name
from wastetrail.storage.scratch import snapshot

# 2**13 HyperLogLog registers: at most 8 kB per sketch, and a standard error of 1.2%.
FACILITY_SKETCH_BITS = 13

PERCENTILES = (5, 25, 50, 75, 95, 99)
# Limits the rank error to 1 in 2,000.
QUANTILE_ACCURACY = 2_000

HEAVY_HITTER_MIN_SHARE = 0.001
_RECEIVERS_PER_SKETCH = 5_000
_MAX_TRACKED_RECEIVERS = 40_000
_NUM_RECEIVER_SKETCHES = 256


def facility_sketches(records: DataFrame) -> DataFrame:
    """Return the record count and an HLL sketch of facilities per country, substance and year."""
    # Hash the ID first, because the sketch would ignore an empty string.
    sketch = F.hll_sketch_agg(F.xxhash64("national_facility_id"), FACILITY_SKETCH_BITS)
    grouped = records.groupBy("country", "national_substance_id", YEAR)
    return grouped.agg(F.count("*").alias("records"), sketch.alias("sketch"))


def estimate_facility_counts(yearly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct facilities at year, substance and country scope from yearly sketches."""

    def merge_sketches(sketches: DataFrame, scope: str, *keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(
            F.lit(scope).alias("scope"),
            F.sum("records").alias("records"),
            F.hll_union_agg("sketch").alias("sketch"),
        )

    substance_sketches = merge_sketches(
        yearly_sketches, "substance", "country", "national_substance_id"
    )
    country_sketches = merge_sketches(substance_sketches, "country", "country")
    # An unmerged sketch's estimate depends on input order. Merging the sketch with itself makes
    # the estimate depend only on the set of facilities.
    facility_count = F.hll_sketch_estimate(F.hll_union("sketch", "sketch")).alias(
        "facilities"
    )
    return union_by_name(
        [
            yearly_sketches.withColumn("scope", F.lit("year")),
            substance_sketches,
            country_sketches,
        ]
    ).select(
        "scope", "country", "national_substance_id", YEAR, "records", facility_count
    )


def estimate_amount_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate percentiles of the positive amounts per year and class, without interpolation."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    aggregated = (
        filter_positive_amounts(facts, CLASS)
        .groupBy(YEAR, CLASS)
        .agg(
            F.count("*").alias("records"),
            F.lit(list(PERCENTILES)).alias("percentile"),
            F.percentile_approx(AMOUNT, fractions, QUANTILE_ACCURACY).alias(
                "amount_kg"
            ),
        )
    )
    exploded = aggregated.select(
        YEAR, CLASS, "records", F.inline(F.arrays_zip("percentile", "amount_kg"))
    )
    return exploded.select(YEAR, CLASS, "percentile", "records", "amount_kg")


def estimate_frequent_receivers(reports: DataFrame) -> DataFrame:
    """Find the receivers that appear in at least 0.1% of rows, without shuffling by receiver.

    Input partitions are assigned round-robin to a fixed number of frequent-item sketches. Each is
    accurate to within 0.01% of its rows and returns its top 5,000 items, so it can only omit a
    receiver below about 0.02% of those rows. A summed estimate is within 0.025% of the total row
    count, so the threshold is set that far below the target share.
    """
    receiver_col = "receiver_site_id"
    top_k_expr = f"approx_top_k({receiver_col}, {_RECEIVERS_PER_SKETCH}, {_MAX_TRACKED_RECEIVERS})"
    sketches = snapshot(
        reports.where(F.col(receiver_col).isNotNull())
        .select(
            receiver_col,
            (F.spark_partition_id() % _NUM_RECEIVER_SKETCHES).alias("summary"),
        )
        .groupBy("summary")
        .agg(F.count("*").alias("lines"), F.expr(top_k_expr).alias("frequent"))
    ).rows
    return (
        sketches.select(F.inline("frequent"))
        .groupBy(F.col("item").alias(receiver_col))
        .agg(F.sum("count").alias("estimated_rows"))
        .withColumn("total_rows", sketches.agg(F.sum("lines")).scalar())
        .where(
            F.col("estimated_rows")
            >= F.col("total_rows") * (0.75 * HEAVY_HITTER_MIN_SHARE)
        )
    )
