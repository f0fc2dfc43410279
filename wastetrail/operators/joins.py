"""Skew-tolerant lookup joins that choose a join strategy from the lookup's measured size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampType

from wastetrail.parallel import run_in_parallel
from wastetrail.storage.scratch import Snapshot, snapshot

BROADCAST_LIMIT_SETTING = "spark.wastetrail.broadcastLimitBytes"
HOT_KEY_SETTING = "spark.wastetrail.hotKeyRows"

_DEFAULTS = {BROADCAST_LIMIT_SETTING: 64 * 1024 * 1024, HOT_KEY_SETTING: 1_000_000}
_HASHABLE_TYPES = (NumericType, StringType, TimestampType)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | Snapshot,
    on: Sequence[str],
    how: Literal["left", "inner", "left_semi", "left_anti"] = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a smaller lookup table.

    The lookup is materialised once and measured. If it fits the broadcast limit it is broadcast,
    which avoids shuffling ``df`` and makes skew harmless. Otherwise both sides are shuffled, with
    hot keys salted.
    """
    lookup_snapshot = _ensure_snapshot(lookup)
    join = join_null_safe if null_safe else DataFrame.join
    if is_broadcastable(lookup_snapshot) or df.isStreaming:
        return join(df, broadcast_if_small(lookup_snapshot), list(on), how)
    salted_df, salted_lookup = _salt_hot_keys(df, lookup_snapshot.rows, on)
    return join(salted_df, salted_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per join key ``on``."""

    rows: DataFrame | Snapshot
    on: Sequence[str]
    null_safe: bool = False


def join_lookups(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Materialise several lookups in parallel, then left join each one in order."""
    snapshot_tasks = (partial(_ensure_snapshot, lookup.rows) for lookup in lookups)
    for lookup, lookup_snapshot in zip(
        lookups, run_in_parallel(df.sparkSession, *snapshot_tasks)
    ):
        df = join_lookup(df, lookup_snapshot, lookup.on, null_safe=lookup.null_safe)
    return df


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join group aggregates onto each row. A window would put a whole group in one task."""
    return join_lookup(df, df.groupBy(*keys).agg(*aggregates), keys, null_safe=True)


def broadcast_if_small(lookup: DataFrame | Snapshot) -> DataFrame:
    """Hint a broadcast join if the lookup fits the broadcast limit, otherwise a sort-merge join.

    Suitable on its own for joins on unique IDs, where there is no skew.
    """
    lookup_snapshot = _ensure_snapshot(lookup)
    return lookup_snapshot.rows.hint(
        "broadcast" if is_broadcastable(lookup_snapshot) else "merge"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left key columns."""
    right_keys = {key: f"_right_{key}" for key in on}
    condition = F.expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def upsert_missing_values(
    existing_df: DataFrame, incoming_df: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Upsert into a key-value table, inserting new keys and filling nulls without overwriting.

    Adds ``action`` ('kept', 'filled' or 'inserted') and ``conflict``, which is true when an
    incoming value was ignored because it differs from the existing one.
    """
    old, new = F.col("_old"), F.col("_new")
    old_df = existing_df.select(
        key_col, F.col(value_col).alias("_old"), F.lit(True).alias("_stored")
    )
    merged_df = old_df.join(
        incoming_df.select(key_col, F.col(value_col).alias("_new")), key_col, "full"
    )
    action = (
        F.when(F.col("_stored").isNull(), "inserted")
        .when(old.isNull() & new.isNotNull(), "filled")
        .otherwise("kept")
    )
    return merged_df.select(
        key_col,
        F.coalesce(old, new).alias(value_col),
        action.alias("action"),
        F.coalesce(old != new, F.lit(False)).alias("conflict"),
    )


def _salt_hot_keys(
    df: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Spread each hot key's rows across salt buckets and replicate its lookup rows to each bucket.

    The salt is a hash of the row's values and partition ID. This spreads both a key concentrated
    in one partition and identical rows across many partitions. Unlike a random salt, it is
    deterministic across task retries.
    """
    # Cast the join keys, as equal values only hash the same if their types match.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in on)
    )
    hot_keys = broadcast_if_small(
        _find_hot_keys(df.select(key_hash), lookup.select(key_hash))
    )
    num_buckets = F.coalesce(F.col("_pieces").cast("int"), F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(hot_keys, key_hash == F.col("_key"), "left")
        return joined_df.select(*side_df.columns, salt.alias("_salt"))

    hashable_cols = [
        field.name for field in df.schema if isinstance(field.dataType, _HASHABLE_TYPES)
    ]
    bucket = F.when(
        num_buckets > 1,
        F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), num_buckets),
    )
    return (
        add_salt(df, bucket.otherwise(0).cast("int")),
        add_salt(lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1))),
    )


def _find_hot_keys(row_keys: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return the keys whose join output is too large for one task, with their salt bucket counts."""
    num_rows = F.count_if("is_row")
    num_matches = F.greatest(F.count_if(~F.col("is_row")), F.lit(1))
    num_buckets = F.least(
        F.ceil(num_rows / _get_int_setting(row_keys, HOT_KEY_SETTING) * num_matches),
        num_rows,
    )
    all_keys = row_keys.selectExpr("*", "true").union(
        lookup_keys.selectExpr("*", "false")
    )
    bucket_counts = (
        all_keys.toDF("_key", "is_row")
        .groupBy("_key")
        .agg(num_buckets.alias("_pieces"))
    )
    return bucket_counts.where(F.col("_pieces") > 1)


def _ensure_snapshot(lookup: DataFrame | Snapshot) -> Snapshot:
    return lookup if isinstance(lookup, Snapshot) else snapshot(lookup)


def is_broadcastable(lookup: Snapshot) -> bool:
    """Return whether the lookup's measured size is within the broadcast limit."""
    return lookup.size_bytes <= _get_int_setting(lookup.rows, BROADCAST_LIMIT_SETTING)


def exceeds_hot_key_threshold(df: DataFrame, row_count: int) -> bool:
    """Return whether a key with ``row_count`` rows is too large for a single task."""
    return row_count > _get_int_setting(df, HOT_KEY_SETTING)


def _get_int_setting(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))
