"""Per-key row selection, with map-side reduction so that hot keys shuffle few rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``. Null is a valid key, and nulls sort first."""
    return _select_row_per_key(rows, keys, order, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order``."""
    return _select_row_per_key(rows, keys, order, F.max_by)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based rank in ``rank_col``.

    Spark applies the limit both before and after the shuffle only if the filter directly follows
    the window function, so compute any group totals separately.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def top_n_rows(
    rows: DataFrame, order: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order``, with a 1-based rank in ``rank_col``."""
    entry = F.struct(
        F.struct(*order).alias("order"), F.struct(*rows.columns).alias("row")
    )
    top_df = rows.orderBy(*order).limit(n).agg(F.collect_list(entry).alias("entries"))
    ranked_df = top_df.select(F.posexplode(F.sort_array("entries")))
    return ranked_df.select((F.col("pos") + 1).alias(rank_col), "col.row.*")


def top_value_per_key(
    rows: DataFrame, keys: Sequence[str], value_col: str, score: Column | None = None
) -> DataFrame:
    """Return the value with the highest aggregate ``score`` per key; ties go to the smallest value.

    The default score is the row count, which gives the mode.
    """
    score = F.count("*") if score is None else score
    scored_df = rows.groupBy(*keys, value_col).agg(score.alias("_score"))
    return first_per_key(scored_df, keys, [-F.col("_score"), value_col]).drop("_score")


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_struct = F.struct(*(name for name in rows.columns if name not in keys))
    selected_df = rows.groupBy(*keys).agg(
        agg_func(non_key_struct, F.struct(*order)).alias("_row")
    )
    return selected_df.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )
