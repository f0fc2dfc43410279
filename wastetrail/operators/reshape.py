"""Helpers to union, pivot, unpivot and densify DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wastetrail.functions.text import as_column


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_tag(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Like ``union_by_name``, but prepend a column ``tag_col`` with each row's source name."""
    return union_by_name(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def column_pairs_to_structs(
    pairs: Mapping[str, str], field_names: tuple[str, str, str]
) -> Column:
    """Build an array with one struct per column pair: the first column's name and both values.

    Pass the result to ``inline`` to unpivot the pairs in a single scan.
    """
    name_field, first_field, second_field = field_names
    struct_exprs = (
        f"struct('{first}' AS {name_field}, `{first}` AS {first_field}, `{second}` AS {second_field})"
        for first, second in pairs.items()
    )
    return F.expr(f"array({', '.join(struct_exprs)})")


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    aliases: Mapping[Any, str],
    value: Column | str,
) -> DataFrame:
    """Sum ``value`` per key into one column per pivot value in ``aliases``; null if no rows match."""
    value, pivot_col = as_column(value), as_column(pivot_col)
    sum_exprs = [
        F.sum(F.when(pivot_col == pivot_value, value)).alias(name)
        for pivot_value, name in aliases.items()
    ]
    return df.groupBy(*keys).agg(*sum_exprs)


def complete_grid(
    df: DataFrame, long_axis: str, short_axis: str, values: Sequence[Any] | None = None
) -> DataFrame:
    """Return one row per combination of two axis columns, with nulls where ``df`` has no match.

    ``long_axis`` uses all of its distinct values. ``short_axis`` uses ``values`` if given, otherwise
    its distinct values, in which case the caller must ensure low cardinality (e.g. a top ten).
    """
    short_values = (
        df.agg(F.collect_set(short_axis)).scalar()
        if values is None
        else F.lit(list(values))
    )
    axes_df = df.select(long_axis).distinct().withColumn(short_axis, short_values)
    grid_df = axes_df.withColumn(short_axis, F.explode(short_axis))
    return grid_df.join(df, [long_axis, short_axis], "left")


def fill_backward(
    df: DataFrame, keys: Sequence[str], order: str, column: str
) -> DataFrame:
    """Backfill nulls with the next non-null value for the same key.

    Intended for small tables such as code lists, since each key is sorted in a single task.
    """
    # A preceding frame in descending order takes one pass; a following frame would rescan the group.
    window = Window.partitionBy(*keys).orderBy(F.desc(order))
    next_non_null = F.last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn(column, next_non_null)
