"""Helpers for passing input columns through an operator without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_row(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack all columns of ``rows`` into a struct named ``row`` and add ``extra_columns`` next to it."""
    aliased_columns = (column.alias(name) for name, column in extra_columns.items())
    return rows.select(F.struct("*").alias("row"), *aliased_columns)


def unpack_row(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Restore the columns packed by ``pack_row`` and add ``new_columns``, replacing same-named ones."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in names),
        *(column.alias(name) for name, column in new_columns.items()),
    )
