"""Helpers for reading and creating the jobs' input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def create_literal_table(
    spark: SparkSession, column_names: Sequence[str], rows: Iterable[tuple]
) -> DataFrame:
    """Create a small config table whose rows are inlined in the query plan as literals."""
    return spark.tvf.inline(
        F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    ).toDF(*column_names)
