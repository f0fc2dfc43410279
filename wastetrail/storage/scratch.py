"""Persist intermediate results to the cluster's shared folder so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from wastetrail.storage.files import HadoopFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_scratch_tables: ContextVar[list[str]] = ContextVar(
    "scratch tables of the current scope"
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder shared by the cluster"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="wastetrail-")
        )
    return (configured_dir or context.getCheckpointDir()).rstrip("/")


def get_unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder, without creating it."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/wastetrail-{app_id}/{prefix}-{uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use for large results whose readers prune columns."""
    spark = df.sparkSession
    folder = get_unique_folder_path(spark, "scratch")
    df.write.parquet(folder)
    _scoped_scratch_tables.get([]).append(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that ``materialise`` created inside the block.

    Publish results before leaving the block: DataFrames created in it are invalid afterwards.
    """
    scratch_folders: list[str] = []
    token = _scoped_scratch_tables.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_tables.reset(token)
        for folder in scratch_folders:
            HadoopFolder(spark, folder).remove()


@dataclass(frozen=True)
class Snapshot:
    """A materialised DataFrame with its row count and estimated size."""

    rows: DataFrame
    row_count: int
    size_bytes: int

    def where(self, condition: Column | str) -> Snapshot:
        """Filter the rows, keeping the size statistics as upper bounds."""
        return replace(self, rows=self.rows.where(condition))

    def select(self, *expressions: str) -> Snapshot:
        """Select or rename columns, keeping the size statistics as upper bounds."""
        return replace(self, rows=self.rows.selectExpr(*expressions))


def snapshot(df: DataFrame) -> Snapshot:
    """Checkpoint ``df`` and collect size statistics in one pass. Use for lookups and summaries."""
    get_shared_folder(df.sparkSession)
    observation = Observation()
    return Snapshot(
        df.observe(observation, *_size_metrics(df)).checkpoint(), **observation.get
    )


def snapshot_from_stored(stored_df: DataFrame) -> Snapshot:
    """Collect size statistics for an already stored DataFrame, without rewriting it."""
    return Snapshot(stored_df, *stored_df.agg(*_size_metrics(stored_df)).first())


def _size_metrics(df: DataFrame) -> list[Column]:
    size_bytes = F.expr(f"coalesce(sum({_row_size_sql(df.schema)}), 0) AS size_bytes")
    return [F.expr("count(1) AS row_count"), size_bytes]


def _row_size_sql(schema: StructType) -> str:
    """Build SQL estimating in-memory row size: header, 8 bytes per field and variable-length data."""
    terms = [f"{16 + 8 * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length(`{field.name}`) + 8, 0)")
        elif not isinstance(field.dataType, AtomicType):
            terms.append(f"coalesce(octet_length(to_json(`{field.name}`)) * 4, 0)")
    return " + ".join(terms)
