"""Read the input tables from a data folder."""

from __future__ import annotations

from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wastetrail.sources.schemas import SCHEMAS
from wastetrail.storage.files import HadoopFolder
from wastetrail.storage.table import Table

# Fail if the header doesn't match the schema or a value can't be parsed as its column's type.
_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, falling back to ``<name>.csv`` for manually maintained lists.

    Either may be a file or a folder. If neither exists, read the table ``<name>`` that another job
    has published in ``data_dir``.
    """
    reader = spark.read.schema(SCHEMAS[name])
    folder = HadoopFolder(spark, data_dir)
    if not folder.exists(f"{name}.parquet"):
        if folder.exists(f"{name}.csv"):
            return reader.options(**_CSV_OPTIONS).csv(f"{data_dir}/{name}.csv")
        if (published_table := Table(spark, f"{data_dir}/{name}")).exists():
            return published_table.read()
    return reader.parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class _InputTables:
    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        return cls(*(read_input(spark, data_dir, field.name) for field in fields(cls)))


@dataclass(frozen=True)
class RegisterReports(_InputTables):
    """The raw tables of the three registers."""

    tri_reports: DataFrame
    npri_reports: DataFrame
    npi_transfers: DataFrame
    npi_substances: DataFrame


@dataclass(frozen=True)
class CodeLists(_InputTables):
    """The reference tables that map national codes to generic ones."""

    sector_concordance: DataFrame
    class_crosswalk: DataFrame
    substance_crosswalk: DataFrame
    substance_registry: DataFrame
    category_members: DataFrame
