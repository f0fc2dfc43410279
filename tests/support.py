"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from dataclasses import fields
from datetime import UTC, datetime, timedelta
from io import StringIO
from itertools import count
from pathlib import Path
from tempfile import mkdtemp
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wastetrail import sql
from wastetrail.sources.inputs import CodeLists
from wastetrail.sources.schemas import SCHEMAS
from wastetrail.storage.table import Table

START = datetime(2020, 6, 1, tzinfo=UTC)

_ORDINAL_COLUMNS = (
    "line_id",
    "line_no",
    "entry_no",
    "file_id",
    "record_id",
    "document_id",
)


def day(offset: float) -> datetime:
    return START + timedelta(days=offset)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def table(
    spark: SparkSession, name: str, rows: Iterable[Mapping[str, Any]], **defaults: Any
) -> DataFrame:
    """Create a DataFrame with the schema of the input table ``name``.

    Missing values come from ``defaults``. Failing that, ordinal columns auto-increment,
    ``landed_at`` and ``fetched_at`` are ``START``, and all other columns are null.
    """
    return create_df(
        spark,
        SCHEMAS[name],
        _fill_defaults(name, ({**defaults, **row} for row in rows)),
    )


def create_data_dir(parent: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write all input tables as Parquet to a new directory and return its path.

    Missing values are filled as in ``table``. Omitted tables are written empty.
    """
    data_dir = mkdtemp(dir=parent)
    for name, schema in SCHEMAS.items():
        rows = _fill_defaults(name, tables.get(name, []))
        pq.write_table(_to_arrow_table(schema, rows), f"{data_dir}/{name}.parquet")
    return data_dir


def _to_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def _fill_defaults(name: str, rows: Iterable[Mapping[str, Any]]) -> Iterator[tuple]:
    columns = StructType.fromDDL(SCHEMAS[name]).names
    for row_number, row in enumerate(rows, start=1):
        assert set(row) <= set(
            columns
        ), f"{name} has no column {set(row) - set(columns)}"
        timestamps = {"landed_at": START, "fetched_at": START}
        values = dict.fromkeys(_ORDINAL_COLUMNS, row_number) | timestamps | dict(row)
        yield tuple(values.get(column) for column in columns)


def make_code_lists(spark: SparkSession, **overrides: DataFrame) -> CodeLists:
    """Build ``CodeLists``, using an empty table for each list not in ``overrides``."""
    empty_tables = {
        field.name: table(spark, field.name, []) for field in fields(CodeLists)
    }
    return CodeLists(**empty_tables | overrides)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, including adaptive execution changes."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


class SimulatedInterruption(Exception):
    """Raised to simulate a job being interrupted mid-run."""


@contextmanager
def stopped_before_publishing(table_name: str, after: int = 0) -> Iterator[None]:
    """Inject a failure between writing a table's files and committing them.

    The first ``after`` commits to the table succeed. The ``with`` block is expected to raise.
    """
    original_commit = Table._commit
    commit_counter = count()

    def failing_commit(target: Table, *args: Any) -> None:
        if target.path.endswith(table_name) and next(commit_counter) == after:
            raise SimulatedInterruption(table_name)
        original_commit(target, *args)

    with patch.object(Table, "_commit", failing_commit):
        with pytest.raises(
            (SimulatedInterruption, StreamingQueryException), match=table_name
        ):
            yield


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two sorted lists of rows are equal within floating-point tolerance."""
    for got, wanted in zip(actual, expected):
        assert all(map(_values_match, got, wanted)), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, name: str, data_dir: str) -> int:
    """Assert that the schema and rows match SQL statement ``name``, and return the row count."""
    expected = run_sql(sql.statement(name), data_dir)
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} {_get_column_types(expected)}"
    assert_same_rows(_sorted_rows(actual), _sorted_rows(expected))
    return len(actual)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def _normalise_type(data_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us", "UTC") if pa.types.is_timestamp(data_type) else data_type


def _get_column_types(rows: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(_normalise_type(field.type))) for field in rows.schema]


def _sorted_rows(rows: pa.Table) -> list[tuple]:
    columns = [
        column.cast(_normalise_type(column.type)).to_pylist() for column in rows.columns
    ]
    return sorted(zip(*columns), key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (0,)
    return (1, float(f"{value:.11g}") if isinstance(value, float) else value)


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted
