"""Dump the loaded tables as an SQL script that restores them into a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.operators.reshape import union_by_name
from wastetrail.storage.table import FileFormat
from wastetrail.storage.workspace import Workspace
from wastetrail.warehouse.model import FIELDS, PRIMARY_KEYS, TABLES
from wastetrail.warehouse.stores import Store, build_create_statement

SCRIPT_FOLDER = "database_script"

# Insert order. Parent tables come before their children to satisfy foreign keys.
SCRIPT_TABLE_ORDER = (
    "generic_sector",
    "generic_substance",
    "generic_transfer_class",
    "national_sector",
    "national_substance",
    "national_transfer_class",
    "chemical_in_category",
    "national_generic_sector",
    "national_generic_substance",
    "national_generic_transfer_class",
    "generic_substance_chemical_in_category",
    "facility",
    "register_system",
    "transfer_record",
)


def build_insert_statements(store: Store) -> DataFrame:
    """Return table_no, table_name, row_key and a standard SQL INSERT for every loaded row."""
    return union_by_name(
        store.read(table).selectExpr(
            f"{table_no} AS table_no",
            f"'{table}' AS table_name",
            f"string({PRIMARY_KEYS[table]}) AS row_key",
            f"{_insert_statement_expr(table)} AS statement",
        )
        for table_no, table in enumerate(SCRIPT_TABLE_ORDER, start=1)
    )


def _insert_statement_expr(table: str) -> str:
    columns = ", ".join(TABLES[table])
    values = ", ".join(map(_sql_literal_expr, TABLES[table]))
    return f"'INSERT INTO {table} ({columns}) VALUES (' || concat_ws(', ', {values}) || ');'"


def _sql_literal_expr(column: str) -> str:
    """Return Spark SQL that formats a column as a standard SQL literal, escaping only quotes."""
    quote = "chr(39)"
    quoted = f"{quote} || replace({column}, {quote}, repeat({quote}, 2)) || {quote}"
    literal = quoted if FIELDS[column].data_type == "string" else f"string({column})"
    return f"coalesce({literal}, 'NULL')"


def write_script(statements: DataFrame, workspace: Workspace) -> None:
    """Overwrite the script, a set of UTF-8 text files to be run in path order.

    Partition step=00 contains the DDL, and each later partition populates one table. Files within
    a step are independent of each other.
    """
    ddl = "\n".join(f"{build_create_statement(table)};" for table in SCRIPT_TABLE_ORDER)
    ddl_df = workspace.spark.range(1).select(F.lit(0), F.lit(ddl))
    lines = statements.select("table_no", "statement").union(ddl_df)
    script_table = workspace.table(
        SCRIPT_FOLDER, ["step"], file_format=FileFormat("text"), rebalance=False
    )
    script_table.replace(
        lines.select("statement", F.format_string("%02d", "table_no").alias("step"))
    )
