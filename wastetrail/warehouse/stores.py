"""Storage backends for the warehouse: Parquet on shared storage, or a relational database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wastetrail.storage.workspace import Workspace
from wastetrail.warehouse.model import FIELDS, PRIMARY_KEYS, TABLES, get_foreign_keys

# Maps Spark types to SQL types supported by both MySQL and PostgreSQL.
_SQL_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "timestamp": "TIMESTAMP DEFAULT CURRENT_TIMESTAMP",
}


class Store(Protocol):
    """Storage interface used by the load and export steps."""

    def drop(self, table: str) -> None:
        """Drop a table if it exists."""

    def load(self, table: str, df: DataFrame) -> None:
        """Create a table and populate it atomically."""

    def read(self, table: str) -> DataFrame:
        """Read a loaded table."""


@dataclass(frozen=True)
class ParquetStore:
    """Store backed by Parquet tables in a workspace. This backend scales with the cluster."""

    workspace: Workspace

    @classmethod
    def within(cls, workspace: Workspace) -> ParquetStore:
        """Return a job's default store, in a child workspace separate from its other output."""
        return cls(workspace.child("database"))

    def drop(self, table: str) -> None:
        self.workspace.table(table).drop()

    def load(self, table: str, df: DataFrame) -> None:
        self.workspace.table(table).replace(df)

    def read(self, table: str) -> DataFrame:
        return self.workspace.read(table)


@dataclass(frozen=True)
class JdbcStore:
    """Store backed by MySQL or PostgreSQL, where the database enforces the schema constraints.

    ``properties`` are JDBC connection properties, such as user and password. The database's JDBC
    driver must be on Spark's classpath.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections_per_table: int = 8

    def drop(self, table: str) -> None:
        self.execute(f"DROP TABLE IF EXISTS {table}")

    def load(self, table: str, df: DataFrame) -> None:
        """Write to a staging table from the executors, then copy to the target in one statement.

        Each task commits independently, so a retried task may commit twice. Rows are unique by
        primary key, so SELECT DISTINCT removes only those duplicates.
        """
        staging_table = f"staging_{uuid4().hex}"
        self.execute(build_create_statement(table, staging_name=staging_table))
        try:
            self.append(staging_table, df)
            self.execute(build_create_statement(table))
            self.execute(f"INSERT INTO {table} SELECT DISTINCT * FROM {staging_table}")
        finally:
            self.drop(staging_table)

    def read(self, table: str) -> DataFrame:
        """Read a table, using a range-partitioned parallel read if it has a surrogate key."""
        primary_key = PRIMARY_KEYS[table]
        reader = self.spark.read
        properties = dict(self.properties)
        if FIELDS[primary_key].data_type != "bigint":
            return reader.jdbc(self.url, table, properties=properties)
        max_key_query = (
            f"(SELECT COALESCE(MAX({primary_key}), 1) AS last_key FROM {table}) bounds"
        )
        max_key = self.spark.read.jdbc(
            self.url, max_key_query, properties=properties
        ).first()[0]
        num_partitions = self.connections_per_table
        return reader.jdbc(
            self.url,
            table,
            primary_key,
            1,
            int(max_key),
            num_partitions,
            properties=properties,
        )

    def append(self, table: str, df: DataFrame) -> None:
        writer = df.repartition(self.connections_per_table).write
        writer.jdbc(self.url, table, "append", dict(self.properties))

    def execute(self, statement: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.createStatement().execute(statement)
        finally:
            connection.close()


def build_create_statement(table: str, staging_name: str | None = None) -> str:
    """Build a table's DDL or, given ``staging_name``, a staging copy's without key constraints."""
    definitions = []
    for column in (*TABLES[table], "created_at"):
        field_spec = FIELDS[column]
        sql_type = _SQL_TYPES.get(
            field_spec.data_type, f"VARCHAR({field_spec.max_length})"
        )
        definitions.append(
            f"{column} {sql_type}{' NOT NULL' if field_spec.required else ''}"
        )
    if staging_name is None:
        definitions.append(f"PRIMARY KEY ({PRIMARY_KEYS[table]})")
        definitions += [
            f"FOREIGN KEY ({key}) REFERENCES {parent} ({key}) ON DELETE CASCADE ON UPDATE CASCADE"
            for key, parent in get_foreign_keys(table).items()
        ]
    return f"CREATE TABLE {staging_name or table} ({', '.join(definitions)})"


def register_views(store: Store) -> None:
    """Register each loaded table as a temporary view of the same name for ``spark.sql``."""
    for table in TABLES:
        store.read(table).createOrReplaceTempView(table)
