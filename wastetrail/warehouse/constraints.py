"""Validate tables against their primary key, not-null, foreign key and length constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.operators.joins import join_lookup
from wastetrail.operators.numbering import find_duplicate_ids
from wastetrail.operators.reshape import union_by_name
from wastetrail.storage.scratch import Snapshot, snapshot
from wastetrail.warehouse.model import (
    FACT_TABLE,
    FIELDS,
    PRIMARY_KEYS,
    TABLES,
    get_references,
)


def list_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table, row key, column and violated rule."""
    invalid_rows = union_by_name(
        df.where("violations <> ''").selectExpr(
            f"'{table}' AS table_name",
            f"string({PRIMARY_KEYS[table]}) AS row_key",
            "violations",
        )
        for table, df in with_violations(tables).items()
    )
    return (
        invalid_rows.withColumn("breach", F.explode(F.split("violations", ", ")))
        .selectExpr(
            "table_name",
            "row_key",
            "split_part(breach, ' ', 2) AS column_name",
            "split_part(breach, ' ', 1) AS rule",
        )
        .distinct()
    )


def with_violations(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add a ``violations`` column, such as 'null country, length register', empty for valid rows.

    The rules are 'null', 'length', 'duplicate' and 'orphan'. Joins are skipped entirely when there
    are no duplicate or orphan keys.
    """
    invalid_keys = snapshot(_find_duplicate_and_orphan_keys(tables))
    return {
        table: _validate_table(table, df, invalid_keys) for table, df in tables.items()
    }


def _find_duplicate_and_orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate primary keys, and foreign keys that are missing from their parent table.

    One aggregation covers all dimension keys and foreign keys, and combines hot keys map-side. The
    fact table's primary keys, by far the most numerous, are checked separately to avoid that shuffle.
    """

    def unpivot_keys(table: str) -> DataFrame:
        entries = [
            f"'{parent}', string({name}), 0"
            for name, parent in get_references(table).items()
        ]
        if table != FACT_TABLE:
            entries.append(f"'{table}', string({PRIMARY_KEYS[table]}), 1")
        stack_expr = (
            f"stack({len(entries)}, {', '.join(entries)}) AS (owner, value, held)"
        )
        return tables[table].selectExpr(stack_expr).where("value IS NOT NULL")

    grouped_keys = union_by_name(map(unpivot_keys, tables)).groupBy("owner", "value")
    key_counts = grouped_keys.agg(F.sum("held").alias("held"))
    duplicate_fact_keys = find_duplicate_ids(
        tables[FACT_TABLE], PRIMARY_KEYS[FACT_TABLE]
    ).selectExpr(
        f"'{FACT_TABLE}' AS owner",
        f"string({PRIMARY_KEYS[FACT_TABLE]}) AS value",
        "count AS held",
    )
    return key_counts.where("held <> 1").unionByName(duplicate_fact_keys)


def _validate_table(table: str, df: DataFrame, invalid_keys: Snapshot) -> DataFrame:
    checks = []
    for column in TABLES[table]:
        field = FIELDS[column]
        if field.required:
            checks.append((column, "null", f"{column} IS NULL"))
        if field.max_length:
            checks.append((column, "length", f"length({column}) > {field.max_length}"))
    if invalid_keys.row_count:
        for column, owner in {
            PRIMARY_KEYS[table]: table,
            **get_references(table),
        }.items():
            key_counts = invalid_keys.where(F.col("owner") == owner).select(
                f"try_cast(value AS {FIELDS[column].data_type}) AS {column}",
                f"held AS _{column}",
            )
            df = join_lookup(df, key_counts, [column])
        checks.append((PRIMARY_KEYS[table], "duplicate", f"_{PRIMARY_KEYS[table]} > 1"))
        checks += [
            (column, "orphan", f"_{column} = 0") for column in get_references(table)
        ]
    violation_exprs = ", ".join(
        f"if({condition}, '{rule} {column}', NULL)"
        for column, rule, condition in checks
    )
    return df.selectExpr(
        *TABLES[table], f"concat_ws(', ', {violation_exprs}) AS violations"
    )
