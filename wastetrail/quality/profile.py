"""Column-level data profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructField


def profile_columns(df: DataFrame) -> DataFrame:
    """Return total, non-null and exact distinct counts per column, plus min and max if numeric."""
    return df.selectExpr(
        f"inline(array({', '.join(map(_build_profile_sql, df.schema))}))"
    )


def _build_profile_sql(field: StructField) -> str:
    column = f"`{field.name}`"
    numeric_expr = column if isinstance(field.dataType, NumericType) else "NULL"
    return f"""struct(
        '{field.name}' AS column_name,
        count(1) AS total_rows,
        count({column}) AS non_null_rows,
        count(DISTINCT {column}) AS distinct_values,
        min(double({numeric_expr})) AS min_value,
        max(double({numeric_expr})) AS max_value)"""
