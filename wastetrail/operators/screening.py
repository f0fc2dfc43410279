"""Row validation filters that can account for every dropped or quarantined row."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.storage.scratch import materialise

KEPT = "kept"
QUARANTINED = "quarantined"


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def not_in_or_null(column: str, excluded: Iterable[Any]) -> Column:
    """Check that a column is not in ``excluded``. Unlike SQL's NOT IN, nulls pass."""
    return F.col(column).isNull() | ~F.col(column).isin(*excluded)


def row_as_json(*columns: str) -> Column:
    """Serialise a rejected row to the JSON format shared by all quarantine tables."""
    return F.to_json(F.struct(*columns or ["*"]), {"ignoreNullFields": "false"})


@dataclass(frozen=True)
class RowValidator:
    """Validates rows against ordered checks. A check that evaluates to null fails.

    Each check is keyed by its failure reason. Rows failing a ``drop_unless`` check are dropped as
    out of scope. Rows failing a ``quarantine_unless`` check are quarantined for review as bad data.
    """

    rows: DataFrame
    drop_unless: Mapping[str, Column] = field(default_factory=dict)
    quarantine_unless: Mapping[str, Column] = field(default_factory=dict)

    def kept(self) -> DataFrame:
        return self.rows.where(
            _all_checks_pass(self.drop_unless)
            & _all_checks_pass(self.quarantine_unless)
        )

    def flagged(self, *record_cols: str) -> DataFrame:
        """Return the in-scope rows with ``reason`` and ``record`` columns, both null for valid rows.

        ``record`` holds ``record_cols`` as JSON, or all columns if none are given.
        """
        reason = _first_failed_check(self.quarantine_unless)
        record = F.when(reason.isNotNull(), row_as_json(*record_cols)).alias("record")
        in_scope_df = self.rows.where(_all_checks_pass(self.drop_unless))
        return in_scope_df.select("*", reason.alias("reason"), record)

    def quarantined(self, stage: str, *locator_cols: str) -> DataFrame:
        """Return invalid rows as stage, reason, record and the ``locator_cols`` that locate them."""
        return _build_quarantine(self.flagged(), stage, locator_cols)

    def with_fate(self) -> DataFrame:
        """Add a ``fate`` column: the first failed ``drop_unless`` check, 'quarantined' or 'kept'."""
        in_scope_status = F.when(
            _all_checks_pass(self.quarantine_unless), KEPT
        ).otherwise(QUARANTINED)
        return self.rows.withColumn(
            "fate", F.coalesce(_first_failed_check(self.drop_unless), in_scope_status)
        )


def split_valid_and_quarantined(
    flagged_df: DataFrame, stage: str, *locator_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Materialise flagged rows once and split them into valid rows and quarantine records."""
    stored_df = materialise(flagged_df)
    valid_df = stored_df.where("reason IS NULL").drop("reason", "record")
    return valid_df, _build_quarantine(stored_df, stage, locator_cols)


def _build_quarantine(
    flagged_df: DataFrame, stage: str, locator_cols: Iterable[str]
) -> DataFrame:
    invalid_df = flagged_df.where("reason IS NOT NULL")
    return invalid_df.select(
        F.lit(stage).alias("stage"), "reason", "record", *locator_cols
    )


def _all_checks_pass(checks: Mapping[str, Column]) -> Column:
    return reduce(operator.and_, checks.values(), F.lit(True))


def _first_failed_check(checks: Mapping[str, Column]) -> Column:
    failures = [
        F.when(~condition.eqNullSafe(True), name) for name, condition in checks.items()
    ]
    return F.coalesce(*failures, F.lit(None).cast("string"))
