"""Harmonisation of the US TRI reports across all reporting years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.configuration import DEFAULTS, TriSettings
from wastetrail.harmonise.cas_lookup import resolve_cas_numbers
from wastetrail.harmonise.legacy_class import (
    LEGACY_CLASS,
    build_imputation_evidence,
    with_imputed_class,
)
from wastetrail.harmonise.tri_totals import yearly_totals
from wastetrail.operators.joins import join_lookup
from wastetrail.operators.reshape import union_by_name
from wastetrail.operators.screening import RowValidator, all_not_null
from wastetrail.parallel import run_in_parallel
from wastetrail.registers import RECORD_COLUMNS, TRI
from wastetrail.standardise.vintages import get_sector_successors, with_current_sector
from wastetrail.storage.scratch import Snapshot, materialise, snapshot
from wastetrail.storage.workspace import StageOutput

TABLE = "tri_records"

_CLASS = "national_transfer_class_name"

# Break ties between totals that share a key after sector mapping and removal of id padding.
_TIE_BREAK_COLUMNS = (
    "national_substance_name",
    "reported_sector_code",
    "reported_substance_id",
)


def harmonise_tri(
    reports: DataFrame,
    registry: DataFrame,
    concordance: DataFrame,
    settings: TriSettings = DEFAULTS.tri,
    precomputed_totals: StageOutput | None = None,
    precomputed_successors: Snapshot | None = None,
) -> StageOutput:
    """Convert yearly totals to the common record schema.

    Adds CAS numbers, maps sectors to their current codes and replaces the legacy transfer class
    with an imputed one. Rows that end up with the same key are not merged, so amounts and scores
    do not change after aggregation. Pass the results of ``yearly_totals`` or
    ``get_sector_successors`` to avoid recomputing them.
    """
    spark = reports.sparkSession
    totals_output, successors = run_in_parallel(
        spark,
        lambda: precomputed_totals or yearly_totals(reports, settings),
        lambda: precomputed_successors
        or get_sector_successors(concordance, TRI.classification),
    )
    totals = totals_output.rows.withColumns(
        {
            "country": F.lit(TRI.country),
            "reported_sector_code": F.col("national_sector_code"),
        }
    )
    totals = with_current_sector(totals, successors)
    is_legacy = F.col(_CLASS) == LEGACY_CLASS

    def impute_legacy_class() -> DataFrame:
        # Materialise what is read twice: the targets by both imputation votes, and the result by
        # the records and the quarantine.
        targets = materialise(totals.where(is_legacy))
        return materialise(
            with_imputed_class(
                targets, build_imputation_evidence(totals, _TIE_BREAK_COLUMNS)
            )
        )

    cas_lookup, imputed = run_in_parallel(
        spark,
        lambda: snapshot(resolve_cas_numbers(totals, registry)),
        impute_legacy_class,
    )

    validator = RowValidator(
        imputed, quarantine_unless={"no_evidence": all_not_null("imputed_class")}
    )
    reclassified = (
        validator.kept()
        .withColumn(_CLASS, F.col("imputed_class"))
        .select(*totals.columns)
    )
    classified = totals.where(~is_legacy).unionByName(reclassified)
    records = join_lookup(classified, cas_lookup, ["national_substance_id"]).select(
        *RECORD_COLUMNS
    )
    return StageOutput(
        TABLE,
        records,
        union_by_name(
            [
                totals_output.quarantine,
                validator.quarantined("impute").withColumn("copies", F.lit(1)),
            ]
        ),
        partition_by=["reporting_year"],
        rebalance=totals_output.rebalance,
        side_tables={"tri_cas_lookup": cas_lookup.rows},
    )
