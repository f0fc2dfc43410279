"""Imputation of modern classes for the legacy US class that combined landfills and impoundments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.functions.numbers import to_decimal_kg
from wastetrail.operators.fallback import FallbackLevels, vote_with_fallback
from wastetrail.operators.joins import Lookup, join_lookups
from wastetrail.operators.ranking import first_per_key
from wastetrail.operators.screening import RowValidator, all_not_null
from wastetrail.registers import TRI
from wastetrail.storage.scratch import materialise
from wastetrail.storage.workspace import StageOutput

LEGACY_CLASS = "landfill_or_impoundment"
MODERN_CLASSES = (
    "impoundment",
    "impoundment_rcra",
    "impoundment_other",
    "landfill_other",
    "landfill_rcra",
)

# Modern records from this year onward form the holdout set for evaluating imputation methods.
FIRST_HOLDOUT_YEAR = 2012

_CLASS = "national_transfer_class_name"
_FACILITY = "national_facility_id"
_SECTOR = "national_sector_code"
_SUBSTANCE = "national_substance_id"


def filter_legacy_records(records: DataFrame) -> DataFrame:
    """Return the US records that still have the legacy class."""
    return records.where(
        (F.col("country") == TRI.country) & (F.col(_CLASS) == LEGACY_CLASS)
    )


def filter_modern_records(records: DataFrame) -> DataFrame:
    """Return the US records that have a sector and one of the modern classes."""
    is_modern = F.col(_CLASS).isin(*MODERN_CLASSES)
    return records.where(
        (F.col("country") == TRI.country) & is_modern & all_not_null(_SECTOR)
    )


def build_imputation_evidence(
    records: DataFrame, tie_break: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Return the earliest record per modern class, facility, sector and substance.

    The earliest record is closest in time to the legacy class, so it is the most informative.
    """
    keys = [_CLASS, _FACILITY, _SECTOR, _SUBSTANCE]
    order_by = ["reporting_year", *tie_break]
    modern_records = filter_modern_records(records).select(
        *keys, *order_by, "transfer_amount_kg"
    )
    return first_per_key(modern_records, keys, order_by)


def with_imputed_class(targets: DataFrame, evidence: DataFrame) -> DataFrame:
    """Add ``imputed_class`` and its ``evidence_level``; both are null if there is no evidence.

    Fallback levels, from most to least specific: 7, same substance and facility; 6 to 2, same
    substance and sector prefix of that length; 1, same substance; 0, same facility; -1, any record.
    Facility levels are computed separately from the others, whose key cardinality is bounded by
    the code lists.
    """
    evidence = materialise(
        evidence.select(_CLASS, _FACILITY, _SECTOR, _SUBSTANCE, "transfer_amount_kg")
    )
    sector = F.col(_SECTOR).cast("string")
    prefix_levels = {
        digits: [_SUBSTANCE, sector.substr(1, digits)] for digits in range(2, 7)
    }
    sector_levels = {**prefix_levels, 1: [_SUBSTANCE], -1: []}
    facility_levels = {7: [_SUBSTANCE, _FACILITY], 0: [_FACILITY]}

    def build_vote_lookup(
        name: str, join_keys: Sequence[str], levels: FallbackLevels
    ) -> Lookup:
        votes = vote_with_fallback(
            targets, evidence, join_keys, levels, _CLASS, to_decimal_kg()
        )
        return Lookup(votes.withColumnRenamed("vote", name), join_keys)

    with_votes = join_lookups(
        targets,
        build_vote_lookup("sector_vote", [_SUBSTANCE, _SECTOR], sector_levels),
        build_vote_lookup("facility_vote", [_SUBSTANCE, _FACILITY], facility_levels),
    )
    best_vote = F.greatest("sector_vote", "facility_vote")
    return with_votes.select(
        *targets.columns,
        best_vote["level"].alias("evidence_level"),
        best_vote["label"].alias("imputed_class"),
    )


def impute_legacy_records(records: DataFrame) -> StageOutput:
    """Impute a modern class for each staged legacy-class record that has a sector."""
    columns = [
        "line_id",
        "reporting_year",
        _FACILITY,
        _SECTOR,
        _SUBSTANCE,
        "transfer_amount_kg",
    ]
    legacy_records = filter_legacy_records(records).select(*columns)
    imputed = with_imputed_class(legacy_records, build_imputation_evidence(records))
    rules = {
        "no_sector": all_not_null(_SECTOR),
        "no_evidence": all_not_null("imputed_class"),
    }
    quarantine = RowValidator(imputed, quarantine_unless=rules).quarantined("impute")
    return StageOutput(
        "imputed_classes", imputed.where(all_not_null(_SECTOR)), quarantine
    )
