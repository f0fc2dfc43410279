"""Aggregation of US TRI transfers into yearly totals in kilograms, with reliability scores."""

from __future__ import annotations

from dataclasses import replace
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.configuration import DEFAULTS, TriSettings
from wastetrail.functions.codes import translate
from wastetrail.functions.numbers import rounded_ratio, unit_factor
from wastetrail.functions.text import strip_leading_zeros
from wastetrail.harmonise.tri_cells import unpivot_transfers
from wastetrail.operators.exact_sums import add_up_parts, explode_decimal_parts
from wastetrail.operators.screening import RowValidator, all_not_null
from wastetrail.operators.spreading import plan_yearly_partitions
from wastetrail.storage.workspace import StageOutput

UNKNOWN_SCORE = 5

REPORT_KEY = (
    "reporting_year",
    "national_facility_id",
    "national_sector_code",
    "national_substance_id",
    "national_substance_name",
)

_SUM_COLUMNS = ("kg", "scored_kg", "cells", "scores", "squares")
_RESULT_COLUMNS = ("transfer_amount_kg", "reliability_score", "copies")
# Column name prefix for the sums and results of an earlier release.
_EARLIER_PREFIX = "earlier_"


def amount_in_kg(settings: TriSettings = DEFAULTS.tri) -> Column:
    """Convert the ``digits`` of a decimal part to exact kilograms, or null for unknown units."""
    return F.col("digits") * unit_factor(F.lower("units"), settings.kg_per_unit)


def yearly_totals(
    reports: DataFrame,
    settings: TriSettings = DEFAULTS.tri,
    earlier: Column | None = None,
) -> StageOutput:
    """Sum the transfers per year, facility, sector, substance and class.

    The score is the mass-weighted mean, or the unweighted mean where the masses sum to zero. Both
    results are rounded half-even from exact decimals. Leading zeros are stripped from the substance
    id only after aggregation, so ids that differ in padding remain separate rows. The totals are
    partitioned by year, unless a facility is a hot key, in which case ``rebalance`` is set.

    If the ``earlier`` predicate is given, each row also has the results for the matching reports.
    """
    kg = amount_in_kg(settings)
    score = translate("basis", settings.basis_scores, UNKNOWN_SCORE)
    is_first_part = (F.col("part_no") == 0).cast("int")
    amounts = {"kg": kg, "scored_kg": kg * score.cast("decimal(2,0)")}
    counts = {
        "cells": is_first_part,
        "scores": is_first_part * score,
        "squares": is_first_part * score * score,
    }
    results, prefixes = _results(), [""]
    if earlier is not None:
        amounts = amounts | _build_earlier_terms(amounts)
        counts = counts | _build_earlier_terms(counts)
        results, prefixes = results | _results(_EARLIER_PREFIX), ["", _EARLIER_PREFIX]

    def finalise_total(
        kg: Decimal, scored_kg: Decimal, cells: int, scores: int, squares: int
    ) -> tuple:
        if not cells:
            return None, None, None
        mean = round(
            min(max(scored_kg / kg, -(2**31)), 2**31) if kg else Decimal(scores) / cells
        )
        rounded_kg = float(kg.quantize(Decimal("0.01"), ROUND_HALF_EVEN))
        return rounded_kg, mean if abs(mean) < 2**31 else None, cells

    def compute_results_in_python(**sums: Decimal | int) -> tuple:
        release_results = (
            finalise_total(*(sums[prefix + name] for name in _SUM_COLUMNS))
            for prefix in prefixes
        )
        return sum(release_results, ())

    # Each group has few cells, so partial aggregation before the shuffle would only widen the rows.
    partition_plan = plan_yearly_partitions(
        reports, "reporting_year", "national_facility_id", weight=len(prefixes)
    )
    # Aggregate invalid transfers as separate groups to avoid another scan of the wide reports.
    validator = validate_transfers(reports, settings, earlier=earlier)
    flagged = validator.flagged(
        *(name for name in validator.rows.columns if name != "is_earlier")
    )
    totals = add_up_parts(
        partition_plan.gather(explode_decimal_parts(flagged, "amount_text")),
        ["slice", *REPORT_KEY, "national_transfer_class_name", "reason", "record"],
        amounts,
        counts,
        results,
        results_in_python=compute_results_in_python,
    )
    earlier_results = [name for name in results if name not in _RESULT_COLUMNS]
    valid_totals = totals.where("reason IS NULL").select(
        "reporting_year",
        "national_facility_id",
        "national_sector_code",
        F.col("national_substance_id").alias("reported_substance_id"),
        "national_substance_name",
        "national_transfer_class_name",
        strip_leading_zeros("national_substance_id").alias("national_substance_id"),
        "transfer_amount_kg",
        "reliability_score",
        *earlier_results,
    )
    invalid_totals = totals.where("reason IS NOT NULL")
    quarantine = invalid_totals.selectExpr(
        "'harmonise' AS stage", "reason", "record", "copies", *earlier_results
    )
    return StageOutput(
        "tri_totals", valid_totals, quarantine, rebalance=not partition_plan.are_even
    )


def compute_release_totals(reports: DataFrame, earlier: Column) -> list[StageOutput]:
    """Compute ``yearly_totals`` for the reports matching ``earlier`` and for all, in one pass."""
    combined = yearly_totals(reports, earlier=earlier)

    def select_current(totals: DataFrame) -> DataFrame:
        return totals.drop(*(_EARLIER_PREFIX + name for name in _RESULT_COLUMNS))

    def select_earlier(totals: DataFrame) -> DataFrame:
        overrides = {
            name: F.col(_EARLIER_PREFIX + name)
            for name in _RESULT_COLUMNS
            if name in totals.columns
        }
        return select_current(
            totals.where(all_not_null(_EARLIER_PREFIX + "copies")).withColumns(
                overrides
            )
        )

    return [
        replace(
            combined,
            rows=select_release(combined.rows),
            quarantine=select_release(combined.quarantine),
        )
        for select_release in (select_earlier, select_current)
    ]


def validate_transfers(
    reports: DataFrame,
    settings: TriSettings = DEFAULTS.tri,
    carry: tuple[str, ...] = (),
    earlier: Column | None = None,
) -> RowValidator:
    """Validate the unpivoted transfers, dropping null keys and quarantining unknown units.

    Units are matched case-insensitively but are not trimmed.
    """
    passthrough_columns = [*carry, "source_file", *REPORT_KEY, "units"]
    return RowValidator(
        unpivot_transfers(reports, passthrough_columns, settings, earlier),
        drop_unless={"null_key": all_not_null(*REPORT_KEY)},
        quarantine_unless={
            "unknown_units": F.lower("units").isin(*settings.kg_per_unit)
        },
    )


def _build_earlier_terms(terms: dict[str, Column]) -> dict[str, Column]:
    return {
        _EARLIER_PREFIX + name: F.when(F.col("is_earlier"), term)
        for name, term in terms.items()
    }


def _results(prefix: str = "") -> dict[str, Column]:
    """Build the result columns of a total from the sum columns with the same ``prefix``."""
    kg, scored_kg, cells, scores, squares = (prefix + name for name in _SUM_COLUMNS)
    # In most groups all cells have the same score, so the expensive exact division can be skipped.
    has_mixed_scores = F.expr(
        f"{squares} > {scores} * ({scores} DIV greatest({cells}, 1))"
    )
    weighted_score = F.when(has_mixed_scores, rounded_ratio(scored_kg, kg))
    mean_score = F.coalesce(weighted_score, F.rint(F.try_divide(scores, cells)))
    return {
        f"{prefix}transfer_amount_kg": F.bround(kg, 2).cast("double"),
        f"{prefix}reliability_score": mean_score.try_cast("int"),
        f"{prefix}copies": F.col(cells),
    }
