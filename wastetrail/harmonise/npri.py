"""Harmonisation of the Canadian transfer and disposal reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wastetrail.configuration import DEFAULTS, NpriSettings
from wastetrail.functions.cas import repair_cas
from wastetrail.functions.codes import translate
from wastetrail.functions.numbers import rounded_product, unit_factor
from wastetrail.operators.joins import join_lookup
from wastetrail.operators.screening import RowValidator, all_not_null, not_in_or_null
from wastetrail.parallel import run_in_parallel
from wastetrail.registers import NPRI, RECORD_COLUMNS
from wastetrail.standardise.vintages import get_sector_successors, with_current_sector
from wastetrail.storage.scratch import Snapshot, snapshot_from_stored, snapshot
from wastetrail.storage.workspace import StageOutput

TABLE = "npri_records"
FACILITY_YEAR_KEY = ("national_facility_id", "reporting_year")

# Substance group ids excluded from the harmonised records.
EXCLUDED_SUBSTANCES = ("NA - 22", "NA - M14")


def harmonise_npri(
    reports: DataFrame,
    concordance: DataFrame,
    settings: NpriSettings = DEFAULTS.npri,
    precomputed_successors: Snapshot | None = None,
) -> StageOutput:
    """Convert off-site reports to the common schema.

    A report yields one record for each sector that its facility has in that year, so rows can fan
    out; the npri_fan_out side table reports by how much. Pass ``precomputed_successors`` to reuse
    an existing ``get_sector_successors`` result.
    """
    validator = validate_npri(reports, settings)
    valid_reports = validator.kept()
    backfill, successors = run_in_parallel(
        reports.sparkSession,
        lambda: snapshot(backfill_sectors(valid_reports)),
        lambda: precomputed_successors
        or get_sector_successors(concordance, NPRI.classification),
    )
    factor = unit_factor("units", settings.kg_per_unit)
    records = _join_backfilled_sectors(valid_reports, backfill.rows).withColumns(
        {
            "transfer_amount_kg": rounded_product("quantity", factor),
            "reliability_score": _score(settings),
            "cas_number": _derive_cas_number(),
            "country": F.lit(NPRI.country),
        }
    )
    return StageOutput(
        TABLE,
        with_current_sector(records, successors).select(*RECORD_COLUMNS),
        validator.quarantined("harmonise"),
        side_tables={"npri_fan_out": summarise_fan_out(backfill.rows)},
    )


def validate_npri(
    reports: DataFrame, settings: NpriSettings = DEFAULTS.npri
) -> RowValidator:
    """Build a validator that keeps off-site reports in mass units.

    Toxic equivalents (TEQ) are dropped because they can't be converted to a mass.
    """
    is_disposal = F.col("source_file").eqNullSafe("disposals")
    return RowValidator(
        reports,
        drop_unless={
            "not_off_site": ~is_disposal | ~F.col("group_name").contains("On-site"),
            "excluded_substance": not_in_or_null(
                "national_substance_id", EXCLUDED_SUBSTANCES
            ),
            "excluded_units": ~F.col("units").contains("TEQ"),
        },
        quarantine_unless={
            "unknown_units": F.col("units").isin(*settings.kg_per_unit),
            "unknown_basis": _score(settings).isNotNull(),
            "missing_key": all_not_null(*FACILITY_YEAR_KEY, "national_substance_id"),
        },
    )


def backfill_sectors(reports: DataFrame) -> DataFrame:
    """Return sector codes per facility and year, backfilling unknowns (0) with the latest known.

    ``fan_out`` is the number of records that each report for that facility and year will yield.
    The windows run over distinct years and codes, so facilities with many rows don't cause skew.
    """
    code = F.col("reported_code")
    code_counts = (
        reports.where(all_not_null(*FACILITY_YEAR_KEY))
        .withColumn("reported_code", F.coalesce("national_sector_code", F.lit(0)))
        .groupBy(*FACILITY_YEAR_KEY, code)
        .agg(F.count("*").alias("report_rows"))
    )
    latest_known_window = Window.partitionBy("national_facility_id").orderBy(
        code == 0, F.desc("reporting_year"), code
    )
    filled = F.when(code != 0, code).otherwise(F.first(code).over(latest_known_window))
    fan_out = F.count_if(F.col("filled_code") != 0).over(
        Window.partitionBy(*FACILITY_YEAR_KEY)
    )
    backfill = code_counts.select(
        *FACILITY_YEAR_KEY, code, filled.alias("filled_code"), "report_rows"
    )
    return backfill.withColumn("fan_out", fan_out.cast("int"))


def summarise_fan_out(backfill: DataFrame) -> DataFrame:
    """Count the reports dropped and the records added by the sector join, per year."""
    return backfill.groupBy("reporting_year").agg(
        F.expr("sum(report_rows) AS reports"),
        F.expr("sum(if(fan_out = 0, report_rows, 0)) AS reports_without_sector"),
        F.expr("sum(report_rows * greatest(fan_out - 1, 0)) AS rows_added"),
        F.expr("sum(report_rows * fan_out) AS records"),
    )


def summarise_cas_repairs(reports: DataFrame) -> DataFrame:
    """Return each raw substance id with its derived CAS number and row count."""
    grouped = reports.where(all_not_null("national_substance_id")).groupBy(
        "national_substance_id"
    )
    return grouped.agg(
        _derive_cas_number().alias("cas_number"), F.count("*").alias("report_rows")
    )


def _join_backfilled_sectors(reports: DataFrame, backfill: DataFrame) -> DataFrame:
    """Fan out each report to one row per known sector of its facility and year.

    The lookup omits facility-years whose reports all have the same known sector.
    """
    overrides = backfill.where(
        "filled_code <> 0 AND (reported_code = 0 OR fan_out > 1)"
    )
    lookup = snapshot_from_stored(overrides.select(*FACILITY_YEAR_KEY, "filled_code"))
    return (
        join_lookup(reports, lookup, FACILITY_YEAR_KEY)
        .withColumn(
            "national_sector_code", F.coalesce("filled_code", "national_sector_code")
        )
        .where("national_sector_code <> 0")
    )


def _derive_cas_number() -> Column:
    """Repair the substance id into a CAS number; null for 'NA' ids, which are substance groups."""
    substance_id = F.col("national_substance_id")
    return F.when(~substance_id.contains("NA"), repair_cas(substance_id))


def _score(settings: NpriSettings) -> Column:
    return translate(F.coalesce("basis", F.lit("")), settings.basis_scores)
