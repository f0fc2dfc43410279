"""Harmonisation of the Australian transfers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.configuration import DEFAULTS, NpiSettings
from wastetrail.functions.codes import max_code_score
from wastetrail.functions.text import regexp_extract_or_null
from wastetrail.operators.joins import join_lookup
from wastetrail.operators.screening import RowValidator, all_not_null, not_in_or_null
from wastetrail.registers import NPI, RECORD_COLUMNS
from wastetrail.storage.workspace import StageOutput

TABLE = "npi_records"

# Substance ids excluded from the harmonised records.
EXCLUDED_SUBSTANCES = (68, 83, 84)


def harmonise_npi(
    transfers: DataFrame,
    substances: DataFrame,
    settings: NpiSettings = DEFAULTS.npi,
    carry: Sequence[str] = (),
) -> StageOutput:
    """Convert off-site transfers of known substances to the common schema.

    The ``carry`` columns are passed through and come first in the output. A financial year maps to
    the calendar year it ends in, and a transfer estimated by several methods gets the worst of
    their scores.
    """
    validator = validate_npi(transfers, settings)
    lookup = substances.select(
        "national_substance_id", "national_substance_name", "cas_number"
    )
    records = (
        join_lookup(validator.kept(), lookup, ["national_substance_id"], "inner")
        .withColumns(
            {
                "reporting_year": _financial_year_end(),
                "national_substance_id": F.col("national_substance_id").cast("string"),
                "transfer_amount_kg": F.bround("transfer_amount_kg", 2),
                "reliability_score": max_code_score("basis", settings.method_scores),
                "country": F.lit(NPI.country),
            }
        )
        .select(*carry, *RECORD_COLUMNS)
    )
    return StageOutput(TABLE, records, validator.quarantined("harmonise"))


def validate_npi(
    transfers: DataFrame, settings: NpiSettings = DEFAULTS.npi
) -> RowValidator:
    """Build a validator that keeps off-site transfers with a year, facility and known methods."""
    unknown_code_regex = f"[0-9&&[^{''.join(settings.method_scores)}]]"
    return RowValidator(
        transfers,
        drop_unless={
            "not_off_site": F.col("national_transfer_class_name").startswith(
                "Off-site"
            ),
            "excluded_substance": not_in_or_null(
                "national_substance_id", EXCLUDED_SUBSTANCES
            ),
        },
        quarantine_unless={
            "unknown_basis": F.col("basis").isNull()
            | ~F.col("basis").rlike(unknown_code_regex),
            "unreadable_period": _financial_year_end().isNotNull(),
            "missing_key": all_not_null("national_facility_id"),
        },
    )


def _financial_year_end() -> Column:
    return regexp_extract_or_null("report_period", "[0-9]{4}/([0-9]{4})").try_cast(
        "int"
    )
