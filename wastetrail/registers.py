"""The three national registers and the common record schema they are harmonised to."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column

from wastetrail.functions.codes import map_code_or_fail


class Register(NamedTuple):
    """A register, its country and the industry classification used for its sector codes."""

    name: str
    country: str
    country_name: str
    classification: str


NPI = Register("NPI", "AUS", "Australia", "ANZSIC")
NPRI = Register("NPRI", "CAN", "Canada", "CAN_NAICS")
TRI = Register("TRI", "USA", "United States of America", "USA_NAICS")
REGISTERS = (NPI, NPRI, TRI)

RECORD_COLUMNS = (
    "reporting_year",
    "national_facility_id",
    "national_sector_code",
    "national_substance_id",
    "national_substance_name",
    "national_transfer_class_name",
    "transfer_amount_kg",
    "reliability_score",
    "cas_number",
    "country",
)


def register_for_country(country: Column | str) -> Column:
    """Map a country code to its register name. An unknown country fails the job."""
    return map_code_or_fail(country, {r.country: r.name for r in REGISTERS}, "country")


def classification_for_country(country: Column | str) -> Column:
    """Map a country code to its industry classification. An unknown country fails the job."""
    return map_code_or_fail(
        country, {r.country: r.classification for r in REGISTERS}, "country"
    )
