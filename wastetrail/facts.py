"""Column names and helpers for the flat facts, shared by figures, analytics and models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.functions.codes import translate
from wastetrail.operators.screening import all_not_null

YEAR = "reporting_year"
AMOUNT = "transfer_amount_kg"
CLASS = "generic_transfer_class_name"
SUBSTANCE = "generic_substance_name"
SECTOR = "generic_sector_name"

# Maps each generic class to its tier in the waste management hierarchy.
TIERS = {
    "Recycling": "Recycling",
    "Energy recovery": "Energy recovery",
    "Destruction": "Treatment",
    "Other treatment": "Treatment",
    "Sewerage": "Sewerage",
    "Surface impoundment": "Disposal",
    "Underground injection": "Disposal",
    "Storage": "Disposal",
    "Other disposal": "Disposal",
    "Landfill": "Disposal",
}


def tier(default: str | None = None) -> Column:
    """Map a fact's class to its tier, or to ``default`` if the class is null or unmapped."""
    return translate(CLASS, TIERS, default)


def filter_complete_facts(facts: DataFrame) -> DataFrame:
    """Return the facts with a non-null class, substance and sector."""
    return facts.where(all_not_null(CLASS, SUBSTANCE, SECTOR))


def filter_positive_amounts(df: DataFrame, *required_cols: str) -> DataFrame:
    """Return the facts or records with a positive amount and no nulls in ``required_cols``."""
    return df.where((F.col(AMOUNT) > 0) & all_not_null(AMOUNT, *required_cols))
