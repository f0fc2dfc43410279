"""CAS number lookup for US substances, which the reports identify only by id and name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.functions.text import strip_leading_zeros
from wastetrail.operators.joins import upsert_missing_values
from wastetrail.operators.ranking import first_per_key
from wastetrail.registers import TRI
from wastetrail.storage.scratch import snapshot
from wastetrail.storage.table import Table

# The registry's ``alt_id_type`` code for US substance ids.
TRI_ID_TYPE = "22"

_SUBSTANCE_ID = "national_substance_id"


def resolve_cas_numbers(transfers: DataFrame, registry: DataFrame) -> DataFrame:
    """Look up each distinct substance by id, falling back to its earliest reported name.

    The first registry match is used, even if it has no CAS number. ``transfers`` may be row-level
    or aggregated.
    """
    names = (
        transfers.groupBy(
            _SUBSTANCE_ID, F.col("national_substance_name").alias("lookup_name")
        )
        .agg(F.min("reporting_year").alias("first_year"))
        .withColumn(_SUBSTANCE_ID, strip_leading_zeros(_SUBSTANCE_ID))
    )
    substances = first_per_key(names, [_SUBSTANCE_ID], ["first_year", "lookup_name"])
    by_id = _get_first_matches(
        registry.where(F.col("alt_id_type") == TRI_ID_TYPE), "alt_id"
    )
    by_name = _get_first_matches(registry, "substance_name")
    matched_by = (
        F.when(F.col("id_hit").isNotNull(), "id")
        .when(F.col("name_hit").isNotNull(), "name")
        .otherwise("none")
    )
    return (
        substances.join(by_id.toDF(_SUBSTANCE_ID, "id_hit"), _SUBSTANCE_ID, "left")
        .join(by_name.toDF("lookup_name", "name_hit"), "lookup_name", "left")
        .select(
            _SUBSTANCE_ID,
            "first_year",
            "lookup_name",
            matched_by.alias("matched_by"),
            F.coalesce("id_hit", "name_hit")["cas_number"].alias("cas_number"),
        )
    )


def get_known_cas_numbers(records: DataFrame) -> DataFrame:
    """Return the CAS number, possibly null, from each US substance's first staged record."""
    us_records = records.where(F.col("country") == TRI.country)
    pairs = us_records.groupBy(_SUBSTANCE_ID, "cas_number").agg(
        F.min("line_id").alias("line_id")
    )
    return first_per_key(pairs, [_SUBSTANCE_ID], ["line_id"]).drop("line_id")


def upsert_cas_cache(cache: Table, resolved: DataFrame) -> DataFrame:
    """Upsert resolved CAS numbers into the cache table and return the outcome for each id."""
    merged = snapshot(
        upsert_missing_values(cache.read(), resolved, _SUBSTANCE_ID, "cas_number")
    ).rows
    cache.replace(merged.select(_SUBSTANCE_ID, "cas_number"))
    return merged


def _get_first_matches(registry: DataFrame, key: str) -> DataFrame:
    return registry.groupBy(key).agg(F.min(F.struct("entry_no", "cas_number")))
