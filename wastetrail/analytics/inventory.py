"""Life cycle inventory metrics, computed from records enriched with generic codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wastetrail.facts import YEAR, filter_positive_amounts
from wastetrail.functions.cas import compact_cas
from wastetrail.functions.numbers import to_decimal_kg, safe_divide, kg_or_zero
from wastetrail.operators.distributions import exact_quantiles
from wastetrail.storage.scratch import materialise


def summarise_typical_transfers(records: DataFrame) -> DataFrame:
    """Summarise facilities' yearly transfers per generic substance, sector and class.

    An observation is one facility's yearly total. ``measured_share`` is the fraction of the mass
    with the best reliability score.
    """
    group_keys = [
        "generic_substance_id",
        "generic_sector_code",
        "generic_transfer_class_id",
    ]
    facility_keys = ["country", "national_facility_id"]
    measured_kg = F.when(F.col("reliability_score") == 1, to_decimal_kg()).otherwise(0)
    observations = materialise(
        filter_positive_amounts(records, *group_keys)
        .groupBy(*group_keys, *facility_keys, YEAR)
        .agg(
            F.sum(to_decimal_kg()).alias("kg"), F.sum(measured_kg).alias("measured_kg")
        )
    )
    country_totals = observations.groupBy(*group_keys, "country").agg(
        F.countDistinct("national_facility_id").alias("facilities"),
        F.count("*").alias("observations"),
        F.sum("kg").alias("kg"),
        F.sum("measured_kg").alias("measured_kg"),
    )
    totals = country_totals.groupBy(*group_keys).agg(
        F.sum("facilities").alias("facilities"),
        F.count("*").alias("countries"),
        F.sum("observations").alias("observations"),
        safe_divide(F.sum("kg"), F.sum("observations")).alias("mean_kg"),
        safe_divide(F.sum("measured_kg"), F.sum("kg")).alias("measured_share"),
    )
    quantiles = exact_quantiles(
        observations, group_keys, "kg", {"median_kg": 0.5, "p95_kg": 0.95}
    )
    count_cols = ["facilities", "countries", "observations"]
    return totals.join(quantiles, group_keys).select(
        *group_keys, *count_cols, "mean_kg", "median_kg", "p95_kg", "measured_share"
    )


def aggregate_member_flows(records: DataFrame, memberships: DataFrame) -> DataFrame:
    """Sum each member chemical's yearly mass reported under its CAS number and under its groups.

    A group's mass counts in full for each member, so ``group_kg`` is an upper bound. Records are
    aggregated per substance and year before the join fans them out to the members.
    """
    substance_col = "generic_substance_id"
    cas_col = "chemical_in_category_cas"
    grouped = filter_positive_amounts(records, substance_col).groupBy(
        substance_col, YEAR
    )
    yearly_totals = grouped.agg(F.sum(to_decimal_kg()).alias("kg"))
    member_id = compact_cas(cas_col)
    member_or_group_id = F.explode(F.array(member_id, substance_col))
    member_lookup = memberships.select(cas_col, member_or_group_id.alias(substance_col))
    is_direct = F.col(substance_col) == member_id
    return (
        yearly_totals.join(member_lookup.distinct(), substance_col)
        .groupBy(cas_col, YEAR)
        .agg(
            kg_or_zero(F.sum(F.when(is_direct, F.col("kg")))).alias("direct_kg"),
            kg_or_zero(F.sum(F.when(~is_direct, F.col("kg")))).alias("group_kg"),
            F.count_if(~is_direct).alias("reporting_groups"),
        )
    )


def aggregate_section_flows(records: DataFrame, divisions: DataFrame) -> DataFrame:
    """Sum yearly mass per country, industry section and generic class, with each class's share.

    Sections are the level used in national accounts. Unmapped records are grouped under null, so
    the total mass reconciles with the input.
    """
    division_col = "generic_sector_code"
    class_col = "generic_transfer_class_id"
    division_totals = (
        filter_positive_amounts(records)
        .groupBy("country", YEAR, division_col, class_col)
        .agg(F.count("*").alias("records"), F.sum(to_decimal_kg()).alias("kg"))
    )
    section_keys = ["country", YEAR, "section"]
    section_kg = F.sum(F.sum("kg")).over(Window.partitionBy(*section_keys))
    return (
        division_totals.join(divisions, division_col, "left")
        .groupBy(*section_keys, class_col)
        .agg(
            F.sum("records").alias("records"),
            F.sum("kg").cast("double").alias("total_kg"),
            safe_divide(F.sum("kg"), section_kg).alias("share"),
        )
    )
