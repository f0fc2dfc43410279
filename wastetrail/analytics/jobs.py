"""Analytics jobs for the flat facts, the staged records and the site network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wastetrail.analytics import drift, facilities, flows, inventory, networks, sketches
from wastetrail.sources.inputs import CodeLists, read_input
from wastetrail.standardise import conform
from wastetrail.standardise.sectors import get_divisions
from wastetrail.standardise.substances import (
    read_substance_map,
    filter_reported_memberships,
)
from wastetrail.storage.scratch import snapshot
from wastetrail.storage.workspace import Workspace


def chemical_flow_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each substance's yearly flows from sectors to classes and from classes to tiers."""
    return flows.build_flow_diagram_links(read_input(spark, data_dir, "transfer_facts"))


def exposure_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three most frequent transfer classes per substance, sector and country."""
    return flows.rank_likely_scenarios(read_input(spark, data_dir, "transfer_facts"))


def cross_country_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each substance's transferred mass and recycled share between pairs of countries."""
    return flows.compare_countries(read_input(spark, data_dir, "transfer_facts"))


def flow_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the facts by country, year, class and sector, with all subtotals."""
    return flows.build_flow_cube(read_input(spark, data_dir, "transfer_facts"))


def flow_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each substance's growth rate per country, and forecast next year's mass."""
    return flows.fit_growth_trends(read_input(spark, data_dir, "transfer_facts"))


def yearly_data_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in the class, substance, sector and score distributions."""
    return drift.compute_data_drift(read_input(spark, data_dir, "transfer_facts"))


def scenario_concept_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure class distribution drift per substance and sector from 2010-14 to 2015-19."""
    return drift.compute_concept_drift(read_input(spark, data_dir, "transfer_facts"))


def facility_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each facility's total per substance between reported years."""
    return facilities.compute_yearly_changes(
        read_input(spark, data_dir, "staged_records")
    )


def facility_sector_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each facility's main sector as validity periods."""
    return facilities.build_sector_periods(
        read_input(spark, data_dir, "staged_records")
    )


def top_facilities_per_substance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five facilities by transferred mass per generic substance and year."""
    records = read_input(spark, data_dir, "staged_records")
    substance_map = read_substance_map(spark, data_dir)
    return facilities.rank_top_facilities(
        conform.with_generic_substance(records, substance_map)
    )


def class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year transitions in the main generic class of facilities' substances."""
    records = read_input(spark, data_dir, "staged_records")
    crosswalk = read_input(spark, data_dir, "class_crosswalk")
    return facilities.count_main_class_transitions(
        conform.with_generic_class(records, crosswalk)
    )


def inventory_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a facility's typical yearly transfer by generic substance, sector and class."""
    records = read_input(spark, data_dir, "staged_records")
    code_lists = CodeLists.read(spark, data_dir)
    return inventory.summarise_typical_transfers(
        conform.with_generic_codes(records, code_lists)
    )


def category_member_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each member chemical's yearly mass reported under its CAS number and under its groups."""
    substance_map = snapshot(read_substance_map(spark, data_dir)).rows
    records = read_input(spark, data_dir, "staged_records")
    return inventory.aggregate_member_flows(
        conform.with_generic_substance(records, substance_map),
        filter_reported_memberships(
            read_input(spark, data_dir, "category_members"), substance_map
        ),
    )


def industry_section_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each industry section's yearly mass per country and generic class."""
    records = read_input(spark, data_dir, "staged_records")
    code_lists = CodeLists.read(spark, data_dir)
    conformed = conform.with_generic_codes(records, code_lists)
    return inventory.aggregate_section_flows(
        conformed, get_divisions(code_lists.sector_concordance)
    )


def approx_facility_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish yearly facility sketches, and estimate facility counts from them at three scopes."""
    yearly_sketches = sketches.facility_sketches(
        read_input(spark, data_dir, "staged_records")
    )
    published_sketches = Workspace.at(spark, output_dir).publish(
        "facility_sketches", yearly_sketches
    )
    return sketches.estimate_facility_counts(published_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six percentiles of the transfer amounts per year and class."""
    return sketches.estimate_amount_quantiles(
        read_input(spark, data_dir, "transfer_facts")
    )


def approx_busiest_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the receiving sites that appear in at least 0.1% of the US report rows."""
    return sketches.estimate_frequent_receivers(
        read_input(spark, data_dir, "tri_reports")
    )


def transfer_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the US waste transfer network."""
    return networks.find_site_components(read_input(spark, data_dir, "tri_reports"))


def flow_final_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each substance from its origin site to its final destination sites."""
    return networks.trace_final_destinations(read_input(spark, data_dir, "tri_reports"))
