"""Jobs that compute the figure datasets from the denormalised fact file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wastetrail.figures import amounts, datasets, flows, shares
from wastetrail.figures.tally import to_fact_summary
from wastetrail.sources.inputs import read_input
from wastetrail.storage.workspace import Workspace


def figure_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all figure datasets and return their data points in one long-format table."""
    facts = read_input(spark, data_dir, "transfer_facts")
    return datasets.publish_figures(facts, Workspace.at(spark, output_dir))


def reliability_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of all transfers at each reliability score."""
    return shares.reliability_shares(_read_fact_summary(spark, data_dir))


def class_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of all transfers in each generic class."""
    return shares.class_shares(_read_fact_summary(spark, data_dir))


def hierarchy_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of all transfers in each tier of the waste management hierarchy."""
    return shares.tier_shares(_read_fact_summary(spark, data_dir))


def class_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the class distribution in 1987, 2005 and 2019."""
    return shares.class_shares_by_year(_read_fact_summary(spark, data_dir))


def class_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the class distribution across countries."""
    return shares.class_shares_by_country(_read_fact_summary(spark, data_dir))


def log_amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log-amount quartiles for destruction and recycling in three selected years."""
    return amounts.log_amount_quartiles(read_input(spark, data_dir, "transfer_facts"))


def log_amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log-amount violin plot densities for destruction and recycling in three years."""
    return amounts.estimate_log_amount_density(
        read_input(spark, data_dir, "transfer_facts")
    )


def substance_yearly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly kg by country for the six featured substances."""
    return flows.substance_flows(_read_fact_summary(spark, data_dir))


def top_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten sectors by total kg transferred."""
    return flows.rank_top_sectors(_read_fact_summary(spark, data_dir))


def top_sector_yearly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly kg for the top ten sectors."""
    return flows.largest_sectors_by_year(_read_fact_summary(spark, data_dir))


def top_sector_class_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log kg per class for the top ten sectors."""
    return flows.largest_sectors_by_class(_read_fact_summary(spark, data_dir))


def _read_fact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_fact_summary(read_input(spark, data_dir, "transfer_facts"))
