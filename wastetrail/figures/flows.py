"""Transfer totals in kg for featured substances and top sectors, computed from a fact summary."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.facts import CLASS, SECTOR, SUBSTANCE, YEAR
from wastetrail.figures.tally import roll_up_summary
from wastetrail.functions.codes import translate
from wastetrail.functions.labels import format_magnitude
from wastetrail.functions.numbers import kg_or_zero
from wastetrail.operators.ranking import top_n_rows
from wastetrail.operators.reshape import complete_grid, pivot_sum
from wastetrail.storage.scratch import snapshot

# Generic substance name -> chart title, for the substances that get their own chart.
FEATURED_SUBSTANCES = {
    "Hydrochloric acid": "Hydrochloric acid",
    "Carbonic dichloride": "Carbonic dichloride",
    "2-Butanone": "2-Butanone",
    "Carbon monoxide": "Carbon monoxide",
    "Ethanol, 2-(2-methoxyethoxy)-": "Methyl carbitol",
    "Methane, dichlorofluoro-": "Dichlorofluoromethane",
}
COUNTRY_COLUMNS = {"AUS": "australia_kg", "CAN": "canada_kg", "USA": "usa_kg"}
TOP_SECTORS = 10


def substance_flows(
    tally: DataFrame, titles: Mapping[str, str] = FEATURED_SUBSTANCES
) -> DataFrame:
    """Return kg per country for each substance in ``titles`` and every year; fill gaps with 0."""
    # Group all other substances under null instead of filtering, so their years stay on the axis.
    featured = F.when(F.col(SUBSTANCE).isin(*titles), F.col(SUBSTANCE))
    tally = tally.withColumn(SUBSTANCE, featured)
    pivoted = pivot_sum(
        tally, [SUBSTANCE, YEAR], "country", COUNTRY_COLUMNS, "total_kg"
    )
    return complete_grid(snapshot(pivoted).rows, YEAR, SUBSTANCE, list(titles)).select(
        SUBSTANCE,
        translate(SUBSTANCE, titles).alias("chart_title"),
        YEAR,
        *(kg_or_zero(column).alias(column) for column in COUNTRY_COLUMNS.values()),
    )


def rank_top_sectors(tally: DataFrame, count: int = TOP_SECTORS) -> DataFrame:
    """Rank the top ``count`` sectors by total kg, breaking ties by name in ascending order."""
    totals = roll_up_summary(tally.where(F.col(SECTOR).isNotNull()), SECTOR).drop(
        "records"
    )
    return top_n_rows(
        totals, [-F.col("total_kg"), SECTOR], count, "sector_rank"
    ).withColumns(
        {
            "total_kg": F.col("total_kg").cast("double"),
            "total_label": format_magnitude("total_kg"),
        }
    )


def largest_sectors_by_year(tally: DataFrame) -> DataFrame:
    """Return yearly kg for the top sectors, with null where a sector has no transfers that year."""
    totals = _break_down_top_sectors(tally, YEAR)
    return complete_grid(totals, YEAR, SECTOR)


def largest_sectors_by_class(tally: DataFrame) -> DataFrame:
    """Return kg per class for the top sectors, along with its natural log where defined."""
    totals = _break_down_top_sectors(tally, CLASS).where(F.col(CLASS).isNotNull())
    grid = complete_grid(totals, CLASS, SECTOR)
    return grid.select(SECTOR, CLASS, "total_kg", F.ln("total_kg").alias("ln_kg"))


def _break_down_top_sectors(tally: DataFrame, axis: str) -> DataFrame:
    """Sum the top sectors' kg by ``axis``, using one scan for both ranking and breakdown."""
    totals = snapshot(
        roll_up_summary(tally.where(F.col(SECTOR).isNotNull()), SECTOR, axis)
    ).rows
    top_totals = totals.join(rank_top_sectors(totals), SECTOR, "left_semi")
    return top_totals.select(axis, SECTOR, F.col("total_kg").cast("double"))
