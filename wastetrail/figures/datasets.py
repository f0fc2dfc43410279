"""Build and publish all figure datasets in one run."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.facts import CLASS, SECTOR, SUBSTANCE, YEAR
from wastetrail.figures import amounts, flows, shares
from wastetrail.figures.tally import roll_up_summary, to_fact_summary
from wastetrail.operators.reshape import union_by_name
from wastetrail.parallel import run_in_parallel
from wastetrail.storage.scratch import materialise
from wastetrail.storage.workspace import Workspace


@dataclass(frozen=True)
class Figure:
    """Specification for building and plotting a figure's dataset.

    ``series`` maps the SQL expression for each series label to its value column.
    """

    build: Callable[[DataFrame], DataFrame]
    category: str
    series: Mapping[str, str]
    needs_single_facts: bool = False

    def points(self, name: str, dataset: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"{label}, {value}" for label, value in self.series.items()
        )
        return dataset.selectExpr(
            f"'{name}' AS figure",
            f"string({self.category}) AS category",
            f"stack({len(self.series)}, {stack_args}) AS (series, value)",
        )


FIGURES = {
    "log_amount_distribution": Figure(
        amounts.log_amount_quartiles,
        YEAR,
        {CLASS: "ln_median"},
        needs_single_facts=True,
    ),
    "top_sector_yearly_flows": Figure(
        flows.largest_sectors_by_year, YEAR, {SECTOR: "total_kg"}
    ),
    "top_sector_class_heatmap": Figure(
        flows.largest_sectors_by_class, SECTOR, {CLASS: "ln_kg"}
    ),
    "substance_yearly_flows": Figure(
        flows.substance_flows,
        YEAR,
        {
            f"chart_title || '/{code}'": column
            for code, column in flows.COUNTRY_COLUMNS.items()
        },
    ),
    "class_share_by_year": Figure(
        shares.class_shares_by_year,
        CLASS,
        {f"'{year}'": f"percent_{year}" for year in shares.COMPARED_YEARS},
    ),
    "class_share_by_country": Figure(
        shares.class_shares_by_country, "country_name", {CLASS: "percent"}
    ),
    "reliability_frequency": Figure(
        shares.reliability_shares, "reliability_score", {"''": "percent"}
    ),
    "class_frequency": Figure(shares.class_shares, CLASS, {"''": "percent"}),
    "hierarchy_frequency": Figure(
        shares.tier_shares, "hierarchy_name", {"''": "percent"}
    ),
}


def publish_figures(facts: DataFrame, workspace: Workspace) -> DataFrame:
    """Publish each figure's dataset and return all points as (figure, category, series, value).

    The facts are pre-aggregated in one pass into a small summary, which feeds every figure except
    the quartiles.
    """
    featured_substance = F.when(
        F.col(SUBSTANCE).isin(*flows.FEATURED_SUBSTANCES), F.col(SUBSTANCE)
    )
    group_keys = [
        "country",
        YEAR,
        "reliability_score",
        CLASS,
        SECTOR,
        featured_substance.alias(SUBSTANCE),
    ]
    summary = materialise(roll_up_summary(to_fact_summary(facts), *group_keys))

    def publish(name: str, figure: Figure) -> None:
        dataset = figure.build(facts if figure.needs_single_facts else summary)
        workspace.table(f"figures/{name}").replace(dataset)

    run_in_parallel(
        workspace.spark, *(partial(publish, *entry) for entry in FIGURES.items())
    )
    return read_published_points(workspace)


def read_published_points(workspace: Workspace) -> DataFrame:
    """Read all published figure datasets and return the union of their points."""
    return union_by_name(
        FIGURES[name].points(name, workspace.read(f"figures/{name}"))
        for name in FIGURES
    )
