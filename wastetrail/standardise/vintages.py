"""Map industry codes across the five-yearly editions of their classification."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wastetrail.functions.numbers import parse_number
from wastetrail.operators.graphs import with_connected_components
from wastetrail.operators.joins import join_lookup, with_group_aggregates
from wastetrail.operators.ranking import first_per_key
from wastetrail.storage.scratch import Snapshot, snapshot

EDITION_INTERVAL_YEARS = 5
EDITIONS = tuple(range(1997, 2018, EDITION_INTERVAL_YEARS))
CURRENT_EDITION = EDITIONS[-1]

_NODE_KEY = ["classification", "edition", "code"]


def get_edition_links(concordance: DataFrame) -> DataFrame:
    """Return the distinct code-to-successor links per edition, each with its first line number."""
    links = concordance.where(
        (F.col("kind") == "vintage")
        & F.col("classification").isNotNull()
        & F.col("from_year").isin(*EDITIONS[:-1])
    ).select(
        "classification",
        F.col("from_year").alias("edition"),
        parse_number("from_code", "int").alias("code"),
        parse_number("to_code", "int").alias("successor"),
        "line_no",
    )
    valid_links = links.where("code > 0 AND successor > 0")
    return valid_links.groupBy(*_NODE_KEY, "successor").agg(
        F.min("line_no").alias("line_no")
    )


def build_edition_chains(concordance: DataFrame) -> DataFrame:
    """Return every maximal chain of links, with one code column per edition (0 where absent)."""
    links = get_edition_links(concordance)

    def select_links(edition: int) -> DataFrame:
        return links.where(F.col("edition") == edition).selectExpr(
            "classification",
            f"code AS code_{edition}",
            f"successor AS code_{edition + EDITION_INTERVAL_YEARS}",
        )

    chains = select_links(EDITIONS[0])
    for edition in EDITIONS[1:-1]:
        chains = chains.join(
            select_links(edition), ["classification", f"code_{edition}"], "full"
        )
    return chains.select(
        "classification", *(f"code_{year}" for year in EDITIONS)
    ).fillna(0)


def edition_mapping(
    concordance: DataFrame, prefer: Literal["oldest", "newest"] = "oldest"
) -> DataFrame:
    """Map codes from any edition to their code in the current edition.

    Current codes map to themselves. For a code used in several old editions, ``prefer`` selects
    the edition. An old code maps to the current descendant whose final link has the lowest line
    number; if it has none, it is left unchanged with outcome ``dead_end``. Descendants are
    propagated backwards one edition at a time, which avoids enumerating the chains, as they
    multiply at every split.
    """
    edition = F.col("edition")
    descendant = F.col("heir")
    final_link = F.when(edition == EDITIONS[-2], F.struct("line_no", "successor"))
    links = get_edition_links(concordance).withColumn("heir", final_link)
    for year in reversed(EDITIONS[:-2]):
        # Put this edition's links in the same window partition as their successors' outgoing links.
        successor_window = Window.partitionBy(
            "classification",
            F.when(edition == year, year + EDITION_INTERVAL_YEARS).otherwise(edition),
            F.when(edition == year, F.col("successor")).otherwise(F.col("code")),
        )
        links = links.withColumn("heir", F.min(descendant).over(successor_window))
    endpoints = (
        f"edition, code, heir, edition + {EDITION_INTERVAL_YEARS}, successor, NULL"
    )
    candidates = links.selectExpr(
        "classification", f"stack(2, {endpoints}) AS (edition, code, heir)"
    )

    is_old = edition != CURRENT_EDITION
    order = [
        is_old,
        {"oldest": edition, "newest": -edition}[prefer],
        descendant.isNull(),
        descendant,
    ]
    outcome = (
        F.when(~is_old, "current")
        .when(descendant.isNull(), "dead_end")
        .otherwise("mapped")
    )
    return first_per_key(candidates, ["classification", "code"], order).select(
        "classification",
        "code",
        "edition",
        F.coalesce(descendant["successor"], "code").alias("mapped_code"),
        outcome.alias("outcome"),
    )


def get_sector_successors(concordance: DataFrame, classification: str) -> Snapshot:
    """Return a lookup table from outdated codes to current codes for one classification."""
    mapping = edition_mapping(
        concordance.where(F.col("classification") == classification)
    )
    outdated_codes = mapping.where(F.col("outcome") == "mapped")
    return snapshot(
        outdated_codes.selectExpr("code AS national_sector_code", "mapped_code")
    )


def with_current_sector(records: DataFrame, successors: Snapshot) -> DataFrame:
    """Update sector codes using the ``get_sector_successors`` lookup, keeping unmatched codes."""
    current_code = F.coalesce("mapped_code", "national_sector_code")
    joined = join_lookup(records, successors, ["national_sector_code"])
    return joined.withColumn("national_sector_code", current_code).select(
        *records.columns
    )


def build_code_families(concordance: DataFrame) -> DataFrame:
    """Group codes connected by splits and merges into families that are comparable across editions.

    The family id is its lowest line number. Each code uses its first incident link as its node id,
    which merges the endpoints of most links before the connected components search runs.
    """
    endpoints = _explode_link_endpoints(get_edition_links(concordance))
    endpoints = with_group_aggregates(
        endpoints, _NODE_KEY, F.min("line_no").alias("first_link")
    )
    edges = (
        endpoints.groupBy("line_no")
        .agg(F.min("first_link"), F.max("first_link"))
        .drop("line_no")
    )
    nodes = with_connected_components(
        endpoints.drop("line_no").distinct(), "first_link", edges
    )
    families = with_group_aggregates(
        nodes,
        ["component"],
        F.min("first_link").alias("family_id"),
        F.count("*").alias("family_nodes"),
        F.count_if(F.col("edition") == CURRENT_EDITION).alias("current_codes"),
    )
    return families.drop("first_link", "component")


def _explode_link_endpoints(links: DataFrame) -> DataFrame:
    unpivot = f"stack(2, edition, code, edition + {EDITION_INTERVAL_YEARS}, successor) AS (edition, code)"
    return links.selectExpr("classification", unpivot, "line_no")
