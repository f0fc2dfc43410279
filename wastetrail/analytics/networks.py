"""Graph analyses of waste transfers between US sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.functions.text import strip_leading_zeros
from wastetrail.harmonise.tri_cells import unpivot_transfers
from wastetrail.harmonise.tri_totals import amount_in_kg
from wastetrail.operators.exact_sums import explode_decimal_parts
from wastetrail.operators.graphs import trace_flows, with_connected_components
from wastetrail.operators.joins import with_group_aggregates
from wastetrail.operators.screening import all_not_null
from wastetrail.storage.scratch import materialise

MAX_HOPS = 10

_EDGE_COLUMNS = ("site_id", "receiver_site_id")


def find_site_components(reports: DataFrame) -> DataFrame:
    """Return each site's connected component and number of direct partners.

    A component is identified by its smallest site ID.
    """
    linked_reports = reports.where(all_not_null(*_EDGE_COLUMNS))
    edges = materialise(
        linked_reports.select(
            F.least(*_EDGE_COLUMNS).alias("low"),
            F.greatest(*_EDGE_COLUMNS).alias("high"),
        ).distinct()
    )
    sites = (
        edges.selectExpr(
            "explode(array(low, high)) AS site_id", "low <> high AS is_partner"
        )
        .groupBy("site_id")
        .agg(F.count_if("is_partner").alias("partners"))
    )
    return with_group_aggregates(
        with_connected_components(sites, "site_id", edges),
        ["component"],
        F.min("site_id").alias("component_id"),
        F.count("*").alias("component_sites"),
    ).select("site_id", "component_id", "component_sites", "partners")


def trace_final_destinations(reports: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """Trace each site's waste through intermediate sites to its final destinations.

    Each combination of year and substance is a separate graph.
    """
    graph_keys = ["reporting_year", "national_substance_id"]
    transfers = unpivot_transfers(
        reports, [*graph_keys, *_EDGE_COLUMNS, "units"]
    ).where(all_not_null(*graph_keys) & (F.col("site_id") != F.col("receiver_site_id")))
    substance_id = strip_leading_zeros("national_substance_id")
    shipments = (
        explode_decimal_parts(transfers, "amount_text")
        .select("reporting_year", substance_id, *_EDGE_COLUMNS, amount_in_kg(), "power")
        .toDF(*graph_keys, "sender", "receiver", "mass", "power")
        .where(F.col("mass") > 0)
    )
    traced_flows = trace_flows(shipments, graph_keys, max_hops)
    return traced_flows.toDF(
        *graph_keys, "origin_site_id", "final_site_id", "traced_kg"
    )
