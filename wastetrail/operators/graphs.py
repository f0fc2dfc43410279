"""Connected components and flow tracing, using iterative joins over materialised intermediates."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import count, pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.operators.exact_sums import add_up_parts
from wastetrail.operators.joins import is_broadcastable, join_lookup
from wastetrail.operators.reshape import union_by_name
from wastetrail.storage.scratch import (
    Snapshot,
    materialise,
    snapshot_from_stored,
    snapshot,
)

_POINTER_STEPS = 4
_TRACED_ROWS_PER_TASK = 2_000_000
# Caps the relay bitmap at 32 MiB, regardless of network size.
_RELAY_BITMAP_WORDS = 2**20


def with_connected_components(
    rows: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` column identifying the connected component of each row's node.

    ``edges`` has two node columns and is treated as undirected. The component ID is an arbitrary
    node in the component; an isolated node is its own component. Each iteration contracts the graph
    by merging nodes with a neighbour chosen by hash, so the number of iterations is logarithmic in
    component size, regardless of topology.
    """
    labelled_df = rows.withColumn("component", F.col(node_col))
    edges = _normalise_edges(edges.toDF("a", "b"))
    for seed in count():
        choices = snapshot(_choose_neighbours(edges, seed))
        if choices.row_count == 0:
            break
        merge_targets = snapshot(_find_merge_targets(choices))
        labelled_df = _relabel(labelled_df, "component", merge_targets)
        edges = _normalise_edges(
            _relabel(_relabel(edges, "a", merge_targets), "b", merge_targets)
        )
    return materialise(labelled_df)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order each edge's endpoints and deduplicate."""
    non_loops = edges.where(F.col("a") != F.col("b"))
    return materialise(
        non_loops.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )


def _choose_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    adjacency_df = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_hash_neighbour = F.min_by("neighbour", F.xxhash64("neighbour", F.lit(seed)))
    return adjacency_df.groupBy("node").agg(min_hash_neighbour.alias("choice"))


def _find_merge_targets(choices: Snapshot) -> DataFrame:
    """Follow each node's neighbour pointers a few steps and return the smaller of the last two nodes.

    Every path eventually enters a cycle of two nodes that point to each other, so all paths that
    reach it get the same target. A star graph is contracted in a single iteration.
    """
    step_cols = [f"step_{step}" for step in range(1, _POINTER_STEPS + 1)]
    paths = choices.rows.toDF("node", step_cols[0])
    for src, dst in pairwise(step_cols):
        paths = _join_and_checkpoint(
            paths, choices.select(f"node AS {src}", f"choice AS {dst}"), src
        )
    return paths.select("node", F.least(*step_cols[-2:]).alias("target"))


def _relabel(rows: DataFrame, column: str, merge_targets: Snapshot) -> DataFrame:
    joined_df = _join_and_checkpoint(
        rows, merge_targets.select(f"node AS {column}", "target AS _target"), column
    )
    return joined_df.withColumn(column, F.coalesce("_target", column)).select(
        *rows.columns
    )


def _join_and_checkpoint(rows: DataFrame, lookup: Snapshot, *on: str) -> DataFrame:
    """Left join a lookup, materialising shuffle joins since the next join reads its input twice."""
    joined_df = join_lookup(rows, lookup, on)
    return joined_df if is_broadcastable(lookup) else materialise(joined_df)


def trace_flows(
    shipments: DataFrame, network_keys: Sequence[str], max_hops: int
) -> DataFrame:
    """Trace mass through a network from its origin to its final destinations.

    ``shipments`` has the ``network_keys`` columns, sender, receiver, and a positive decimal mass
    with its ``power`` of ten, all non-null. A node is the origin of whatever it ships in excess of
    what it receives. It forwards the fraction shipped / received (capped at 1) of incoming mass,
    split in proportion to its own shipments. Propagation stops after ``max_hops``, so cycles
    terminate. Returns the network keys, origin, destination and mass.

    Each hop tracks only the mass still in transit between relays (nodes that both receive and
    ship). The much larger cross product of each relay's origins and receivers is computed once, at
    the end, and is never materialised.
    """
    edges = _build_weighted_edges(shipments, network_keys)
    first_hop = edges.where("originated > 0").selectExpr(
        *network_keys,
        "sender AS origin",
        "receiver",
        "stays",
        "moves",
        "fan_out",
        "originated AS mass",
    )
    if max_hops == 1:
        return _sum_by_destination(first_hop, network_keys)

    relay_out_edges = snapshot(edges.where("relays").drop("relays", "originated"))
    inter_relay_edges = snapshot_from_stored(relay_out_edges.rows.where("moves > 0"))
    inflow, hop_outflows = first_hop, []
    for hop in range(2, max_hops + 1):
        outflow = snapshot(
            inflow.where("moves > 0")
            .groupBy(
                *network_keys, "origin", F.col("receiver").alias("sender"), "fan_out"
            )
            .agg(F.expr("sum(mass * moves) AS mass"))
        )
        hop_outflows.append(outflow.rows.withColumn("is_last", F.lit(hop == max_hops)))
        if outflow.row_count == 0 or hop == max_hops:
            break
        inflow = join_lookup(
            outflow.rows.drop("fan_out"),
            inter_relay_edges,
            [*network_keys, "sender"],
            "inner",
        ).withColumn("mass", F.expr("mass * split"))

    forwarded_df = union_by_name(hop_outflows)
    route_keys = [*network_keys, "origin", "sender"]
    estimated_rows = forwarded_df.agg(F.sum("fan_out")).first()[0] or 0
    parallelism = shipments.sparkSession.sparkContext.defaultParallelism
    forwarded_df = (
        forwarded_df.repartition(
            max(ceil(estimated_rows / _TRACED_ROWS_PER_TASK), parallelism), *route_keys
        )
        .groupBy(*route_keys)
        .agg(
            F.expr("sum(if(is_last, 0, mass)) AS early"),
            F.expr("sum(if(is_last, mass, 0)) AS late"),
        )
    )
    retained_df = join_lookup(
        forwarded_df, relay_out_edges, [*network_keys, "sender"], "inner"
    ).withColumn("mass", F.expr("split * (early * stays + late)"))
    first_hop_retained_df = first_hop.withColumn("mass", F.expr("mass * stays"))
    return _sum_by_destination(
        union_by_name([first_hop_retained_df, retained_df]), network_keys
    )


def _sum_by_destination(
    retained_df: DataFrame, network_keys: Sequence[str]
) -> DataFrame:
    return (
        retained_df.where("mass > 0")
        .groupBy(*network_keys, "origin", F.col("receiver").alias("destination"))
        .agg(F.sum("mass").alias("mass"))
    )


def _build_weighted_edges(
    shipments: DataFrame, network_keys: Sequence[str]
) -> DataFrame:
    """Build one edge per sender, receiver and power, with the weights used to propagate mass.

    Only relays, which both receive and ship, need a mass balance. Any other sender originates all
    that it ships, and any other receiver retains all that it receives. ``fan_out`` is the
    receiver's out-degree.

    Only edges incident to a candidate relay are aggregated and joined to the balances. That result
    is computed once and materialised.
    """
    edge_keys = [*network_keys, "sender", "receiver", "power"]
    edges = materialise(shipments.groupBy(*edge_keys).agg(F.sum("mass").alias("mass")))
    edges = _flag_relay_candidates(edges, network_keys)
    relays = snapshot(
        _compute_relay_balances(edges, network_keys).where(
            "shipped > 0 AND received > 0"
        )
    )
    senders = relays.select(*network_keys, "node AS sender", "shipped", "surplus")
    receivers = relays.select(
        *network_keys,
        "node AS receiver",
        "greatest(-surplus, 0) / received AS stays",
        "least(shipped / received, 1) AS moves",
        "fan_out",
    )
    scaled_edges = edges.withColumn("mass", F.expr("double(mass) * pow(10, power)"))
    is_direct = F.expr("NOT (sender_may_relay OR receiver_may_relay)")
    direct_edges = scaled_edges.where(is_direct).selectExpr(
        *network_keys,
        "sender",
        "receiver",
        "false AS relays",
        "mass AS originated",
        "1D AS stays",
        "0D AS moves",
    )
    with_senders = _join_and_checkpoint(
        scaled_edges.where(~is_direct), senders, *network_keys, "sender"
    )
    relay_edges = join_lookup(
        with_senders, receivers, [*network_keys, "receiver"]
    ).selectExpr(
        *network_keys,
        "sender",
        "receiver",
        "shipped IS NOT NULL AS relays",
        "mass / shipped AS split",
        "mass * coalesce(surplus / shipped, 1) AS originated",
        "coalesce(stays, 1) AS stays",
        "coalesce(moves, 0) AS moves",
        "fan_out",
    )
    return union_by_name([materialise(relay_edges), direct_edges])


def _flag_relay_candidates(edges: DataFrame, network_keys: Sequence[str]) -> DataFrame:
    """Add sender_may_relay and receiver_may_relay flags using a single-hash Bloom filter.

    Only node hashes are shuffled. Nodes that both ship and receive set a bit in a bitmap, so every
    relay is flagged. False positives are rare and only cost an unnecessary balance calculation.
    """
    node_hashes = {
        endpoint: F.xxhash64(*network_keys, endpoint)
        for endpoint in ("sender", "receiver")
    }

    def word_index(node_hash: Column) -> Column:
        return F.pmod(F.shiftright(node_hash, 6), F.lit(_RELAY_BITMAP_WORDS)).alias(
            "word"
        )

    relay_hashes = (
        edges.select(F.posexplode(F.array(*node_hashes.values())).alias("side", "key"))
        .groupBy("key")
        .agg(F.expr("bit_or(side + 1) AS sides"))
        .where("sides = 3")
    )
    bits = F.expr("bit_or(shiftleft(1L, int(key & 63))) AS bits")
    bitmap = snapshot(relay_hashes.groupBy(word_index(F.col("key"))).agg(bits))
    for endpoint, node_hash in node_hashes.items():
        is_set = F.getbit("bits", node_hash.bitwiseAND(63).cast("int")).eqNullSafe(1)
        joined_df = _join_and_checkpoint(
            edges.select("*", word_index(node_hash)), bitmap, "word"
        )
        edges = joined_df.select(*edges.columns, is_set.alias(f"{endpoint}_may_relay"))
    return edges


def _compute_relay_balances(edges: DataFrame, network_keys: Sequence[str]) -> DataFrame:
    """Compute each candidate relay's shipped and received mass, exact surplus and out-degree."""

    def convert_totals(out: Decimal, into: Decimal, net: Decimal, exits: int) -> tuple:
        return float(out), float(into), float(net), exits

    stack_args = "sender, mass, sender_may_relay, receiver, -mass, receiver_may_relay"
    unpivot_expr = f"stack(2, {stack_args}) AS (node, signed, may_relay)"
    return add_up_parts(
        edges.selectExpr(*network_keys, "power", unpivot_expr).where("may_relay"),
        [*network_keys, "node"],
        amounts={
            "out": F.expr("greatest(signed, 0)"),
            "into": F.expr("greatest(-signed, 0)"),
            "net": F.col("signed"),
        },
        counts={"exits": F.expr("int(signed > 0)")},
        results={
            "shipped": F.col("out").cast("double"),
            "received": F.col("into").cast("double"),
            "surplus": F.col("net").cast("double"),
            "fan_out": F.col("exits"),
        },
        results_in_python=convert_totals,
    )
