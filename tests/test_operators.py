"""Test the generic operators against brute-force results on default and large-data code paths."""

import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_executed_plan, create_df, collect_rows
from wastetrail.operators import (
    distributions,
    graphs,
    joins,
    numbering,
    ranking,
    reshape,
)
from wastetrail.operators.screening import RowValidator, all_not_null, not_in_or_null


@pytest.fixture(params=["small", "large"])
def either_path(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def test_first_and_last_per_key_preserve_nulls(spark):
    rows = [("a", 2, "x"), ("a", 1, None), (None, 3, "y")]
    df = create_df(spark, "k string, n int, v string", rows)
    assert collect_rows(ranking.first_per_key(df, ["k"], ["n"])) == [
        (None, 3, "y"),
        ("a", 1, None),
    ]
    assert collect_rows(ranking.last_per_key(df, ["k"], ["n"])) == [
        (None, 3, "y"),
        ("a", 2, "x"),
    ]


def test_mode_breaks_ties_by_smallest_value(spark):
    df = create_df(spark, "k int, v int", [(1, 9), (1, 9), (1, 3), (2, 10), (2, 9)])
    assert collect_rows(ranking.top_value_per_key(df, ["k"], "v")) == [(1, 9), (2, 9)]


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).withColumn("k", F.col("id") % 2)
    top = ranking.top_n_per_key(df, ["k"], [F.desc("id")], 2, "rank")
    assert collect_rows(top, "k", "rank", "id") == [
        (0, 1, 998),
        (0, 2, 996),
        (1, 1, 999),
        (1, 2, 997),
    ]
    assert "row_number(), 2, Partial" in get_executed_plan(top)


def test_lookup_is_broadcast_only_within_size_limit(spark, configure):
    df = spark.range(100)
    lookup = df.withColumn("text", F.repeat(F.lit("x"), 1000))
    assert "SortMergeJoin" not in get_executed_plan(
        joins.join_lookup(df, lookup, ["id"])
    )
    configure(joins.BROADCAST_LIMIT_SETTING, "50000")
    assert "SortMergeJoin" in get_executed_plan(joins.join_lookup(df, lookup, ["id"]))
    assert "Broadcast" not in get_executed_plan(
        df.join(joins.broadcast_if_small(lookup), "id")
    )


def test_skewed_group_is_split_when_aggregates_exceed_broadcast_limit(spark, configure):
    configure(joins.BROADCAST_LIMIT_SETTING, "1000")
    configure(joins.HOT_KEY_SETTING, "1000")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "30")
    df = spark.range(0, 90_000, 1, 30).selectExpr("if(id % 3 = 0, NULL, id) AS k")
    with_sizes = joins.with_group_aggregates(df, ["k"], F.count("*").alias("size"))
    rows = with_sizes.select("size", F.spark_partition_id()).collect()
    assert Counter(size for size, _ in rows) == {1: 60_000, 30_000: 30_000}
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 9_000


def test_hot_key_detection_accounts_for_join_fan_out(spark, configure):
    configure(joins.BROADCAST_LIMIT_SETTING, "1000")
    configure(joins.HOT_KEY_SETTING, "1000")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "30")
    df = spark.range(0, 200, 1, 20).selectExpr("id div 200 AS k")
    joined = joins.join_lookup(df, df, ["k"], "inner")
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) <= 10_000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    df = spark.range(0, 300, 1, 5).selectExpr(
        "id", "int(nullif(least(id % 9, 4), 0)) AS k"
    )
    lookup = create_df(
        spark, "k bigint, v string", [(4, "a"), (4, "b"), (1, "c"), (None, "d")]
    )
    salted = joins.join_lookup(df, lookup, ["k"], how)
    assert collect_rows(salted) == collect_rows(df.join(lookup, "k", how))


def test_hot_key_in_single_partition_is_redistributed(spark, as_if_large):
    df = spark.range(0, 400, 1, 1).selectExpr("id", "id * 0 AS k")
    joined = joins.join_lookup(df, create_df(spark, "k bigint", [(0,)]), ["k"])
    assert (
        max(
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        )
        < 200
    )


def test_upsert_preserves_existing_non_null_values(spark):
    existing = create_df(
        spark, "k int, v string", [(1, "a"), (2, None), (3, "c"), (4, None), (5, "e")]
    )
    incoming_rows = [(1, "z"), (2, "b"), (3, None), (4, None), (6, None)]
    incoming = create_df(spark, "k int, v string", incoming_rows)
    assert collect_rows(joins.upsert_missing_values(existing, incoming, "k", "v")) == [
        (1, "a", "kept", True),
        (2, "b", "filled", False),
        (3, "c", "kept", False),
        (4, None, "kept", False),
        (5, "e", "kept", False),
        (6, None, "inserted", False),
    ]


def test_row_numbers_are_consecutive_in_string_order(spark, either_path):
    df = spark.range(0, 5000, 1, 7).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id)) AS k"
    )
    numbered = collect_rows(
        numbering.with_row_numbers(df, ["k", "id"], "n"), "k", "id", "n"
    )
    assert [n for _, _, n in numbered] == list(range(1, 5001))


def test_conditional_row_numbers_skip_non_matching_rows(spark, either_path):
    numbered = numbering.with_row_numbers(
        spark.range(6), ["id"], "all", n=F.col("id") % 2 == 1
    )
    assert collect_rows(numbered, "all", "n") == list(
        enumerate([None, 1, None, 2, None, 3], start=1)
    )


def test_surrogate_keys_use_code_point_order_and_skip_nulls(spark):
    names = ["9", "10", "a", "B", "\U0001f600", "Ａ", "9", None]
    df = create_df(spark, "k string", [(name,) for name in names])
    expected = list(enumerate(sorted(set(names) - {None}), start=1))
    assert collect_rows(numbering.assign_surrogate_keys(df, ["k"], "n")) == expected
    assert collect_rows(numbering.assign_surrogate_keys(df.limit(0), ["k"], "n")) == []


def test_duplicate_ids_are_found_in_any_bucket(spark):
    duplicates = create_df(
        spark, "id bigint", [(0,), (-7,), (32_768,), (32_768,), (None,), (None,)]
    )
    ids = spark.range(-40_000, 100_000).union(duplicates)
    assert collect_rows(numbering.find_duplicate_ids(ids, "id")) == [
        (-7, 2),
        (0, 2),
        (32_768, 3),
    ]


def test_validator_keeps_drops_or_quarantines_every_row(spark):
    df = create_df(
        spark, "k string, v int", [("x", None), (None, 1), ("a", None), ("a", -1)]
    )
    validator = RowValidator(
        df,
        drop_unless={"excluded": not_in_or_null("k", ["x"])},
        quarantine_unless={"missing": all_not_null("v"), "negative": F.col("v") > 0},
    )
    assert collect_rows(validator.kept()) == [(None, 1)]
    assert collect_rows(validator.quarantined("test")) == [
        ("test", "missing", '{"k":"a","v":null}'),
        ("test", "negative", '{"k":"a","v":-1}'),
    ]
    status_counts = Counter(row.fate for row in validator.with_fate().collect())
    assert status_counts == {"excluded": 1, "kept": 1, "quarantined": 2}


def test_union_fills_missing_columns_with_nulls(spark):
    tables = {
        "one": create_df(spark, "a int", [(1,)]),
        "two": create_df(spark, "b int, a int", [(3, 2)]),
    }
    assert collect_rows(reshape.union_with_source_tag(tables, "from")) == [
        ("one", 1, None),
        ("two", 2, 3),
    ]


def test_complete_grid_fills_missing_combinations_with_nulls(spark):
    df = create_df(spark, "year int, name string, v int", [(1, "a", 5), (2, "b", 6)])
    grid = reshape.complete_grid(df, "year", "name")
    assert collect_rows(grid) == [
        (1, "a", 5),
        (1, "b", None),
        (2, "a", None),
        (2, "b", 6),
    ]


def test_fill_backward_uses_only_later_values_of_same_key(spark):
    rows = [
        (1, 1, None),
        (2, 2, "other"),
        (1, 3, ""),
        (1, 4, None),
        (1, 5, "x"),
        (1, 6, None),
    ]
    filled = reshape.fill_backward(
        create_df(spark, "k int, n int, v string", rows), ["k"], "n", "v"
    )
    assert [v for _, v in collect_rows(filled, "n", "v")] == [
        "",
        "other",
        "",
        "x",
        "x",
        None,
    ]


@pytest.mark.parametrize("max_group_rows", [0, 10, 10_000])
def test_quantiles_are_exact_regardless_of_group_splitting(
    spark, as_if_large, max_group_rows
):
    rng = random.Random(3)
    groups = {
        "hot": [float(rng.choice([7, rng.randrange(-50, 500)])) for _ in range(3000)],
        None: [rng.random() for _ in range(40)],
        "pair": [1.0, 2.0],
        "single": [4.0],
    }
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    probabilities = {"min": 0, "q": 0.25, "median": 0.5, "p": 0.95, "max": 1}
    df = create_df(spark, "k string, v double", rows)
    actual = distributions.exact_quantiles(
        df, ["k"], "v", probabilities, max_group_rows
    ).collect()
    assert len(actual) == len(groups)
    for key, size, *quantiles in actual:
        assert size == len(groups[key])
        assert quantiles == pytest.approx(
            np.quantile(groups[key], list(probabilities.values()))
        )


def test_kernel_density_matches_brute_force_gaussian_kde(spark):
    values = np.append(np.random.default_rng(4).normal(size=2000).round(1), 60.0)
    df = create_df(
        spark, "k int, v double", [(1, v) for v in values.tolist()] + [(2, 5.0)] * 3
    )
    curve = collect_rows(distributions.kernel_density(df, ["k"], "v", 50))
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    points = np.linspace(values.min() - 2 * bandwidth, values.max() + 2 * bandwidth, 50)
    kernels = np.exp(-(((points[:, None] - values) / bandwidth) ** 2) / 2)
    densities = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
    assert_same_rows(
        curve, [(1, n, bandwidth, points[n], densities[n]) for n in range(50)]
    )


def test_connected_components_handle_long_path_star_and_degenerate_edges(
    spark, either_path
):
    rng = random.Random(5)
    path = rng.sample(range(300), 300)
    edges = list(zip(path, path[1:])) + [(leaf, 1000) for leaf in range(1001, 1400)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(110)
    ]
    edges += [(-1, -1), (-2, -3), (-3, -2), (-4, None)]
    expected = {node: {node} for edge in edges for node in edge if node is not None}
    for a, b in edges[:-1]:
        merged = expected[a] | expected[b]
        expected.update(dict.fromkeys(merged, merged))

    nodes = create_df(spark, "node bigint", [(node,) for node in expected])
    labelled = graphs.with_connected_components(
        nodes, "node", create_df(spark, "a bigint, b bigint", edges)
    )
    actual = defaultdict(set)
    for node, component in labelled.collect():
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )


def trace_shipments(spark, shipments, max_hops):
    rows = [
        ("n", sender, receiver, Decimal(mass), 0)
        for sender, receiver, mass in shipments
    ]
    schema = "network string, sender int, receiver int, mass decimal(20,2), power long"
    traced = graphs.trace_flows(create_df(spark, schema, rows), ["network"], max_hops)
    return collect_rows(traced, "origin", "destination", "mass")


def test_mass_is_traced_through_intermediate_nodes(spark, either_path):
    net_inflow = [(1, 3, 30), (2, 3, 10), (3, 4, 15), (3, 5, 5)]
    net_outflow = [(10, 11, 4), (11, 12, 10)]
    balanced_flow = [(20, 21, "0.1"), (20, 21, "0.2"), (21, 22, "0.3")]
    assert_same_rows(
        trace_shipments(spark, net_inflow + net_outflow + balanced_flow, max_hops=10),
        [
            (1, 3, 15.0),
            (1, 4, 11.25),
            (1, 5, 3.75),
            (2, 3, 5.0),
            (2, 4, 3.75),
            (2, 5, 1.25),
        ]
        + [(10, 12, 4.0), (11, 12, 6.0), (20, 22, 0.3)],
    )


def test_mass_balance_is_computed_only_for_intermediate_nodes(
    spark, either_path, monkeypatch
):
    balanced_nodes = set()
    original_add_up_parts = graphs.add_up_parts

    def spy_add_up_parts(parts, *args, **kwargs):
        balanced_nodes.update(node for (node,) in collect_rows(parts, "node"))
        return original_add_up_parts(parts, *args, **kwargs)

    monkeypatch.setattr(graphs, "add_up_parts", spy_add_up_parts)
    direct_shipments = [(10 + n, 100 + n, 1) for n in range(20)]
    traced = trace_shipments(
        spark, [(1, 2, 4), (2, 3, 1), (1, 3, 5), *direct_shipments], max_hops=10
    )
    assert_same_rows(traced, [(1, 2, 3.0), (1, 3, 6.0), *direct_shipments])
    assert balanced_nodes == {2}


def test_mass_stays_at_first_receiver_without_intermediate_nodes(spark):
    assert trace_shipments(spark, [(1, 2, 4), (1, 2, 1), (3, 2, 2)], max_hops=10) == [
        (1, 2, 5),
        (3, 2, 2),
    ]


def test_mass_in_cycle_stops_propagating_at_max_hops(spark):
    traced = trace_shipments(spark, [(1, 2, 8), (2, 3, 8), (3, 2, 8)], max_hops=4)
    assert_same_rows(traced, [(1, 2, 6.0), (1, 3, 2.0)])
