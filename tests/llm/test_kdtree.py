import math

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import get_executed_plan, create_df, collect_rows
from wastetrail.llm.kdtree import TopKBuffer, build_tree, quantise, top_k, traverse

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, queries, k):
    hits = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in vectors
            if i != query_id
        ]
        hits += [
            (query_id, n, i, -score)
            for n, (score, i) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(hits)


@pytest.mark.parametrize(("dimensions", "spread"), [(2, 3), (3, 1000), (24, 200)])
def test_search_matches_brute_force_across_shards_and_blocks(spark, dimensions, spread):
    points = np.random.default_rng(spread).integers(-spread, spread, (600, dimensions))
    points[::3] = points[0]
    vectors = list(enumerate(points.tolist(), start=-100))
    queries = vectors[::20]
    input_dfs = create_df(spark, SCHEMA, vectors), create_df(spark, SCHEMA, queries)
    hits_df = top_k(*input_dfs, k=7, shard_rows=100, query_block_rows=12, leaf_rows=8)
    assert collect_rows(hits_df) == brute_force_top_k(vectors, queries, 7)


def test_ignores_invalid_vectors_and_returns_duplicates_as_separate_hits(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3, 1]),
        (2, [3, 1]),
        (3, [5]),
        (4, []),
        (5, [-1, -1, 9]),
    ]
    invalid_rows = [(6, None), (7, [9, None]), (None, [9, 9])]
    vectors_df = with_conflicting_columns(
        create_df(spark, SCHEMA, valid_rows + invalid_rows)
    )
    queries_df = create_df(spark, SCHEMA, [valid_rows[0], valid_rows[0], *invalid_rows])
    expected = [(1, 1, 2, 5), (1, 2, 2, 5), (1, 3, 3, 5), (1, 4, 4, 0), (1, 5, 5, -3)]
    assert collect_rows(top_k(vectors_df, queries_df, k=10, shard_rows=2)) == expected


def test_scores_are_exact_beyond_double_precision(spark):
    vectors = [
        (0, [2**31 + 1, 1]),
        (1, [2**31 + 1, 1]),
        (2, [2**31 + 1, 2]),
        (3, [2**40, 0]),
    ]
    hits_df = top_k(
        create_df(spark, SCHEMA, vectors), create_df(spark, SCHEMA, vectors[:1]), k=3
    )
    square = (2**31 + 1) ** 2
    assert collect_rows(hits_df) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, square + 2),
        (0, 3, 1, square + 1),
    ]


def test_empty_tables_return_no_hits(spark):
    empty_df = create_df(spark, SCHEMA, [])
    single_row_df = create_df(spark, SCHEMA, [(1, [1])])
    assert (
        top_k(empty_df, single_row_df, 3).count()
        == top_k(single_row_df, empty_df, 3).count()
        == 0
    )


def test_quantise_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001], [math.nan], [1.0, -math.inf], [None], None, []]
    df = create_df(spark, "v array<float>", [(vector,) for vector in vectors])
    quantised = df.select(quantise("v", 1024)).toArrow()[0].to_pylist()
    assert quantised == [[512, -1], None, None, None, None, []]


@pytest.mark.parametrize(("bar", "most_leaves"), [(-math.inf, 12), (1e9, 0)])
def test_bounds_and_propagated_threshold_prune_most_of_256_leaves(bar, most_leaves):
    points = np.random.default_rng(0).integers(-1000, 1000, (4096, 2)).astype(float)
    visited = []

    class SpyTopKBuffer(TopKBuffer):
        def offer(self, rows, scores, ids):
            visited.append(ids)
            super().offer(rows, scores, ids)

    buffer = SpyTopKBuffer(np.array([bar]), np.array([0]), k=5)
    traverse(
        build_tree(np.arange(4096), points, 16), np.array([-1]), np.ones((1, 2)), buffer
    )
    assert len(visited) <= most_leaves


def test_top_k_avoids_cross_join(spark):
    vectors_df = create_df(spark, SCHEMA, [(n, [n, 1]) for n in range(20)])
    plan = get_executed_plan(top_k(vectors_df, vectors_df, 2, shard_rows=5))
    assert "Cartesian" not in plan and "NestedLoop" not in plan
