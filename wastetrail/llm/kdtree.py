"""Exact top-k search by inner product, with one KD-tree per shard of the vectors.

Each query first searches one shard. Its kth best hit there becomes the threshold for all other
shards, which prune nodes that can't beat it and return only hits that do. Queries are never
broadcast: a task pairs one shard with one block of queries, both of bounded size.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.llm.batches import list_sizes, list_values
from wastetrail.operators.ranking import top_n_per_key
from wastetrail.storage.scratch import materialise

SHARD_ROWS = 65_536
QUERY_BLOCK_ROWS = 32_768
LEAF_ROWS = 256

_TRAVERSAL_QUERIES = 512
_INT64_INFO = np.iinfo(np.int64)
_HITS_SCHEMA = "query_key long, query_id long, rank int, vec_id long, score long"


def quantise(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, infinite or NaN."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    query_block_rows: int = QUERY_BLOCK_ROWS,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query, excluding the query's own id.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Returns
    query_id, rank (1-based), vec_id and score. Ties go to the smaller vec_id, and a query gets
    fewer than ``k`` rows if there are too few vectors. Rows with a null id, vector or component are
    dropped. Shorter vectors are zero-padded. Duplicate vectors count as separate hits, whereas
    queries are deduplicated. Scores are exact within the range of a long, and clamped to it.
    """
    candidates_df, queries_df = _with_unique_key(
        _filter_valid_vectors(vectors)
    ), _with_unique_key(_filter_valid_vectors(queries).distinct())
    vector_count = candidates_df.count()
    query_count = queries_df.count()
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        ceil(vector_count / shard_rows), min(parallelism, vector_count // leaf_rows), 1
    )
    primary_shard = F.pmod(F.xxhash64("key"), F.lit(num_shards)).cast("int")
    candidates_df = candidates_df.withColumn("shard", primary_shard)

    def search(probes_df: DataFrame, probes_per_shard: float) -> DataFrame:
        num_blocks = max(ceil(probes_per_shard / query_block_rows), 1)
        probes_df = probes_df.withColumn(
            "block", F.pmod(F.hash("key"), F.lit(num_blocks))
        )
        replicated_df = candidates_df.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        cogrouped = replicated_df.groupBy("shard", "block").cogroup(
            probes_df.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            lambda shard, probes: _search_shard(shard, probes, k, leaf_rows),
            _HITS_SCHEMA,
        )

    null_thresholds = dict.fromkeys(("bar_score", "bar_id"), F.lit(None).cast("long"))
    primary_hits_df = materialise(
        search(
            queries_df.withColumns({"shard": primary_shard, **null_thresholds}),
            query_count / num_shards,
        )
    )
    thresholds_df = primary_hits_df.where(F.col("rank") == k).selectExpr(
        "query_key AS key", "score AS bar_score", "vec_id AS bar_id"
    )
    other_shards = F.explode(
        F.array_remove(F.sequence(F.lit(0), F.lit(num_shards - 1)), primary_shard)
    )
    other_hits_df = search(
        queries_df.join(thresholds_df, "key", "left").withColumn("shard", other_shards),
        query_count,
    )
    hits_df = primary_hits_df.unionByName(other_hits_df).drop("rank")
    top_hits_df = top_n_per_key(
        hits_df, ["query_key"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_hits_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.selectExpr(
        "CAST(vec_id AS long) vec_id", "CAST(vector AS array<long>) vector"
    )
    return df.where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _with_unique_key(df: DataFrame) -> DataFrame:
    """Add a surrogate key so duplicates spread evenly, materialised to stay stable across retries."""
    return materialise(df.withColumn("key", F.monotonically_increasing_id()))


@dataclass(frozen=True)
class KDNode:
    """A KD-tree node with a tight bounding box and either two children or, in a leaf, the points."""

    low: np.ndarray
    high: np.ndarray
    least_id: int
    halves: tuple[KDNode, ...] = ()
    ids: np.ndarray | None = None
    points: np.ndarray | None = None

    def bound(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's inner product with any point in the bounding box."""
        return np.maximum(queries, 0) @ self.high + np.minimum(queries, 0) @ self.low


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> KDNode:
    """Recursively split the points at the median of their widest dimension until they fit in a leaf."""
    low, high = points.min(axis=0), points.max(axis=0)
    if len(ids) <= leaf_rows:
        return KDNode(low, high, ids.min(), ids=ids, points=points)
    order = np.lexsort((ids, points[:, np.argmax(high - low)]))
    children = (
        build_tree(ids[half], points[half], leaf_rows)
        for half in np.array_split(order, 2)
    )
    return KDNode(low, high, ids.min(), tuple(children))


class TopKBuffer:
    """The running top-k hits for a batch of queries. Each slot starts at the query's threshold."""

    def __init__(
        self, threshold_scores: np.ndarray, threshold_ids: np.ndarray, k: int
    ) -> None:
        self._bar = threshold_scores[:, None], threshold_ids[:, None]
        self.scores, self.ids = (np.repeat(values, k, axis=1) for values in self._bar)

    def would_enter(
        self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return, for each query in ``rows``, whether any of its ``scores`` beats its kth best."""
        return _outranks(scores, ids, self.scores[rows, -1:], self.ids[rows, -1:]).any(
            axis=1
        )

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        improved = self.would_enter(rows, scores, ids)
        rows, scores = rows[improved], scores[improved]
        ids = np.hstack([self.ids[rows], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[rows], scores])
        order = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.scores[rows] = np.take_along_axis(scores, order, axis=1)
        self.ids[rows] = np.take_along_axis(ids, order, axis=1)

    def found(self) -> tuple[np.ndarray, ...]:
        """Return the query and slot indices of every hit that beat the threshold."""
        return np.nonzero(_outranks(self.scores, self.ids, *self._bar))


def _outranks(
    scores: np.ndarray, ids: np.ndarray, other_scores: np.ndarray, other_ids: np.ndarray
):
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))


def traverse(
    tree: KDNode, query_ids: np.ndarray, queries: np.ndarray, top_hits: TopKBuffer
) -> None:
    """Traverse the tree best-first by upper bound, merging leaf points into ``top_hits``.

    Queries are batched so that a leaf is scored with one matrix product. A query is pruned from a
    subtree as soon as its own upper bound there can't beat its kth best hit.
    """
    frontier: list[tuple] = []
    tie_breaker = count()

    def enqueue(node: KDNode, rows: np.ndarray) -> None:
        bounds = node.bound(queries[rows])
        heapq.heappush(
            frontier,
            (-bounds.max(), node.least_id, next(tie_breaker), node, rows, bounds),
        )

    enqueue(tree, np.arange(len(queries)))
    while frontier:
        *_, node, rows, bounds = heapq.heappop(frontier)
        rows = rows[top_hits.would_enter(rows, bounds[:, None], node.least_id)]
        if not len(rows):
            continue
        for child in node.halves:
            enqueue(child, rows)
        if not node.halves:
            scores = queries[rows] @ node.points.T
            scores[query_ids[rows, None] == node.ids] = -np.inf
            top_hits.offer(rows, scores, node.ids)


def _search_shard(
    shard: pa.Table, probes: pa.Table, k: int, leaf_rows: int
) -> pa.Table:
    points, queries = _to_exact_float_matrices(shard["vector"], probes["vector"])
    keys = probes["key"].to_numpy()
    query_ids = probes["vec_id"].to_numpy()
    threshold_ids = probes["bar_id"].fill_null(_INT64_INFO.min).to_numpy()
    threshold_scores = probes["bar_score"].fill_null(0).to_numpy().astype(points.dtype)
    threshold_scores[probes["bar_score"].is_null().to_numpy()] = -np.inf

    hits = [np.empty((4, 0), np.int64)]
    if len(points) and len(queries):
        tree = build_tree(shard["vec_id"].to_numpy(), points, leaf_rows)
        for start in range(0, len(queries), _TRAVERSAL_QUERIES):
            batch = slice(start, start + _TRAVERSAL_QUERIES)
            top_hits = TopKBuffer(threshold_scores[batch], threshold_ids[batch], k)
            traverse(tree, query_ids[batch], queries[batch], top_hits)
            row, slot = top_hits.found()
            score = (
                top_hits.scores[row, slot]
                .clip(_INT64_INFO.min, _INT64_INFO.max)
                .astype(np.int64)
            )
            hits.append(np.stack([start + row, slot, top_hits.ids[row, slot], score]))
    row, slot, vec_id, score = np.hstack(hits)
    return pa.table(
        {
            "query_key": keys[row],
            "query_id": query_ids[row],
            "rank": (slot + 1).astype(np.int32),
            "vec_id": vec_id,
            "score": score,
        }
    )


def _to_exact_float_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert integer vectors to equal-width matrices of a float dtype that keeps products exact."""
    sizes = list(map(list_sizes, columns))
    values = list(map(list_values, columns))
    width = max(column_sizes.max(initial=1) for column_sizes in sizes)
    max_abs_score = width * np.prod(
        [
            np.abs(column_values.astype(np.float64)).max(initial=1)
            for column_values in values
        ]
    )
    dtype = np.float64 if max_abs_score < 2**53 else np.longdouble
    matrices = [np.zeros((len(column_sizes), width), dtype) for column_sizes in sizes]
    for matrix, column_sizes, column_values in zip(matrices, sizes, values):
        matrix[np.arange(width) < column_sizes[:, None]] = column_values
    return matrices
