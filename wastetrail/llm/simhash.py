"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Each fingerprint is split into segments, and each segment is the key of one hash table. If two
fingerprints differ in at most d bits, one of their m segments differs in at most d // m bits. All
neighbours can therefore be found by probing a small Hamming ball around each segment (Norouzi,
Punjani and Fleet, 2012) and verifying the full Hamming distance of the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wastetrail.llm.batches import (
    byte_lengths,
    list_sizes,
    list_values,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    iter_bounded_slices,
    concat_text_bytes,
)
from wastetrail.llm.columns import pack_row, unpack_row
from wastetrail.llm.words import split_words
from wastetrail.operators.graphs import with_connected_components
from wastetrail.operators.joins import join_lookup, with_group_aggregates
from wastetrail.storage.scratch import materialise, snapshot

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_SIZE = 3
MAX_HAMMING_DISTANCE = 3
NUM_SEGMENTS = 2
TILE_ROWS = 1024

_VERIFY_BATCH_PAIRS = 1 << 20
_BYTE_TO_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_SIZE) -> Column:
    """Return the 64-bit SimHash of the text as a long.

    A-Z are lower-cased and words are split on ASCII whitespace. Each shingle of ``shingle_words``
    space-joined words is hashed with XXH64, and a fingerprint bit is set if it is set in more than
    half of the hashes. A shorter text forms a single shingle. A text that is null or has no words
    has fingerprint zero.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words), "long", text, block_bytes=1 << 20
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(pc.ascii_lower(texts.cast(pa.string())))
    padded_words = pc.binary_join_element_wise(words.values, "", " ")
    data = concat_text_bytes(padded_words).tobytes()
    offsets = sizes_to_offsets(byte_lengths(padded_words))
    word_counts = words.count()
    shingle_sizes = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_sizes + 1, 0)
    first_word = concat_ranges(sizes_to_offsets(word_counts)[:-1], shingle_counts)
    starts = offsets[first_word]
    ends = offsets[first_word + np.repeat(shingle_sizes, shingle_counts)] - 1
    hashes = [
        xxh64_intdigest(data[start:end], SEED)
        for start, end in zip(starts.tolist(), ends.tolist())
    ]

    # Build a histogram of byte values first, then expand it into per-bit counts.
    row_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(row_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
    num_segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id for each row of ``docs``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and component_id is
    the smallest doc_id in the row's connected component. Texts that are null or have no words share
    fingerprint zero, which is matched like any other. A row with a null id gets its group's
    component_id, which is null if all ids in the group are null. Rows with the same id are grouped
    independently, each by its own text. Columns other than doc_id and text are ignored.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    grouped = _with_group_representative(
        materialise(fingerprints), F.col("doc_id"), max_distance, num_segments
    )
    return grouped.select(
        "doc_id", "fingerprint", F.col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
    num_segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Keep one row, with all its columns, per group found by ``find_near_duplicate_groups``.

    The row with the smallest doc_id is kept, with null ids sorted last. Ties between rows with the
    same id and text are broken arbitrarily.
    """
    key_columns = {
        "doc_id": F.col("doc_id"),
        "text_hash": F.xxhash64("text", F.isnull("text")),
    }
    keys = list(key_columns)
    rows = pack_row(docs, **key_columns)
    fingerprints = rows.select(
        *keys, fingerprint("row.text", shingle_words).alias("fingerprint")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), *keys)
    duplicate_keys = snapshot(
        _with_group_representative(
            materialise(fingerprints), sort_key, max_distance, num_segments
        )
        .where("has_company")
        .groupBy(*keys, (F.col("leader") == sort_key).alias("leads"))
        .count()
        .where("NOT leads OR count > 1")
    )
    deduplicated = join_lookup(rows, duplicate_keys, keys, "left_anti", null_safe=True)
    duplicated_representatives = duplicate_keys.where("leads")
    if not duplicated_representatives.rows.isEmpty():
        exact_duplicates = join_lookup(
            rows, duplicated_representatives, keys, "left_semi", null_safe=True
        )
        deduplicated = deduplicated.unionByName(exact_duplicates.dropDuplicates(keys))
    return unpack_row(deduplicated)


def _with_group_representative(
    fingerprints: DataFrame, sort_key: Column, max_distance: int, num_segments: int
) -> DataFrame:
    """Add ``leader`` (the group's minimum ``sort_key``) and ``has_company`` (true if it has 2+ rows).

    Identical fingerprints are deduplicated before the search, so any number of copies costs one row.
    """
    distinct = materialise(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("least"), F.count("*").alias("copies")
        )
    )
    edges = materialise(find_spanning_edges(distinct, max_distance, num_segments))
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS fingerprint", "true AS linked"
    ).distinct()
    vertices = distinct.join(endpoints, "fingerprint", "left").where(
        "linked OR copies > 1"
    )
    components = with_connected_components(vertices, "fingerprint", edges)
    representatives = with_group_aggregates(
        components, ["component"], F.min("least").alias("leader")
    )
    representatives = representatives.selectExpr(
        "fingerprint", "leader", "true AS has_company"
    )
    return join_lookup(fingerprints, representatives, ["fingerprint"]).withColumn(
        "leader", F.coalesce("leader", sort_key)
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    num_segments: int = NUM_SEGMENTS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (a, b) with the same connected components as the full near-duplicate graph.

    ``fingerprints`` must have distinct, non-null ``fingerprint`` values. Each bucket is salted into
    shards (the ``strip`` column) of about ``tile_rows`` fingerprints, and each shard probes every
    shard of the buckets in its Hamming ball. This spreads a skewed bucket across tasks, each of
    which reduces its matching pairs to a spanning forest before emitting them.
    """
    if not 2 <= num_segments <= FINGERPRINT_BITS:
        raise ValueError(
            f"a fingerprint is cut into 2 to {FINGERPRINT_BITS} segments, not {num_segments}"
        )
    entries = _build_lsh_entries(fingerprints, num_segments)
    shard_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_rows).alias("strips")
    )
    skewed_buckets = snapshot(shard_counts.where("strips > 1"))

    def with_shard_count(df: DataFrame) -> DataFrame:
        return join_lookup(df, skewed_buckets, ["bucket"]).fillna(1, "strips")

    shards = (
        with_shard_count(entries)
        .groupBy("bucket", F.expr("pmod(xxhash64(fingerprint), strips) AS strip"))
        .agg(F.collect_list("fingerprint").alias("entries"))
    )
    probes = with_shard_count(
        _build_probes(shards, num_segments, max_distance // num_segments)
    ).selectExpr("bucket", "explode(sequence(0, strips - 1)) AS strip", "probes")
    tiles = probes.join(shards.hint("merge"), ["bucket", "strip"]).select(
        "probes", "entries"
    )
    # Most probes hit an empty bucket or match only themselves, so skip verifying those.
    tiles = tiles.where("size(entries) > 1 OR probes != entries")
    return tiles.mapInArrow(partial(_verify_candidates, max_distance), "a long, b long")


def _build_lsh_entries(fingerprints: DataFrame, num_segments: int) -> DataFrame:
    """Return one row per fingerprint and hash table; ``bucket`` is ``table << 32 | segment``."""
    bounds = pairwise(
        FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)
    )
    buckets = (
        f"{table << 32}L | (shiftrightunsigned(fingerprint, {low}) & {(1 << high - low) - 1}L)"
        for table, (low, high) in enumerate(bounds)
    )
    return fingerprints.selectExpr(
        f"explode(array({', '.join(buckets)})) AS bucket", "fingerprint"
    )


def _build_probes(shards: DataFrame, num_segments: int, radius: int) -> DataFrame:
    """Pair each shard with the buckets within ``radius`` bits, probing only lower or equal keys."""
    bits = [1 << bit for bit in range(-(-FINGERPRINT_BITS // num_segments))]
    flip_masks = (
        f"{sum(subset)}L"
        for size in range(radius + 1)
        for subset in combinations(bits, size)
    )
    hamming_ball = shards.selectExpr(
        "*", f"explode(array({', '.join(flip_masks)})) AS flip"
    )
    return hamming_ball.where("bucket ^ flip <= bucket").selectExpr(
        "bucket ^ flip AS bucket", "entries AS probes"
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        probe_counts = list_sizes(batch["probes"])
        entry_counts = list_sizes(batch["entries"])
        for row_slice in iter_bounded_slices(
            probe_counts * entry_counts, _VERIFY_BATCH_PAIRS
        ):
            candidate_counts = np.repeat(
                entry_counts[row_slice], probe_counts[row_slice]
            )
            candidate_starts = np.repeat(
                sizes_to_offsets(entry_counts[row_slice])[:-1], probe_counts[row_slice]
            )
            a = np.repeat(list_values(batch["probes"][row_slice]), candidate_counts)
            b = list_values(batch["entries"][row_slice])[
                concat_ranges(candidate_starts, candidate_counts)
            ]
            is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
                a != b
            )
            yield pa.record_batch(
                list(_build_spanning_forest(a[is_match], b[is_match])), ["a", "b"]
            )


def _build_spanning_forest(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to one from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[root]
    return nodes[is_non_root], nodes[root][is_non_root]
