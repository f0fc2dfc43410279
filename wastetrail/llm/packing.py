"""Best-fit packing of documents into fixed-length token sequences.

The packing plan is computed from a histogram of chunk lengths, whose size depends only on the
sequence length. Chunks are then joined to their slots by length and by rank within that length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wastetrail.llm.batches import (
    BLOCK_BYTES,
    byte_lengths,
    limit_arrow_batch_size,
    list_sizes,
    list_values,
    sizes_to_offsets,
    concat_ranges,
    release_freed_memory,
    iter_bounded_slices,
    sanitise_text,
)
from wastetrail.llm.columns import pack_row, unpack_row
from wastetrail.llm.tokens import TextEncoder
from wastetrail.operators.joins import broadcast_if_small
from wastetrail.storage.scratch import materialise

ID_BYTES = 4
RANK_GROUP_ROWS = 20_000

_CHUNK_SCHEMA = "piece int, start long, length long, ids binary"


class SlotRun(NamedTuple):
    """Slots for the chunks of one length whose ranks lie in ``[first_rank, end_rank)``.

    The chunks fill consecutive sequences starting at ``first_sequence``. Each sequence holds
    ``per_sequence`` of them, placed contiguously from ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def chunk_documents(
    docs: DataFrame, encoder: TextEncoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and split into chunks of up to ``capacity`` ids.

    Only a document's first chunk can be partial. Returns doc_id, piece (zero-based chunk index),
    start (token offset in the document), length, and ids (little-endian uint32). A null or empty
    text yields only ``end_id``. Every row is treated as a document, even if its id is null or
    duplicated. Other columns are ignored.
    """

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_freed_memory()
        for batch in batches:
            for row_slice in iter_bounded_slices(
                byte_lengths(batch["text"]), BLOCK_BYTES
            ):
                yield _chunk_batch(batch[row_slice], encoder, capacity, end_id)

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select("doc_id", sanitise_text("text").alias("text"))
    return texts.mapInArrow(
        chunk_partition, f"doc_id {texts.dtypes[0][1]}, {_CHUNK_SCHEMA}"
    )


def _chunk_batch(
    docs: pa.RecordBatch, encoder: TextEncoder, capacity: int, end_id: int
) -> pa.RecordBatch:
    encoded = encoder.encode(docs["text"])
    ids = np.insert(
        list_values(encoded), np.cumsum(list_sizes(encoded)), end_id
    ).astype("<u4")
    doc_lengths = list_sizes(encoded) + 1
    chunk_counts = -(-doc_lengths // capacity)
    chunk_index = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    end = (
        np.repeat(doc_lengths - (chunk_counts - 1) * capacity, chunk_counts)
        + chunk_index * capacity
    )
    length = np.minimum(end, capacity)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(length) * ID_BYTES),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(
                np.repeat(np.arange(len(docs)), chunk_counts)
            ),
            "piece": chunk_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(chunk_index), buffers
            ).cast(pa.binary()),
        }
    )


def pack_best_fit(
    chunks: DataFrame, capacity: int, rank_group_rows: int = RANK_GROUP_ROWS
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset`` using best-fit decreasing bin packing.

    ``chunks`` must have doc_id, piece and a length from 1 to ``capacity``; any other length raises
    ValueError. Other columns are passed through, but existing ``sequence_id`` and ``offset``
    columns are overwritten. Sequences are numbered from 0 and filled without gaps. Chunks of equal
    length are assigned in a deterministic order based on doc_id and piece; duplicate rows each get
    a slot. Empty input gives empty output.
    """
    keys = {name: F.col(name) for name in ("doc_id", "piece", "length")}
    materialised = materialise(pack_row(chunks, **keys))
    # Bound the collect: one row per valid length, plus one null row for all invalid lengths.
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialised.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {capacity}"
        )

    runs = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotRun._fields)
    )
    plan = chunks.sparkSession.createDataFrame(pa.table(list(runs.T), SlotRun._fields))
    assigned = (
        _rank_within_length(materialised, histogram, capacity, rank_group_rows)
        .join(broadcast_if_small(plan), "length")
        .where("rank >= first_rank AND rank < end_rank")
    )
    return unpack_row(
        assigned,
        sequence_id=F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        offset=F.expr("first_offset + (rank - first_rank) % per_sequence * length"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Run best-fit decreasing on a length histogram, equivalent to placing chunks one at a time.

    Consecutive sequences with the same free space are handled as one group. Each length adds at
    most two groups, so neither the running time nor the plan size grows with the counts.
    """
    runs: list[SlotRun] = []
    # (free space, first sequence id, number of sequences), sorted by ascending free space.
    groups = [(capacity, 0, sum(histogram.values()))]
    for length in sorted(histogram, reverse=True):
        placed = 0
        while remaining := histogram[length] - placed:
            free_space, first_id, group_size = groups.pop(
                bisect_left(groups, (length,))
            )
            # Once chosen, a sequence stays the best fit until no more chunks of this length fit.
            per_sequence = min(free_space // length, remaining)
            num_used = min(group_size, remaining // per_sequence)
            runs.append(
                SlotRun(
                    length,
                    placed,
                    placed + num_used * per_sequence,
                    first_id,
                    per_sequence,
                    capacity - free_space,
                )
            )
            placed += num_used * per_sequence
            insort(groups, (free_space - per_sequence * length, first_id, num_used))
            if num_used < group_size:
                insort(groups, (free_space, first_id + num_used, group_size - num_used))
    return runs


def _rank_within_length(
    chunks: DataFrame, histogram: Mapping[int, int], capacity: int, group_rows: int
) -> DataFrame:
    """Add a zero-based ``rank`` within each length.

    To avoid skew, frequent lengths (especially full chunks) are salted by hash into groups of about
    ``group_rows`` rows, capped at the average row count per length. Each group is numbered
    independently and then offset by the total size of the preceding groups.
    """
    group_rows = min(group_rows, ceil(sum(histogram.values()) / capacity)) or 1
    groups_per_length = [
        ceil(histogram.get(length, 0) / group_rows) for length in range(capacity + 1)
    ]
    group_count = F.expr(f"array({', '.join(map(str, groups_per_length))})[length]")
    salted = chunks.withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "piece"), group_count)
    )
    keys = ["length", "group"]
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("group"))
    group_offsets = (
        salted.groupBy(*keys)
        .count()
        .select(*keys, (running_total - F.col("count")).alias("shift"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy("doc_id", "piece")
    )
    numbered = salted.withColumn("place", row_number).join(
        broadcast_if_small(group_offsets), keys
    )
    return numbered.withColumn("rank", F.expr("shift + place - 1"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ids and each chunk's doc_id and offset."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
