"""Helpers for vectorised text processing inside Spark tasks, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
BLOCK_ROWS = 4096

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to roughly one block, unless the session already sets a limit.

    Spark's default is 64 MB, which both the JVM and Python buffer several times off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BLOCK_BYTES * 3 // 4)


def release_freed_memory() -> None:
    """Return unused Arrow memory to the OS so peak usage does not accumulate across a worker's tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str,
    block_bytes: int = BLOCK_BYTES,
    block_rows: int = BLOCK_ROWS,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one block at a time.

    ``func`` receives complete, non-null texts: at most ``block_bytes`` in total, or a single longer
    text. Each task has its own copy of ``func``, which may keep state between blocks.
    """
    is_first_batch = True

    def process_batch(texts: pa.Array) -> pa.Array:
        nonlocal is_first_batch
        if is_first_batch:
            release_freed_memory()
            is_first_batch = False
        return pa.concat_arrays(
            list(map(func, iter_text_blocks(texts, block_bytes, block_rows)))
        )

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batch, result_type)(sanitise_text(text))


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES, block_rows: int = BLOCK_ROWS
) -> Iterator[pa.Array]:
    """Yield consecutive blocks of texts within both limits. An oversized text gets its own block."""
    for span in iter_bounded_slices(byte_lengths(texts), block_bytes, block_rows):
        yield texts[span]


def iter_bounded_slices(
    sizes: np.ndarray, max_total: int, max_items: int | None = None
) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_total``, or that hold a single item."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        max_stop = np.searchsorted(
            ends, ends[start] - sizes[start] + max_total, "right"
        )
        stop = min(max(int(max_stop), start + 1), start + (max_items or len(sizes)))
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def concat_text_bytes(texts: pa.Array) -> np.ndarray:
    """Concatenate the UTF-8 bytes of all texts."""
    single_list = pa.ListArray.from_arrays([0, len(texts)], texts)
    joined = pc.binary_join(single_list, pa.scalar("", texts.type))
    return np.frombuffer(joined[0].as_buffer(), np.uint8)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def list_sizes(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy().astype(np.int64)


def list_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
