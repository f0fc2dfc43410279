"""Benchmark decontamination using approximate string matching.

An item that allows k edits is split into k + 1 pieces, at least one of which must match exactly.
An Aho-Corasick automaton finds the pieces of all items in a single pass over the text. Each hit is
then verified with Myers' bit-parallel edit distance (1999). Documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain, islice
from math import ceil
from typing import NamedTuple, TypeVar

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.llm.batches import (
    to_code_points,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    iter_bounded_slices,
)
from wastetrail.llm.columns import pack_row, unpack_row
from wastetrail.llm.words import normalise_text
from wastetrail.operators.joins import join_lookup
from wastetrail.operators.reshape import union_by_name
from wastetrail.storage.scratch import materialise, snapshot

ERROR_RATE = 0.1
MIN_ITEM_CHARS = 20
INDEX_BYTES = 2 << 20

_WORD_BITS = 64
_ALPHABET_SIZE = 64
_HIT_BATCH_SIZE = 8192
_MATCHES_TYPE = "array<struct<item_id: long, distance: long, start: long, end: long>>"
_MATCH_FIELDS = [(name, pa.int64()) for name in ("item_id", "distance", "start", "end")]

Bits = TypeVar("Bits", int, np.ndarray)


def comparable_text(texts: pa.Array) -> pa.Array:
    """Normalise texts for matching: lower-case, single-spaced, with ß replaced by ss."""
    return pc.ascii_trim(pc.replace_substring(normalise_text(texts), "ß", "ss"), " ")


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_chars: int = MIN_ITEM_CHARS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add a ``matches`` column listing the ``benchmark`` items (item_id, text) found in ``text``.

    Texts are normalised with ``comparable_text``. An item of n characters matches if some passage
    is within ``floor(n * error_rate)`` insertions, deletions and substitutions of it. Each match
    has the item_id, the minimum edit distance, and the start and end offsets, in the normalised
    text, of the first passage at that distance. Matches are sorted by item_id. An existing
    ``matches`` column is overwritten.

    Null or empty texts have no matches, and duplicate rows get the same result. Items with a null
    id are ignored, as are items shorter than ``min_item_chars``, which would match by chance.
    Duplicate items count once. The benchmark is broadcast in partitions of about ``index_bytes``,
    and the documents are scanned once per partition.
    """
    if not 0 <= error_rate < 1:
        raise ValueError(f"the error rate must be from 0 to below 1, not {error_rate}")
    normalised_text = map_texts(comparable_text, "string", "text").alias("text")
    items = snapshot(
        benchmark.select(F.col("item_id").cast("long"), normalised_text)
        .where(
            F.col("item_id").isNotNull() & (F.length("text") >= max(min_item_chars, 1))
        )
        .distinct()
    )
    num_partitions = max(ceil(items.size_bytes / index_bytes), 1)

    def with_matches(df: DataFrame, partition_id: int) -> DataFrame:
        partition_df = items.rows.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_partitions)) == partition_id
        )
        broadcast_items = docs.sparkSession.sparkContext.broadcast(
            sorted(map(tuple, partition_df.collect()))
        )
        return df.withColumn(
            "matches",
            map_texts(
                _BenchmarkMatcher(broadcast_items, error_rate), _MATCHES_TYPE, "text"
            ),
        )

    if num_partitions == 1:
        return with_matches(docs, 0)

    # Process one benchmark partition at a time so that each task holds only one index in memory.
    # Only the matches are materialised.
    digest = F.sha2("text", 256)
    texts = docs.select("text", digest.alias("digest"))
    match_dfs = [
        materialise(
            with_matches(texts, partition_id)
            .select("digest", F.explode_outer("matches").alias("match"))
            .dropna()
        )
        for partition_id in range(num_partitions)
    ]
    merged_df = (
        union_by_name(match_dfs)
        .groupBy("digest")
        .agg(F.sort_array(F.collect_set("match")).alias("all"))
    )
    joined_df = join_lookup(pack_row(docs, digest=digest), merged_df, ["digest"])
    return unpack_row(
        joined_df, matches=F.coalesce("all", F.array().cast(_MATCHES_TYPE))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Drop rows in which ``find_benchmark_items`` finds a match, leaving the columns unchanged."""
    matches_df = find_benchmark_items(
        pack_row(docs, text=F.col("text")), benchmark, error_rate
    )
    return unpack_row(matches_df.where(F.size("matches") == 0))


def iter_edit_distances(
    match_masks: Iterable[Bits], pattern_length: Bits
) -> Iterator[Bits]:
    """Yield the pattern's minimum edit distance to a substring ending at each text position.

    ``match_masks`` has one bitmask per text character, marking the pattern positions equal to it.
    Python integers support a pattern of any length; uint64 arrays vectorise over many short ones.
    """
    high_bit = 1 << (pattern_length - 1)
    full_mask = high_bit | (high_bit - 1)
    vert_pos = full_mask
    vert_neg = full_mask & 0
    distance = pattern_length
    for match_mask in match_masks:
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = (
            distance + ((horiz_pos & high_bit) != 0) - ((horiz_neg & high_bit) != 0)
        )
        horiz_pos = horiz_pos << 1
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        yield distance


def _iter_pattern_distances(pattern: str, text: str) -> Iterator[int]:
    char_masks: dict[str, int] = defaultdict(int)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    return iter_edit_distances(
        (char_masks[character] for character in text), len(pattern)
    )


class _Piece(NamedTuple):
    """A piece's offset within its item, and the section of adjacent pieces it belongs to."""

    item: int
    start: int
    section: int
    section_start: int
    section_length: int
    section_budget: int


class PieceIndex:
    """A search index over the pieces of a set of benchmark items.

    Short pieces often match by chance, so hits are prefiltered. An item's pieces are grouped into
    sections that fit in a machine word. If the item is within its edit budget, then some section of
    g pieces has fewer than g edits, and one of its pieces matches exactly. The full item is
    verified only where a hit's section passes that check.
    """

    def __init__(self, items: list[tuple[int, str]], error_rate: float) -> None:
        self._items = items
        self._budgets = [int(len(text) * error_rate + 1e-9) for _, text in items]
        sections: list[str] = []
        postings: dict[str, list[_Piece]] = defaultdict(list)
        for item_idx, ((_, text), max_edits) in enumerate(zip(items, self._budgets)):
            for bounds in _section_bounds(len(text), max_edits + 1):
                section = text[bounds[0] : bounds[-1]][:_WORD_BITS]
                section_fields = (
                    len(sections),
                    bounds[0],
                    len(section),
                    len(bounds) - 2,
                )
                sections.append(section)
                for start, end in zip(bounds, bounds[1:]):
                    postings[text[start:end]].append(
                        _Piece(item_idx, start, *section_fields)
                    )

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()
        self._piece_lengths = np.fromiter(map(len, postings), np.int64)
        self._use_counts = np.fromiter(map(len, postings.values()), np.int64)
        self._first_use = sizes_to_offsets(self._use_counts)
        self._uses = np.array(list(chain.from_iterable(postings.values())), np.int64)
        # Characters that map to the same symbol compare equal, which can only add false positives
        # to the prefilter.
        self._equalities = np.zeros((len(sections), _ALPHABET_SIZE), np.uint64)
        sizes = np.fromiter(map(len, sections), np.int64)
        mask_indices = (
            np.repeat(np.arange(len(sizes)), sizes),
            to_code_points("".join(sections)) % _ALPHABET_SIZE,
        )
        bit_positions = concat_ranges(np.zeros_like(sizes), sizes).astype(np.uint64)
        np.bitwise_or.at(self._equalities, mask_indices, 1 << bit_positions)

    def search(self, texts: list[str]) -> list[list[tuple[int, int, int, int]]]:
        """Return the (item_id, distance, start, end) matches for each normalised text."""
        text_starts = sizes_to_offsets(np.fromiter(map(len, texts), np.int64) + 1)
        candidates: dict[tuple[int, int], set[int]] = defaultdict(set)
        for hit_offsets, item_idx, item_start in self._screened_hits("\n".join(texts)):
            row = np.searchsorted(text_starts, hit_offsets, "right") - 1
            starts = item_start - text_starts[row]
            for *pair, start in zip(row.tolist(), item_idx.tolist(), starts.tolist()):
                candidates[tuple(pair)].add(start)

        matches: list[list] = [[] for _ in texts]
        for (row, item_idx), starts in sorted(candidates.items()):
            item_id, pattern = self._items[item_idx]
            if passage := _find_closest_passage(
                pattern, self._budgets[item_idx], texts[row], starts
            ):
                matches[row].append((item_id, *passage))
        return matches

    def _screened_hits(
        self, text: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (offset, item index, implied item start) for hits that pass the prefilter."""
        if not self._items:
            return
        symbols = (to_code_points(text) % _ALPHABET_SIZE).astype(np.uint8)
        hit_stream = chain.from_iterable(self._automaton.iter(text))
        while len(
            hits := np.fromiter(islice(hit_stream, 2 * _HIT_BATCH_SIZE), np.int64)
        ):
            end_offsets, piece_ids = hits.reshape(-1, 2).T
            start_offsets = end_offsets + 1 - self._piece_lengths[piece_ids]
            counts = self._use_counts[piece_ids]
            for span in iter_bounded_slices(counts, _HIT_BATCH_SIZE):
                rows = concat_ranges(self._first_use[piece_ids[span]], counts[span])
                offsets = np.repeat(start_offsets[span], counts[span])
                postings = _Piece(*self._uses[rows].T)
                passed = self._section_fits(symbols, offsets - postings.start, postings)
                yield offsets[passed], postings.item[passed], (
                    offsets - postings.start
                )[passed]

    def _section_fits(
        self, symbols: np.ndarray, item_start: np.ndarray, postings: _Piece
    ) -> np.ndarray:
        window_start = item_start + postings.section_start - postings.section_budget
        window_length = (postings.section_length + 2 * postings.section_budget).max()
        row_offset = postings.section * _ALPHABET_SIZE
        min_distance = postings.section_length.astype(np.uint64)
        match_masks = (
            self._equalities.take(
                row_offset + symbols.take(window_start + step, mode="clip")
            )
            for step in range(window_length)
        )
        for distance in iter_edit_distances(match_masks, min_distance):
            min_distance = np.minimum(min_distance, distance)
        return min_distance <= postings.section_budget


def _section_bounds(length: int, num_pieces: int) -> Iterator[list[int]]:
    """Split an item evenly into pieces and yield their bounds, grouped into machine-word sections."""
    bounds = [length * piece // num_pieces for piece in range(num_pieces + 1)]
    num_sections = ceil(num_pieces / max(_WORD_BITS // ceil(length / num_pieces), 1))
    for section in range(num_sections):
        yield bounds[
            num_pieces
            * section
            // num_sections : num_pieces
            * (section + 1)
            // num_sections
            + 1
        ]


def _find_closest_passage(
    pattern: str, max_edits: int, text: str, starts: set[int]
) -> tuple[int, int, int] | None:
    """Return the best (distance, start, end) near any of ``starts``, or None if over ``max_edits``."""
    windows: list[list[int]] = []
    for start in sorted(starts):
        low, high = max(start - max_edits, 0), start + len(pattern) + max_edits
        if windows and low <= windows[-1][1]:
            windows[-1][1] = high
        else:
            windows.append([low, high])
    min_distance, end = min(
        (distance, end)
        for low, high in windows
        for end, distance in enumerate(
            _iter_pattern_distances(pattern, text[low:high]), low + 1
        )
    )
    if min_distance > max_edits:
        return None
    preceding_text = text[max(end - len(pattern) - min_distance, 0) : end]
    length = (
        list(_iter_pattern_distances(pattern[::-1], preceding_text[::-1])).index(
            min_distance
        )
        + 1
    )
    return min_distance, end - length, end


class _BenchmarkMatcher:
    """Searches blocks of texts using an index built once per task from the broadcast items."""

    def __init__(self, items: Broadcast, error_rate: float) -> None:
        self._items = items
        self._error_rate = error_rate

    @cached_property
    def _index(self) -> PieceIndex:
        return PieceIndex(self._items.value, self._error_rate)

    def __call__(self, texts: pa.Array) -> pa.Array:
        matches = self._index.search(comparable_text(texts).to_pylist())
        return pa.array(matches, pa.list_(pa.struct(_MATCH_FIELDS)))
