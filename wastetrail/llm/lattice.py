"""Text likelihood under a subword unigram model, marginalised over all segmentations.

The pieces of an existing SentencePiece vocabulary are the edges of a lattice over the text's bytes,
weighted by their scores. The forward algorithm in log space gives the total weight of all paths
(Kudo, 2018). No piece crosses a word boundary, so a text's lattice is the concatenation of its
words' lattices, and each distinct word is scored once per task.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from wastetrail.llm.batches import (
    byte_lengths,
    map_texts,
    sizes_to_offsets,
    iter_text_blocks,
    concat_text_bytes,
)
from wastetrail.llm.word_counts import WordCounts, split_lower_case_words
from wastetrail.llm.words import WordCache

END_PROBABILITY = 0.001
CORPUS_WEIGHT = 0.5

_RANK_OFFSET = 10
_SHORT_WORD_BYTES = 64
_BLOCK_LIMITS = {"block_bytes": 256 << 10, "block_rows": 1 << 15}


@dataclass(frozen=True)
class SubwordModel:
    """A serialised SentencePiece model with per-id probabilities and an end-of-text probability.

    The per-id probabilities sum to 1.
    """

    definition: bytes
    probabilities: np.ndarray
    end_probability: float

    def log10_probability(self, text: Column | str) -> Column:
        """Return the log10 probability that the model generates the text and then terminates.

        A-Z is lower-cased and each word is prefixed with one space. Out-of-vocabulary characters
        use byte fallback, so every score is finite. A null or empty text gets the end-of-text
        probability.
        """
        return map_texts(_TextScorer(self), "double", text)

    def piece_weights(self) -> dict[bytes, float]:
        """Return the log probability of emitting each piece, summed over ids with the same bytes."""
        piece_probs: dict[bytes, float] = {}
        for piece, prob in zip(
            _spellings(self.definition), self.probabilities.tolist()
        ):
            if piece:
                piece_probs[piece] = piece_probs.get(piece, 0) + prob * (
                    1 - self.end_probability
                )
        return {piece: math.log(prob) for piece, prob in piece_probs.items()}


def load_subword_model(
    path: str, end_probability: float = END_PROBABILITY
) -> SubwordModel:
    """Load the pieces and scores of a SentencePiece file as a unigram model.

    Unigram scores are already log probabilities and are only normalised. BPE scores are negated
    merge ranks and are converted to probabilities using Zipf's law. The 256 single-byte pieces are
    appended after the file's ids, each with the probability of the rarest piece.
    """
    definition = Path(path).read_bytes()
    processor = SentencePieceProcessor(model_proto=definition)
    scores = np.array(
        [processor.get_score(piece_id) for piece_id in range(len(processor))]
    )
    is_text_piece = np.array([bool(piece) for piece in _spellings(definition)[:-256]])
    if (scores == scores.round()).all():
        rank = np.argsort(
            np.argsort(np.where(is_text_piece, -scores, np.inf), kind="stable")
        )
        scores = -np.log(rank + _RANK_OFFSET)
    weights = np.append(
        np.exp(scores) * is_text_piece,
        np.full(256, np.exp(scores[is_text_piece].min())),
    )
    return SubwordModel(definition, weights / weights.sum(), end_probability)


def adapt_to_corpus(
    model: SubwordModel, counts: WordCounts, corpus_weight: float = CORPUS_WEIGHT
) -> SubwordModel:
    """Interpolate the model's probabilities with the piece frequencies observed in ``counts``.

    The vocabulary is not modified, and each distinct word is tokenised once. If there are no words,
    the model is returned unchanged.
    """
    if not 0 <= corpus_weight < 1:
        raise ValueError(
            f"the corpus weight must be from 0 to below 1, not {corpus_weight}"
        )
    partial_counts_df = counts.table.mapInArrow(
        partial(_count_pieces, model.definition), "id long, n long"
    )
    piece_counts = np.zeros(len(model.probabilities))
    for piece_id, total in partial_counts_df.groupBy("id").sum("n").collect():
        piece_counts[piece_id] = total
    if not piece_counts.any():
        return model

    def interpolate(
        prior: np.ndarray | float, observed: np.ndarray | float
    ) -> np.ndarray | float:
        return (1 - corpus_weight) * prior + corpus_weight * observed

    observed_end_prob = counts.text_count / (counts.text_count + piece_counts.sum())
    return replace(
        model,
        probabilities=interpolate(
            model.probabilities, piece_counts / piece_counts.sum()
        ),
        end_probability=interpolate(model.end_probability, observed_end_prob),
    )


def _count_pieces(
    definition: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=definition)
    index_by_id = np.arange(len(processor))
    for byte in range(256):
        if processor.is_byte(piece_id := processor.piece_to_id(f"<0x{byte:02X}>")):
            index_by_id[piece_id] = len(processor) + byte
    piece_counts = np.zeros(len(processor) + 256, np.int64)
    for batch in batches:
        ids = processor.encode(batch["word"].to_pylist(), num_threads=1)
        increments = np.repeat(batch["count"].to_numpy(), list(map(len, ids)))
        np.add.at(
            piece_counts,
            index_by_id[np.fromiter(chain.from_iterable(ids), np.int64)],
            increments,
        )
    piece_counts[processor.unk_id()] = 0
    yield pa.record_batch(
        [np.flatnonzero(piece_counts), piece_counts[piece_counts > 0]], ["id", "n"]
    )


def _spellings(definition: bytes) -> list[bytes]:
    """Return the bytes of each id (empty for non-text ids), followed by all 256 single bytes."""
    processor = SentencePieceProcessor(model_proto=definition)
    ids = list(range(len(processor)))
    predicates = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    pieces = zip(
        processor.id_to_piece(ids), *(predicate(ids) for predicate in predicates)
    )
    piece_bytes = (
        b"" if any(flags) else piece.replace("▁", " ").encode()
        for piece, *flags in pieces
    )
    return [*piece_bytes, *(bytes([byte]) for byte in range(256))]


class Lattice:
    """Sums the weights of all segmentations of a word. Every single byte must be a piece."""

    def __init__(self, weights: Mapping[bytes, float]) -> None:
        # Build a trie. Internal nodes come first; all leaves share the last transition table row.
        internal_nodes = {
            piece[:size] for piece in weights for size in range(len(piece))
        }
        node_ids = {
            node: n
            for n, node in enumerate(
                [*sorted(internal_nodes), *weights.keys() - internal_nodes]
            )
        }
        self._weights = {node: weights.get(node, -math.inf) for node in node_ids}
        self._node_weights = np.array(list(self._weights.values()))
        self._last_row = len(internal_nodes)
        self._children = np.zeros((len(internal_nodes) + 1) * 256, np.int32)
        transition_idx = [
            node_ids[node[:-1]] * 256 + node[-1] for node in node_ids if node
        ]
        self._children[transition_idx] = np.arange(1, len(node_ids))

    def log_marginals(self, words: pa.Array) -> pa.Array:
        """Return the log of the total path weight of each word, prefixed with a space."""
        prefixed_words = pc.binary_join_element_wise("", words.cast(pa.string()), " ")
        is_short = byte_lengths(prefixed_words) <= _SHORT_WORD_BYTES
        totals = np.empty(len(words))
        blocks = iter_text_blocks(prefixed_words.filter(is_short), **_BLOCK_LIMITS)
        totals[is_short] = np.concatenate([[], *map(self._forward_together, blocks)])
        totals[~is_short] = [
            self._forward(word.as_py().encode())
            for word in prefixed_words.filter(~is_short)
        ]
        return pa.array(totals)

    def _forward_together(self, words: pa.Array) -> np.ndarray:
        """Run the forward algorithm vectorised across short words, one byte position at a time."""
        data = concat_text_bytes(words)
        lengths = byte_lengths(words)
        offsets = sizes_to_offsets(lengths)
        # Total log weight of all paths through a word up to and including each byte.
        log_alpha = np.full(len(data), -np.inf)
        for position in range(lengths.max()):
            active = np.flatnonzero(lengths > position)
            cursor = offsets[active] + position
            end = offsets[active + 1]
            prefix_weight = log_alpha[cursor - 1] if position else np.zeros(len(cursor))
            node = np.zeros(len(cursor), np.int32)
            while len(cursor):
                node = self._children[
                    np.minimum(node, self._last_row) * 256 + data[cursor]
                ]
                weight = self._node_weights[node]
                matched = np.flatnonzero(weight > -np.inf)
                log_alpha[cursor[matched]] = np.logaddexp(
                    log_alpha[cursor[matched]], prefix_weight[matched] + weight[matched]
                )
                remaining = np.flatnonzero((node > 0) & (cursor + 1 < end))
                cursor = cursor[remaining] + 1
                end = end[remaining]
                prefix_weight = prefix_weight[remaining]
                node = node[remaining]
        return log_alpha[offsets[1:] - 1]

    def _forward(self, word: bytes) -> float:
        """Run the forward algorithm on one word of any length, using a sliding window of positions."""
        log_alpha = deque([0.0])
        for start in range(len(word)):
            prefix_weight = log_alpha.popleft()
            for step in range(len(word) - start):
                weight = self._weights.get(word[start : start + step + 1])
                if weight is None:
                    break
                if step == len(log_alpha):
                    log_alpha.append(-math.inf)
                if weight > -math.inf:
                    low, high = sorted((log_alpha[step], prefix_weight + weight))
                    log_alpha[step] = high + math.log1p(math.exp(low - high))
        return log_alpha[0]


class _TextScorer:
    """Scores blocks of texts using a lattice and word cache built once per task."""

    def __init__(self, model: SubwordModel) -> None:
        self._model = model

    @cached_property
    def _log_marginals(self) -> WordCache:
        return WordCache(Lattice(self._model.piece_weights()).log_marginals)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_lower_case_words(texts)
        log_probs = words.total(self._log_marginals(words.values).to_numpy())
        return pa.array(
            (log_probs + math.log(self._model.end_probability)) / math.log(10)
        )
