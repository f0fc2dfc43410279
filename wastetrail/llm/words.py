"""Vectorised tokenisation of text batches into flat word arrays."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wastetrail.llm.batches import byte_lengths

MAX_CACHE_BYTES = 32 << 20


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch's words in order (``values``), each with the index of its source text (``owner``)."""

    values: pa.Array
    owner: np.ndarray
    text_count: int

    @classmethod
    def from_lists(cls, token_lists: pa.ListArray) -> TokenizedTexts:
        """Flatten one token list per text, dropping empty strings."""
        values = token_lists.flatten()
        non_empty = byte_lengths(values) > 0
        text_indices = pc.list_parent_indices(token_lists).to_numpy()
        return cls(values.filter(non_empty), text_indices[non_empty], len(token_lists))

    def count(self, mask: np.ndarray | None = None) -> np.ndarray:
        """Count the words in each text, optionally only those selected by ``mask``."""
        text_indices = self.owner if mask is None else self.owner[mask]
        return np.bincount(text_indices, minlength=self.text_count)

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum the per-word ``weights`` for each text."""
        return np.bincount(self.owner, weights, self.text_count).astype(np.float64)

    def distinct(self) -> tuple[TokenizedTexts, np.ndarray]:
        """Return each text's distinct words, in no particular order, and their frequencies."""
        encoded = self.values.dictionary_encode()
        vocabulary_size = max(len(encoded.dictionary), 1)
        pair_keys, counts = np.unique(
            self.owner * vocabulary_size + encoded.indices, return_counts=True
        )
        text_indices, word_ids = np.divmod(pair_keys, vocabulary_size)
        return (
            TokenizedTexts(
                encoded.dictionary.take(word_ids), text_indices, self.text_count
            ),
            counts,
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace (space and code points 9 to 13)."""
    return TokenizedTexts.from_lists(pc.ascii_split_whitespace(texts))


def normalise_text(texts: pa.Array, keep_digits: bool = True) -> pa.Array:
    """Lower-case texts, keeping letters and optionally digits; collapse other runs to one space."""
    allowed_chars = r"\pL\pM\pN" if keep_digits else r"\pL\pM"
    # The pattern skips single spaces, which are by far the most common separator.
    return pc.utf8_lower(
        pc.replace_substring_regex(
            texts, f"[^{allowed_chars}]{{2,}}|[^{allowed_chars} ]", " "
        )
    )


class WordCache:
    """Memoises an expensive per-word function within a task.

    Results are cached up to ``max_bytes``. Frequent words tend to appear early, so the words that
    arrive after the cache is full are the rare ones.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = MAX_CACHE_BYTES
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: tuple[pa.Array, pa.Array] | None = None

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        cached_words, results = self._known or (
            distinct[:0],
            self._compute(distinct[:0]),
        )
        batch_indices = pc.index_in(cached_words, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(cached_words) + np.arange(len(misses))
        new_words = distinct.take(misses)
        cached_words = pa.concat_arrays([cached_words, new_words])
        results = pa.concat_arrays([results, self._compute(new_words)])
        if cached_words.nbytes + results.nbytes <= self._max_bytes:
            self._known = cached_words, results
        return results.take(cache_indices).take(encoded.indices)
