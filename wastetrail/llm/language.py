"""Language identification with string kernels and kernel ridge regression.

The kernel of two texts is the number of distinct character n-grams they share, up to a maximum
length, divided by the geometric mean of their distinct n-gram counts. The regression is restricted
to a small set of landmark texts (the Nyström method) and has a one-vs-rest output for each
language.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.llm.batches import (
    to_code_points,
    list_sizes,
    list_values,
    to_list_array,
    map_texts,
    matrix_to_list_array,
    to_struct_array,
)
from wastetrail.llm.training import balanced_sample
from wastetrail.llm.words import normalise_text
from wastetrail.operators.ranking import top_n_per_key

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 8_000
NUM_LANDMARKS = 256
MAX_NGRAM_LENGTH = 4
RIDGE_PENALTY = 0.01
SOFTMAX_SCALE = 12.0

# An n-gram's hash and its text's row index within the block are packed into one 32-bit sort key.
_HASH_BITS = 21
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOCK_LIMITS = {"block_bytes": 128 << 10, "block_rows": 64}


def ngram_sets(texts: pa.Array, longest: int) -> pa.ListArray:
    """Return each text's distinct n-gram hashes, over lower-case letters and word boundaries."""
    padded = [
        f" {text.strip()} "
        for text in normalise_text(texts, keep_digits=False).to_pylist()
    ]
    code_points = to_code_points("".join(padded))
    row_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << _HASH_BITS
    char_rows = np.repeat(row_prefixes[:-1], list(map(len, padded)))
    hash_state = np.zeros(len(code_points) + 1, np.uint32)
    keys = []
    for offset in range(longest):
        hash_state = (
            hash_state[:-1] ^ (hash_state[:-1] >> 15) ^ code_points[offset:]
        ) * _HASH_MULTIPLIER
        start_rows = char_rows[: len(hash_state)]
        keys.append(
            (start_rows | (hash_state >> (32 - _HASH_BITS)))[
                start_rows == char_rows[offset:]
            ]
        )
    sorted_keys = np.sort(np.concatenate(keys))
    unique_keys = sorted_keys[np.append(True, sorted_keys[1:] != sorted_keys[:-1])]
    hashes = (unique_keys & ((1 << _HASH_BITS) - 1)).view(np.int32)
    return to_list_array(hashes, np.diff(np.searchsorted(unique_keys, row_prefixes)))


@dataclass(frozen=True)
class Landmarks:
    """The reference texts for the kernel, stored as a bit-packed n-gram presence matrix."""

    longest: int
    ngrams: np.ndarray
    presence: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, hash_sets: pa.ListArray, longest: int) -> Landmarks:
        ngrams, ngram_idx = np.unique(list_values(hash_sets), return_inverse=True)
        presence = np.zeros((len(ngrams), len(hash_sets)), bool)
        presence[
            ngram_idx, np.repeat(np.arange(len(hash_sets)), list_sizes(hash_sets))
        ] = True
        return cls(
            longest, ngrams, np.packbits(presence, axis=1), list_sizes(hash_sets)
        )

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Return the kernel matrix between the texts and the landmarks."""
        vectors, ngram_idx = self.embed(texts)
        return vectors @ self.vectors(ngram_idx)

    def embed(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' normalised presence vectors over the ``ngrams`` used, and their indices."""
        hash_sets = ngram_sets(texts, self.longest)
        sizes = list_sizes(hash_sets)
        ngram_idx = self._place_of_hash[list_values(hash_sets)]
        row = np.repeat(np.arange(len(texts)), sizes)[ngram_idx >= 0]
        ngram_idx = ngram_idx[ngram_idx >= 0]
        is_used = np.zeros(len(self.ngrams), bool)
        is_used[ngram_idx] = True
        vectors = np.zeros((len(texts), np.count_nonzero(is_used)), np.float32)
        vectors[row, np.cumsum(is_used)[ngram_idx] - 1] = (sizes**-0.5)[row]
        return vectors, np.flatnonzero(is_used)

    def vectors(self, ngram_idx: np.ndarray) -> np.ndarray:
        """Return normalised presence vectors over the selected ``ngrams``, one column per landmark."""
        bits = np.unpackbits(self.presence[ngram_idx], axis=1, count=len(self.sizes))
        return bits * (self.sizes**-0.5).astype(np.float32)

    @cached_property
    def _place_of_hash(self) -> np.ndarray:
        index_by_hash = np.full(1 << _HASH_BITS, -1, np.int32)
        index_by_hash[self.ngrams] = np.arange(len(self.ngrams))
        return index_by_hash


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier, with one coefficient per landmark and language."""

    languages: tuple[str, ...]
    landmarks: Landmarks
    coefficients: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, its softmax probability from 0 to 1.

        Texts that are null or have no letters get 'und' with score 0, as do all texts if the model
        has no languages. A text in an unknown script scores about 1 / len(languages). Ties go to
        the language that sorts first.
        """
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
            )
        return map_texts(
            self._identify, "lang_pred string, score double", text, **_BLOCK_LIMITS
        )

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Compute kernel @ coefficients, using the cached product of the text-independent factors."""
        vectors, ngram_idx = self.landmarks.embed(texts)
        return vectors @ self._ngram_weights[ngram_idx]

    @cached_property
    def _ngram_weights(self) -> np.ndarray:
        chunks = np.array_split(np.arange(len(self.landmarks.ngrams)), 64)
        return np.vstack(
            [self.landmarks.vectors(chunk) @ self.coefficients for chunk in chunks]
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        outputs = self.outputs(texts)
        confidence = 1 / np.exp(
            SOFTMAX_SCALE * (outputs - outputs.max(axis=1, keepdims=True))
        ).sum(axis=1)
        has_letters = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(self.languages).take(outputs.argmax(axis=1))
        return to_struct_array(
            lang_pred=pc.if_else(has_letters, predictions, UNDETERMINED),
            score=pc.if_else(has_letters, confidence, 0.0),
        )


def fit_language_model(
    docs: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    landmark_count: int = NUM_LANDMARKS,
    max_ngram_length: int = MAX_NGRAM_LENGTH,
    ridge_penalty: float = RIDGE_PENALTY,
) -> LanguageModel:
    """Fit a model predicting ``lang`` from the full ``text``, on at most ``max_training_rows`` rows.

    The sample and the landmarks are balanced across languages; allow a few dozen landmarks per
    language. Rows with a null doc_id, a null lang or no letters are ignored, and duplicate doc_ids
    count once. If no rows remain, the model has no languages.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label")).dropna()
    sample_df = balanced_sample(
        docs.where(F.col("lang").isNotNull()), labels, max_training_rows
    )
    sample_df = sample_df.where(F.col("text").rlike(r"\p{L}"))

    ranked_df = top_n_per_key(
        sample_df, ["label"], ["draw", "doc_id"], landmark_count, "turn"
    )
    landmarks_df = ranked_df.orderBy("turn", "label").limit(landmark_count)
    hash_sets = map_texts(
        partial(ngram_sets, longest=max_ngram_length),
        "array<int>",
        "text",
        **_BLOCK_LIMITS,
    )
    landmarks = Landmarks.of(
        landmarks_df.select(hash_sets).toArrow()[0].combine_chunks(), max_ngram_length
    )
    model = LanguageModel((), landmarks, np.empty((0, 0)))
    if not len(landmarks.sizes):
        return model

    kernel_row = map_texts(
        lambda texts: matrix_to_list_array(landmarks.kernel(texts)),
        "array<float>",
        "text",
        **_BLOCK_LIMITS,
    )
    examples = (
        sample_df.select("doc_id", "label", kernel_row.alias("kernel"))
        .toArrow()
        .sort_by("doc_id")
    )
    kernel = (
        list_values(examples["kernel"]).reshape(len(examples), -1).astype(np.float64)
    )
    languages, label_idx = np.unique(examples["label"].to_numpy(), return_inverse=True)
    targets = np.eye(len(languages))[label_idx] - 1 / len(languages)
    # Duplicate landmarks make the system singular, so solve it with least squares.
    normal_matrix = kernel.T @ kernel + ridge_penalty * _compute_landmark_kernel(
        landmarks
    )
    coefficients = np.linalg.lstsq(normal_matrix, kernel.T @ targets, rcond=1e-9)[0]
    return replace(model, languages=tuple(languages), coefficients=coefficients)


def _compute_landmark_kernel(landmarks: Landmarks) -> np.ndarray:
    chunks = map(
        landmarks.vectors, np.array_split(np.arange(len(landmarks.ngrams)), 64)
    )
    return sum((chunk.T @ chunk).astype(np.float64) for chunk in chunks)
