"""Toxicity severity grading with cumulative-link ordinal regression on sparse word features.

A linear model with one weight per word gives each text a latent score, and ordered thresholds map
that score to grades: P(grade > k) = sigmoid(score - threshold[k]) (McCullagh, 1980). Each feature
is the square root of a word's relative frequency, so length alone doesn't make a text toxic.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.llm.batches import list_sizes, to_list_array, map_texts, to_struct_array
from wastetrail.llm.ordinal import (
    SparseMatrix,
    exceedance_probabilities,
    fit_cumulative_link,
)
from wastetrail.llm.training import balanced_sample, deduplicate_labels
from wastetrail.llm.words import normalise_text, split_words

MAX_TRAINING_ROWS = 12_000
MAX_FEATURES = 4_096
MIN_Z_SCORE = 3.0
L2_PENALTY = 0.01

_MAX_WORD_BYTES = 100
_PREDICTION_SCHEMA = (
    "toxic boolean, toxic_probability double, grade int, expected_severity double"
)


@dataclass(frozen=True)
class SeverityModel:
    """A fitted ordinal model: feature words, their weights, grades and grade thresholds."""

    words: pa.Array
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def assess(self, text: Column | str) -> Column:
        """Return a struct of toxic, toxic_probability, grade and expected_severity.

        ``toxic_probability`` is P(grade > 0), ``grade`` is the median grade (the lower one on a
        tie), and ``toxic`` is true if that median is above 0. A null or empty text is scored like
        any other text with no feature words.
        """
        return map_texts(self._assess, _PREDICTION_SCHEMA, text)

    def _assess(self, texts: pa.Array) -> pa.Array:
        exceedance = exceedance_probabilities(
            extract_word_features(self.words, texts).times(self.weights),
            self.thresholds,
        )
        grade_probabilities = -np.diff(exceedance, axis=1)
        grade = self.grades[(exceedance[:, 1:] > 0.5).sum(axis=1)]
        return to_struct_array(
            toxic=grade > 0,
            toxic_probability=exceedance[:, np.searchsorted(self.grades, 0, "right")],
            grade=grade.astype(np.int32),
            expected_severity=grade_probabilities @ self.grades,
        )


def extract_word_features(vocabulary: pa.Array, texts: pa.Array) -> SparseMatrix:
    """Return the square root of each ``vocabulary`` word's relative frequency in each text."""
    words = split_words(normalise_text(texts))
    column = pc.index_in(words.values, vocabulary).fill_null(-1).to_numpy()
    num_columns = max(len(vocabulary), 1)
    flat_indices, counts = np.unique(
        (words.owner * num_columns + column)[column >= 0], return_counts=True
    )
    row, column = np.divmod(flat_indices, num_columns)
    shape = len(texts), len(vocabulary)
    return SparseMatrix(row, column, np.sqrt(counts / words.count()[row]), shape)


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade: str,
    split_top_grade: int = 1,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_features: int = MAX_FEATURES,
    penalty: float = L2_PENALTY,
) -> SeverityModel:
    """Fit a model of the integer column ``grade`` of ``labels`` (0 is harmless) on ``docs`` texts.

    Training uses a class-balanced sample of at most ``max_training_rows`` rows, reweighted to the
    original class distribution, and the ``max_features`` words most associated with a high grade.
    To refine binary toxicity labels, ``split_top_grade`` splits the highest grade into that many
    quantile bins by the latent scores of an initial fit, and then refits.

    Null labels and ids are ignored, and conflicting labels resolve to the highest. If only one
    grade is present, every text gets that grade; with no labels, every text gets 0.
    """
    matched_labels = deduplicate_labels(labels, grade).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sample = balanced_sample(docs, matched_labels, max_training_rows)
    word_scores = _select_feature_words(sample, max_features).toArrow()
    vocabulary = word_scores["word"].combine_chunks()
    sparse_entries = map_texts(
        partial(_extract_sparse_entries, vocabulary),
        "array<struct<column: long, value: double>>",
        "text",
    )
    examples = sample.select(
        "doc_id", "label", "population", sparse_entries.alias("cells")
    )
    examples = examples.toArrow().sort_by("doc_id")
    if not len(examples):
        return SeverityModel(
            vocabulary, np.zeros(0), np.zeros(1, np.int64), np.zeros(0)
        )

    column, value = examples["cells"].combine_chunks().flatten().flatten()
    row = np.repeat(np.arange(len(examples)), list_sizes(examples["cells"]))
    features = SparseMatrix(
        row, column.to_numpy(), value.to_numpy(), (len(examples), len(vocabulary))
    )
    grades, levels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    sample_weights = examples["population"].to_numpy() / np.bincount(levels)[levels]
    sample_weights /= sample_weights.mean()
    # Regularise words with lower z-scores more strongly.
    penalties = penalty * (MIN_Z_SCORE / word_scores["evidence"].to_numpy()) ** 4
    weights, thresholds = fit_cumulative_link(
        features, levels, sample_weights, penalties
    )
    if split_top_grade > 1 and len(grades) > 1:
        refined_grades = _split_highest_grade(
            grades[levels], features.times(weights), split_top_grade
        )
        grades, levels = np.unique(refined_grades, return_inverse=True)
        weights, thresholds = fit_cumulative_link(
            features, levels, sample_weights, penalties
        )
    return SeverityModel(vocabulary, weights, grades, thresholds)


def _select_feature_words(sample: DataFrame, max_features: int) -> DataFrame:
    """Select the top words by z-score for how often their texts exceed a grade vs. the base rate.

    Words associated with a low grade are excluded, so their absence never makes a text toxic.
    """
    label_counts = dict(sample.groupBy("label").count().collect())
    z_scores = [F.lit(0.0)]
    for grade in sorted(label_counts)[:-1]:
        base_rate = sum(
            count for label, count in label_counts.items() if label > grade
        ) / sum(label_counts.values())
        excess = F.count_if(F.col("label") > grade) - F.count("*") * base_rate
        z_scores.append(excess / F.sqrt(F.count("*") * base_rate * (1 - base_rate)))
    max_z_score = F.array_max(F.array(*z_scores))
    word = F.explode_outer(map_texts(_distinct_words, "array<string>", "text"))
    return (
        sample.select("label", word.alias("word"))
        .where(F.octet_length("word") <= _MAX_WORD_BYTES)
        .groupBy("word")
        .agg(max_z_score.alias("evidence"))
        .where(F.col("evidence") >= MIN_Z_SCORE)
        .orderBy(F.desc("evidence"), "word")
        .limit(max_features)
    )


def _distinct_words(texts: pa.Array) -> pa.Array:
    words = split_words(normalise_text(texts))
    distinct, _ = words.distinct()
    return to_list_array(distinct.values, distinct.count())


def _extract_sparse_entries(vocabulary: pa.Array, texts: pa.Array) -> pa.Array:
    features = extract_word_features(vocabulary, texts)
    entries = to_struct_array(column=features.column, value=features.value)
    return to_list_array(entries, np.bincount(features.row, minlength=len(texts)))


def _split_highest_grade(
    grades: np.ndarray, scores: np.ndarray, num_bins: int
) -> np.ndarray:
    """Split the rows of the highest grade into ``num_bins`` grades by latent score quantile."""
    is_highest = grades == grades.max()
    bin_edges = np.quantile(scores[is_highest], np.arange(1, num_bins) / num_bins)
    return grades + is_highest * np.searchsorted(bin_edges, scores)
