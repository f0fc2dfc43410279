"""Text quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Good and poor documents are each modelled as a Gaussian over transformed text statistics. The class
moments are additive, so the fit uses every labelled document while collecting only a few hundred
values to the driver.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.llm.batches import (
    to_code_points,
    list_values,
    map_texts,
    matrix_to_list_array,
)
from wastetrail.llm.ordinal import sigmoid
from wastetrail.llm.training import deduplicate_labels
from wastetrail.llm.words import TokenizedTexts, split_words
from wastetrail.operators.joins import join_lookup

COVARIANCE_POOLING = 0.1
COVARIANCE_SHRINKAGE = 0.1
STATISTIC_NAMES = (
    "upper_case",
    "digits",
    "sentence_marks",
    "symbols",
    "white_space",
    "word_count",
    "word_length",
    "short_words",
    "repeated_words",
    "commonest_word",
    "stutter",
    "repeated_lines",
)

_LETTER, _UPPER, _DIGIT, _SENTENCE_MARK, _SYMBOL, _SPACE = _CLASSES = range(6)
# Punctuation used in ordinary prose, in Latin and East Asian forms.
_SENTENCE_PUNCTUATION = ".,;:'\"()-’“”«»。、，"


def text_statistics(text: Column | str) -> Column:
    """Return an array of full-text statistics in ``STATISTIC_NAMES`` order.

    Counts are log-transformed and ratios are arcsine-square-root-transformed to bring them closer
    to a normal distribution. All values are zero for a null or empty text.
    """
    return map_texts(_compute_statistics, "array<double>", text, block_bytes=512 << 10)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    class_counts = _count_character_classes(texts)
    char_count = class_counts.sum(axis=1)
    words = split_words(texts)
    word_count, (distinct_words, frequencies) = words.count(), words.distinct()
    max_frequency = np.ones(len(texts), np.int64)
    np.maximum.at(max_frequency, distinct_words.owner, frequencies)
    equals_next = pc.equal(words.values[1:], words.values[:-1]).to_numpy(
        zero_copy_only=False
    )
    adjacent_repeats = np.flatnonzero(
        equals_next & (words.owner[1:] == words.owner[:-1])
    )
    is_short = pc.utf8_length(words.values).to_numpy() <= 3
    lines = TokenizedTexts.from_lists(pc.split_pattern(texts, "\n"))
    statistics = {
        "upper_case": _arcsine_sqrt_ratio(class_counts[:, _UPPER], char_count),
        "digits": _arcsine_sqrt_ratio(class_counts[:, _DIGIT], char_count),
        "sentence_marks": _arcsine_sqrt_ratio(
            class_counts[:, _SENTENCE_MARK], char_count
        ),
        "symbols": _arcsine_sqrt_ratio(class_counts[:, _SYMBOL], char_count),
        "white_space": _arcsine_sqrt_ratio(class_counts[:, _SPACE], char_count),
        "word_count": np.log1p(word_count),
        "word_length": np.log1p(
            (char_count - class_counts[:, _SPACE]) / np.maximum(word_count, 1)
        ),
        "short_words": _arcsine_sqrt_ratio(words.count(is_short), word_count),
        "repeated_words": _arcsine_sqrt_ratio(
            word_count - distinct_words.count(), word_count
        ),
        "commonest_word": _arcsine_sqrt_ratio(max_frequency - 1, word_count),
        "stutter": _arcsine_sqrt_ratio(words.count(adjacent_repeats), word_count),
        "repeated_lines": _arcsine_sqrt_ratio(
            lines.count() - lines.distinct()[0].count(), lines.count()
        ),
    }
    return matrix_to_list_array(
        np.column_stack([statistics[name] for name in STATISTIC_NAMES])
    )


def _arcsine_sqrt_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.arcsin(np.sqrt(numerator / np.maximum(denominator, 1)))


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    """Count the characters of each class in each text."""
    code_points = to_code_points("".join(texts.to_pylist()))
    class_lookup = np.zeros(code_points.max(initial=127) + 1, np.uint8)
    for code_point in [
        *range(128),
        *np.unique(code_points[code_points > 127]).tolist(),
    ]:
        class_lookup[code_point] = _classify_character(chr(code_point))
    row_offsets = np.repeat(
        np.arange(len(texts)) * len(_CLASSES), pc.utf8_length(texts)
    )
    counts = np.bincount(
        row_offsets + class_lookup.take(code_points),
        minlength=len(texts) * len(_CLASSES),
    )
    return counts.reshape(-1, len(_CLASSES))


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character.isupper():
        return _UPPER
    if character in _SENTENCE_PUNCTUATION:
        return _SENTENCE_MARK
    category = unicodedata.category(character)[0]
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category, _SYMBOL)


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal that stores its covariance as a precomputed inverse Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density, up to a constant that depends only on the dimension."""
        mahalanobis = (((points - self.mean) @ self.whitener.T) ** 2).sum(axis=1)
        return np.log(np.diag(self.whitener)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """The two class-conditional densities and the prior log odds of the good class."""

    poor: Gaussian
    good: Gaussian
    prior_log_odds: float

    def score(self, statistics: Column | str) -> Column:
        """Return the probability (0 to 1) that a text is good, given its ``text_statistics``."""

        def posterior(rows: pa.Array) -> pa.Array:
            features = list_values(rows).reshape(-1, len(STATISTIC_NAMES))
            log_likelihood_ratio = self.good.log_density(
                features
            ) - self.poor.log_density(features)
            return pa.array(sigmoid(log_likelihood_ratio + self.prior_log_odds))

        return F.arrow_udf(posterior, "double")(statistics)


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    pooling: float = COVARIANCE_POOLING,
    shrinkage: float = COVARIANCE_SHRINKAGE,
) -> QualityModel:
    """Fit a model that predicts the 0/1 ``quality`` label from ``statistics``, joined on doc_id.

    Each class covariance is blended with the pooled covariance by the fraction ``pooling``, then
    shrunk towards the diagonal of the overall variances by ``shrinkage``. Null ids and other label
    values are ignored, conflicting labels resolve to 1, and duplicate documents are each counted.
    If either class is missing, every text scores the smoothed fraction of good labels, which is 0.5
    when there are no labels.
    """
    valid_labels = deduplicate_labels(
        labels.where(F.col("quality").isin(0, 1)), "quality"
    )
    examples = join_lookup(
        doc_stats.select("doc_id", "statistics"), valid_labels, ["doc_id"], "inner"
    )
    partial_sums = examples.mapInArrow(
        _compute_partial_moments, "cell long, total double"
    )
    moments = np.zeros((2, len(STATISTIC_NAMES) + 1, len(STATISTIC_NAMES) + 1))
    for flat_index, total in partial_sums.groupBy("cell").sum("total").collect():
        moments.flat[flat_index] = total

    counts = moments[:, 0, 0]
    prior = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        standard_normal = Gaussian.of(
            np.zeros(len(STATISTIC_NAMES)), np.eye(len(STATISTIC_NAMES))
        )
        return QualityModel(standard_normal, standard_normal, prior)
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled = np.average(covariances, axis=0, weights=counts)
    variances = np.diag(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]))
    # Add diagonal jitter so a constant statistic cannot make a covariance singular.
    jitter = 1e-6 * np.eye(len(STATISTIC_NAMES))
    blended = ((1 - pooling) * cov + pooling * pooled for cov in covariances)
    shrunk = ((1 - shrinkage) * cov + shrinkage * variances + jitter for cov in blended)
    return QualityModel(*map(Gaussian.of, means, shrunk), prior)


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of (1, statistics) per class over one partition."""
    moments = np.zeros((2, len(STATISTIC_NAMES) + 1, len(STATISTIC_NAMES) + 1))
    for batch in batches:
        features = np.insert(
            list_values(batch["statistics"]).reshape(-1, len(STATISTIC_NAMES)), 0, 1, 1
        )
        for label, class_moments in enumerate(moments):
            class_features = features[batch["label"].to_numpy() == label]
            class_moments += class_features.T @ class_features
    yield pa.record_batch([np.arange(moments.size), moments.ravel()], ["cell", "total"])


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
