"""Tests for the toxicity model. The insults are made-up nonsense words."""

from random import Random

import numpy as np
import pytest

from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.support import create_df, collect_rows
from wastetrail.llm.ordinal import SparseMatrix, fit_cumulative_link
from wastetrail.llm.toxicity import fit_severity_model

INSULTS = {
    0: ["kato"],
    1: ["blorp", "snib"],
    2: ["grax", "Vunt!"],
    3: ["XORG", "drelk"],
}


def make_graded_text(seed, grade, num_words=50):
    return " ".join(
        [
            prose(seed, num_words),
            *Random(seed).choices(INSULTS[grade], k=num_words // 20),
        ]
    )


def fit(spark, texts, labels, **options):
    docs_df = with_conflicting_columns(documents(spark, texts))
    return fit_severity_model(
        docs_df, create_df(spark, "doc_id long, g int", labels), "g", **options
    )


def predict_toxicity(spark, model, texts):
    predictions_df = documents(spark, texts).select(
        "doc_id", model.assess("text").alias("found")
    )
    return [row[1:] for row in collect_rows(predictions_df, "doc_id", "found.*")]


@pytest.fixture(scope="module")
def model(spark):
    grades = [0] * 300 + [1, 2, 3] * 40
    texts = [make_graded_text(n, grade) for n, grade in enumerate(grades)] + [
        None,
        "",
        "unlabelled",
    ]
    edge_case_labels = [
        (420, 0),
        (421, 0),
        (422, None),
        (None, 3),
        (9999, 3),
        (0, 0),
        (300, 0),
    ]
    return fit(
        spark, texts, [*enumerate(grades), *edge_case_labels], max_training_rows=300
    )


def test_predicts_grade_and_expected_severity_for_unseen_texts(spark, model):
    grades = [0, 1, 2, 3] * 15
    predictions = predict_toxicity(
        spark,
        model,
        [make_graded_text(7000 + n, grade) for n, grade in enumerate(grades)],
    )
    is_toxic, probability, predicted_grade, severity = map(np.array, zip(*predictions))
    assert (np.diff(model.thresholds) > 0).all()
    assert (is_toxic == (np.array(grades) > 0)).all() and (
        is_toxic == (probability > 0.5)
    ).all()
    assert (predicted_grade == grades).mean() >= 0.95
    assert np.abs(severity - grades).mean() < 0.15


def test_grade_is_independent_of_text_length(spark, model):
    texts = [None, "", make_graded_text(1, 0, 40_000), make_graded_text(2, 2, 40_000)]
    assert [row[2] for row in predict_toxicity(spark, model, texts)] == [0, 0, 0, 2]
    assert predict_toxicity(spark, model, []) == []


def test_binary_labels_are_split_into_grades_by_severity(spark):
    def make_text(seed, num_insults):
        return prose(seed) + " blorp" * num_insults

    insult_counts = [0] * 100 + [1, 12] * 30
    binary_labels = [(n, min(count, 1)) for n, count in enumerate(insult_counts)]
    model = fit(
        spark,
        [make_text(n, count) for n, count in enumerate(insult_counts)],
        binary_labels,
        split_top_grade=2,
    )
    predictions = predict_toxicity(
        spark, model, [make_text(900, 0), make_text(901, 1), make_text(902, 12)]
    )
    assert [row[2] for row in predictions] == [0, 1, 2]


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], (False, 0.0, 0, 0.0)),
        ([(0, 2), (1, 2)], (True, 1.0, 2, 2.0)),
        ([(0, 0), (1, 1)], (False, 0.5, 0, 0.5)),
    ],
)
def test_uninformative_labels_fall_back_to_prior(spark, labels, expected):
    model = fit(spark, ["same", "same"], labels, split_top_grade=2)
    assert predict_toxicity(spark, model, ["anything"]) == [expected]


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(20_000, 3))
    weights = [2, -1, 0]
    thresholds = [-1, 0.5, 3]
    levels = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = SparseMatrix(*np.nonzero(dense), dense.ravel(), dense.shape)
    fitted = fit_cumulative_link(
        features, levels, np.ones(len(dense)), np.full(3, 1e-3)
    )
    np.testing.assert_allclose(fitted, [weights, thresholds], atol=0.08)
