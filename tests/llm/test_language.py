import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import SYLLABLES, documents, prose, with_conflicting_columns
from tests.support import create_df, collect_rows
from wastetrail.llm.language import Landmarks, fit_language_model, ngram_sets
from wastetrail.llm.training import balanced_sample

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    languages = ["ka"] * 200 + ["el"] * 30 + ["zu"] * 10
    rows = [(n, prose(n, 5 + n % 60, lang), lang) for n, lang in enumerate(languages)]
    invalid_rows = [
        (900, None, "xx"),
        (901, "123", "xx"),
        (902, "text", None),
        (None, "text", "xx"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, SCHEMA, rows + rows[:5] + invalid_rows)
    )
    return fit_language_model(docs, max_training_rows=100, landmark_count=24)


def predict_languages(spark, model, texts):
    predictions_df = documents(spark, texts).select(
        "doc_id", model.identify("text").alias("found")
    )
    return [row[1:] for row in collect_rows(predictions_df, "doc_id", "found.*")]


def test_identifies_unseen_texts_including_rarest_language(spark, model):
    languages = list(SYLLABLES) * 30
    predictions = predict_languages(
        spark, model, [prose(5000 + n, 8, lang) for n, lang in enumerate(languages)]
    )
    assert model.languages == ("el", "ka", "zu")
    assert [lang for lang, _ in predictions] == languages
    assert all(0.5 < score <= 1 for _, score in predictions)


def test_handles_edge_case_texts(spark, model):
    padded_text = "1 " * 300_000 + prose(1, 50, "zu")
    *no_letter_preds, padded_pred, unseen_script_pred = predict_languages(
        spark, model, [None, "", "12 + 3!", padded_text, "語言識別"]
    )
    assert no_letter_preds == [("und", 0.0)] * 3
    assert padded_pred[0] == "zu"
    assert unseen_script_pred[0] in model.languages and unseen_script_pred[1] < 0.5


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text):
        padded = f" {text} "
        return {
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        }

    landmarks = ["banana", "an apple"]
    texts = ["nab", "apple pie", "é"]
    kernel = Landmarks.of(ngram_sets(pa.array(landmarks), 3), 3).kernel(pa.array(texts))
    expected = [
        [
            len(a & b) / math.sqrt(len(a) * len(b))
            for b in map(extract_ngrams, landmarks)
        ]
        for a in map(extract_ngrams, texts)
    ]
    np.testing.assert_allclose(kernel, expected, rtol=1e-5)


def test_outputs_equal_kernel_times_coefficients(model):
    texts = pa.array([prose(n, 20, lang) for n, lang in enumerate(SYLLABLES)])
    expected = model.landmarks.kernel(texts) @ model.coefficients
    np.testing.assert_allclose(model.outputs(texts), expected, atol=1e-5)


def test_handles_single_language_and_empty_input(spark):
    single_language_model = fit_language_model(
        create_df(spark, SCHEMA, [(1, "same", "ka"), (2, "same", "ka")])
    )
    assert predict_languages(spark, single_language_model, ["anything"]) == [
        ("ka", 1.0)
    ]
    empty_model = fit_language_model(create_df(spark, SCHEMA, []))
    assert predict_languages(spark, empty_model, ["anything"]) == [("und", 0.0)]
    assert predict_languages(spark, single_language_model, []) == []


def test_balanced_sample_is_bounded_keeps_rare_labels_and_ignores_partitioning(spark):
    docs = documents(spark, ["text"] * 1000)
    labels = docs.selectExpr("doc_id", "if(doc_id < 5, 'rare', 'common') AS label")
    sample = collect_rows(
        balanced_sample(docs, labels, 40), "label", "doc_id", "population"
    )
    assert len(sample) == 40 and sample[-5:] == [("rare", n, 5) for n in range(5)]
    resampled_df = balanced_sample(docs.repartition(3), labels.repartition(5), 40)
    assert collect_rows(resampled_df, "label", "doc_id", "population") == sample
