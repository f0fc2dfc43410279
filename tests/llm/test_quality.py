import math

import numpy as np
import pytest

from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.support import create_df, collect_rows
from wastetrail.llm.quality import STATISTIC_NAMES, fit_quality_model, text_statistics


def junk(seed, words=80):
    """Generate low-quality text by corrupting prose in one of three ways, chosen by the seed."""
    tokens = prose(seed, words).split()
    return [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:1] * words),
    ][seed % 3]


def compute_text_statistics(spark, texts):
    return documents(spark, texts).select(
        "doc_id", text_statistics("text").alias("statistics")
    )


def labels(spark, rows):
    return create_df(spark, "doc_id long, quality int", rows)


def scores(model, df):
    return [
        score
        for _, score in collect_rows(df.select("doc_id", model.score("statistics")))
    ]


def test_computes_statistics_for_short_text(spark):
    actual = collect_rows(
        compute_text_statistics(spark, ["Éa b b.\nÉa b b.\n12 12 #####", None, ""])
    )
    ratios = {
        "upper_case": 2 / 27,
        "digits": 4 / 27,
        "sentence_marks": 2 / 27,
        "symbols": 5 / 27,
        "white_space": 8 / 27,
        "short_words": 8 / 9,
        "repeated_words": 4 / 9,
        "commonest_word": 1 / 9,
        "stutter": 1 / 9,
        "repeated_lines": 1 / 3,
    }
    expected = {name: math.asin(math.sqrt(ratio)) for name, ratio in ratios.items()}
    expected |= {"word_count": math.log(10), "word_length": math.log(1 + 19 / 9)}
    assert dict(zip(STATISTIC_NAMES, actual[0][1])) == pytest.approx(expected)
    assert actual[1][1] == actual[2][1] == [0.0] * len(STATISTIC_NAMES)


def test_classifies_unseen_texts(spark):
    texts = [prose(n, 30 + n) for n in range(200)] + [
        junk(n, 30 + n) for n in range(60)
    ]
    label_rows = [(n, int(n < 200)) for n in range(260)] + [
        (None, 1),
        (3, None),
        (4, 0),
        (5, 7),
    ]
    model = fit_quality_model(
        with_conflicting_columns(compute_text_statistics(spark, texts)),
        labels(spark, label_rows),
    )
    assert (
        min(
            scores(model, compute_text_statistics(spark, map(prose, range(1000, 1030))))
        )
        > 0.9
    )
    assert (
        max(scores(model, compute_text_statistics(spark, map(junk, range(1000, 1030)))))
        < 0.1
    )
    edge_scores = scores(
        model, compute_text_statistics(spark, [None, "", "x" * 2_000_000])
    )
    assert edge_scores[0] == edge_scores[1] and all(
        0 <= score <= 1 for score in edge_scores
    )


def test_scores_match_regularised_discriminant_analysis(spark, as_if_large):
    rng = np.random.default_rng(1)
    is_good = np.arange(300) % 3 > 0
    features = rng.normal(
        is_good[:, None] / 4, 1 + is_good[:, None] / 4, (300, len(STATISTIC_NAMES))
    )
    features_df = create_df(
        spark, "doc_id long, statistics array<double>", enumerate(features.tolist())
    )
    labels_df = labels(spark, enumerate(is_good.astype(int).tolist()))
    model = fit_quality_model(
        features_df.repartition(5), labels_df, pooling=0.2, shrinkage=0.3
    )

    class_covs = [np.cov(features[is_good == label].T, bias=True) for label in (0, 1)]
    densities = []
    for label, prior in ((0, 101), (1, 201)):
        blended_cov = (
            0.8 * class_covs[label] + 0.2 * (class_covs[0] + 2 * class_covs[1]) / 3
        )
        covariance = 0.7 * blended_cov + 0.3 * np.diag(features.var(axis=0))
        centred = features - features[is_good == label].mean(axis=0)
        sq_distance = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        densities.append(
            prior * np.exp(-sq_distance / 2) / np.sqrt(np.linalg.det(covariance))
        )
    np.testing.assert_allclose(
        scores(model, features_df), densities[1] / sum(densities), rtol=1e-4
    )


@pytest.mark.parametrize(
    ("given", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0), (1, 1)], 0.5)]
)
def test_uninformative_labels_fall_back_to_prior(spark, given, score):
    model = fit_quality_model(
        compute_text_statistics(spark, ["same", "same"]), labels(spark, given)
    )
    assert scores(
        model, compute_text_statistics(spark, ["same", "other"])
    ) == pytest.approx([score] * 2)
    assert scores(model, compute_text_statistics(spark, [])) == []
