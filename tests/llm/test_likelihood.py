import math
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows
from wastetrail.llm.lattice import Lattice, adapt_to_corpus, load_subword_model
from wastetrail.llm.settings import SUBWORD_FILE
from wastetrail.llm.tokens import vocabulary_path
from wastetrail.llm.word_counts import count_words, with_word_scores


@pytest.fixture(scope="module")
def model():
    return load_subword_model(vocabulary_path(SUBWORD_FILE))


def split_words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def sum_segmentation_probabilities(data, weights):
    """Return the total probability over all subword segmentations of the bytes."""

    @cache
    def suffix_probability(start):
        ends = (
            end for end in range(start + 1, len(data) + 1) if data[start:end] in weights
        )
        path_probs = (
            math.exp(weights[data[start:end]]) * suffix_probability(end) for end in ends
        )
        return sum(path_probs) if start < len(data) else 1.0

    return suffix_probability(0)


def score_log10_probabilities(spark, model, texts):
    scored_df = documents(spark, texts).select(
        "doc_id", model.log10_probability("text")
    )
    return [score for _, score in collect_rows(scored_df)]


def test_lattice_sums_over_all_segmentations():
    probs = {bytes([byte]): 0.001 for byte in range(256)}
    probs |= {b" ": 0.1, b"a": 0.2, b"b": 0.1, b"ab": 0.05, b" a": 0.04, b" abb": 0.01}
    lattice = Lattice({piece: math.log(prob) for piece, prob in probs.items()})
    expected_ab = 0.1 * 0.2 * 0.1 + 0.1 * 0.05 + 0.04 * 0.1
    actual = np.exp(lattice.log_marginals(pa.array(["ab", "abb", "é"])))
    np.testing.assert_allclose(
        actual, [expected_ab, expected_ab * 0.1 + 0.01, 0.1 * 0.001**2]
    )


def test_score_matches_single_lattice_over_full_text(spark, model):
    texts = [
        None,
        "",
        " \n",
        "The  Quick\tfox.",
        "Größe 語 🦀 ▁",
        "inter" * 14,
        prose(1, 12),
    ]
    weights = model.piece_weights()
    normalised = (b"".join(b" " + word for word in split_words(text)) for text in texts)
    expected = [
        sum_segmentation_probabilities(data, weights) * model.end_probability
        for data in normalised
    ]
    assert score_log10_probabilities(spark, model, texts) == pytest.approx(
        np.log10(expected), rel=1e-12
    )


def test_very_long_texts_and_words_do_not_underflow(spark, model):
    empty, single_word, long_text, long_word = score_log10_probabilities(
        spark, model, ["", "a", "a " * 10**6, "xy" * 10**5]
    )
    assert long_text - empty == pytest.approx(10**6 * (single_word - empty))
    assert -math.inf < long_word < -(10**5)


def test_adapted_model_stays_normalised_and_favours_in_domain_text(spark, model):
    adapted = adapt_to_corpus(
        model, count_words(documents(spark, [*map(prose, range(50)), "🦀"]))
    )
    for candidate in (model, adapted):
        total = (
            np.exp(list(candidate.piece_weights().values())).sum()
            + candidate.end_probability
        )
        assert total == pytest.approx(1)
    texts = [prose(99), "Rather different words than those"]
    gains = np.subtract(
        *(
            score_log10_probabilities(spark, candidate, texts)
            for candidate in (adapted, model)
        )
    )
    assert gains[0] > 0 > gains[1]
    assert adapt_to_corpus(model, count_words(documents(spark, []))) is model


@pytest.mark.parametrize("limits", [(0,), (30,), (10_000,), (5, 2), (10_000, 0)])
def test_word_scores_match_formula_regardless_of_common_and_hot_word_limits(
    spark, limits
):
    training_texts = [*map(prose, range(20)), prose(0), None, "É " + "long" * 40]
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), "end"]
    )
    rows = [(None, prose(50)), (1, None), (2, ""), (3, "é\x0bÉ " + "LONG" * 40)]
    rows += [(4, prose(1)), (4, prose(1)), (5, prose(51, 20_000))]
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(text), "end"]]
        score = sum(math.log10((count + 0.5) / denominator) for count in token_counts)
        expected.append(
            (doc_id, len(token_counts), np.count_nonzero(token_counts), score)
        )

    docs = with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))
    scored_df = with_word_scores(
        docs, count_words(documents(spark, training_texts)), *limits
    )
    assert_same_rows(
        collect_rows(scored_df, "doc_id", "n_tokens", "n_known", "base_score"), expected
    )
    assert get_preserved_columns(scored_df) == set(CONFLICTING_COLUMNS)


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    single_row_df = documents(spark, ["a b"])
    assert collect_rows(with_word_scores(single_row_df, count_words(empty_df))) == [
        (0, 3, 0, 0.0)
    ]
    assert with_word_scores(empty_df, count_words(single_row_df)).count() == 0
