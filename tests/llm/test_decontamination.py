from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, create_df, collect_rows, collect_values
from wastetrail.llm.decontamination import (
    PieceIndex,
    drop_contaminated,
    find_benchmark_items,
)

# Synthetic benchmark questions.
RIVER_QUESTION = "Which river runs through the town of Großwald, and where does it end?"
APPLES_QUESTION = (
    "A farmer has twelve apples and gives five of them away. How many are left?"
)


def benchmark(spark, *items):
    return create_df(spark, "item_id long, text string", items)


def reference_edit_distances(pattern, text, anywhere=True):
    """Return the last row of the Levenshtein dynamic programming matrix."""
    offsets = np.arange(len(text) + 1)
    text_chars = np.array(list(text), str)
    row = offsets * (not anywhere)
    for prefix_length, char in enumerate(pattern, start=1):
        row = np.append(
            prefix_length, np.minimum(row[1:] + 1, row[:-1] + (text_chars != char))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row


def apply_random_edits(rng, text, num_edits, alphabet):
    chars = list(text)
    for _ in range(num_edits):
        position = rng.randrange(len(chars))
        chars[position : position + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return "".join(chars)


@pytest.mark.parametrize("alphabet", ["ab", "abcdefg \xa1語"])
@pytest.mark.parametrize("percent", [0, 2, 10, 25])
def test_search_matches_reference_edit_distance(alphabet, percent):
    rng = Random(percent)

    def random_text(size):
        return "".join(rng.choices(alphabet, k=size))

    items = list(enumerate(map(random_text, (20, 33, 64, 65, 130, 250))))
    texts = ["", "z" * 300]
    for _, item in items * 10:
        edited = apply_random_edits(
            rng, item, rng.randint(0, len(item) * percent // 50 + 1), alphabet
        )
        texts.append(
            random_text(rng.choice([0, 30])) + edited + random_text(rng.choice([0, 30]))
        )

    results = PieceIndex(items, percent / 100).search(texts)
    assert any(results) and not all(results[1:])
    for text, matches in zip(texts, results):
        distances = {n: reference_edit_distances(item, text) for n, item in items}
        matching_ids = [
            n for n, item in items if distances[n].min() <= len(item) * percent // 100
        ]
        expected = [
            (n, distances[n].min(), distances[n].argmin()) for n in matching_ids
        ]
        assert [(n, distance, end) for n, distance, _, end in matches] == expected
        for n, distance, start, end in matches:
            assert (
                reference_edit_distances(items[n][1], text[start:end], anywhere=False)[
                    -1
                ]
                == distance
            )


@pytest.mark.parametrize("index_bytes", [1 << 20, 100])
def test_finds_edited_items_without_false_positives(spark, index_bytes):
    texts = [
        f"Quiz: {RIVER_QUESTION.upper()}",
        APPLES_QUESTION.replace("twelve", "twenty").replace(" ", "\n "),
        f"{prose(1, 50_000)} {APPLES_QUESTION} {RIVER_QUESTION}",
        *[APPLES_QUESTION[:37], APPLES_QUESTION[37:], prose(2), "yes", "", None],
    ]
    edge_cases = [
        (2, APPLES_QUESTION),
        (3, "yes"),
        (4, None),
        (5, ""),
        (None, prose(2)),
    ]
    benchmark_df = benchmark(
        spark, (1, RIVER_QUESTION), (2, APPLES_QUESTION), *edge_cases
    )
    docs = with_conflicting_columns(
        documents(spark, texts).union(documents(spark, texts[:1]))
    )
    matches_df = find_benchmark_items(docs, benchmark_df, index_bytes=index_bytes)
    assert collect_rows(
        matches_df, "doc_id", "matches.item_id", "matches.distance"
    ) == [
        *[(0, [1], [0]), (0, [1], [0]), (1, [2], [3]), (2, [1, 2], [0, 0])],
        *[(n, [], []) for n in range(3, 9)],
    ]
    assert get_preserved_columns(matches_df) == set(CONFLICTING_COLUMNS) - {"matches"}


def test_drop_contaminated_preserves_columns_and_avoids_shuffle(spark):
    docs = create_df(
        spark,
        "doc_id long, text string",
        [(None, RIVER_QUESTION), (None, "fine"), (1, None)],
    )
    clean_df = drop_contaminated(
        with_conflicting_columns(docs), benchmark(spark, (1, RIVER_QUESTION))
    )
    assert collect_values(clean_df, "text") == [None, "fine"]
    assert get_preserved_columns(clean_df) == set(CONFLICTING_COLUMNS)
    assert "Exchange" not in get_executed_plan(clean_df)


def test_empty_tables(spark):
    assert (
        drop_contaminated(documents(spark, [RIVER_QUESTION]), benchmark(spark)).count()
        == 1
    )
    assert (
        drop_contaminated(
            documents(spark, []), benchmark(spark, (1, RIVER_QUESTION))
        ).count()
        == 0
    )
