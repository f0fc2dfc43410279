from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows
from wastetrail.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_best_fit,
    plan_slots,
)
from wastetrail.llm.settings import text_encoder
from wastetrail.llm.tokens import TextEncoder, vocabulary_path
from wastetrail.llm.words import WordCache

PIECES_SCHEMA = "doc_id long, piece int, length long"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\rab'.,!1é語\xa0\x85\u2003\u3000\x00\x1c",
    "s",
    "ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return text_encoder()


def reference_best_fit_decreasing(lengths, capacity):
    """Return the sorted token counts of the sequences after best-fit decreasing bin packing."""
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


def get_contiguous_loads(slots):
    """Return sorted token counts per sequence, asserting (sequence, offset, length) contiguity."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(slots):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@search(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        max_size=8,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected
    assert [encoder.decode(np.array(ids, int)) for ids in expected] == texts


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = vocabulary_path("word_bpe_49k.json")
    texts = ["It's  Fine, isn't it?", ""]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert TextEncoder(path).encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize(
    ("max_bytes", "asked_again"), [(10_000, ["c"]), (0, ["b", "c"])]
)
def test_word_cache_returns_same_results_regardless_of_capacity(max_bytes, asked_again):
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.append(words.to_pylist()) or words, max_bytes
    )
    assert cache(pa.array(["a", "b", "a"])).to_pylist() == ["a", "b", "a"]
    assert cache(pa.array(["b", "c"])).to_pylist() == ["b", "c"]
    assert cache_misses[-1] == asked_again


@search(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_based_plan_matches_reference_best_fit(lengths):
    slots = []
    for run in plan_slots(Counter(lengths), 20):
        for position in range(run.end_rank - run.first_rank):
            sequence_index, slot_index = divmod(position, run.per_sequence)
            offset = run.first_offset + slot_index * run.length
            slots.append((run.first_sequence + sequence_index, offset, run.length))
    assert sorted(length for *_, length in slots) == sorted(lengths)
    assert get_contiguous_loads(slots) == reference_best_fit_decreasing(lengths, 20)


def test_plan_stays_small_for_a_trillion_chunks():
    assert len(plan_slots({n: 10**9 + n**2 for n in range(1, 1025)}, 1024)) < 5000


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    texts = [None, "", "a" + " a" * 30, "a" + " a" * 31, prose(1, 30_000), "x" * 5000]
    texts += [prose(seed, seed) for seed in range(40)]
    docs = with_conflicting_columns(documents(spark, texts))
    packed_df = pack_best_fit(
        chunk_documents(docs, text_encoder(), capacity=32, end_id=2), 32
    )
    sequences = dict(collect_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    chunks = collect_rows(
        packed_df, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    )

    restored = defaultdict(list)
    for doc_id, chunk_index, start, sequence, offset, length in chunks:
        assert start == len(restored[doc_id]) and (chunk_index == 0 or length == 32)
        restored[doc_id] += np.frombuffer(sequences[sequence], "<u4")[offset:][
            :length
        ].tolist()
    assert list(restored.values()) == [
        tokenizer.encode(text or "").ids + [2] for text in texts
    ]
    assert [row[-1] for row in chunks if row[0] in (2, 3)] == [32, 1, 32]
    assert max(get_contiguous_loads(row[3:] for row in chunks)) == 32


def test_packs_skewed_lengths_and_duplicate_rows_regardless_of_partitioning(
    spark, as_if_large
):
    rows = [(n, 0, 7 if n % 3 else n % 10 + 1) for n in range(300)] + [
        (None, 0, 3),
        (5, 0, 7),
    ] * 4
    chunks_df = create_df(spark, PIECES_SCHEMA, rows)
    packed_df = pack_best_fit(chunks_df, 10, rank_group_rows=8)
    loads = get_contiguous_loads(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    )
    assert loads == reference_best_fit_decreasing([length for *_, length in rows], 10)
    assert collect_rows(
        pack_best_fit(chunks_df.repartition(7), 10, rank_group_rows=8)
    ) == collect_rows(packed_df)


def test_preserves_extra_columns(spark):
    packed_df = pack_best_fit(
        with_conflicting_columns(create_df(spark, PIECES_SCHEMA, [(1, 0, 3)])), 4
    )
    assert get_preserved_columns(packed_df) == set(CONFLICTING_COLUMNS) - {
        "offset",
        "sequence_id",
    }


def test_empty_input_returns_no_sequences(spark):
    chunks_df = chunk_documents(documents(spark, []), text_encoder(), 8, 2)
    assert assemble_sequences(pack_best_fit(chunks_df, 8)).count() == 0


def test_invalid_chunk_lengths_raise_value_error(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_best_fit(
            create_df(
                spark, PIECES_SCHEMA, [(1, 0, 9), (2, 0, 0), (3, 0, None), (4, 0, 8)]
            ),
            8,
        )
