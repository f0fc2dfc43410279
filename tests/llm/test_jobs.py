"""Validate the jobs on data with nulls and duplicates against SQL, Python or held-out labels."""

import math
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from tests.llm.test_chat import digest
from tests.llm.test_likelihood import split_words
from tests.llm.test_packing import get_contiguous_loads, reference_best_fit_decreasing
from tests.llm.test_simhash import (
    is_within_hamming_distance,
    reference_connected_components,
    plain_fingerprint,
)
from tests.support import assert_same_rows, create_df, collect_rows, collect_values
from wastetrail import cli, sql
from wastetrail.llm import jobs
from wastetrail.llm.tables import read_table


@pytest.fixture(scope="module")
def texts(dirty_data):
    docs = (
        pq.read_table(f"{dirty_data}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {doc["doc_id"]: doc["text"] or "" for doc in docs}


def assign_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def share(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize(
    ("name", "table"), [("nearest_vectors", "embeddings"), ("url_verdicts", "pages")]
)
def test_job_matches_reference_sql(spark, dirty_data, name, table):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{dirty_data}/{table}.parquet'"
        )
        expected = connection.sql(f"{sql.statement(name)} ORDER BY ALL")
        actual_df = getattr(jobs, name)(spark, dirty_data)
        assert (actual_df.columns, collect_rows(actual_df)) == (
            expected.columns,
            expected.fetchall(),
        )


def test_packing_matches_reference_tokenizer_and_best_fit(
    spark, dirty_data, texts, tokenizer
):
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        ends = sorted(range(len(ids), 0, -1024))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed = collect_rows(jobs.packed_pieces(spark, dirty_data))
    assert [row[:5] for row in packed] == expected
    loads = get_contiguous_loads(
        (sequence, offset, size) for *_, size, _, sequence, offset in packed
    )
    assert loads == reference_best_fit_decreasing([row[3] for row in expected], 1024)
    assert collect_values(jobs.packed_sequences(spark, dirty_data), "length") == loads


def test_simhash_groups_match_all_pairs_comparison(spark, dirty_data, texts):
    hashes = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a in hashes
        for b in hashes
        if a < b and is_within_hamming_distance(hashes[a], hashes[b])
    ]
    component_ids = reference_connected_components(hashes, edges)
    expected = [(n, f"{hashes[n] % 2**64:016x}", component_ids[n]) for n in hashes]
    assert edges and collect_rows(jobs.simhash_groups(spark, dirty_data)) == expected


def test_word_scores_exclude_held_out_fold_from_training(spark, dirty_data, texts):
    tokens = {doc_id: [*split_words(text), "end"] for doc_id, text in texts.items()}
    counts = Counter(
        token for n in tokens if assign_fold(n) != 1 for token in tokens[n]
    )
    total = counts.total()
    expected = []
    for doc_id, doc_tokens in tokens.items():
        probs = (
            (counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))
            for token in doc_tokens
        )
        num_known = sum(token in counts for token in doc_tokens)
        score = math.fsum(map(math.log10, probs))
        expected.append(
            (doc_id, assign_fold(doc_id) == 1, len(doc_tokens), num_known, total, score)
        )
    actual = collect_rows(jobs.likelihood_scores(spark, dirty_data))
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(-math.inf < row[6] < 0 for row in actual)


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, dirty_data, texts
):
    items = (
        pq.read_table(f"{dirty_data}/benchmark.parquet")["text"].drop_null().to_pylist()
    )
    expected_ids = [
        n for n, text in texts.items() if any(i.upper() in text.upper() for i in items)
    ]
    actual_df = jobs.benchmark_contamination(spark, dirty_data)
    assert (
        expected_ids
        and collect_values(actual_df.where("contaminated"), "doc_id") == expected_ids
    )


def test_conversations_round_trip_through_token_ids(spark, dirty_data):
    turns_df = read_table(spark, dirty_data, "conversations").fillna("")
    conversations = defaultdict(list)
    for conv_id, _, *turn in collect_rows(turns_df, "conv_id", "turn", "role", "text"):
        conversations[conv_id].append(turn)
    actual = [row[:5] for row in collect_rows(jobs.chat_digests(spark, dirty_data))]
    assert actual == [digest(*entry) for entry in conversations.items()]


def test_held_out_language_accuracy(spark, dirty_data, texts):
    docs = read_table(spark, dirty_data, "documents")
    held_out = (
        jobs.document_languages(spark, dirty_data)
        .where("held_out")
        .join(docs, "doc_id")
    )
    assert collect_values(held_out, "doc_id") == [
        n for n in texts if assign_fold(n) == 0
    ]
    assert share(held_out, "lang_pred = if(text IS NULL, 'und', lang)") > 0.99


def test_held_out_quality_accuracy(spark, dirty_data):
    labels = read_table(spark, dirty_data, "labels")
    held_out = (
        jobs.quality_scores(spark, dirty_data).where("held_out").join(labels, "doc_id")
    )
    assert share(held_out, "predicted = quality") > 0.95
    assert share(held_out.where("quality = 0"), "predicted = 0") > 0.85


def test_held_out_toxicity_recall_and_specificity(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = read_table(spark, data_dir, "labels").where(
        "crc32(string(doc_id)) % 5 = 0"
    )
    held_out = (
        jobs.toxicity_grades(spark, data_dir).drop("toxic").join(labels, "doc_id")
    )
    assert share(held_out.where("toxic = 1"), "grade > 0") > 0.9
    assert share(held_out.where("toxic = 0"), "grade = 0") > 0.99


@pytest.fixture(scope="module", params=[0, 2], ids=["empty", "odd"])
def odd_corpus(request, spark, tmp_path_factory):
    """Write tables with conflicting columns and ``request.param`` copies of a valid and a null row."""
    table_specs = {
        "documents": ("doc_id long, text string, lang string", (1, "a b c " * 9, "ka")),
        "labels": ("doc_id long, quality int, toxic int", (1, 1, 1)),
        "benchmark": ("item_id long, text string", (1, "a b c " * 5)),
        "pages": ("page_id long, url string", (1, "http://a.net/")),
        "embeddings": ("vec_id long, embedding array<float>", (100, [3e38, -1.0])),
        "conversations": (
            "conv_id long, turn long, role string, text string",
            (1, 0, "user", "a"),
        ),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, (schema, row) in table_specs.items():
        df = create_df(spark, schema, [row, (None,) * len(row)] * request.param)
        with_conflicting_columns(df).coalesce(1).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir), request.param


@pytest.mark.parametrize("name", cli.discover_jobs(["llm"]))
def test_every_job_handles_empty_and_dirty_tables(spark, odd_corpus, name):
    corpus_dir, copies = odd_corpus
    row_counts = {
        "nearest_vectors": 0,
        "packed_sequences": 1,
        "chat_examples": 2,
        "chat_digests": 2,
    }
    assert len(getattr(jobs, name)(spark, corpus_dir).collect()) == (
        copies and row_counts.get(name, 4)
    )


def test_cli_help_lists_corpus_jobs():
    assert "simhash_groups" in cli.build_parser(["llm"]).format_help()
