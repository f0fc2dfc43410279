import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    SYLLABLES,
    prose,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows, collect_values
from tests.test_resilience import simulate_executor_data_loss

SCHEMA = "doc_id long, text string, lang string"
CLEAN_DOC_COUNT = 150
# Synthetic benchmark question.
BENCHMARK_ITEM = prose(777, 20)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a corpus of clean documents followed by those each filter stage should drop."""
    languages = list(SYLLABLES)
    rows = [
        (n, prose(n, 80 + n, languages[n % 3]), languages[n % 3])
        for n in range(CLEAN_DOC_COUNT)
    ]
    rows += [(200, None, "ka"), (201, "", None), (202, "1 2 3", "el")]
    rows += [(n, prose(n, n - 200).replace(" ", " | "), "ka") for n in range(300, 340)]
    rows += [(400, *rows[0][1:]), (401, rows[1][1].replace("\n", " "), None), rows[2]]
    rows += [(500, f"{prose(500)} {BENCHMARK_ITEM} {prose(501)}", "ka")]
    quality_labels = [
        (n, int(n < CLEAN_DOC_COUNT))
        for n in [*range(CLEAN_DOC_COUNT), *range(300, 330)]
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, df in {
        "documents": create_df(spark, SCHEMA, rows),
        "labels": create_df(spark, "doc_id long, quality int", quality_labels),
        "benchmark": create_df(
            spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]
        ),
    }.items():
        df.coalesce(1).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_filter_stage_drops_expected_documents_and_preserves_schema(
    spark, corpus, tmp_path
):
    docs = with_conflicting_columns(spark.read.parquet(f"{corpus}/documents.parquet"))
    expected_drops = [{200, 201, 202}, set(range(300, 340)), {400, 401}, {500}]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, expected_drops):
        stage(spark, docs, corpus).write.parquet(str(tmp_path / name))
        filtered_df = spark.read.parquet(str(tmp_path / name))
        assert (
            set(collect_values(docs, "doc_id"))
            - set(collect_values(filtered_df, "doc_id"))
            == dropped_ids
        )
        assert filtered_df.dtypes == docs.dtypes and get_preserved_columns(
            filtered_df
        ) == set(CONFLICTING_COLUMNS)
        docs = filtered_df
    assert collect_values(docs, "doc_id") == list(range(CLEAN_DOC_COUNT))


def test_full_pipeline_packs_each_clean_document_once(spark, corpus):
    packed_df = corpus_pipeline.run(spark, corpus)
    assert collect_values(packed_df.where("piece = 0"), "doc_id") == list(
        range(CLEAN_DOC_COUNT)
    )
    assert packed_df.where(F.length("ids") != 4 * F.col("length")).count() == 0


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_dirty_rows_and_executor_loss(
    spark, corpus, name, stage
):
    assert stage(spark, create_df(spark, SCHEMA, []), corpus).collect() == []
    dirty_rows = [
        (None, None, None),
        (None, "a b", "ka"),
        *[(1, prose(1, 20_000), "ka"), (2, "", "")] * 2,
    ]
    result_df = stage(
        spark, with_conflicting_columns(create_df(spark, SCHEMA, dirty_rows)), corpus
    )
    rows_before_loss = collect_rows(result_df)
    simulate_executor_data_loss(spark)
    assert rows_before_loss and collect_rows(result_df) == rows_before_loss


def test_tasks_run_without_library_installed_on_workers(corpus, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from wastetrail.llm.jobs import benchmark_contamination
from wastetrail.session import build_session
found = benchmark_contamination(build_session("local[1]"), {corpus!r})
assert found.where("contaminated").count() == 1
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, "-c", script]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=300)
