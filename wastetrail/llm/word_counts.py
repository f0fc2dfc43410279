"""A word unigram model over a corpus's full vocabulary, used as a baseline for other scores.

Texts are ASCII lower-cased and split on ASCII whitespace, and each gets one end token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.llm.batches import (
    to_list_array,
    map_texts,
    to_struct_array,
    iter_text_blocks,
    sanitise_text,
)
from wastetrail.llm.columns import pack_row, unpack_row
from wastetrail.llm.words import TokenizedTexts, split_words
from wastetrail.operators.joins import join_lookup
from wastetrail.storage.scratch import materialise, snapshot

SMOOTHING = 0.5
MAX_COMMON_WORDS = 200_000
HOT_WORD_THRESHOLD = 1_000_000
# Words are never empty, so the empty string is a safe sentinel for the end token.
END = ""

_MAX_COMMON_WORD_BYTES = 64
_COUNT_BUFFER_BYTES = 32 << 20
_PARTIAL_SCORE_SCHEMA = "n_tokens long, n_common long, common_logs double, rare array<struct<word string, n int>>"


@dataclass(frozen=True)
class WordCounts:
    """A token frequency table (``word``, ``count``) with corpus-level totals."""

    table: DataFrame
    token_count: int
    vocabulary_size: int
    text_count: int


def split_lower_case_words(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts))


def count_words(docs: DataFrame) -> WordCounts:
    """Count the tokens in ``text``. Nulls are treated as empty, and duplicate rows all count."""
    partial_counts = docs.select(sanitise_text("text")).mapInArrow(
        _count_partition_words, "word string, count long"
    )
    # Counts are already pre-aggregated per task, so shuffle before Spark's own aggregation.
    by_word = partial_counts.repartition("word").groupBy("word")
    table = materialise(by_word.agg(F.sum("count").alias("count")))
    end_token_count = F.sum(F.when(F.col("word") == END, F.col("count")))
    totals = table.agg(F.sum("count"), F.count("*"), end_token_count).first()
    return WordCounts(table, *(total or 0 for total in totals))


def _count_partition_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.Table] = []
    for batch in batches:
        for texts in iter_text_blocks(batch[0]):
            words, counts = pc.value_counts(
                split_lower_case_words(texts).values
            ).flatten()
            buffer.append(pa.table({"word": words, "count": counts}))
            buffer.append(
                pa.table({"word": [END], "count": [len(texts)]}, buffer[0].schema)
            )
            if sum(table.nbytes for table in buffer) > _COUNT_BUFFER_BYTES:
                yield from _merge_partial_counts(buffer)
                buffer = []
    yield from _merge_partial_counts(buffer)


def _merge_partial_counts(partial_counts: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    if partial_counts:
        by_word = pa.concat_tables(partial_counts).group_by("word", use_threads=False)
        merged = by_word.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        yield from merged.select(["word", "count"]).to_batches()


def with_word_scores(
    docs: DataFrame,
    counts: WordCounts,
    max_common_words: int = MAX_COMMON_WORDS,
    hot_threshold: int = HOT_WORD_THRESHOLD,
) -> DataFrame:
    """Replace ``text`` with n_tokens, n_known (in-vocabulary tokens) and base_score.

    The score is the sum over tokens of log10((c + 0.5) / (N + 0.5 * (V + 1))), where c is the
    token's count, N the total token count and V the vocabulary size. A null or empty text has only
    the end token. All rows are preserved, including duplicates, and the new columns overwrite
    existing columns of the same name.

    Up to ``max_common_words`` of the most frequent words of at most 64 bytes are looked up
    map-side. The rest are joined to the counts table. Any of those with a count above
    ``hot_threshold``, such as a long URL in a common footer, are joined separately to avoid skew.
    """
    is_common = _is_common(counts.table, max_common_words)
    common = counts.table.where(is_common).toArrow()
    logs = np.log10(common["count"].to_numpy() / SMOOTHING + 1)
    score_batch = partial(
        _score_common_and_collect_rare, common["word"].combine_chunks(), logs
    )
    packed = pack_row(docs, parts=map_texts(score_batch, _PARTIAL_SCORE_SCHEMA, "text"))
    # Clear the text, and materialise the join key before use so task retries can't change it.
    partial_scores = materialise(
        packed.withColumn("row", F.col("row").withField("text", F.lit("")))
        .select("row", "parts.*")
        .withColumn("key", F.monotonically_increasing_id())
    )
    rare_counts = counts.table.where(~is_common & (F.col("word") != END))
    rare_scores = (
        _join_word_counts(
            partial_scores.select("key", F.inline("rare")), rare_counts, hot_threshold
        )
        .groupBy("key")
        .agg(
            F.sum("n").alias("n_rare"),
            F.sum(F.col("n") * F.log10(F.col("count") / SMOOTHING + 1)).alias(
                "rare_logs"
            ),
        )
    )
    scored = (
        partial_scores.drop("rare")
        .join(rare_scores, "key", "left")
        .fillna(0, ["n_rare", "rare_logs"])
    )
    # Every token gets the out-of-vocabulary score, and known tokens add log10(c / 0.5 + 1).
    oov_score = -math.log10(counts.token_count / SMOOTHING + counts.vocabulary_size + 1)
    end_token_score = math.log10(counts.text_count / SMOOTHING + 1)
    return unpack_row(
        scored,
        n_tokens=F.col("n_tokens"),
        n_known=F.col("n_common") + F.col("n_rare") + min(counts.text_count, 1),
        base_score=F.col("n_tokens") * oov_score
        + F.expr("common_logs + rare_logs")
        + end_token_score,
    ).drop("text")


def _is_common(word_counts: DataFrame, limit: int) -> Column:
    """Match short words above the lowest power-of-two count cutoff that keeps at most ``limit``."""
    is_short = F.octet_length("word").between(1, _MAX_COMMON_WORD_BYTES)
    magnitude = F.ceil(F.log2("count"))
    histogram = dict(word_counts.where(is_short).groupBy(magnitude).count().collect())
    valid_cutoffs = (
        cutoff
        for cutoff in range(65)
        if sum(n for m, n in histogram.items() if m >= cutoff) <= limit
    )
    return is_short & (magnitude >= next(valid_cutoffs))


def _join_word_counts(
    occurrences: DataFrame, word_counts: DataFrame, hot_threshold: int
) -> DataFrame:
    """Inner-join each word occurrence to its ``count``, handling hot keys separately."""
    hot_words = snapshot(word_counts.where(F.col("count") > hot_threshold))
    if hot_words.row_count == 0:
        return occurrences.join(word_counts.hint("merge"), "word")
    cold_matches = join_lookup(occurrences, hot_words, ["word"], "left_anti").join(
        word_counts.hint("merge"), "word"
    )
    return cold_matches.unionByName(
        join_lookup(occurrences, hot_words, ["word"], "inner")
    )


def _score_common_and_collect_rare(
    common: pa.Array, logs: np.ndarray, texts: pa.Array
) -> pa.Array:
    words = split_lower_case_words(texts)
    common_indices = pc.index_in(words.values, common).fill_null(-1).to_numpy()
    is_rare = common_indices < 0
    rare_words, rare_counts = TokenizedTexts(
        words.values.filter(is_rare), words.owner[is_rare], len(texts)
    ).distinct()
    return to_struct_array(
        n_tokens=words.count() + 1,
        n_common=words.count(~is_rare),
        common_logs=words.total(np.append(logs, 0)[common_indices]),
        rare=to_list_array(
            to_struct_array(word=rare_words.values, n=rare_counts.astype(np.int32)),
            rare_words.count(),
        ),
    )
