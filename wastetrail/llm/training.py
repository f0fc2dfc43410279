"""Fold assignment, label deduplication and sampling for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.llm.batches import sanitise_text
from wastetrail.operators.joins import with_group_aggregates
from wastetrail.storage.scratch import materialise

NUM_FOLDS = 5


def in_fold(fold: int, id_col: str = "doc_id") -> Column:
    """Test whether the id string's CRC-32 modulo ``NUM_FOLDS`` is ``fold``; null for a null id."""
    return F.crc32(F.col(id_col).cast("string")) % NUM_FOLDS == fold


def deduplicate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the maximum ``label`` for each ``doc_id``, dropping rows where either is null."""
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def balanced_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` labelled texts, roughly balanced across labels.

    ``labels`` must have non-null ``doc_id`` and ``label`` columns. Sampling uses a hash of the id,
    so it is independent of partitioning, and only the sampled texts are shuffled. Rare labels keep
    all their rows. Returns doc_id, text, label, ``draw`` (a pseudo-random sort key) and
    ``population`` (the number of rows with that label in ``labels``), deduplicated by doc_id.
    """
    with_counts = with_group_aggregates(
        labels, ["label"], F.count("*").alias("population")
    )
    uniform = F.xxhash64("doc_id") / 2.0**64 + 0.5
    sampled = with_counts.withColumn("draw", uniform * F.col("population"))
    # Pre-filter to about 2 * max_rows per label, so the sort stays small at any input size.
    sampled = sampled.where(F.col("draw") <= 2 * max_rows)
    sampled = sampled.orderBy("draw", "doc_id", "label").limit(max_rows)
    texts = docs.select("doc_id", sanitise_text("text").alias("text"))
    example = F.struct("label", "draw", "population", "text")
    by_doc = texts.join(F.broadcast(sampled), "doc_id").groupBy("doc_id")
    return materialise(
        by_doc.agg(F.min(example).alias("example")).select("doc_id", "example.*")
    )
