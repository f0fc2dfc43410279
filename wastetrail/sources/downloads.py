"""Helpers for filtering, deduplicating and repartitioning landed downloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wastetrail.operators.joins import broadcast_if_small
from wastetrail.operators.ranking import last_per_key
from wastetrail.storage.scratch import snapshot

HTTP_OK = 200
HTTP_NOT_FOUND = 404

REQUEST_KEY_COLUMNS = ("source", "request_key")
ATTEMPT_ORDER = ("fetched_at", "file_id")

RECORDS_PER_BLOCK = 20_000


def url_file_name() -> Column:
    """Return the file name (last path segment) of the request URL."""
    return F.substring_index("request_key", "/", -1)


def filter_successful_attempts(landed: DataFrame, *sources: str) -> DataFrame:
    """Return the download attempts for the given sources that have HTTP status 200."""
    return landed.where(
        F.col("source").isin(*sources) & (F.col("http_status") == HTTP_OK)
    )


def get_latest_attempts(attempts: DataFrame) -> DataFrame:
    """Return the fetch time and file id of the latest attempt per request, without its content."""
    return last_per_key(
        attempts.select(*REQUEST_KEY_COLUMNS, *ATTEMPT_ORDER),
        REQUEST_KEY_COLUMNS,
        ATTEMPT_ORDER,
    )


def get_latest_downloads(landed: DataFrame, *sources: str) -> DataFrame:
    """Return the latest successful download per request, ranking without reading the content."""
    attempts = filter_successful_attempts(landed, *sources)
    latest_file_ids = snapshot(get_latest_attempts(attempts).select("file_id"))
    return attempts.join(broadcast_if_small(latest_file_ids), "file_id", "left_semi")


def repartition_in_blocks(
    records: DataFrame, index_column: str, *key_columns: str
) -> DataFrame:
    """Repartition a download's records in blocks so that their fields are parsed in parallel.

    The single task that reads a download then only has to split it into records. Spark sizes the
    partitions by bytes and co-locates the rows of a block that share the same ``key_columns``.
    """
    blocks = records.withColumn(
        "_block", F.expr(f"{index_column} DIV {RECORDS_PER_BLOCK}")
    )
    return blocks.hint("rebalance", *key_columns, "_block").drop("_block")


def ingest_folder(
    spark: SparkSession, path: str, source: str, pattern: str = "*"
) -> DataFrame:
    """Read the files in a folder as successful downloads with the ``landed_files`` schema."""
    files = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.lit(source).alias("source"),
        F.col("path").alias("request_key"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(HTTP_OK).alias("http_status"),
        "content",
    )
