"""Helpers for building small test corpora. All words and languages are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu", "shi", "ne", "yo", "wa"],
    "el": ["el", "ré", "on", "que", "ai", "eau", "li", "ment"],
    "zu": ["zu", "sch", "ber", "ung", "ei", "ß", "ö", "keit"],
}
# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "row key count rank group place shift offset sequence_id fingerprint leader component matches "
    "digest label score part parts rare host rule verdict token address _salt text_hash shard a.b"
).split()


def prose(seed: int, words: int = 60, language: str = "ka") -> str:
    """Generate sentences of random words, deterministically for a given seed."""
    rng, parts = Random(seed), []
    for position in range(words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        word = word.capitalize() if position == 0 or parts[-1][-2] == "." else word
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0])
    return "".join(parts).strip()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential doc_ids starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def get_preserved_columns(df: DataFrame) -> set[str]:
    """Assert that column names are unique and return the conflicting columns left unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.toArrow().to_pylist()
    return {
        name
        for name in CONFLICTING_COLUMNS
        if rows and all(row.get(name) == "mine" for row in rows)
    }
