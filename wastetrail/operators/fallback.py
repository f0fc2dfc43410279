"""Label imputation by weighted vote, with hierarchical fallback."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.operators.ranking import top_value_per_key

FallbackLevels = Mapping[int, Sequence[Column | str]]


def vote_with_fallback(
    target_df: DataFrame,
    reference_df: DataFrame,
    grain: Sequence[str],
    levels: FallbackLevels,
    label_col: str,
    weight: Column,
) -> DataFrame:
    """Choose a label for each distinct target ``grain`` by weighted vote of matching reference rows.

    Each level lists the join keys, as string expressions over the grain columns; an empty list
    matches all reference rows. The highest level with a match is used. Within it, a label's score
    is its row count times its total weight, and ties go to the smallest label.

    Returns the grain and ``vote``, a struct of level and label. Unmatched targets are omitted. Both
    sides are first reduced to the grain and the top label is chosen per join key, so targets are
    never joined to individual reference rows.
    """
    level_keys = F.inline(
        F.array(*(_build_level_key(level, exprs) for level, exprs in levels.items()))
    )
    label_counts = reference_df.groupBy(*grain, label_col).agg(
        F.count("*").alias("_rows"), F.sum(weight).alias("_weight")
    )
    top_labels = top_value_per_key(
        label_counts.select(
            level_keys, F.col(label_col).alias("label"), "_rows", "_weight"
        ),
        ["level", "scope"],
        "label",
        score=F.sum("_rows") * F.coalesce(F.sum("_weight"), F.lit(0)),
    )
    target_keys = target_df.select(*grain).distinct().select(*grain, level_keys)
    matched_df = target_keys.join(top_labels, ["level", "scope"])
    return matched_df.groupBy(*grain).agg(
        F.max(F.struct("level", "label")).alias("vote")
    )


def _build_level_key(level: int, key_exprs: Sequence[Column | str]) -> Column:
    join_key = F.array(*key_exprs).cast("array<string>")
    return F.struct(F.lit(level).alias("level"), join_key.alias("scope"))
