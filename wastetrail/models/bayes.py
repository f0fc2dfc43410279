"""A naive Bayes classifier for categorical features, stored as a table of counts.

MLlib's classifiers hold a weight for every feature value on one machine, which doesn't scale to
high-cardinality features such as facility ids. Here training is a single aggregation, scoring uses
joins, and incremental retraining just sums the counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.models.common import collect_classes
from wastetrail.operators.joins import Lookup, join_lookups
from wastetrail.storage.table import Table

# Smoothing strength: each feature value gets this many pseudo-counts, distributed as the prior.
PRIOR_ROWS = 10

_GLOBAL_KEY = ""


@dataclass(frozen=True)
class CountClassifier:
    """A count-based classifier. ``features`` are column names, or feature crosses joined by '+'.

    Single columns are assumed independent. A cross isn't, so it refines their estimate instead:
    the more rows a crossed value has, the closer the result is to its own class distribution.
    """

    features: Sequence[str]
    counts: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label_col: str,
        weight: Column | None = None,
    ) -> CountClassifier:
        """Count labels overall and per feature value. Each row counts as ``weight`` records."""
        names = (_GLOBAL_KEY, *features)
        feature_values = F.array(
            *(F.struct(F.lit(name).alias("feature"), _value(name)) for name in names)
        )
        counts = (
            df.withColumn("_weight", F.lit(1) if weight is None else weight)
            .select(
                F.inline(feature_values), F.col(label_col).alias("label"), "_weight"
            )
            .groupBy("feature", "value", "label")
            .agg(F.sum("_weight").alias("records"))
        )
        return cls(features, counts)

    @classmethod
    def load(cls, table: Table) -> CountClassifier:
        counts = table.read()
        names = (
            counts.where(F.col("feature") != _GLOBAL_KEY)
            .select("feature")
            .distinct()
            .collect()
        )
        return cls(sorted(name for (name,) in names), counts)

    def save(self, table: Table) -> CountClassifier:
        """Overwrite the table with this model's counts and return a model backed by the table."""
        table.replace(self.counts)
        return CountClassifier(self.features, table.read())

    def plus(self, other: CountClassifier) -> CountClassifier:
        """Merge two models by summing counts, equivalent to fitting on both training sets."""
        grouped = self.counts.unionByName(other.counts).groupBy(
            "feature", "value", "label"
        )
        return CountClassifier(
            self.features, grouped.agg(F.sum("records").alias("records"))
        )

    @cached_property
    def priors(self) -> dict[str, float]:
        """The prior probability of each class, keyed by class name."""
        global_counts = self.counts.where(F.col("feature") == _GLOBAL_KEY).select(
            "label", "records"
        )
        class_counts = dict(collect_classes(global_counts))
        return {
            label: count / sum(class_counts.values())
            for label, count in class_counts.items()
        }

    @property
    def most_frequent(self) -> str | None:
        """The majority class, used as the baseline prediction."""
        return max(self.priors, key=self.priors.get, default=None)

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities``, a map keyed by trained class. Unseen values have no effect."""
        if not self.priors:
            return df.withColumn(
                "probabilities", F.create_map().cast("map<string,double>")
            )
        features = sorted(self.features, key=lambda name: name.count("+"))
        join_keys = {f"_value_{index}": name for index, name in enumerate(features)}
        scored = join_lookups(
            df.withColumns({key: _value(name) for key, name in join_keys.items()}),
            *(self._lookup(name, key) for key, name in join_keys.items()),
        )
        priors = {
            f"_share_{index}": prior for index, prior in enumerate(self.priors.values())
        }
        scored = scored.withColumns(
            {prob_col: F.lit(prior) for prob_col, prior in priors.items()}
        )
        for key, name in join_keys.items():
            scored = _apply_bayes_update(
                scored, priors, f"{key}_counts", refines="+" in name
            )
        probabilities = F.map_from_arrays(F.lit(list(self.priors)), F.array(*priors))
        return scored.select(*df.columns, probabilities.alias("probabilities"))

    def with_prediction(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the most probable class as ``output_col``; null if there were no training rows."""
        predicted = self.with_probabilities(df).withColumn(
            output_col, most_probable_class()
        )
        return predicted.drop("probabilities")

    def _lookup(self, feature: str, join_key: str) -> Lookup:
        """Build a lookup from feature value to per-class counts, in the same order as the priors."""
        by_value = self.counts.where(F.col("feature") == feature).groupBy(
            F.col("value").alias(join_key)
        )
        counts_by_class = F.map_from_entries(
            F.collect_list(F.struct("label", "records"))
        )
        counts = F.transform(
            F.lit(list(self.priors)), lambda label: F.try_element_at("seen", label)
        )
        lookup_df = by_value.agg(counts_by_class.alias("seen")).select(
            join_key, counts.alias(f"{join_key}_counts")
        )
        return Lookup(lookup_df, [join_key])


def most_probable_class() -> Column:
    """Return the argmax of the ``probabilities`` column; ties go to the name that sorts first."""
    sort_keys = "transform(map_entries(probabilities), entry -> struct(-entry.value, entry.key))"
    return F.expr(f"array_min({sort_keys}).key")


def _apply_bayes_update(
    df: DataFrame, priors: Mapping[str, float], counts_col: str, refines: bool
) -> DataFrame:
    """Update the class probability columns named in ``priors`` with one feature's counts."""
    scores = {}
    for index, (prob_col, prior) in enumerate(priors.items()):
        scaled_count = f"coalesce({counts_col}[{index}], 0) / {PRIOR_ROWS}"
        scores[prob_col] = (
            f"{prob_col} + {scaled_count}"
            if refines
            else f"{prob_col} * (1 + {scaled_count} / {prior}D)"
        )
    with_total = df.withColumn("_all_odds", F.expr(" + ".join(scores.values())))
    return with_total.withColumns(
        {prob_col: F.expr(f"({scores[prob_col]}) / _all_odds") for prob_col in scores}
    )


def _value(feature: str) -> Column:
    """Encode a feature's value as a string, length-prefixing each part to prevent collisions."""
    columns = feature.split("+") if feature else []
    parts = [
        f"coalesce(length(string({name})) || ':' || {name}, '-')" for name in columns
    ]
    return F.expr(f"concat({', '.join(parts)}) AS value")
