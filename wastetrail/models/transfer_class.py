"""Predict the transfer class of a substance from its sector and country."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.facts import CLASS, SECTOR, SUBSTANCE, YEAR, filter_complete_facts
from wastetrail.models.bayes import CountClassifier, most_probable_class
from wastetrail.models.common import FIRST_TEST_YEAR, build_accuracy_report
from wastetrail.operators.reshape import union_by_name
from wastetrail.parallel import run_in_parallel
from wastetrail.storage.scratch import materialise
from wastetrail.storage.table import Table
from wastetrail.storage.workspace import Workspace

MODEL = "models/transfer_class"
RETRAINING_YEARS = (2017, 2018, 2019)

_CASE_KEYS = ["country", SUBSTANCE, SECTOR]
_FEATURES = (*_CASE_KEYS, "+".join(_CASE_KEYS))


def train_and_test(
    facts: DataFrame, workspace: Workspace, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Train on years before ``first_test_year`` and return class probabilities for each test case.

    Also publishes the model and a report comparing its accuracy with a majority-class baseline.
    """
    is_test = F.col(YEAR) >= first_test_year
    complete_df = filter_complete_facts(facts)
    model = _fit(_count_records(complete_df.where(~is_test))).save(
        workspace.table(MODEL)
    )
    observed = F.map_from_entries(F.collect_list(F.struct(CLASS, "records")))
    test_df = (
        _count_records(complete_df.where(is_test))
        .groupBy(*_CASE_KEYS)
        .agg(observed.alias("observed"))
    )
    scored_df = materialise(model.with_probabilities(test_df))

    eval_df = scored_df.select(
        most_probable_class().alias("guess"), F.explode("observed")
    )
    predictions = {
        "accuracy": F.col("guess"),
        "baseline_accuracy": F.lit(model.most_frequent),
    }
    workspace.publish(
        f"{MODEL}_report",
        build_accuracy_report(eval_df, "key", predictions, F.col("value")),
    )

    test_records = F.coalesce(F.try_element_at("observed", CLASS), F.lit(0))
    return scored_df.select(
        "*", F.explode("probabilities").alias(CLASS, "probability")
    ).select(*_CASE_KEYS, CLASS, test_records.alias("test_records"), "probability")


def retrain_yearly(
    facts: DataFrame, workspace: Workspace, years: Sequence[int] = RETRAINING_YEARS
) -> DataFrame:
    """Predict each year with both a model retrained on all earlier years and the initial model.

    Retraining is incremental: each version adds the new years' counts to the previous version.
    Publishes every version and the yearly accuracy of the retrained (fresh) and initial (stale)
    models. ``years`` must be in ascending order.
    """
    year_col = F.col(YEAR)
    counts_df = materialise(
        _count_records(filter_complete_facts(facts).where(year_col <= years[-1]), YEAR)
    )
    models = {
        years[0]: _fit(counts_df.where(year_col < years[0])).save(
            _get_model_table(workspace, years[0])
        )
    }
    for prev_year, year in pairwise(years):
        delta_model = _fit(counts_df.where(year_col.between(prev_year, year - 1)))
        models[year] = (
            models[prev_year].plus(delta_model).save(_get_model_table(workspace, year))
        )

    def predict(year: int, model: CountClassifier) -> DataFrame:
        year_df = model.with_prediction(
            counts_df.where(year_col == year), "fresh_class"
        )
        return year_df.withColumn("baseline", F.lit(model.most_frequent).cast("string"))

    fresh_df = union_by_name(
        run_in_parallel(
            workspace.spark, *(partial(predict, *m) for m in models.items())
        )
    )
    predicted_df = materialise(
        models[years[0]].with_prediction(fresh_df, "stale_class")
    )
    predictions = {
        "fresh_accuracy": F.col("fresh_class"),
        "stale_accuracy": F.col("stale_class"),
        "baseline_accuracy": F.col("baseline"),
    }
    report_df = build_accuracy_report(
        predicted_df, CLASS, predictions, F.col("records"), by=[YEAR]
    )
    workspace.publish(f"{MODEL}_yearly_report", report_df)
    return predicted_df.drop("baseline")


def _get_model_table(workspace: Workspace, year: int) -> Table:
    return workspace.table(f"{MODEL}_{year}")


def _count_records(facts: DataFrame, *extra_keys: str) -> DataFrame:
    return facts.groupBy(*extra_keys, *_CASE_KEYS, CLASS).agg(
        F.count("*").alias("records")
    )


def _fit(counts_df: DataFrame) -> CountClassifier:
    return CountClassifier.fit(counts_df, _FEATURES, CLASS, weight=F.col("records"))
