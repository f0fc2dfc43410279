"""Model-based imputation of modern classes for legacy US records, an alternative to fixed rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.harmonise.legacy_class import (
    FIRST_HOLDOUT_YEAR,
    filter_modern_records,
    filter_legacy_records,
)
from wastetrail.models.bayes import CountClassifier
from wastetrail.models.common import build_accuracy_report
from wastetrail.operators.reshape import union_with_source_tag
from wastetrail.operators.screening import all_not_null
from wastetrail.storage.workspace import Workspace

MODEL_NAME = "models/retired_class"

_LABEL_COLUMN = "national_transfer_class_name"
_FEATURES = ("national_facility_id", "national_sector_code", "national_substance_id")


def train_and_impute(
    records: DataFrame, workspace: Workspace, first_test_year: int = FIRST_HOLDOUT_YEAR
) -> DataFrame:
    """Train on earlier modern records, evaluate on later ones, and impute the legacy records.

    Publishes the model, its predictions and its accuracy against a majority-class baseline.
    """
    modern = filter_modern_records(records)
    is_test = F.col("reporting_year") >= first_test_year
    model = CountClassifier.fit(modern.where(~is_test), _FEATURES, _LABEL_COLUMN)
    model = model.save(workspace.table(MODEL_NAME))
    records_by_role = {
        "test": modern.where(is_test).withColumn("true_class", F.col(_LABEL_COLUMN)),
        "impute": filter_legacy_records(records).where(
            all_not_null("national_sector_code")
        ),
    }
    to_score = union_with_source_tag(records_by_role, "role").select(
        "line_id", "role", "true_class", *_FEATURES
    )
    predicted = workspace.publish(
        f"{MODEL_NAME}_predictions",
        model.with_prediction(to_score, "predicted_class").drop(*_FEATURES),
    )
    baseline = F.lit(model.most_frequent)
    prediction_cols = {
        "accuracy": F.col("predicted_class"),
        "baseline_accuracy": baseline,
    }
    report = build_accuracy_report(
        predicted.where("role = 'test'"), "true_class", prediction_cols, F.lit(1)
    )
    workspace.publish(f"{MODEL_NAME}_report", report)
    return predicted
