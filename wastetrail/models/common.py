"""Shared model utilities: class collection, pipeline persistence and accuracy reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wastetrail.functions.numbers import weighted_mean
from wastetrail.storage.files import HadoopFolder
from wastetrail.storage.workspace import Workspace

FIRST_TEST_YEAR = 2017

_SUCCESS_MARKER = "_SUCCESS"


def collect_classes(classes: DataFrame) -> list[Row]:
    """Collect one row per transfer class, sorted. Safe because classes are a small code list."""
    return sorted(classes.collect())


def save_pipeline(model: PipelineModel, workspace: Workspace, name: str) -> None:
    """Save an MLlib model as the next version under ``name``, then write a success marker."""
    folder = HadoopFolder(workspace.spark, workspace.root)
    version = max(map(int, folder.names_in(name)), default=0) + 1
    model.save(f"{workspace.root}/{name}/{version:06d}")
    folder.create_text(f"{name}/{version:06d}/{_SUCCESS_MARKER}", "")


def load_pipeline(workspace: Workspace, name: str) -> PipelineModel:
    """Load the latest version of an MLlib model that has a success marker."""
    folder = HadoopFolder(workspace.spark, workspace.root)
    for version in reversed(folder.names_in(name)):
        if folder.exists(f"{name}/{version}/{_SUCCESS_MARKER}"):
            return PipelineModel.load(f"{workspace.root}/{name}/{version}")
    raise FileNotFoundError(f"no model is saved at {workspace.root}/{name}")


def build_accuracy_report(
    df: DataFrame,
    label_col: str,
    predictions: Mapping[str, Column],
    weight: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the number of test records and the weighted accuracy of each named prediction."""
    accuracies = [
        weighted_mean(
            prediction.eqNullSafe(F.col(label_col)).cast("int"), weight
        ).alias(name)
        for name, prediction in predictions.items()
    ]
    return df.groupBy(*by).agg(F.sum(weight).alias("test_records"), *accuracies)
