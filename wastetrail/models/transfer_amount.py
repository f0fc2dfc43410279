"""Ridge regression for estimating unknown transfer amounts."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.facts import (
    AMOUNT,
    CLASS,
    SECTOR,
    SUBSTANCE,
    YEAR,
    filter_positive_amounts,
)
from wastetrail.functions.numbers import weighted_mean
from wastetrail.models.common import FIRST_TEST_YEAR, save_pipeline
from wastetrail.storage.scratch import materialise
from wastetrail.storage.workspace import Workspace

MODEL = "models/transfer_amount"

# L2 regularisation strength: each coefficient is shrunk as if by this many rows with zero effect.
SHRINKAGE_ROWS = 4

_CASE_KEYS = ["country", SUBSTANCE, SECTOR, CLASS]
_PREDICTION_COLUMN = "predicted_ln_kg"


def train_and_test(
    facts: DataFrame, workspace: Workspace, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Fit an additive model of the log amount on the earlier years, and predict the later cases.

    Least squares on per-case means, weighted by row count, is equivalent to least squares on the
    raw rows, so the facts are scanned once and the fit runs on the aggregates. Publishes the model
    and its RMSE against a baseline that always predicts the training mean.
    """
    cases = materialise(
        filter_positive_amounts(facts, *_CASE_KEYS)
        .groupBy((F.col(YEAR) >= first_test_year).alias("is_test"), *_CASE_KEYS)
        .agg(
            F.count("*").alias("records"),
            F.avg(F.ln(AMOUNT)).alias("ln_kg"),
            F.var_pop(F.ln(AMOUNT)).alias("variance"),
        )
    )
    train_df = cases.where("NOT is_test")
    test_df = cases.where("is_test")
    record_count, train_mean = train_df.agg(
        F.sum("records"), weighted_mean("ln_kg", "records")
    ).first()
    baseline = F.lit(train_mean).cast("double")
    if record_count:
        model = _fit(train_df, record_count)
        save_pipeline(model, workspace, MODEL)
        predicted = model.transform(test_df)
    else:
        predicted = test_df.withColumn(_PREDICTION_COLUMN, baseline)
    report = predicted.agg(
        F.sum("records").alias("test_records"),
        _root_mean_squared_error(F.col(_PREDICTION_COLUMN)).alias("error"),
        _root_mean_squared_error(baseline).alias("baseline_error"),
    )
    workspace.publish(f"{MODEL}_report", report)
    return predicted.select(
        *_CASE_KEYS, F.col("records").alias("test_records"), _PREDICTION_COLUMN
    )


def _fit(train_df: DataFrame, record_count: int) -> PipelineModel:
    hasher = FeatureHasher(
        inputCols=_CASE_KEYS, outputCol="features", numFeatures=1 << 15
    )
    ridge = LinearRegression(
        labelCol="ln_kg",
        weightCol="records",
        predictionCol=_PREDICTION_COLUMN,
        regParam=SHRINKAGE_ROWS / record_count,
        standardization=False,
        solver="l-bfgs",
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, ridge]).fit(train_df)


def _root_mean_squared_error(prediction: Column) -> Column:
    """Compute row-level RMSE from aggregates: a case's MSE is its variance plus squared bias."""
    return F.sqrt(
        weighted_mean(F.col("variance") + (prediction - F.col("ln_kg")) ** 2, "records")
    )
