"""Prediction of a chemical's transfer class distribution from its structure alone."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.models.common import collect_classes, save_pipeline
from wastetrail.operators.screening import all_not_null
from wastetrail.storage.scratch import materialise
from wastetrail.storage.workspace import Workspace

MODEL = "models/structure_scenario"

# Shares based on few records are noisy, so a chemical with this many gets a training weight of 0.5.
HALF_WEIGHT_RECORDS = 20

# Tokenises a SMILES string into fragments: a side group, a bracketed atom, an atom with its
# trailing ring closures, or a bond.
_SMILES_FRAGMENT_PATTERN = r"\([^()]{1,8}\)|\[[^\]]*\]|(?:Cl|Br|[A-Za-z])[0-9]*|[^()]"

_LABEL_COLUMN = "generic_transfer_class_id"


def train_and_predict(
    structures: DataFrame, records: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each chemical's observed and predicted share of every generic class.

    Reported chemicals are split by CAS check digit, which is independent of structure: 0 to 2 form
    the test set and the rest the training set. Unreported chemicals get the role 'new'. Publishes
    the model and its mean absolute error against a baseline of the training set's mean shares.
    """
    chemicals = materialise(_with_observed_shares(structures, records))
    observed = chemicals.select(
        "*", F.explode("observed").alias(_LABEL_COLUMN, "share")
    )
    is_training = F.col("role") == "train"
    training_share_sum = F.sum(F.when(is_training, F.col("share")).otherwise(0.0))
    class_weights = dict(
        collect_classes(observed.groupBy(_LABEL_COLUMN).agg(training_share_sum))
    )
    total = sum(class_weights.values())
    mean_shares = [
        weight / total if total else 1 / len(class_weights)
        for weight in class_weights.values()
    ]
    baseline = F.map_from_arrays(F.lit(list(class_weights)), F.lit(mean_shares)).cast(
        "map<string,double>"
    )
    if sum(weight > 0 for weight in class_weights.values()) > 1:
        model = _fit(observed.where(is_training))
        save_pipeline(model, workspace, MODEL)
        predicted = with_predicted_shares(chemicals, model)
    else:
        predicted = chemicals.withColumn("predicted", baseline)

    def get_class_share(map_col: str) -> Column:
        return F.coalesce(F.try_element_at(map_col, _LABEL_COLUMN), F.lit(0.0))

    shares = predicted.select(
        "*", F.explode(baseline).alias(_LABEL_COLUMN, "mean_share")
    ).select(
        "cas_number",
        _LABEL_COLUMN,
        "role",
        F.when(all_not_null("observed"), get_class_share("observed")).alias(
            "observed_share"
        ),
        get_class_share("predicted").alias("predicted_share"),
        "mean_share",
    )
    report = shares.where("role = 'test'").selectExpr(
        "count(DISTINCT cas_number) AS test_chemicals",
        "avg(abs(predicted_share - observed_share)) AS error",
        "avg(abs(mean_share - observed_share)) AS baseline_error",
    )
    workspace.publish(f"{MODEL}_report", report)
    return shares.drop("mean_share")


def with_predicted_shares(chemicals: DataFrame, model: PipelineModel) -> DataFrame:
    """Score the ``smiles`` column and add ``predicted``, a map of trained class to share."""
    shares = F.map_from_arrays(
        F.lit(model.stages[0].labels), vector_to_array("probability")
    )
    scored = PipelineModel(model.stages[1:]).transform(chemicals)
    return scored.select(*chemicals.columns, shares.alias("predicted"))


def _with_observed_shares(structures: DataFrame, records: DataFrame) -> DataFrame:
    counts = (
        records.where(all_not_null("cas_number", _LABEL_COLUMN))
        .groupBy("cas_number", _LABEL_COLUMN)
        .count()
    )
    counts_by_chemical = counts.groupBy("cas_number").agg(
        F.map_from_entries(F.collect_list(F.struct(_LABEL_COLUMN, "count"))).alias(
            "counts"
        ),
        F.sum("count").alias("total"),
    )
    role = (
        F.when(F.col("total").isNull(), "new")
        .when(F.col("cas_number").rlike(r"[012]\z"), "test")
        .otherwise("train")
    )
    shares = F.transform_values("counts", lambda _, count: count / F.col("total"))
    return (
        structures.where(all_not_null("smiles"))
        .join(counts_by_chemical, "cas_number", "left")
        .select(
            "cas_number",
            "smiles",
            "total",
            role.alias("role"),
            shares.alias("observed"),
        )
    )


def _fit(shares: DataFrame) -> PipelineModel:
    """Fit a softmax regression on fragment frequencies, weighting each chemical at most 1."""
    chemical_weight = F.col("total") / (F.col("total") + HALF_WEIGHT_RECORDS)
    stages = [
        StringIndexer(
            inputCol=_LABEL_COLUMN, outputCol="label", stringOrderType="alphabetAsc"
        ),
        RegexTokenizer(
            inputCol="smiles",
            outputCol="fragments",
            pattern=_SMILES_FRAGMENT_PATTERN,
            gaps=False,
            toLowercase=False,
        ),
        HashingTF(
            inputCol="fragments", outputCol="fragment_counts", numFeatures=1 << 10
        ),
        Normalizer(inputCol="fragment_counts", outputCol="features", p=1.0),
        LogisticRegression(
            family="multinomial", weightCol="weight", regParam=0.02, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(
        shares.withColumn("weight", F.col("share") * chemical_weight)
    )
