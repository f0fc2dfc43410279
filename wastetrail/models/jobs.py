"""Jobs that train, evaluate and publish the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wastetrail.models import (
    profiles,
    retired_class,
    structure,
    transfer_amount,
    transfer_class,
)
from wastetrail.sources.inputs import read_input
from wastetrail.sources.structures import look_up_structures
from wastetrail.standardise.conform import with_generic_class
from wastetrail.storage.workspace import Workspace


def transfer_class_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a transfer classifier on country, substance and sector; score cases from 2017 on."""
    facts = read_input(spark, data_dir, "transfer_facts")
    return transfer_class.train_and_test(facts, Workspace.at(spark, output_dir))


def annual_model_retraining(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the classifier for each year from 2017 to 2019 and compare it with the 2017 model."""
    facts = read_input(spark, data_dir, "transfer_facts")
    return transfer_class.retrain_yearly(facts, Workspace.at(spark, output_dir))


def transfer_amount_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a regression on the log transfer amount and predict it for cases from 2017 on."""
    facts = read_input(spark, data_dir, "transfer_facts")
    return transfer_amount.train_and_test(facts, Workspace.at(spark, output_dir))


def legacy_class_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the modern US landfill classes and impute them for legacy-class records."""
    records = read_input(spark, data_dir, "staged_records")
    return retired_class.train_and_impute(records, Workspace.at(spark, output_dir))


def structure_scenario_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict class distributions from chemical structure, including for unreported chemicals."""
    structures = look_up_structures(read_input(spark, data_dir, "landed_files"))
    records = with_generic_class(
        read_input(spark, data_dir, "staged_records"),
        read_input(spark, data_dir, "class_crosswalk"),
    )
    return structure.train_and_predict(
        structures, records, Workspace.at(spark, output_dir)
    )


def substance_profile_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster substances by their mass distribution across transfer classes."""
    facts = read_input(spark, data_dir, "transfer_facts")
    return profiles.cluster_substances(facts, Workspace.at(spark, output_dir))
