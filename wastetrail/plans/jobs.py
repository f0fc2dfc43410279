"""Jobs that run whole stages. Pass the ``output_dir`` and ``run_id`` of a stopped run to resume."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wastetrail.configuration import DEFAULTS, Configuration, read_configuration
from wastetrail.figures.datasets import read_published_points
from wastetrail.plans import comparisons, extract, rebuild, transform
from wastetrail.sources.inputs import CodeLists, RegisterReports, read_input
from wastetrail.storage.workspace import Run
from wastetrail.warehouse import export, load
from wastetrail.warehouse.model import FACT_TABLE
from wastetrail.warehouse.refresh import DELIVERY_START
from wastetrail.warehouse.stores import Store

PROPOSED_CONFIGURATION = Path(__file__).with_name("proposed_configuration.toml")

# The output table to return for each stage that precedes the figures stage.
_STAGE_OUTPUT_TABLES = {
    "extract": extract.MANIFEST,
    "transform": FACT_TABLE,
    "load": load.REPORT_TABLE,
    "export": export.EXPORT_TABLE,
}


def extract_all_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    configuration: Configuration = DEFAULTS,
) -> DataFrame:
    """Publish the raw tables of all three registers and return the request manifest."""
    run = Run.at(spark, output_dir, run_id)
    rebuild.run_stages(data_dir, run, ["extract"], configuration=configuration)
    return run.workspace.read(extract.MANIFEST)


def transform_all_registers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    configuration: Configuration = DEFAULTS,
) -> DataFrame:
    """Transform all raw reports into the 14 normalised tables and return the transfer records."""
    run = Run.at(spark, output_dir, run_id)
    reports = RegisterReports.read(spark, data_dir)
    code_lists = CodeLists.read(spark, data_dir)
    transform.run_transform(reports, code_lists, run, configuration)
    return run.workspace.read(FACT_TABLE)


def full_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    store: Store | None = None,
    configuration: Configuration = DEFAULTS,
) -> DataFrame:
    """Run all stages from extract through export and return the denormalised fact table."""
    run = Run.at(spark, output_dir, run_id)
    rebuild.run_stages(
        data_dir, run, set(rebuild.STAGES) - {"figures"}, store, configuration
    )
    return run.workspace.read(export.EXPORT_TABLE)


def downloads_to_figures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    store: Store | None = None,
    configuration: Configuration = DEFAULTS,
    stages: Collection[str] = rebuild.STAGES,
) -> DataFrame:
    """Build the figure datasets from the landed downloads and return their data points.

    If ``stages`` is a subset, the first stage starts from the existing data in ``output_dir``, and
    the output of the last stage is returned.
    """
    run = Run.at(spark, output_dir, run_id)
    rebuild.run_stages(data_dir, run, stages, store, configuration)
    if "figures" in stages:
        return read_published_points(run.workspace)
    return run.workspace.read(
        _STAGE_OUTPUT_TABLES[max(stages, key=rebuild.STAGES.index)]
    )


def configuration_change_impact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    configuration: Configuration | None = None,
) -> DataFrame:
    """Report how revised layouts, unit factors and scores would change the harmonised records.

    ``configuration`` defaults to the one in proposed_configuration.toml.
    """
    revised_config = configuration or read_configuration(PROPOSED_CONFIGURATION)
    return comparisons.compare_configurations(
        read_input(spark, data_dir, "landed_files"),
        read_input(spark, data_dir, "substance_registry"),
        read_input(spark, data_dir, "sector_concordance"),
        {"default": DEFAULTS, "revised": revised_config},
        Run.at(spark, output_dir, run_id),
    )


def delivery_restatements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    delivery_start: datetime = DELIVERY_START,
) -> DataFrame:
    """Publish the records that a delivery adds or removes, including those of earlier years."""
    run = Run.at(spark, output_dir, run_id)
    changes_df = comparisons.compare_releases(
        RegisterReports.read(spark, data_dir),
        read_input(spark, data_dir, "substance_registry"),
        read_input(spark, data_dir, "sector_concordance"),
        delivery_start,
        run,
    )
    return run.workspace.publish("record_changes", changes_df)
