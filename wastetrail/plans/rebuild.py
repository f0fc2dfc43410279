"""End-to-end pipeline from downloads to figures. Each stage reads the previous stage's output."""

from __future__ import annotations

from collections.abc import Collection

from wastetrail.configuration import DEFAULTS, Configuration
from wastetrail.figures.datasets import publish_figures
from wastetrail.plans.extract import read_extracted_reports, run_extract
from wastetrail.plans.transform import run_transform
from wastetrail.sources.inputs import CodeLists, read_input
from wastetrail.storage.workspace import Run
from wastetrail.warehouse import export
from wastetrail.warehouse.load import load_tables, publish_load_report
from wastetrail.warehouse.model import TABLES
from wastetrail.warehouse.stores import ParquetStore, Store

STAGES = ("extract", "transform", "load", "export", "figures")


def run_stages(
    data_dir: str,
    run: Run,
    stages: Collection[str] = STAGES,
    store: Store | None = None,
    configuration: Configuration = DEFAULTS,
) -> None:
    """Run the selected stages in pipeline order, overwriting their previous output.

    Only extract (downloads) and transform (code lists) read from ``data_dir``. All other inputs
    come from the run's workspace and the store, so any stage can run on its own.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(f"there is no stage {', '.join(sorted(unknown_stages))}")
    workspace = run.workspace
    spark = run.workspace.spark
    store = store or ParquetStore.within(workspace)
    if "extract" in stages:
        run_extract(read_input(spark, data_dir, "landed_files"), run, configuration)
    if "transform" in stages:
        code_lists = CodeLists.read(spark, data_dir)
        run_transform(read_extracted_reports(workspace), code_lists, run, configuration)
    post_load_steps = {}
    if "load" in stages:
        tables = {table: workspace.read(table) for table in TABLES}
        run.step("load", lambda: load_tables(tables, store, workspace))
        post_load_steps["report"] = lambda: publish_load_report(
            tables, store, workspace
        )
    if "export" in stages:
        post_load_steps["export"] = lambda: export.export_facts(store, workspace)
    run.steps(post_load_steps)
    if "figures" in stages:
        run.step(
            "figures",
            lambda: publish_figures(workspace.read(export.EXPORT_TABLE), workspace),
        )
