"""Manage a job's output folder and track run progress within it."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wastetrail.operators.reshape import union_by_name
from wastetrail.parallel import run_in_parallel
from wastetrail.storage.files import HadoopFolder
from wastetrail.storage.scratch import get_unique_folder_path, scratch_scope
from wastetrail.storage.table import Table

log = logging.getLogger(__name__)

QUARANTINE_FOLDER = "quarantine"


@dataclass(frozen=True)
class Workspace:
    """Named tables under one root folder."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Workspace:
        """Return the workspace at ``root``, defaulting to a new one in the shared folder."""
        root = root.rstrip("/") if root else get_unique_folder_path(spark, "output")
        log.info("workspace: %s", root)
        return cls(spark, root)

    def child(self, name: str) -> Workspace:
        return Workspace(self.spark, f"{self.root}/{name}")

    def table(
        self, name: str, partition_by: Sequence[str] = (), **options: Any
    ) -> Table:
        """Return the named table, which may not exist yet. ``options`` are passed to ``Table``."""
        return Table(self.spark, f"{self.root}/{name}", partition_by, **options)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def quarantine(self) -> DataFrame:
        """Return the union of the rows quarantined so far by all stages in this workspace."""
        stages = HadoopFolder(self.spark, self.root).names_in(QUARANTINE_FOLDER)
        if not stages:
            raise FileNotFoundError(
                f"no stage has written a quarantine under {self.root}"
            )
        return union_by_name(
            self.read(f"{QUARANTINE_FOLDER}/{stage}") for stage in stages
        )

    def publish(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **options: Any,
    ) -> DataFrame:
        """Overwrite a table with ``rows`` and read it back."""
        table = self.table(name, partition_by, **options)
        table.replace(rows)
        return table.read()

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish several tables in parallel and read them back."""
        writes = (partial(self.publish, name, rows) for name, rows in tables.items())
        return dict(zip(tables, run_in_parallel(self.spark, *writes)))


@dataclass(frozen=True)
class StageOutput:
    """The output of a stage: its main table, its quarantined rows and any side tables."""

    name: str
    rows: DataFrame
    quarantine: DataFrame
    partition_by: Sequence[str] = ()
    rebalance: bool = True
    side_tables: Mapping[str, DataFrame] = field(default_factory=dict)

    def publish(self, workspace: Workspace) -> DataFrame:
        """Overwrite all of the stage's tables and read back the main one."""
        extra_tables = {
            f"{QUARANTINE_FOLDER}/{self.name}": self.quarantine,
            **self.side_tables,
        }
        write_options = {"partition_by": self.partition_by, "rebalance": self.rebalance}
        published_df, _ = run_in_parallel(
            workspace.spark,
            lambda: workspace.publish(self.name, self.rows, **write_options),
            lambda: workspace.publish_all(extra_tables),
        )
        return published_df


@dataclass(frozen=True)
class Run:
    """A resumable pipeline run. Restarting with the same run id skips completed steps."""

    workspace: Workspace
    run_id: str

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None = None, run_id: str | None = None
    ) -> Run:
        """Resume ``run_id`` in the workspace at ``root``, or start a new run."""
        return cls(Workspace.at(spark, root), run_id or uuid4().hex)

    def child(self, name: str) -> Run:
        """Return a run with the same id in a child workspace."""
        return Run(self.workspace.child(name), self.run_id)

    def step(self, name: str, action: Callable[[], object]) -> None:
        """Run ``action`` unless this run has already completed it, then delete its scratch tables.

        The action must publish its results and be idempotent.
        """
        markers = HadoopFolder(
            self.workspace.spark, f"{self.workspace.root}/_runs/{self.run_id}"
        )
        if markers.exists(name):
            log.info("run %s: %s is already finished", self.run_id, name)
            return
        log.info("run %s: starting %s", self.run_id, name)
        with scratch_scope(self.workspace.spark):
            action()
        markers.create_text(name, "finished\n")

    def steps(self, actions: Mapping[str, Callable[[], object]]) -> None:
        """Run independent steps in parallel. A failed step does not stop the others."""
        run_in_parallel(
            self.workspace.spark,
            *(partial(self.step, *step) for step in actions.items()),
        )
