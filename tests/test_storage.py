"""Tests for published tables, resumable runs and shared scratch storage."""

from itertools import count
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    SimulatedInterruption,
    create_df,
    collect_rows,
    stopped_before_publishing,
    collect_values,
)
from wastetrail.parallel import run_in_parallel
from wastetrail.storage import scratch
from wastetrail.storage.files import HadoopFolder
from wastetrail.storage.workspace import Run

SCHEMA = "v int, k string, year int"


def list_data_files(path):
    return {file.name for file in Path(path).rglob("part-*")}


def test_readers_see_only_latest_version_and_old_files_are_retained(spark, workspace):
    table = workspace.table("t")
    assert not table.exists()
    table.replace(spark.range(3))
    old_files = list_data_files(table.path)
    table.replace(spark.range(5, 7))
    table.append(spark.range(7, 8))
    assert (
        collect_rows(table.read())
        == collect_rows(spark.read.parquet(table.path))
        == [(5,), (6,), (7,)]
    )
    assert pq.read_table(table.path).num_rows == 3 and not old_files & list_data_files(
        table.path
    )
    table.drop()
    assert not table.exists() and not Path(table.path).exists()
    assert old_files < list_data_files(workspace.root)
    with pytest.raises(FileNotFoundError):
        table.read()


def test_publish_refuses_to_overwrite_non_table_folder(spark, workspace):
    Path(workspace.root, "t").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        workspace.publish("t", spark.range(1))


@pytest.mark.parametrize("renames_done", [0, 1])
def test_commit_interrupted_between_renames_is_rolled_forward(
    spark, workspace, renames_done
):
    table = workspace.table("t", ["year"])
    original_rename = HadoopFolder.rename_once
    call_counter = count()
    table.replace(create_df(spark, SCHEMA, [(1, "old", 1), (2, "kept", 2)]))

    def failing_rename(*args):
        if next(call_counter) == renames_done:
            raise SimulatedInterruption
        original_rename(*args)

    with patch.object(HadoopFolder, "rename_once", failing_rename), pytest.raises(
        SimulatedInterruption
    ):
        table.replace_partitions([("1",)], create_df(spark, SCHEMA, [(3, "new", 1)]))
    assert collect_values(table.read(), "k") == ["kept", "new"]


def test_interrupted_write_leaves_table_unchanged(spark, workspace):
    table = workspace.table("numbers")
    table.replace(spark.range(2))
    with stopped_before_publishing("numbers"):
        table.replace(spark.range(9))
    assert collect_values(table.read(), "id") == [0, 1]


def test_append_is_idempotent_per_batch_id(spark, workspace):
    table = workspace.table("t")
    for batch_id in (0, 0, 1, 0, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_values(table.read(), "id") == [0, 1]


def test_reads_and_replaces_only_specified_partitions(spark, workspace):
    table = workspace.table("t", partition_by=["k", "year"])
    table.replace(
        create_df(spark, SCHEMA, [(1, "a/b [x]", 1), (2, "007", 1), (3, None, 2)])
    )
    unchanged_file = table.read().where("v = 2").select(F.input_file_name()).first()
    updates_df = create_df(
        spark, SCHEMA, [(4, "a/b [x]", 1), (5, None, 2), (6, "007", 3)]
    )
    affected_partitions = table.partitions_of(updates_df)
    assert collect_values(table.read(affected_partitions), "v") == [1, 3]
    table.replace_partitions(affected_partitions, updates_df)
    assert collect_rows(table.read()) == [(2, "007", 1), *collect_rows(updates_df)]
    assert (
        table.read().where("v = 2").select(F.input_file_name()).first()
        == unchanged_file
    )
    table.replace_partitions(affected_partitions, updates_df.limit(0))
    assert collect_values(table.read(), "v") == [2]


@pytest.mark.parametrize("partition_by", [[], ["year"]])
def test_empty_table_preserves_schema(spark, workspace, partition_by):
    empty_df = create_df(spark, SCHEMA, [])
    published_df = workspace.publish("t", empty_df, partition_by)
    assert published_df.dtypes == empty_df.dtypes and published_df.count() == 0


def test_second_writer_of_same_version_fails(spark, tmp_path):
    folder = HadoopFolder(spark, str(tmp_path))
    folder.create_text("marks/one", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("marks/one", "second")
    assert folder.read_text("marks/one") == "first" and folder.names_in("marks") == [
        "one"
    ]


def test_resumed_run_executes_only_incomplete_steps(workspace):
    action = Mock(side_effect=[OSError, None, None])
    with pytest.raises(OSError):
        Run(workspace, "monday").step("load", action)
    for run_id, expected_calls in [("monday", 2), ("monday", 2), ("tuesday", 3)]:
        Run(workspace, run_id).step("load", action)
        assert action.call_count == expected_calls


def test_completed_step_cleans_up_only_its_own_scratch_tables(spark, workspace):
    def create_scratch_file():
        return Path(
            scratch.materialise(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )

    unrelated_file = create_scratch_file()
    step_files = []
    Run(workspace, "run").step(
        "step", lambda: step_files.extend(run_in_parallel(spark, create_scratch_file))
    )
    assert unrelated_file.exists() and not step_files[0].exists()


def test_intermediate_data_is_written_to_shared_folder(spark, configure, tmp_path):
    scratch.get_shared_folder(spark)
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure(scratch.SHARED_FOLDER_SETTING, str(tmp_path))
    assert all(
        str(tmp_path) in file
        for file in scratch.materialise(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    successful_action = Mock()
    assert run_in_parallel(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1 / 0, successful_action)
    successful_action.assert_called_once()
