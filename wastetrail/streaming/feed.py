"""Read incoming files as a stream and write streams to tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wastetrail.sources.inputs import read_input
from wastetrail.sources.schemas import SCHEMAS
from wastetrail.storage.files import HadoopFolder
from wastetrail.storage.scratch import scratch_scope
from wastetrail.storage.table import FileFormat
from wastetrail.storage.workspace import Workspace

BATCH_ROWS_SETTING = "spark.wastetrail.replayBatchRows"
STATE_PARTITIONS_SETTING = "spark.wastetrail.statePartitions"

_DEFAULT_BATCH_ROWS = 100_000_000
_MIN_BATCHES = 3
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# State bounded by the calendar and the code lists needs few partitions. A large cluster would
# otherwise commit thousands of state stores, one per shuffle partition, on every batch.
SMALL_STATE_CONFIG = {_SHUFFLE_PARTITIONS_SETTING: "4"}
# State that grows with the data is kept on disk in RocksDB, and each batch checkpoints only changes.
LARGE_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_folder_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the input schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def replay_table(
    data_dir: str, table: str, workspace: Workspace, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Replay a stored input table as a stream to backfill a job.

    Targets three batches, or more if needed to limit each to about spark.wastetrail.replayBatchRows
    rows. A multi-file table is streamed in place. The file source reads whole files, so a
    single-file table is first split into smaller files in the workspace, with its rows unchanged.
    """
    spark = workspace.spark
    folder = f"{data_dir}/{table}.parquet"
    df = read_input(spark, data_dir, table).select(*columns)
    num_rows = df.count()
    batch_rows = int(spark.conf.get(BATCH_ROWS_SETTING, str(_DEFAULT_BATCH_ROWS)))
    num_batches = max(math.ceil(num_rows / batch_rows), _MIN_BATCHES)
    if not HadoopFolder(spark, data_dir).has_folder(f"{table}.parquet"):
        write_options = {"maxRecordsPerFile": str(math.ceil(num_rows / num_batches))}
        backlog = workspace.table(
            f"backlog/{table}", file_format=FileFormat("parquet", write_options)
        )
        if not backlog.exists():
            backlog.replace(df)
        df, folder = backlog.read(), backlog.path
    files_per_batch = max(math.ceil(len(df.inputFiles()) / num_batches), 1)
    return read_folder_stream(spark, folder, table, files_per_batch).select(*columns)


@dataclass(frozen=True)
class StreamConsumer:
    """A stream with its micro-batch handler and a function that reads the current result.

    Progress is checkpointed in the workspace. Spark replays the unfinished batch after a failure,
    so ``on_batch`` must pass the batch id to every table write to keep it idempotent.

    ``state_settings`` are session config overrides that apply only to this stream. The number of
    state partitions defaults to the number of shuffle partitions, unless overridden there or by
    spark.wastetrail.statePartitions. Spark fixes that number when the stream first starts.
    """

    name: str
    workspace: Workspace
    stream: DataFrame
    on_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    output_mode: str = "append"
    state_settings: Mapping[str, str] = field(default_factory=dict)

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result.

        Reading the result fails if no data has ever arrived.
        """
        self._start(availableNow=True).awaitTermination()
        return self.result()

    def follow(self, interval: str) -> StreamingQuery:
        """Start a long-running query that polls for new data every ``interval``, e.g. '10 minutes'."""
        return self._start(processingTime=interval)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.workspace.root}/_streams/{self.name}")
            .trigger(**trigger)
            .foreachBatch(self._take)
        )
        conf = self.stream.sparkSession.conf
        overrides = dict(self.state_settings)
        if overrides and (num_partitions := conf.get(STATE_PARTITIONS_SETTING, None)):
            overrides[_SHUFFLE_PARTITIONS_SETTING] = num_partitions
        # A query copies the session config when it starts, so it can be restored immediately.
        original_values = {name: conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                conf.set(name, value)
            return writer.start()
        finally:
            for name, value in original_values.items():
                if value is None:
                    conf.unset(name)
                else:
                    conf.set(name, value)

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.workspace.spark):
            self.on_batch(batch_df, batch_id)
