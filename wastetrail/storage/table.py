"""Output tables stored as plain folders of files that any tool can read and a rerun can replace.

Spark's overwrite mode deletes the old files before writing the new ones, so a job that fails midway
loses the table. Instead, changes are written to a staging folder and committed by renaming. The
renames are recorded in a write-ahead log, so the next access to the table completes an interrupted
commit. The log, staged data and superseded files are kept in a ``_history`` folder outside the
table folder.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wastetrail.storage.files import HadoopFolder

# Partition column values, as strings.
Partition = tuple[str, ...]
Rename = tuple[str, str]

HISTORY_FOLDER = "_history"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and the options that its writer and reader share."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")

# Preserves leading and trailing whitespace, quotes and line breaks. Multiline CSV files are not
# splittable (each is read by a single task), so the number of records per file is capped.
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "quoteAll": "true",
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": "1000000",
    },
)


@dataclass(frozen=True)
class _Version:
    number: int = 0
    columns: dict[str, str] | None = None
    file_format: dict[str, Any] | None = None
    last_batch: int = -1
    renames: Sequence[Rename] = ()


class Table:
    """A table stored in the folder ``path``. Supports one writer at a time.

    Rows are rebalanced by the partition columns before writing, which avoids small files and splits
    skewed partitions. Disable ``rebalance`` when each task already holds a single partition.

    Writes with a ``batch_id`` are idempotent: an already committed batch is skipped, so a stream
    can safely replay it after a failure. A DataFrame read from the table can be the input to a
    write, but must be read again afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
        rebalance: bool = True,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)
        self.file_format = file_format
        self.rebalance = rebalance
        self._parent, _, self._name = path.rpartition("/")
        self._files = HadoopFolder(spark, self._parent or "/")
        self._history = f"{HISTORY_FOLDER}/{self._name}"

    def exists(self) -> bool:
        return self._current().columns is not None

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct partitions in ``rows``. Collects one row per partition to the driver."""
        values = rows.select(*self.partition_by).distinct()
        collected = values.selectExpr(
            *(f"string(`{name}`)" for name in self.partition_by)
        ).collect()
        return {tuple(value or _NULL_PARTITION for value in row) for row in collected}

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table, or only ``partitions``, using the format and schema it was written with."""
        version = self._current()
        if version.columns is None:
            raise FileNotFoundError(f"no table is published at {self.path}")
        schema = ", ".join(
            f"`{name}` {dtype}" for name, dtype in version.columns.items()
        )
        folders = [""] if partitions is None else self._folders_of(partitions)
        stored_format = FileFormat(**version.file_format)
        return (
            self.spark.read.format(stored_format.name)
            .options(basePath=self.path, **stored_format.options)
            .schema(schema)
            .load([self.path + folder for folder in folders])
            .selectExpr(*(f"`{name}`" for name in version.columns))
        )

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``rows``. Fails if the path exists but is not a published table."""
        if self._has_batch(batch_id):
            return
        old_folders = [""] if self.exists() else []
        if not old_folders and self._files.exists(self._name):
            raise FileExistsError(f"{self.path} exists, and is not a published table")
        self._commit(
            rows,
            [*self._retire(old_folders), (self._stage(rows), self._name)],
            batch_id,
        )

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows`` to the table."""
        self.replace_partitions((), rows, batch_id)

    def replace_partitions(
        self,
        partitions: Collection[Partition],
        rows: DataFrame,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, leaving the files of other partitions untouched."""
        if not self.exists():
            self.replace(rows, batch_id)
        elif not self._has_batch(batch_id):
            staging_dir = self._stage(rows)
            files = self._below(staging_dir, len(self.partition_by) + 1)
            file_renames = [(staging_dir + file, self._name + file) for file in files]
            self._commit(
                rows,
                self._retire(self._folders_of(partitions)) + file_renames,
                batch_id,
            )

    def drop(self) -> None:
        """Drop the table by moving its files to the history folder."""
        previous = self._current()
        if previous.columns is not None:
            self._record(_Version(previous.number + 1, renames=self._retire([""])))

    def _has_batch(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= self._current().last_batch

    def _stage(self, rows: DataFrame) -> str:
        staging_dir = f"{self._history}/staged-{uuid4().hex}"
        if self.partition_by and self.rebalance:
            rows = rows.hint("rebalance", *self.partition_by)
        writer = rows.write.format(self.file_format.name).options(
            **self.file_format.options
        )
        writer.partitionBy(*self.partition_by).save(f"{self._parent}/{staging_dir}")
        return staging_dir

    def _retire(self, folders: Sequence[str]) -> list[Rename]:
        archive_dir = f"{self._history}/superseded-{uuid4().hex}"
        return [(self._name + folder, archive_dir + folder) for folder in folders]

    def _folders_of(self, partitions: Collection[Partition]) -> list[str]:
        partition_folders = (
            self._below(self._name, len(self.partition_by)) if partitions else []
        )
        return [
            folder
            for folder in partition_folders
            if _parse_partition_path(folder) in partitions
        ]

    def _below(self, root: str, depth: int) -> list[str]:
        """List the entries ``depth`` levels below ``root``, as relative paths such as /a/b."""
        paths = [""]
        for _ in range(depth):
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in self._files.names_in(root + path)
            ]
        return paths

    def _commit(
        self, rows: DataFrame, renames: list[Rename], batch_id: int | None
    ) -> None:
        previous = self._current()
        last_batch = previous.last_batch if batch_id is None else batch_id
        columns = dict(rows.dtypes)
        file_format = asdict(self.file_format)
        self._record(
            _Version(previous.number + 1, columns, file_format, last_batch, renames)
        )

    def _record(self, version: _Version) -> None:
        version_path = f"{self._history}/versions/{version.number:010d}.json"
        self._files.create_text(version_path, json.dumps(asdict(version)))
        self._complete(version)

    def _complete(self, version: _Version) -> None:
        # Renames are applied in order, so the commit is incomplete while the last source exists.
        if version.renames and self._files.exists(version.renames[-1][0]):
            for source, target in version.renames:
                self._files.rename_once(source, target)

    def _current(self) -> _Version:
        version_files = self._files.names_in(f"{self._history}/versions")
        if not version_files:
            return _Version()
        version_json = self._files.read_text(
            f"{self._history}/versions/{version_files[-1]}"
        )
        version = _Version(**json.loads(version_json))
        self._complete(version)
        return version


def _parse_partition_path(folder: str) -> Partition:
    return tuple(
        unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:]
    )
