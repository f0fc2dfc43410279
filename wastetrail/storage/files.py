"""Helpers for small marker files and folder listings on any file system that Spark supports."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_type(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def has_folder(self, name: str) -> bool:
        return (
            self.exists(name) and self._fs.getFileStatus(self._path(name)).isDirectory()
        )

    def names_in(self, name: str) -> list[str]:
        """List a subfolder's entries, excluding those Spark treats as hidden. Empty if missing."""
        if not self.exists(name):
            return []
        names = (
            entry.getPath().getName() for entry in self._fs.listStatus(self._path(name))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        target = self._path(name)
        temp_path = self._path_type(target.getParent(), f"_{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(f"another writer created {target.toString()}")

    def rename_once(self, name: str, new_name: str) -> None:
        """Move a file or folder unless the target already exists, so the call is idempotent."""
        source = self._path(name)
        target = self._path(new_name)
        if not self._fs.exists(target):
            self._fs.mkdirs(target.getParent())
            if not self._fs.rename(source, target) and not self._fs.exists(target):
                raise OSError(
                    f"could not move {source.toString()} to {target.toString()}"
                )

    def remove(self) -> None:
        """Delete this folder recursively."""
        self._fs.delete(self._root, True)

    def _path(self, name: str):
        return self._path_type(self._root, name)
