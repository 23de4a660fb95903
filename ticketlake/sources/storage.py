"""Paths on the cluster's shared file system (HDFS, an object store or, in local mode, the local disk)."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def unique_name() -> str:
    """Return a short random file or folder name to avoid collisions between runs."""
    return uuid.uuid4().hex[:12]


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


class StoragePath:
    """A file or folder accessed through the Hadoop FileSystem API with the session's configuration.

    Intended for listings and small state files. Table data is only read and written by Spark jobs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        return StoragePath(self._spark, self._path.getParent().toString())

    @property
    def file_system(self) -> str:
        return self._fs.getUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each entry in this folder, excluding hidden entries that Spark also skips."""
        if not self.exists():
            return {}
        entries = (
            (status.getPath().getName(), status)
            for status in self._fs.listStatus(self._path)
        )
        return {
            name: status.getLen() for name, status in entries if not _is_hidden(name)
        }

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if this folder does not exist."""
        return sorted(self.sizes())

    def last_match(self, pattern: str) -> StoragePath | None:
        """Return the lexicographically last glob match, if any. Other matches are never fetched from the JVM."""
        matches = self._fs.globStatus((self / pattern)._path)
        return self / matches[-1].getPath().getName() if matches else None

    def move_to(self, target: StoragePath) -> None:
        """Rename this file or folder. The target must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        target.parent.make_folder()
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(
                self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")
            )
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Atomically create this JSON file. It must not already exist."""
        self._draft(content).move_to(self)

    def save_json(self, content: Any) -> None:
        """Create or overwrite this JSON file. Readers never see a partial write."""
        rename_option = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE
        context = self._java("org.apache.hadoop.fs.FileContext").getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(self._draft(content)._path, self._path, options)

    def _draft(self, content: Any) -> StoragePath:
        temp_file = self.parent / f"_draft-{unique_name()}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        return temp_file

    def _java(self, class_name: str) -> Any:
        return getattr(self._spark._jvm, class_name)


class TemporaryPath(StoragePath):
    """A randomly named path owned by the current run. This is the only path type that supports deletion."""

    def __init__(self, folder: StoragePath, prefix: str):
        super().__init__(folder._spark, f"{folder}/{prefix}{unique_name()}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
