"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a Parquet table that the same job reads, and a failed write leaves partial data behind.
Each write therefore goes to a new folder and is committed by a versioned JSON manifest listing the table's folders.
Until that manifest exists, readers see the previous snapshot. Files are never modified in place or deleted.
"""

import hashlib
import json
import os.path
import re
from collections.abc import Collection, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketlake.sources.storage import StoragePath, unique_name

CommitMetadata = Mapping[str, Any]
PartitionExpr = Column | str | None

PARTITION_COLUMN = "_part"


class Folder(NamedTuple):
    """A folder of Parquet files produced by a single write.

    `part` is the partition label, such as a month, used for partition pruning. `version` is the table version by
    which all of the folder's rows had been committed.
    """

    path: str
    part: str | None
    version: int


def inherit_folder_version(
    old_folders: Sequence[Folder], new_folders: Sequence[Folder]
) -> list[Folder]:
    """Return `new_folders` with the highest version in `old_folders`, so incremental jobs do not reprocess them."""
    return [
        folder._replace(version=max(source.version for source in old_folders))
        for folder in new_folders
    ]


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table after this one opened it."""


class Table:
    """A table snapshot taken when the table is opened, plus any commits made through this instance.

    `marks` is commit metadata that tracks the progress of the jobs writing the table. It is committed atomically
    with the data, so a restarted job knows exactly what it has already processed.
    """

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark = spark
        self.name = name
        self.path = StoragePath(spark, path)
        self.version = 0
        self.schema = StructType()
        self.folders: list[Folder] = []
        self.marks: dict[str, Any] = {}
        self._versions = self.path / "_versions"
        if latest_manifest := self._versions.last_match("*.json"):
            self._take(latest_manifest.read_json())

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def snapshot_id(self) -> str:
        """Unique id of this snapshot. Unlike the version number, it is not reused when the table is rebuilt."""
        return hashlib.sha256(
            json.dumps([self.version, self.folders]).encode()
        ).hexdigest()

    def marks_for(self, inputs: Sequence[str]) -> CommitMetadata:
        """Return commit metadata recording the inputs of the next write, for `is_written_from` to check."""
        return {"written_from": [self.version + 1, *inputs]}

    def is_written_from(self, inputs: Sequence[str]) -> bool:
        """Return whether the table was written from these inputs and has not changed since."""
        return self.marks.get("written_from") == [self.version, *inputs]

    def folders_after(self, version: int) -> list[Folder]:
        """Return the folders containing rows committed after the given table version."""
        return [folder for folder in self.folders if folder.version > version]

    def read(self, folders: Sequence[Folder] | None = None) -> DataFrame:
        """Read the whole table or only the given folders. Columns missing from older files are null."""
        if not self.exists:
            raise FileNotFoundError(
                f"Table {self.name} has not been created at {self.path}"
            )
        paths = [
            folder.path for folder in (self.folders if folders is None else folders)
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def append(
        self,
        df: DataFrame,
        part: PartitionExpr = None,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Append `df`, creating the table if needed. New columns are added to the end of the schema."""
        self.overwrite(df, part, marks, replacing=[])

    def overwrite(
        self,
        df: DataFrame,
        part: PartitionExpr = None,
        marks: CommitMetadata | None = None,
        replacing: Sequence[Folder] | None = None,
    ) -> None:
        """Overwrite the whole table, or only the folders in `replacing`. `df` may read from this table."""
        schema = df.schema if replacing is None else self.schema_with(df.schema)
        self.commit(
            self.stage(df, part),
            self.folders if replacing is None else replacing,
            schema,
            marks,
        )

    def adopt(self, path: str, schema: StructType) -> None:
        """Replace the table's contents with existing Parquet files, without modifying them.

        The files are referenced in place, or copied if they are on a different file system.
        """
        source = StoragePath(self.spark, path)
        if not source.exists():
            raise FileNotFoundError(path)
        if source.file_system == self.path.file_system:
            self.commit(
                [Folder(str(source), None, self.version + 1)], self.folders, schema
            )
        else:
            self.overwrite(self.spark.read.schema(schema).parquet(path))

    def schema_with(self, incoming: StructType) -> StructType:
        """Return the table schema with new incoming columns appended. Shared columns must have matching types."""
        existing_types = {field.name.lower(): field.dataType for field in self.schema}
        for field in incoming.toNullable():
            if existing_types.get(field.name.lower(), field.dataType) != field.dataType:
                raise TypeError(
                    f"Column {field.name} of {self.name} is not of type {field.dataType.simpleString()}"
                )
        return StructType(
            [
                *self.schema,
                *(
                    field
                    for field in incoming
                    if field.name.lower() not in existing_types
                ),
            ]
        )

    def stage(self, df: DataFrame, part: PartitionExpr = None) -> list[Folder]:
        """Write `df` without committing it. `part` is a static partition label or a per-row partition expression."""
        version = self.version + 1
        target = self.path / f"v{version}-{unique_name()}"
        if not isinstance(part, Column):
            path = f"{target}-{part}" if part else str(target)
            df.write.parquet(path)
            return [Folder(path, part, version)]
        df.withColumn(PARTITION_COLUMN, part).write.partitionBy(
            PARTITION_COLUMN
        ).parquet(str(target))
        return [
            Folder(f"{target}/{name}", name.partition("=")[2], version)
            for name in target.names()
        ]

    def commit(
        self,
        added: Sequence[Folder],
        replacing: Sequence[Folder],
        schema: StructType | None = None,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Atomically swap folders. On a write conflict, raise `ConcurrentWriteError` and leave the table unchanged."""
        replaced = set(replacing)
        manifest = {
            "version": self.version + 1,
            "schema": (schema or self.schema).toNullable().jsonValue(),
            "folders": [
                *(folder for folder in self.folders if folder not in replaced),
                *added,
            ],
            "marks": {**self.marks, **(marks or {})},
        }
        try:
            (self._versions / f"{manifest['version']:010d}.json").create_json(manifest)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Table {self.name} changed after version {self.version}"
            ) from error
        self._take(manifest)
        self.register()

    def register(self) -> None:
        """Register the table in the catalog with its current folders as the location."""
        location = _build_glob(
            [folder.path for folder in self.folders] or [f"{self.path}/empty"]
        )
        if not self.folders:
            StoragePath(self.spark, location).make_folder()
        register_parquet(self.spark, self.name, self.schema, location)

    def unused_folders(self, protected_paths: Collection[str] = ()) -> list[str]:
        """List unreferenced folders from old versions and aborted writes, excluding writes that may be in progress."""
        referenced = {*protected_paths, *(folder.path for folder in self.folders)}
        referenced_parents = {path.rpartition("/")[0] for path in referenced}
        candidates = []
        for name in self.path.names():
            version_match = re.match(r"v(\d+)-", name)
            if version_match and int(version_match[1]) <= self.version:
                write_dir = self.path / name
                has_live_parts = str(write_dir) in referenced_parents
                candidates += (
                    [f"{write_dir}/{part}" for part in write_dir.names()]
                    if has_live_parts
                    else [str(write_dir)]
                )
        return [path for path in candidates if path not in referenced]

    def _take(self, manifest: Mapping[str, Any]) -> None:
        self.version = manifest["version"]
        self.schema = StructType.fromJson(manifest["schema"])
        self.folders = [Folder(*folder) for folder in manifest["folders"]]
        self.marks = manifest["marks"]


def register_parquet(
    spark: SparkSession, name: str, schema: StructType, location: str
) -> None:
    """Create an external table over the Parquet files under `location`, or repoint an existing table to it."""
    if spark.catalog.tableExists(name):
        description = [
            (row.col_name, row.data_type)
            for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        ]
        columns = description[: description.index(("", ""))]
        details = dict(description)
        if details["Type"] != "EXTERNAL":
            raise ValueError(
                f"{name} is taken by a view or by a table whose files belong to the catalog"
            )
        if columns == [(field.name, field.dataType.simpleString()) for field in schema]:
            if details["Location"] != location:
                spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {sql_string_literal(location)}"
                )
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet OPTIONS (recursiveFileLookup true) "
        f"LOCATION {sql_string_literal(location)}"
    )


def sql_string_literal(value: str) -> str:
    """Quote and escape a string for SQL statements that do not support parameters."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_glob(paths: Sequence[str]) -> str:
    if len(paths) == 1:
        return paths[0]
    parent = os.path.commonprefix(paths).rpartition("/")[0] + "/"
    return parent + "{" + ",".join(path.removeprefix(parent) for path in paths) + "}"
