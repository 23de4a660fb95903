"""Materialize intermediate results in the shared `spark.checkpoint.dir` folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ticketlake.sources.storage import StoragePath, TemporaryPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> StoragePath:
    """Return the session's checkpoint folder. If unset, fall back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ticketlake-"))
        folder = sc.getCheckpointDir()
    return StoragePath(spark, folder)


def create_scratch_folder(spark: SparkSession) -> TemporaryPath:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = TemporaryPath(get_checkpoint_folder(spark), "ticketlake_")
    folder.make_folder()
    folder.remove_at_exit()
    return folder


def _write_and_read_back(rows: DataFrame, folder: StoragePath) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating lineage and giving the planner accurate size stats."""
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the `with` block exits."""
    folder = TemporaryPath(get_checkpoint_folder(rows.sparkSession), "ticketlake_")
    try:
        yield _write_and_read_back(rows, folder)
    finally:
        folder.remove()
