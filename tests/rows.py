"""Helpers for building small test datasets. All names and addresses are fictitious."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketlake.lakehouse import Lakehouse
from ticketlake.schemas import BRONZE_SCHEMA, LANDING_SCHEMA, SILVER_SCHEMA
from ticketlake.sources.landing import land_files
from ticketlake.sources.tables import Folder, Table

# Request IDs that fall into different ID range partitions.
OLD_ID, NEW_ID = "REQ0000000001", "REQ0007000001"


def day(day_of_month: int, hour: int = 0, minute: int = 0) -> datetime:
    """Return a datetime in August 2025. August 4 is a Monday."""
    return datetime(2025, 8, day_of_month, hour, minute)


def update(
    request_id: str | None,
    status: str | None,
    timestamp: datetime | str | None,
    **fields: object,
) -> dict:
    """Build an update record. Omitted columns become null in a DataFrame unless given a default."""
    return {
        "request_id": request_id,
        "current_status": status,
        "last_updated_at": timestamp,
        **fields,
    }


def make_df(
    spark: SparkSession, schema: StructType, rows: list[dict], **defaults: object
) -> DataFrame:
    """Build a DataFrame with the given schema from dicts, filling missing columns with defaults or nulls."""
    arrow_table = pa.Table.from_pylist(
        [defaults | row for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def landed(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of updates in the source store's all-string format."""
    return make_df(
        spark,
        LANDING_SCHEMA,
        [{name: value and str(value) for name, value in row.items()} for row in rows],
    )


def bronze(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of updates with the bronze schema."""
    return make_df(
        spark,
        BRONZE_SCHEMA,
        list(rows),
        _ingested_at=day(31),
        _source_file="file",
        _env="dev",
    )


def silver(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of SCD2 versions with the silver schema. Rows are current by default."""
    return make_df(
        spark,
        SILVER_SCHEMA,
        list(rows),
        _ingested_at=day(1),
        _cleaned_at=day(1),
        is_current=True,
    )


def write_landing_file(lake: Lakehouse, *rows: dict) -> None:
    """Write updates to a single landing file."""
    land_files(landed(lake.spark, *rows), lake.landing)


@contextmanager
def stopped_at(table_name: str, after_commit: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the next commit to a table and assert that the block raises it."""
    original_commit = Table.commit

    def failing_commit(table: Table, *args: object, **kwargs: object) -> None:
        should_fail = table.name.endswith(f".{table_name}")
        if after_commit or not should_fail:
            original_commit(table, *args, **kwargs)
        if should_fail:
            raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        monkeypatch.setattr(Table, "commit", failing_commit)
        yield


@contextmanager
def folders_read() -> Iterator[set[Folder]]:
    """Record every table folder read within the block."""
    scanned_folders, original_read = set(), Table.read

    def recording_read(
        table: Table, folders: Sequence[Folder] | None = None
    ) -> DataFrame:
        scanned_folders.update(table.folders if folders is None else folders)
        return original_read(table, folders)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(Table, "read", recording_read)
        yield scanned_folders
