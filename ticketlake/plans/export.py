"""Incrementally export changed requests from the source store to the landing folder.

Each run writes to a staging folder, checkpoints its path, moves the files to the landing folder and only then advances
the watermark. If it is interrupted in between, the next run completes that delivery instead of exporting it again.
"""

import logging
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.times import (
    parse_timestamp,
    parse_timestamp_value,
    time_literal,
)
from ticketlake.lakehouse import Lakehouse
from ticketlake.operators.joins import null_safe_join
from ticketlake.quality.reconciliation import find_missed_updates
from ticketlake.schemas import LANDING_SCHEMA, REQUEST_COLUMNS
from ticketlake.sources.landing import land_files, read_files
from ticketlake.sources.locks import exclusive_run
from ticketlake.sources.storage import StoragePath, TemporaryPath
from ticketlake.sources.tables import register_parquet, sql_string_literal

log = logging.getLogger(__name__)

MAX_RUN_DURATION = timedelta(hours=12)


@dataclass(frozen=True)
class ExportState:
    """Export checkpoint stored in an environment's watermark file. The `staged_*` fields describe an unfinished run."""

    exported_until: str | None = None
    finished_runs: int = 0
    staged_folder: str | None = None
    staged_until: str | None = None

    @property
    def watermark(self) -> datetime | None:
        return parse_timestamp_value(self.exported_until)


def load_export_state(lake: Lakehouse) -> ExportState:
    """Load the environment's export state, or return the initial state if none is saved."""
    state_file = _watermark_file(lake)
    return (
        ExportState(**state_file.read_json()) if state_file.exists() else ExportState()
    )


def set_watermark(lake: Lakehouse, exported_until: str | None) -> None:
    """Set the watermark so that the next run exports changes after it. Pass None to force a full export."""
    with export_lock(lake):
        state = load_export_state(lake)
        if state.staged_folder:
            raise RuntimeError(
                "A stopped export must be finished before its watermark is changed"
            )
        _save_state(lake, replace(state, exported_until=exported_until))


def filter_changed_since(source_df: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return source rows with a valid update timestamp after the watermark, or all rows if there is no watermark."""
    requests_df = source_df.select(
        *(F.col(name).cast("string") for name in REQUEST_COLUMNS)
    )
    if watermark is None:
        return requests_df
    # Valid timestamps sort lexicographically, and a string comparison allows predicate pushdown to the source.
    is_after_watermark = F.col("last_updated_at") > watermark.isoformat(" ")
    return requests_df.filter(
        is_after_watermark & parse_timestamp("last_updated_at").isNotNull()
    )


def run_export(lake: Lakehouse, source_df: DataFrame) -> ExportState:
    """Export the changes in `source_df`, or resume an interrupted run, and return the new state."""
    with export_lock(lake):
        return advance_watermark(lake, deliver_changes(lake, source_df))


def resend_missed(lake: Lakehouse, source_df: DataFrame, since: datetime) -> None:
    """Backfill source updates between `since` (inclusive) and the watermark that were never delivered."""
    landing_df = read_files(lake.spark, lake.landing)
    watermark = load_export_state(lake).watermark
    resend_updates(
        lake,
        source_df,
        find_missed_updates(
            source_df, landing_df, lake.bronze().read(), since, watermark
        ),
    )


def resend_updates(
    lake: Lakehouse, source_df: DataFrame, updates_df: DataFrame
) -> None:
    """Re-export source rows that match `updates_df` on cleaned ID and update timestamp, ignoring the watermark."""
    keyed_df = source_df.withColumns(
        {"_id": F.trim("request_id"), "_time": parse_timestamp("last_updated_at")}
    )
    lookup_df = updates_df.select(
        F.col("request_id").alias("_id"), F.col("last_updated_at").alias("_time")
    )
    with export_lock(lake):
        land_files(
            filter_changed_since(
                null_safe_join(keyed_df, lookup_df, lookup_df.columns, "left_semi"),
                None,
            ),
            lake.landing,
        )
        _register_landing(lake)


def export_lock(lake: Lakehouse) -> AbstractContextManager[None]:
    """Return the lock that prevents concurrent exports within an environment."""
    return exclusive_run(_work_folder(lake) / "locks", MAX_RUN_DURATION)


def deliver_changes(lake: Lakehouse, source_df: DataFrame) -> ExportState:
    """Deliver a run's files to the landing folder and register it in the catalog. This is idempotent."""
    state = load_export_state(lake)
    if not state.staged_folder:
        state = _stage_rows(
            lake, state, filter_changed_since(source_df, state.watermark)
        )
    if state.staged_folder:
        _move_files(
            StoragePath(lake.spark, state.staged_folder),
            run_folder(lake, state.finished_runs + 1),
        )
    _register_landing(lake)
    return state


def advance_watermark(lake: Lakehouse, state: ExportState) -> ExportState:
    """Advance the watermark and mark the run as finished. Call this once its files are in the landing folder."""
    new_state = _save_state(
        lake,
        ExportState(
            state.staged_until or state.exported_until, state.finished_runs + 1
        ),
    )
    log.info(
        "Export %d of %s reached %s",
        new_state.finished_runs,
        lake.env,
        new_state.exported_until,
    )
    return new_state


def run_folder(lake: Lakehouse, run_no: int) -> StoragePath:
    """Return the landing subfolder for the given run."""
    return StoragePath(lake.spark, f"{lake.landing}/export-{lake.env}/run-{run_no:06d}")


def describe_run(lake: Lakehouse, state: ExportState) -> DataFrame:
    """Return a one-row summary of the run that produced `state`: landed row count, distinct ID count and watermark."""
    folder = run_folder(lake, state.finished_runs)
    exported_df = lake.spark.read.schema(LANDING_SCHEMA).parquet(
        *([str(folder)] if folder.exists() else [])
    )
    return exported_df.agg(
        F.lit(state.finished_runs).alias("run_no"),
        F.count("*").alias("exported_rows"),
        F.count_distinct("request_id").alias("distinct_ids"),
        time_literal(state.watermark).alias("watermark"),
    )


def landing_table_name(lake: Lakehouse) -> str:
    """Return the catalog table name under which the export registers the landing folder."""
    return f"{_landing_database(lake)}.processed_requests"


def _stage_rows(lake: Lakehouse, state: ExportState, df: DataFrame) -> ExportState:
    staging_folder = TemporaryPath(_work_folder(lake), "staged-")
    df.write.parquet(str(staging_folder))
    valid_timestamp_str = F.when(
        parse_timestamp("last_updated_at").isNotNull(), F.col("last_updated_at")
    )
    staged_df = lake.spark.read.schema(LANDING_SCHEMA).parquet(str(staging_folder))
    row_count, max_updated_at = staged_df.agg(
        F.count("*"), F.max(valid_timestamp_str)
    ).first()
    log.info("Export of %s found %d rows", lake.env, row_count)
    if row_count == 0:
        staging_folder.remove()
        return state
    return _save_state(
        lake,
        replace(state, staged_folder=str(staging_folder), staged_until=max_updated_at),
    )


def _move_files(staging_folder: StoragePath, target_folder: StoragePath) -> None:
    if not target_folder.exists():
        staging_folder.move_to(target_folder)
        return
    # Folder moves are not atomic on object stores, so an interrupted move can leave some files behind.
    for name in set(staging_folder.names()) - set(target_folder.names()):
        (staging_folder / name).move_to(target_folder / name)


def _register_landing(lake: Lakehouse) -> None:
    location = sql_string_literal(str(_work_folder(lake)))
    lake.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_landing_database(lake)} LOCATION {location}"
    )
    landing_folder = StoragePath(lake.spark, lake.landing)
    landing_folder.make_folder()
    register_parquet(
        lake.spark, landing_table_name(lake), LANDING_SCHEMA, str(landing_folder)
    )
    lake.spark.catalog.refreshTable(landing_table_name(lake))


def _save_state(lake: Lakehouse, state: ExportState) -> ExportState:
    _watermark_file(lake).save_json(asdict(state))
    return state


def _landing_database(lake: Lakehouse) -> str:
    return f"{lake.catalog}_{lake.env}"


def _watermark_file(lake: Lakehouse) -> StoragePath:
    return _work_folder(lake) / "watermark.json"


def _work_folder(lake: Lakehouse) -> StoragePath:
    return StoragePath(lake.spark, f"{lake.root}/export/{lake.env}")
