"""Alerts for reopened requests and for pending requests that have timed out."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.times import time_literal
from ticketlake.lakehouse import Lakehouse
from ticketlake.operators.cleaning import (
    get_current_requests,
    parse_timestamps,
    get_timestamped_updates,
)
from ticketlake.operators.joins import null_safe_join
from ticketlake.plans.erasure import exclude_erased
from ticketlake.plans.history import read_current
from ticketlake.schemas import BRONZE_SCHEMA, FINISHED_STATUSES, PENDING
from ticketlake.sources.landing import stream_files
from ticketlake.sources.partitions import (
    cluster_by_partition,
    event_date,
    id_range,
    get_partition_folders,
    collect_partition_labels,
    read_folders,
    overwrite_id_ranges,
)
from ticketlake.sources.scratch import materialized
from ticketlake.sources.tables import Table
from ticketlake.streaming.batches import (
    MicroBatch,
    run_batches,
    deduplicate_against_table,
)
from ticketlake.streaming.request_log import LoggedBatch, log_updates

PENDING_TIMEOUT = timedelta(hours=72)

_REOPEN_ALERTS_TABLE = ("gold", "reopen_alerts")
_PENDING_TIMEOUTS_TABLE = ("gold", "pending_timeouts")
_PENDING_WAITS_TABLE = ("silver", "pending_waits")
_REOPENING_KEY = ("request_id", "last_updated_at", "new_status")


def alert_on_reopenings(lake: Lakehouse, source: str) -> Table:
    """Append one alert per update that reopens a request recorded as finished in silver.

    `source` is a landing folder of files with the bronze schema. To read the bronze table, use `alert_on_new_bronze`.
    """

    def process_batch(batch: MicroBatch) -> None:
        with materialized(_detect_reopenings(batch.rows, lake.silver())) as alerts_df:
            batch.append_unseen(
                lake.table(*_REOPEN_ALERTS_TABLE), alerts_df, _REOPENING_KEY
            )

    run_batches(
        stream_files(lake.spark, source, BRONZE_SCHEMA),
        lake.checkpoint(*_REOPEN_ALERTS_TABLE),
        process_batch,
    )
    return lake.table(*_REOPEN_ALERTS_TABLE)


def alert_on_new_bronze(lake: Lakehouse) -> Table:
    """Like `alert_on_reopenings`, for rows committed to bronze since the last call, regardless of file location."""
    bronze = lake.bronze()
    table = lake.table(*_REOPEN_ALERTS_TABLE)
    if new_folders := bronze.folders_after(table.marks.get("bronze_version", 0)):
        with materialized(
            _detect_reopenings(bronze.read(new_folders), lake.silver())
        ) as alerts_df:
            deduped_df = cluster_by_partition(
                deduplicate_against_table(table, alerts_df, _REOPENING_KEY),
                event_date(),
            )
            table.append(deduped_df, event_date(), {"bronze_version": bronze.version})
    return table


def alert_on_timeouts(
    lake: Lakehouse, source: str, clock: datetime, limit: timedelta = PENDING_TIMEOUT
) -> Table:
    """Maintain one alert per request with no status change within `limit` of first becoming pending.

    Each request's first pending and first response timestamps are stored, partitioned by id range. Deadlines are
    compared with `clock` after every micro-batch of landing files from `source`, and also when a run finds no new
    files. Late-arriving data may update or retract an alert.
    """

    def process_batch(batch: MicroBatch) -> None:
        waits = lake.table(*_PENDING_WAITS_TABLE)
        if not batch.is_stored_in(waits):
            logged_batch = log_updates(lake.table("silver", "pending_log"), batch)
            overwrite_id_ranges(
                waits,
                _merge_pending_waits(waits, logged_batch),
                logged_batch.ranges,
                batch.marks,
            )
        _check_timeouts(waits, lake.table(*_PENDING_TIMEOUTS_TABLE), clock, limit)

    updates_df = get_timestamped_updates(
        parse_timestamps(stream_files(lake.spark, source)), "current_status"
    ).dropna()
    flagged_df = updates_df.select(
        "request_id",
        "last_updated_at",
        (F.col("current_status") == PENDING).alias("is_pending"),
    )
    run_batches(
        exclude_erased(lake, flagged_df),
        lake.checkpoint(*_PENDING_TIMEOUTS_TABLE),
        process_batch,
    )
    alerts = lake.table(*_PENDING_TIMEOUTS_TABLE)
    _check_timeouts(lake.table(*_PENDING_WAITS_TABLE), alerts, clock, limit)
    return alerts


def _detect_reopenings(bronze_df: DataFrame, silver: Table) -> DataFrame:
    is_finished = F.col("current_status").isin(*FINISHED_STATUSES)
    active_df = (
        get_timestamped_updates(bronze_df, "current_status")
        .filter(~is_finished)
        .toDF(*_REOPENING_KEY)
    )
    current_df = read_current(silver, collect_partition_labels(active_df, id_range()))
    finished_df = get_current_requests(
        current_df, "current_status", "last_updated_at", "owner_email"
    ).filter(is_finished)
    renamed_df = finished_df.withColumnsRenamed(
        {"current_status": "finished_status", "last_updated_at": "finished_at"}
    )
    return null_safe_join(active_df, renamed_df, ["request_id"]).filter(
        F.col("last_updated_at") > F.col("finished_at")
    )


def _merge_pending_waits(waits: Table, batch: LoggedBatch) -> DataFrame:
    """Compute `pending_at` and `answered_at` for all requests in the batch's id ranges.

    `pending_at` can only move earlier, to a timestamp in the batch. A stored response therefore remains valid, and
    any earlier response is found in the log at or after the batch's earliest timestamp.
    """
    event_time = F.col("last_updated_at")
    pending_df = batch.arrived.filter("is_pending").select(
        "request_id", event_time.alias("pending_at")
    )
    state_df = read_folders(
        waits,
        get_partition_folders(waits, batch.ranges),
        pending_df.withColumn("answered_at", time_literal(None)),
    )
    starts_df = (
        pending_df.union(state_df.drop("answered_at"))
        .groupBy("request_id")
        .agg(F.min("pending_at").alias("pending_at"))
    )
    candidates_df = state_df.drop("pending_at").union(
        batch.recent.filter("NOT is_pending").select("request_id", event_time)
    )
    responses = (
        null_safe_join(candidates_df, starts_df, ["request_id"])
        .filter("answered_at >= pending_at")
        .groupBy("request_id")
    )
    return starts_df.join(
        responses.agg(F.min("answered_at").alias("answered_at")), "request_id", "left"
    )


def _check_timeouts(
    waits: Table, alerts: Table, now: datetime, limit: timedelta
) -> None:
    """Recompute alerts for id ranges that have changed or that still had future deadlines at the last check."""
    last_check = datetime.fromisoformat(
        alerts.marks.get("checked_at", datetime.min.isoformat())
    )
    checked_version = alerts.marks.get("waits_version", 0)
    pending_ranges = set(alerts.marks.get("waiting_ranges", ()))
    ranges = {folder.part for folder in waits.folders_after(checked_version)} | (
        pending_ranges if now > last_check else set()
    )
    if not ranges and waits.version == checked_version:
        return
    now = max(now, last_check)
    candidates_df = (
        waits.read(get_partition_folders(waits, ranges))
        .select(
            "request_id",
            "pending_at",
            (F.col("pending_at") + F.lit(limit)).alias("deadline"),
            "answered_at",
        )
        .filter("answered_at IS NULL OR answered_at > deadline")
    )
    is_timed_out = F.col("deadline") <= time_literal(now)
    pending_ranges = pending_ranges - ranges | collect_partition_labels(
        candidates_df.filter(~is_timed_out), id_range()
    )
    metadata = {
        "waits_version": waits.version,
        "checked_at": now.isoformat(),
        "waiting_ranges": sorted(pending_ranges),
    }
    overwrite_id_ranges(alerts, candidates_df.filter(is_timed_out), ranges, metadata)
