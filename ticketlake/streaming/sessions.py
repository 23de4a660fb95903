"""Sessionize each owner's updates by inactivity gap."""

import bisect
import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.times import period_number
from ticketlake.lakehouse import Lakehouse
from ticketlake.operators.cleaning import get_updates_with_owner, parse_timestamps
from ticketlake.plans.erasure import exclude_erased
from ticketlake.sources.landing import stream_files
from ticketlake.sources.partitions import cluster_by_partition, event_date, read_folders
from ticketlake.sources.tables import Folder, Table
from ticketlake.streaming.batches import MicroBatch, run_batches

_TABLE = ("gold", "owner_sessions")


def maintain_owner_sessions(
    lake: Lakehouse, source: str, idle: timedelta = timedelta(minutes=30)
) -> Table:
    """Maintain owner sessions from the landing files under `source`. A gap longer than `idle` ends a session.

    Distinct updates are logged to avoid double counting. New updates are merged with nearby existing sessions, so a
    late update may extend a session or merge two. Sessions are partitioned by start and end date, so a batch reads and
    overwrites only the partitions within `idle` of one of its event dates.
    """

    def process_batch(batch: MicroBatch) -> None:
        update_log = lake.table("silver", "owner_update_log")
        sessions = lake.table(*_TABLE)
        if batch.is_stored_in(sessions):
            return
        batch.append_unseen(update_log, batch.rows, batch.rows.columns)
        new_folders = update_log.folders_after(update_log.version - 1)
        spans = _aggregate_activity_spans(update_log.read(new_folders), idle)
        candidate_folders = _find_candidate_folders(sessions, new_folders, idle)
        merged_sessions = _merge_sessions(
            spans.unionByName(read_folders(sessions, candidate_folders, like=spans)),
            idle,
        )
        partition_col = F.concat_ws(
            "_", event_date("session_start"), event_date("session_end")
        )
        sessions.overwrite(
            cluster_by_partition(merged_sessions, partition_col),
            partition_col,
            batch.marks,
            replacing=candidate_folders,
        )

    updates = get_updates_with_owner(parse_timestamps(stream_files(lake.spark, source)))
    run_batches(exclude_erased(lake, updates), lake.checkpoint(*_TABLE), process_batch)
    return lake.table(*_TABLE)


def _find_candidate_folders(
    sessions: Table, new_folders: list[Folder], idle: timedelta
) -> list[Folder]:
    """Return the folders whose sessions could merge with an update on any of the dates in `new_folders`."""
    update_days = sorted(
        date.fromisoformat(folder.part).toordinal() for folder in new_folders
    )
    margin_days = math.ceil(idle / timedelta(days=1))

    def is_candidate(folder: Folder) -> bool:
        start_day, end_day = (
            date.fromisoformat(date_str).toordinal()
            for date_str in folder.part.split("_")
        )
        return bisect.bisect_left(
            update_days, start_day - margin_days
        ) < bisect.bisect_right(update_days, end_day + margin_days)

    return list(filter(is_candidate, sessions.folders))


def _aggregate_activity_spans(updates: DataFrame, idle: timedelta) -> DataFrame:
    """Pre-aggregate each owner's updates into tumbling windows of length `idle`. Updates in a window share a session.

    This limits skew in later steps: even a high-volume owner such as a shared queue has at most one row per window.
    """
    event_time = F.col("last_updated_at")
    return (
        updates.groupBy(
            "owner_email",
            period_number(event_time, int(idle.total_seconds())).alias("period"),
        )
        .agg(
            F.min(event_time).alias("session_start"),
            F.max(event_time).alias("session_end"),
            F.count("*").alias("updates"),
        )
        .drop("period")
    )


def _merge_sessions(spans: DataFrame, idle: timedelta) -> DataFrame:
    """Merge each owner's activity spans and existing sessions that overlap or are at most `idle` apart."""
    start = F.col("session_start")
    end = F.col("session_end")
    return (
        spans.groupBy(
            "owner_email",
            F.session_window(start, _to_gap_interval(end - start + F.lit(idle))),
        )
        .agg(
            F.min(start).alias("session_start"),
            F.max(end).alias("session_end"),
            F.sum("updates").alias("updates"),
        )
        .select(*spans.columns)
    )


def _to_gap_interval(duration: Column) -> Column:
    return F.make_interval(secs=duration.cast("decimal(18,6)"))
