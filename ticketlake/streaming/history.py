"""Incrementally maintain the event-time status history, correcting it for late-arriving updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.lakehouse import Lakehouse
from ticketlake.operators.cleaning import parse_timestamps, get_timestamped_updates
from ticketlake.operators.histories import build_status_history
from ticketlake.operators.joins import null_safe_join
from ticketlake.operators.scd2 import END, START
from ticketlake.plans.erasure import exclude_erased
from ticketlake.sources.landing import stream_files
from ticketlake.sources.partitions import get_partition_folders, overwrite_id_ranges
from ticketlake.sources.scratch import materialized
from ticketlake.sources.tables import Table
from ticketlake.streaming.batches import MicroBatch, run_batches
from ticketlake.streaming.request_log import log_updates

_TABLE = ("silver", "live_status_history")


def maintain_status_history(lake: Lakehouse, source: str) -> Table:
    """Update the history to match `build_status_history` over all rows landed under `source` so far.

    A late update can restore a status change that the history no longer shows, so the ID, timestamp and status of every
    update are logged. Each batch rebuilds only its own requests, starting from each one's earliest new event time.
    The history is partitioned by ID range, and only the affected partitions are read and overwritten.
    """

    def process_batch(batch: MicroBatch) -> None:
        history = lake.table(*_TABLE)
        if batch.is_stored_in(history):
            return
        new_updates, id_ranges, recent_updates = log_updates(
            lake.table("silver", "status_log"), batch
        )
        if not history.exists:
            overwrite_id_ranges(
                history, build_status_history(new_updates), id_ranges, batch.marks
            )
            return
        existing_versions = history.read(get_partition_folders(history, id_ranges))
        with (
            materialized(
                new_updates.groupBy("request_id").agg(
                    F.min("last_updated_at").alias("since")
                )
            ) as replay_starts,
            materialized(
                _get_effective_versions(existing_versions, replay_starts)
            ) as stale_versions,
            materialized(
                _get_updates_to_replay(recent_updates, stale_versions, replay_starts)
            ) as updates_to_replay,
        ):
            unchanged_versions = existing_versions.join(
                stale_versions, ["request_id", "version_no"], "left_anti"
            )
            rebuilt_versions = _renumber_versions(
                build_status_history(updates_to_replay), stale_versions
            )
            overwrite_id_ranges(
                history,
                unchanged_versions.unionByName(rebuilt_versions),
                id_ranges,
                batch.marks,
            )

    updates = get_timestamped_updates(
        parse_timestamps(stream_files(lake.spark, source)), "current_status"
    )
    run_batches(exclude_erased(lake, updates), lake.checkpoint(*_TABLE), process_batch)
    return lake.table(*_TABLE)


def _get_effective_versions(versions: DataFrame, replay_starts: DataFrame) -> DataFrame:
    """Return the versions that are still open or end at or after their request's `since` timestamp."""
    return null_safe_join(versions, replay_starts, ["request_id"]).filter(
        F.col(END).isNull() | (F.col(END) >= F.col("since"))
    )


def _get_updates_to_replay(
    update_log: DataFrame, stale_versions: DataFrame, replay_starts: DataFrame
) -> DataFrame:
    """Return each request's logged updates from `since` onward, seeded with the version in effect just before."""
    event_time = F.col("last_updated_at")
    later_updates = null_safe_join(update_log, replay_starts, ["request_id"]).filter(
        event_time >= F.col("since")
    )
    seed_updates = _get_versions_before_replay(stale_versions).withColumnRenamed(
        START, "last_updated_at"
    )
    return later_updates.select(*update_log.columns).unionByName(
        seed_updates.select(*update_log.columns)
    )


def _renumber_versions(
    rebuilt_versions: DataFrame, stale_versions: DataFrame
) -> DataFrame:
    """Offset the rebuilt version numbers so that they continue from each request's unchanged versions."""
    offsets = _get_versions_before_replay(stale_versions).select(
        "request_id", (F.col("version_no") - 1).alias("offset")
    )
    return (
        null_safe_join(rebuilt_versions, offsets, ["request_id"], "left")
        .withColumn("version_no", F.col("version_no") + F.coalesce("offset", F.lit(0)))
        .drop("offset")
    )


def _get_versions_before_replay(stale_versions: DataFrame) -> DataFrame:
    return stale_versions.filter(F.col(START) < F.col("since"))
