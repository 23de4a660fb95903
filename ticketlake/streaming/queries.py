"""Run each streaming job in a sandbox on the extracts in a data directory and return its final table.

All rows are replayed in arrival order, split into a few deliveries containing only the columns that the job reads. The
job stops after each delivery and resumes from its checkpoint for the next.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.lakehouse import Lakehouse
from ticketlake.operators.scd2 import START
from ticketlake.plans.history import read_current
from ticketlake.sandbox import FIRST_RUN, sandbox
from ticketlake.schemas import REQUEST_COLUMNS
from ticketlake.sources.datasets import read_dataset
from ticketlake.sources.landing import replay_deliveries
from ticketlake.streaming.alerts import alert_on_reopenings, alert_on_timeouts
from ticketlake.streaming.history import maintain_status_history
from ticketlake.streaming.hourly import count_hourly_updates
from ticketlake.streaming.sessions import maintain_owner_sessions
from ticketlake.streaming.silver import merge_into_silver
from ticketlake.streaming.status_counts import maintain_status_counts
from ticketlake.streaming.updates import deduplicate_updates

DELIVERIES = 3
STATUS_COLUMNS = ("request_id", "last_updated_at", "current_status")
FINAL_TIMEOUT_CHECK = datetime(2025, 9, 30, 6)


def _replay_landed_requests(
    lake: Lakehouse, data_dir: str, columns: Sequence[str] = REQUEST_COLUMNS
) -> Iterator[datetime]:
    landed_requests = read_dataset(lake.spark, data_dir, "landed_requests")
    return replay_deliveries(
        landed_requests.select(*columns, "export_date"),
        "export_date",
        lake.landing,
        DELIVERIES,
    )


def stream_dedup_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed updates, deduplicated by request ID and update timestamp."""
    lake = sandbox(spark)
    for _ in _replay_landed_requests(lake, data_dir):
        updates = deduplicate_updates(lake, lake.landing)
    return updates.read()


def stream_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's current version and version count after merging each micro-batch into silver."""
    lake = sandbox(spark)
    run_times = (FIRST_RUN + timedelta(days=day_offset) for day_offset in count())
    for _ in _replay_landed_requests(lake, data_dir):
        silver = merge_into_silver(lake, lake.landing, lambda: next(run_times))
    version_counts = (
        silver.read().groupBy("request_id").agg(F.count("*").alias("versions"))
    )
    return (
        read_current(silver)
        .select("request_id", "current_status", START)
        .join(version_counts, "request_id")
    )


def stream_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event-time status history, corrected for late-arriving updates."""
    lake = sandbox(spark)
    for _ in _replay_landed_requests(lake, data_dir, STATUS_COLUMNS):
        history = maintain_status_history(lake, lake.landing)
    return history.read()


def stream_gold_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live counts of requests and distinct departments per status."""
    lake = sandbox(spark)
    for _ in _replay_landed_requests(lake, data_dir, [*STATUS_COLUMNS, "department"]):
        counts = maintain_status_counts(lake, lake.landing)
    return counts.read()


def stream_hourly_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return update and failure counts per hour and department, excluding rows quarantined as late or invalid."""
    lake = sandbox(spark)
    for _ in _replay_landed_requests(lake, data_dir):
        counts = count_hourly_updates(lake, lake.landing)
    return counts.read()


def stream_owner_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's work sessions, split on inactivity gaps longer than 30 minutes."""
    lake = sandbox(spark)
    for _ in _replay_landed_requests(
        lake, data_dir, ["request_id", "last_updated_at", "owner_email"]
    ):
        sessions = maintain_owner_sessions(lake, lake.landing)
    return sessions.read()


def stream_reopen_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze updates that reopen a request with a terminal status in silver."""
    lake = sandbox(spark, silver_from=data_dir)
    updates = read_dataset(spark, data_dir, "raw_requests").select(
        *STATUS_COLUMNS, "_ingested_at"
    )
    for _ in replay_deliveries(updates, "_ingested_at", lake.landing, DELIVERIES):
        alerts = alert_on_reopenings(lake, lake.landing)
    return alerts.read()


def stream_pending_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that did not leave the pending status within 72 hours, as of the final timeout check."""
    lake = sandbox(spark)
    for delivery_date in _replay_landed_requests(lake, data_dir, STATUS_COLUMNS):
        check_time = delivery_date.replace(hour=FINAL_TIMEOUT_CHECK.hour)
        alert_on_timeouts(lake, lake.landing, min(check_time, FINAL_TIMEOUT_CHECK))
    return alert_on_timeouts(lake, lake.landing, FINAL_TIMEOUT_CHECK).read()
