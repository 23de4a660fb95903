"""Tests that streaming jobs correct their output for late data and recover from a failure at any write."""

from collections import Counter
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.comparison import to_row_multiset
from tests.rows import (
    NEW_ID,
    OLD_ID,
    bronze,
    day,
    folders_read,
    write_landing_file,
    landed,
    silver,
    stopped_at,
    update,
)
from ticketlake.lakehouse import LAYERS
from ticketlake.operators.cleaning import clean_updates, parse_timestamps
from ticketlake.operators.scd2 import END, START
from ticketlake.sandbox import FIRST_RUN, SECOND_RUN
from ticketlake.sources.datasets import read_dataset
from ticketlake.sources.landing import land_files
from ticketlake.streaming import batches, queries
from ticketlake.streaming.alerts import alert_on_reopenings, alert_on_timeouts
from ticketlake.streaming.history import maintain_status_history
from ticketlake.streaming.hourly import count_hourly_updates, set_aside_updates
from ticketlake.streaming.sessions import maintain_owner_sessions
from ticketlake.streaming.silver import merge_into_silver
from ticketlake.streaming.status_counts import maintain_status_counts
from ticketlake.streaming.updates import deduplicate_updates

# Fictitious email address.
OWNER = "kim@example.org"


def run_with_interruptions(job, *table_names: str):
    """Fail the job just before and after each table's commit, then run it to completion and return its output."""
    for table_name in table_names:
        for after_commit in (False, True):
            with stopped_at(table_name, after_commit):
                job()
    return job().read()


def test_removes_duplicates_regardless_of_lateness(lake):
    def run_job():
        return deduplicate_updates(lake, lake.landing)

    first_batch = [
        update("a", "x", day(1)),
        update("a", "x", None),
        update("b", "x", day(30)),
    ]
    write_landing_file(lake, *first_batch, *first_batch, update(None, "x", day(1)))
    run_job()
    write_landing_file(
        lake,
        *(row | {"current_status": "y"} for row in first_batch),
        update(" a", "y", day(1))
    )
    expected = [
        ("a", "x", day(1)),
        ("a", "x", None),
        ("b", "x", day(30)),
        (" a", "y", day(1)),
    ]
    result_df = run_with_interruptions(run_job, "distinct_updates")
    assert to_row_multiset(
        result_df, "request_id", "current_status", "last_updated_at"
    ) == Counter(expected)


def test_deduplicated_rows_are_subset_of_input(spark, odd_dir):
    input_df = parse_timestamps(read_dataset(spark, odd_dir, "landed_requests")).drop(
        "export_date"
    )
    assert to_row_multiset(
        queries.stream_dedup_updates(spark, odd_dir)
    ) <= to_row_multiset(input_df)


def test_compacts_files_from_multiple_batches(lake, monkeypatch):
    monkeypatch.setattr(batches, "BATCHES_PER_FOLDER", 2)
    for request_id in "abc":
        write_landing_file(
            lake, update(request_id, "x", day(1)), update("a", "x", day(1))
        )
        updates_table = deduplicate_updates(lake, lake.landing)
    assert (len(updates_table.folders), updates_table.read().count()) == (2, 3)


def test_silver_merge_applies_newer_updates_and_ignores_stale_ones(lake):
    write_landing_file(
        lake, update("a", "pending", day(5)), update("b", "pending", day(5))
    )
    merge_into_silver(lake, lake.landing, lambda: FIRST_RUN)
    write_landing_file(
        lake, update("a", "late and older", day(1)), update("b", None, day(6))
    )
    table_names = ("requests_scd", "newest_merged")
    result_df = run_with_interruptions(
        lambda: merge_into_silver(lake, lake.landing, lambda: SECOND_RUN), *table_names
    )
    expected = [
        ("a", "PENDING", day(5), None),
        ("b", "PENDING", day(5), SECOND_RUN),
        ("b", None, day(6), None),
    ]
    assert to_row_multiset(
        result_df, "request_id", "current_status", START, END
    ) == Counter(expected)


def test_streamed_versions_start_at_input_timestamps_and_do_not_exceed_input_count(
    spark, odd_dir
):
    input_df = parse_timestamps(read_dataset(spark, odd_dir, "landed_requests"))
    updates = to_row_multiset(
        clean_updates(input_df, "current_status", "last_updated_at")
    )
    rows_per_request = Counter(request_id for request_id, *_ in updates.elements())
    for version in queries.stream_silver_merge(spark, odd_dir).collect():
        assert (
            version[:3] in updates
            and 1 <= version.versions <= rows_per_request[version.request_id]
        )


def test_late_update_splits_moves_or_removes_versions(lake):
    def run_job():
        return maintain_status_history(lake, lake.landing)

    statuses = {"split": "aab", "moved": "aab", "removed": "bab"}
    write_landing_file(
        lake,
        *(
            update(key, status, day(2 * i + 2))
            for key in statuses
            for i, status in enumerate(statuses[key])
        )
    )
    run_job()
    write_landing_file(
        lake,
        update("split", "c", day(3)),
        update("moved", "b", day(5)),
        update("removed", "b", day(4)),
    )
    history_df = run_with_interruptions(run_job, "status_log", "live_status_history")
    assert to_row_multiset(history_df) == Counter(
        [
            ("split", 1, "A", day(2), day(3), False),
            ("split", 2, "C", day(3), day(4), False),
            ("split", 3, "A", day(4), day(6), False),
            ("split", 4, "B", day(6), None, True),
            ("moved", 1, "A", day(2), day(5), False),
            ("moved", 2, "B", day(5), None, True),
            ("removed", 1, "B", day(2), None, True),
        ]
    )


def test_status_counts_reflect_status_changes_and_drop_empty_groups(lake):
    def run_job():
        return maintain_status_counts(lake, lake.landing)

    write_landing_file(
        lake,
        update("a", "pending", day(5), department="IT"),
        update("b", "done", day(5), department="IT"),
    )
    assert to_row_multiset(run_job().read()) == Counter(
        [("PENDING", 1, 1), ("DONE", 1, 1)]
    )
    write_landing_file(
        lake,
        update("a", "done", day(6), department="HR"),
        update("b", "pending", day(1)),
    )
    counts_df = run_with_interruptions(
        run_job, "live_request_states", "live_status_cells", "live_requests_by_status"
    )
    assert to_row_multiset(counts_df) == Counter([("DONE", 2, 2)])


def test_counted_and_quarantined_rows_sum_to_input_count(lake):
    def run_job():
        return count_hourly_updates(lake, lake.landing)

    def write_batch(exported_at, *timestamps):
        df = landed(lake.spark, *(update(None, " Failed", ts) for ts in timestamps))
        land_files(
            df.withColumn("export_date", F.lit(exported_at.date())), lake.landing
        )

    write_batch(day(1), day(1, 9, 59), day(2), "n/a")
    run_with_interruptions(run_job, "set_aside_updates")
    write_batch(day(4), day(1, 9))
    write_batch(day(5), day(1, 9))
    assert to_row_multiset(
        run_with_interruptions(run_job, "hourly_updates")
    ) == Counter([(day(1, 9), None, 2, 2)])
    assert set_aside_updates(lake).read().count() == 3


def test_late_update_merges_sessions_and_duplicates_count_once(lake):
    def run_job():
        return maintain_owner_sessions(lake, lake.landing)

    def write_batch(*timestamps):
        write_landing_file(
            lake, *(update("a", "x", ts, owner_email=OWNER) for ts in timestamps)
        )

    write_batch(day(1, 9), day(1, 10), day(1, 10, 31))
    assert run_job().read().count() == 3
    write_batch(day(1, 9, 30), day(1, 10))
    sessions_df = run_with_interruptions(run_job, "owner_update_log", "owner_sessions")
    assert to_row_multiset(sessions_df) == Counter(
        [(OWNER, day(1, 9), day(1, 10), 3), (OWNER, day(1, 10, 31), day(1, 10, 31), 1)]
    )


def test_reopen_alert_is_emitted_once(lake):
    def run_job():
        return alert_on_reopenings(lake, lake.landing)

    lake.silver().overwrite(
        silver(
            lake.spark,
            update("done", "COMPLETED", day(5)),
            update("open", "PENDING", day(5)),
        )
    )
    non_reopenings = [
        update("done", "pending", day(5)),
        update("done", "failed", day(6)),
        update("open", "on hold", day(6)),
    ]
    land_files(
        bronze(lake.spark, update("done", "pending", day(7)), *non_reopenings),
        lake.landing,
    )
    run_job()
    land_files(
        bronze(
            lake.spark, update(" done", "Pending", day(7)), update("done", "", day(7))
        ),
        lake.landing,
    )
    alerts = to_row_multiset(
        run_with_interruptions(run_job, "reopen_alerts"),
        "request_id",
        "new_status",
        "finished_at",
    )
    assert alerts == Counter([("done", "PENDING", day(5)), ("done", "", day(5))])


def test_timeout_fires_without_new_data_and_is_retracted_by_late_arriving_response(
    lake,
):
    write_landing_file(
        lake,
        *(update(key, "pending", day(1)) for key in ("forgotten", "answered", "slow"))
    )
    assert (
        alert_on_timeouts(lake, lake.landing, day(4) - timedelta(seconds=1))
        .read()
        .isEmpty()
    )
    assert alert_on_timeouts(lake, lake.landing, day(4)).read().count() == 3
    write_landing_file(
        lake, update("answered", "approved", day(4)), update("slow", "approved", day(5))
    )
    alerts_df = run_with_interruptions(
        lambda: alert_on_timeouts(lake, lake.landing, day(9)),
        "pending_log",
        "pending_waits",
        "pending_timeouts",
    )
    assert to_row_multiset(alerts_df) == Counter(
        [("forgotten", day(1), day(4), None), ("slow", day(1), day(4), day(5))]
    )


def test_late_pending_row_matches_response_from_past_month(lake):
    january = datetime(2025, 1, 10)
    march = datetime(2025, 3, 10)
    write_landing_file(
        lake,
        update("a", "approved", march),
        update("a", "pending", day(1)),
        update("a", "approved", day(2)),
    )
    assert alert_on_timeouts(lake, lake.landing, day(9)).read().isEmpty()
    write_landing_file(lake, update("a", "pending", january))
    alerts_df = alert_on_timeouts(lake, lake.landing, day(9)).read()
    assert to_row_multiset(alerts_df, "pending_at", "answered_at") == Counter(
        [(january, march)]
    )


def get_table_folders(lake) -> set:
    return {
        folder
        for layer in LAYERS
        for table in lake.tables(layer)
        for folder in table.folders
    }


@pytest.mark.parametrize(
    "job",
    [
        merge_into_silver,
        maintain_status_history,
        maintain_status_counts,
        partial(alert_on_timeouts, clock=day(9)),
    ],
)
def test_batch_does_not_read_or_rewrite_unaffected_id_ranges(lake, job):
    write_landing_file(
        lake, update(OLD_ID, "pending", day(1)), update(NEW_ID, "pending", day(1))
    )
    job(lake, lake.landing)
    unaffected = {
        folder for folder in get_table_folders(lake) if "ids0" in (folder.part or "")
    }
    write_landing_file(lake, update(NEW_ID, "completed", day(2)))
    with folders_read() as scanned:
        job(lake, lake.landing)
    assert (
        unaffected
        and scanned
        and unaffected.isdisjoint(scanned)
        and unaffected < get_table_folders(lake)
    )


@pytest.mark.parametrize("job", [deduplicate_updates, maintain_owner_sessions])
def test_batch_with_late_row_reads_only_affected_date_partitions(lake, job):
    def write_batch(request_id, *months):
        write_landing_file(
            lake,
            *(
                update(
                    request_id, "x", datetime(2025, month, 15, 12), owner_email=OWNER
                )
                for month in months
            )
        )

    write_batch("a", 1, 2, 5, 8, 9)
    job(lake, lake.landing)
    write_batch("b", 1, 9)
    with folders_read() as scanned:
        job(lake, lake.landing)
    assert {folder.part[:10] for folder in scanned} == {"2025-01-15", "2025-09-15"}


def test_merges_sessions_across_midnight(lake):
    for timestamps in (
        [day(1, 23, 40)],
        [day(2, 0, 35)],
        [day(2, 0, 5)],
        [day(1, 23, 15)],
    ):
        write_landing_file(
            lake, *(update("a", "x", ts, owner_email=OWNER) for ts in timestamps)
        )
        sessions_table = maintain_owner_sessions(lake, lake.landing)
    assert to_row_multiset(sessions_table.read()) == Counter(
        [(OWNER, day(1, 23, 15), day(2, 0, 35), 4)]
    )
