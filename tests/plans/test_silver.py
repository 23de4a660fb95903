"""Tests for silver jobs on persisted tables: reporting, failure recovery, reruns and maintenance."""

from collections import Counter
from dataclasses import replace

import pytest

from tests.comparison import to_row_multiset
from tests.rows import (
    NEW_ID,
    OLD_ID,
    bronze,
    day,
    folders_read,
    landed,
    stopped_at,
    update,
)
from ticketlake.plans.history import (
    list_closed_folders,
    list_open_folders,
    read_current,
)
from ticketlake.plans.latest_state import update_latest_state
from ticketlake.plans.maintenance import (
    archive_superseded,
    compact_bronze,
    compact_layers,
)
from ticketlake.plans.silver import (
    STATUS_HISTORY,
    SilverReport,
    close_deleted,
    repair_silver,
    roll_back_silver,
    run_silver,
)
from ticketlake.quality.silver import check_integrity
from ticketlake.sandbox import FIRST_RUN, SECOND_RUN, THIRD_RUN, sandbox
from ticketlake.schemas import SILVER_SCHEMA


def append_to_bronze(lake, *updates: dict) -> None:
    lake.bronze().append(bronze(lake.spark, *updates), "2025-08-31")


def versions(lake) -> Counter:
    return to_row_multiset(
        lake.spark.table(lake.silver().name),
        "request_id",
        "current_status",
        "is_current",
    )


@pytest.mark.parametrize("incremental", [False, True])
def test_first_run_creates_table_and_later_runs_preserve_history(lake, incremental):
    append_to_bronze(
        lake,
        update("a", "new", day(1)),
        update("a", "pending", day(2)),
        update("b", "done", day(2)),
    )
    assert run_silver(lake, FIRST_RUN, incremental=incremental) == SilverReport(
        2, 2, 0, {"PENDING": 1, "DONE": 1}
    )
    append_to_bronze(lake, update("a", "done", day(3)), update("c", None, day(3)))
    for run_time in (SECOND_RUN, THIRD_RUN):
        report = run_silver(lake, run_time, incremental=incremental)
        assert report == SilverReport(4, 3, 1, {"DONE": 2, None: 1})
        assert list(report.current_by_status) == ["DONE", None]
    assert lake.spark.table(lake.silver().name).schema == SILVER_SCHEMA


def test_closed_version_files_are_preserved_by_merge_and_combined_by_compaction(lake):
    closed_files = []
    for run_number, run_time in enumerate((FIRST_RUN, SECOND_RUN, THIRD_RUN), start=1):
        append_to_bronze(lake, update("a", f"status {run_number}", day(run_number)))
        run_silver(lake, run_time)
        closed_files.append(
            set(lake.silver().read().inputFiles())
            - set(read_current(lake.silver()).inputFiles())
        )
    assert closed_files[0] < closed_files[1] < closed_files[2]
    versions_before = versions(lake)
    compact_layers(lake)
    assert (len(lake.silver().folders), versions(lake)) == (2, versions_before)


def test_merge_rewrites_only_changed_id_ranges_and_counts_closed_versions_once(lake):
    append_to_bronze(
        lake, update(OLD_ID, "pending", day(1)), update(NEW_ID, "pending", day(1))
    )
    run_silver(lake, FIRST_RUN)
    unchanged_folders = list_open_folders(lake.silver(), ["ids0"])
    append_to_bronze(
        lake, update(OLD_ID, "pending", day(2)), update(NEW_ID, "done", day(2))
    )
    run_silver(lake, SECOND_RUN)
    merged_table = lake.silver()
    assert (
        list_open_folders(merged_table, ["ids0"]) == unchanged_folders
        and len(merged_table.folders) == 3
    )

    entries_before = merged_table.path.names()
    with folders_read() as scanned_folders:
        assert run_silver(lake, THIRD_RUN).history_records == 1
    assert (lake.silver().version, merged_table.path.names()) == (
        merged_table.version,
        entries_before,
    )
    assert scanned_folders.isdisjoint(list_closed_folders(merged_table))


def test_merge_closes_and_inserts_versions_atomically(lake):
    append_to_bronze(lake, update("a", "pending", day(1)))
    run_silver(lake, FIRST_RUN)
    append_to_bronze(lake, update("a", "done", day(2)))
    with stopped_at("requests_scd"):
        run_silver(lake, SECOND_RUN)
    assert versions(lake) == Counter([("a", "PENDING", True)])
    run_silver(lake, SECOND_RUN)
    assert versions(lake) == Counter([("a", "PENDING", False), ("a", "DONE", True)])


def test_ignores_late_row_when_newer_update_was_not_stored_in_silver(lake):
    for day_of_month, status in ((1, "pending"), (9, "pending"), (5, "on hold")):
        append_to_bronze(lake, update("a", status, day(day_of_month)))
        run_silver(lake, day(20 + day_of_month), incremental=True)
    assert versions(lake) == Counter([("a", "PENDING", True)])


def test_incremental_runs_tolerate_failure_and_bronze_maintenance(lake):
    append_to_bronze(lake, update("a", "pending", day(1)))
    run_silver(lake, FIRST_RUN, incremental=True)
    append_to_bronze(lake, update("a", "done", day(2)))
    compact_bronze(lake)
    with stopped_at("requests_scd", after_commit=True):
        run_silver(lake, SECOND_RUN, incremental=True)
    run_silver(lake, SECOND_RUN, incremental=True)
    version = lake.silver().version
    archive_superseded(lake, SECOND_RUN)
    run_silver(lake, THIRD_RUN, incremental=True)
    assert lake.silver().version == version
    assert versions(lake) == Counter([("a", "PENDING", False), ("a", "DONE", True)])


def test_rollback_restores_previous_state_and_allows_rerun(lake):
    snapshots = []
    for i, run_time in enumerate((FIRST_RUN, SECOND_RUN, THIRD_RUN), start=1):
        append_to_bronze(
            lake, update("a", f"status {i}", day(i)), update(f"new {i}", None, day(i))
        )
        run_silver(lake, run_time, incremental=True)
        snapshots.append(to_row_multiset(lake.silver().read()))
    roll_back_silver(lake, THIRD_RUN)
    assert to_row_multiset(lake.silver().read()) == snapshots[1]
    run_silver(lake, THIRD_RUN, incremental=True)
    assert to_row_multiset(lake.silver().read()) == snapshots[2]


def test_reprocesses_bronze_when_silver_or_merge_rule_changes(lake):
    append_to_bronze(lake, update("a", "x", day(1), location="Oslo"))
    run_silver(lake, day(20))
    append_to_bronze(lake, update("a", "x", day(2)), update("b", None, None))
    run_silver(lake, day(21))
    roll_back_silver(lake, day(21))
    assert run_silver(lake, day(21)).total_records == 2
    assert (
        run_silver(
            lake, day(21), replace(STATUS_HISTORY, tracked=("location",))
        ).total_records
        == 3
    )


@pytest.mark.parametrize(
    "changed", [{"null_safe": False}, {"tracked": ("_cleaned_at",)}]
)
def test_non_idempotent_rule_adds_version_without_new_rows(lake, changed):
    append_to_bronze(lake, update("a", None, day(1)))
    rule = replace(STATUS_HISTORY, **changed)
    assert [
        run_silver(lake, run_time, rule).total_records
        for run_time in (FIRST_RUN, SECOND_RUN)
    ] == [1, 2]


def test_incremental_merge_requires_null_safe_rule(lake):
    with pytest.raises(ValueError):
        run_silver(
            lake, FIRST_RUN, replace(STATUS_HISTORY, null_safe=False), incremental=True
        )


def test_repair_leaves_one_current_row_per_request_and_is_idempotent(spark, odd_dir):
    lake = sandbox(spark, silver_from=odd_dir)
    repair_silver(lake, FIRST_RUN)
    repaired_df = lake.silver().read()
    assert set(
        to_row_multiset(
            check_integrity(repaired_df),
            "current_rows",
            "repeated_statuses",
            "gap_count",
        )
    ) == {(1, 0, 0)}
    repair_silver(lake, SECOND_RUN)
    assert to_row_multiset(lake.silver().read()) == to_row_multiset(repaired_df)


def test_deleted_request_is_closed_once(lake):
    append_to_bronze(lake, update("kept", "x", day(1)), update("gone", "x", day(1)))
    run_silver(lake, FIRST_RUN)
    for run_time in (SECOND_RUN, THIRD_RUN):
        close_deleted(
            lake,
            landed(lake.spark, update(" kept ", "x", None), update(None, "x", None)),
            run_time,
        )
    end_dates = to_row_multiset(
        lake.silver().read(), "request_id", "effective_end_date"
    )
    assert end_dates == Counter([("kept", None), ("gone", SECOND_RUN)])


def test_only_strictly_newer_update_overwrites_latest_state(lake):
    append_to_bronze(
        lake,
        update("a", "x", day(2), location="Oslo"),
        update("b", "x", day(2), location="Oslo"),
    )
    run_silver(lake, FIRST_RUN)
    for _ in range(2):
        append_to_bronze(
            lake,
            update("a", "z", day(2)),
            update("b", "x", day(3)),
            update("c", "x", None),
        )
        state = to_row_multiset(
            update_latest_state(lake).read(), "request_id", "location", "last_action"
        )
        assert state == Counter(
            [("a", "Oslo", "kept"), ("b", None, "updated"), ("c", None, "inserted")]
        )
