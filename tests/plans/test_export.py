"""Tests that each change is exported exactly once and the watermark advances only after the write."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.comparison import to_row_multiset
from tests.rows import day, landed, update
from ticketlake.plans import export
from ticketlake.plans.bronze import run_bronze
from ticketlake.sandbox import FIRST_RUN
from ticketlake.sources.locks import AlreadyRunningError

TIMES = {"old": day(1), "edge": day(2), "new": day(3), "unreadable": "n/a"}
REQUESTS = [update(request_id, "x", ts) for request_id, ts in TIMES.items()]


@pytest.fixture
def source(spark):
    return landed(spark, *REQUESTS)


def landed_ids(lake) -> list[str]:
    return sorted(
        row.request_id
        for row in lake.spark.table(export.landing_table_name(lake)).collect()
    )


@pytest.mark.parametrize("watermark", [None, "yesterday"])
def test_exports_all_rows_once_when_watermark_is_missing_or_invalid(
    lake, source, watermark
):
    export.set_watermark(lake, watermark)
    states = [export.run_export(lake, source) for _ in range(2)]
    assert to_row_multiset(
        lake.spark.table(export.landing_table_name(lake))
    ) == to_row_multiset(source)
    assert [state.watermark for state in states] == [day(3), day(3)]
    assert [
        tuple(export.describe_run(lake, state).first())[:2] for state in states
    ] == [(1, 4), (2, 0)]


def test_exports_only_valid_timestamps_strictly_after_watermark(lake, source):
    export.set_watermark(lake, str(day(2)))
    export.run_export(lake, source)
    assert landed_ids(lake) == ["new"]
    export.run_export(lake, landed(lake.spark, *REQUESTS, update("newer", "x", day(4))))
    assert landed_ids(lake) == ["new", "newer"]
    assert export.load_export_state(replace(lake, env="prod")).watermark is None


def test_crash_before_watermark_commit_creates_no_duplicates(lake, source):
    export.deliver_changes(lake, source)
    assert export.load_export_state(lake).watermark is None
    updated_source_df = landed(lake.spark, *REQUESTS, update("newer", "x", day(4)))
    assert [export.run_export(lake, updated_source_df).watermark for _ in range(2)] == [
        day(3),
        day(4),
    ]
    assert to_row_multiset(
        lake.spark.table(export.landing_table_name(lake))
    ) == to_row_multiset(updated_source_df)


def test_failed_write_exports_nothing_and_preserves_watermark(lake, source):
    failing_df = source.filter(
        F.assert_true(F.col("request_id") != "new", "lost connection").isNull()
    )
    with pytest.raises(Exception, match="lost connection"):
        export.run_export(lake, failing_df)
    assert export.load_export_state(lake) == export.ExportState()
    assert run_bronze(lake, FIRST_RUN).total_records == 0


def test_lock_prevents_concurrent_exports_in_same_environment(lake, source):
    with export.export_lock(lake):
        with pytest.raises(AlreadyRunningError):
            export.run_export(lake, source)
        assert export.run_export(replace(lake, env="prod"), source).finished_runs == 1


def test_backfills_update_missed_by_watermark_exactly_once(lake, source):
    export.set_watermark(lake, str(day(2)))
    export.run_export(lake, source)
    run_bronze(lake, FIRST_RUN)
    for _ in range(2):
        export.resend_missed(lake, source, since=day(2))
    assert Counter(landed_ids(lake)) == Counter(["edge", "new"])
