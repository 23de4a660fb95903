"""Tests that each landing file is ingested exactly once, regardless of its path, modification time or schema."""

import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import to_row_multiset
from tests.rows import day, write_landing_file, stopped_at, update
from ticketlake.plans.bronze import run_bronze
from ticketlake.plans.maintenance import archive_superseded
from ticketlake.plans.quarantine import quarantine_table, release_repaired
from ticketlake.quality.bronze import audit_bronze, preview
from ticketlake.sandbox import FIRST_RUN, SECOND_RUN, THIRD_RUN
from ticketlake.schemas import BRONZE_SCHEMA


def write_file(lake, relative_path: str, **columns: list) -> Path:
    path = Path(lake.landing.removeprefix("file:")) / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return path


def test_discovers_files_recursively_and_matches_columns_by_name(lake):
    write_file(
        lake, "top.parquet", request_id=["a"], last_updated_at=["2025-08-01 00:00:00"]
    )
    write_file(
        lake,
        "location=Oslo/deep/b.parquet",
        priority=["high"],
        last_updated_at=["n/a"],
        request_id=["b"],
    )
    audit = run_bronze(lake, FIRST_RUN)
    bronze_df = lake.spark.table(lake.bronze().name)
    assert bronze_df.schema == BRONZE_SCHEMA
    expected = [
        ("a", day(1), None, FIRST_RUN, "dev"),
        ("b", None, None, FIRST_RUN, "dev"),
    ]
    assert to_row_multiset(
        bronze_df, "request_id", "last_updated_at", "location", "_ingested_at", "_env"
    ) == Counter(expected)
    assert {Path(row._source_file).name for row in bronze_df.collect()} == {
        "top.parquet",
        "b.parquet",
    }
    assert (audit.total_records, audit.null_last_updated_at) == (2, 1)


def test_skips_processed_files_and_ingests_new_files_regardless_of_age(lake):
    write_file(lake, "first.parquet", request_id=["a", "a"])
    run_bronze(lake, FIRST_RUN)
    write_file(lake, "first.parquet", request_id=["overwritten"])
    os.utime(write_file(lake, "restored.parquet", request_id=["b"]), (1, 1))
    run_bronze(lake, SECOND_RUN)
    assert run_bronze(lake, THIRD_RUN).total_records == 3
    actual = to_row_multiset(lake.bronze().read(), "request_id", "_ingested_at")
    assert actual == Counter([("a", FIRST_RUN), ("a", FIRST_RUN), ("b", SECOND_RUN)])


@pytest.mark.parametrize("after_commit", [False, True])
def test_ingests_each_file_exactly_once_after_crash(lake, after_commit):
    for request_id in "abc":
        write_file(lake, f"{request_id}.parquet", request_id=[request_id])
    with stopped_at("raw_requests", after_commit):
        run_bronze(lake, FIRST_RUN, files_per_batch=2)
    assert run_bronze(lake, FIRST_RUN).total_records == 3
    assert to_row_multiset(lake.bronze().read(), "request_id") == Counter(
        [("a",), ("b",), ("c",)]
    )


def test_run_without_files_creates_empty_table(lake):
    assert run_bronze(lake, FIRST_RUN).total_records == 0
    assert lake.spark.table(lake.bronze().name).count() == 0


def test_recomputes_audit_after_archiving(lake):
    write_landing_file(
        lake,
        update("a", "x", "n/a"),
        update("a", "x", day(1)),
        update(None, "x", day(1)),
        update(" ", "x", day(1)),
    )
    assert tuple(run_bronze(lake, FIRST_RUN)) == (4, 1, 1, 1)
    archive_superseded(lake, SECOND_RUN)
    write_landing_file(lake, update("b", "x", day(2)))
    assert (
        run_bronze(lake, SECOND_RUN)
        == audit_bronze(lake.bronze().read()).first()
        == (3, 0, 0, 1)
    )


def test_preview_returns_five_rows(lake):
    write_file(lake, "many.parquet", request_id=list("abcdefgh"))
    run_bronze(lake, FIRST_RUN)
    assert preview(lake.bronze().read()).count() == 5


def test_quarantines_invalid_rows_and_releases_repaired_rows_exactly_once(lake):
    updated_at_by_id = {
        "sound": day(2),
        "mendable": "2025-08-02T00:00:00Z",
        "early": "2025-07-31 23:59:59",
    }
    complete_rows = (
        update(request_id, "x", ts, request_created_at=day(1))
        for request_id, ts in updated_at_by_id.items()
    )
    write_landing_file(lake, update(" ", None, "n/a"), *complete_rows)
    with stopped_at("raw_requests"):
        run_bronze(lake, FIRST_RUN, screen=True)
    assert run_bronze(lake, FIRST_RUN, screen=True).total_records == 1
    assert to_row_multiset(
        quarantine_table(lake).read(), "request_id", "reasons"
    ) == Counter(
        [
            (" ", "missing_id,missing_status,bad_created_at,bad_updated_at"),
            ("mendable", "bad_updated_at"),
            ("early", "updated_before_created"),
        ]
    )
    for run_time in (SECOND_RUN, THIRD_RUN):
        release_repaired(lake, run_time)
    actual = to_row_multiset(
        lake.bronze().read(), "request_id", "last_updated_at", "_ingested_at"
    )
    assert actual == Counter(
        [("sound", day(2), FIRST_RUN), ("mendable", day(2), SECOND_RUN)]
    )
