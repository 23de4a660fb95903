"""Tests for replaying historical rows into a landing folder and deriving export dates."""

import os
from datetime import UTC, date, datetime

from tests.comparison import to_row_multiset
from tests.rows import landed, update
from ticketlake.sources.landing import land_files, read_files, replay_deliveries


def test_replay_writes_each_row_once_in_order_including_extreme_dates(lake):
    dates = [
        date.min,
        date(2025, 8, 1),
        date(2025, 8, 2),
        date(2025, 8, 3),
        date(2025, 8, 9),
        date.max,
    ]
    df = lake.spark.createDataFrame(
        [("a", day) for day in dates * 2], "request_id string, export_date date"
    )
    cumulative_counts = []
    for cutoff in replay_deliveries(df, "export_date", lake.landing, deliveries=3):
        landed_dates = to_row_multiset(
            read_files(lake.spark, lake.landing), "export_date"
        )
        assert landed_dates == {(day,): 2 for day in dates if day <= cutoff.date()}
        cumulative_counts.append(landed_dates.total())
    assert cumulative_counts == [4, 8, 12]


def test_export_date_defaults_to_file_modification_date_in_utc(spark, tmp_path):
    land_files(landed(spark, update("a", "x", None)), str(tmp_path))
    mtime = datetime(2025, 8, 2, 0, 30, tzinfo=UTC).timestamp()
    for file in tmp_path.rglob("*.parquet"):
        os.utime(file, (mtime, mtime))
    assert read_files(spark, str(tmp_path)).first().export_date == date(2025, 8, 2)
