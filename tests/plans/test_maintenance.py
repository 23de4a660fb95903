"""Tests that bronze archiving and compaction never lose rows or change the records merged into silver."""

from collections import Counter
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from tests.comparison import to_row_multiset
from tests.rows import bronze, stopped_at, update
from ticketlake.operators.cleaning import get_latest_requests
from ticketlake.plans.maintenance import (
    archive_superseded,
    bronze_archive_table,
    compact_bronze,
    unused_folders,
)
from ticketlake.plans.queries import bronze_compaction
from ticketlake.sandbox import FIRST_RUN, sandbox
from ticketlake.session import changed_settings
from ticketlake.sources.datasets import read_dataset
from ticketlake.sources.storage import TemporaryPath
from ticketlake.sources.tables import Table

CUTOFF = datetime(2025, 6, 15, 0, 30)


@pytest.mark.parametrize("table", ["archived_requests", "raw_requests"])
def test_archiving_preserves_all_rows_after_crash_and_rerun(spark, odd_dir, table):
    lake = sandbox(spark, bronze_from=odd_dir)
    original_df = lake.bronze().read()
    with stopped_at(table):
        archive_superseded(lake, CUTOFF)
    assert to_row_multiset(lake.bronze().read()) == to_row_multiset(original_df)
    archive_superseded(lake, CUTOFF)
    archived_rows = to_row_multiset(bronze_archive_table(lake).read())
    archive_superseded(lake, CUTOFF)
    remaining_df = lake.bronze().read()
    archive_df = bronze_archive_table(lake).read()
    assert archived_rows and to_row_multiset(archive_df) == archived_rows
    assert to_row_multiset(remaining_df) + archived_rows == to_row_multiset(original_df)
    assert to_row_multiset(
        get_latest_requests(remaining_df, FIRST_RUN)
    ) == to_row_multiset(get_latest_requests(original_df, FIRST_RUN))
    unused_paths = [
        folder.removeprefix("file:") + "/" for folder in unused_folders(lake)
    ]
    assert unused_paths and not any(
        folder in file
        for folder in unused_paths
        for file in remaining_df.union(archive_df).inputFiles()
    )


def test_compacts_adopted_files_into_monthly_partitions(spark, odd_dir):
    lake = sandbox(spark, bronze_from=odd_dir)
    original_df = lake.bronze().read()
    compact_bronze(lake)
    assert to_row_multiset(lake.bronze().read()) == to_row_multiset(original_df)
    for folder in lake.bronze().folders:
        assert {
            f"{row._ingested_at:%Y-%m}"
            for row in lake.bronze().read([folder]).collect()
        } == {folder.part}


def test_compacts_small_daily_files_into_one_file_per_month(spark, odd_dir):
    ingest_dates = {
        row._ingested_at.date()
        for row in read_dataset(spark, odd_dir, "raw_requests").collect()
    }
    for month_stats in bronze_compaction(spark, odd_dir).collect():
        assert month_stats.files_before >= sum(
            date.replace(day=1) == month_stats.ingest_month for date in ingest_dates
        )
        assert month_stats.files_after == 1


def test_compaction_does_not_reread_source_files_after_rewrite(lake):
    table = lake.bronze()
    original_df = bronze(
        lake.spark,
        *(update(request_id, None, None) for request_id in (None, None, "", "a", "a")),
    )
    source_path = TemporaryPath(table.path, "old-")
    original_df.write.parquet(str(source_path))
    table.adopt(str(source_path), original_df.schema)
    original_stage = Table.stage

    def stage_and_delete_source_files(*args):
        staged = original_stage(*args)
        source_path.remove()
        return staged

    with patch.object(Table, "stage", stage_and_delete_source_files):
        compact_bronze(lake)
    assert not source_path.exists()
    assert to_row_multiset(lake.bronze().read()) == to_row_multiset(original_df)


@pytest.mark.parametrize(
    "damage",
    [
        pytest.param(lambda df: df.distinct(), id="copy lost"),
        pytest.param(
            lambda df: df.union(bronze(df.sparkSession, update("a", None, None))),
            id="copy added",
        ),
        pytest.param(lambda df: df.fillna(""), id="null made blank"),
    ],
)
def test_corruption_in_one_partition_aborts_entire_compaction(lake, damage):
    for partition in ("2025-07-31", "2025-08-31"):
        lake.bronze().append(
            bronze(lake.spark, update("a", None, None), update("a", None, None)),
            partition,
        )
    original_folders = lake.bronze().folders
    original_stage = Table.stage

    def stage_with_corruption(table, df, part):
        return original_stage(table, damage(df) if part == "2025-08" else df, part)

    with patch.object(Table, "stage", stage_with_corruption), pytest.raises(
        RuntimeError, match="do not hold the rows"
    ):
        compact_bronze(lake)
    assert lake.bronze().folders == original_folders


def test_compacts_folders_with_no_rows_or_no_files(lake, tmp_path):
    empty_df = bronze(lake.spark)
    lake.bronze().adopt(str(tmp_path), empty_df.schema)
    compact_bronze(lake)
    assert lake.bronze().folders == []
    for partition in (None, "2025-08-30", "2025-08-31"):
        lake.bronze().append(empty_df, partition)
    compact_bronze(lake)
    assert (
        [folder.part for folder in lake.bronze().folders],
        to_row_multiset(lake.bronze().read()),
    ) == (["2025-08"], Counter())


def test_compaction_does_not_double_count_rows_on_task_retry(lake):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    def stage_with_task_retry(table, df, part):
        return original_stage(
            table, df.mapInArrow(fail_on_first_attempt, df.schema), part
        )

    original_df = bronze(lake.spark, update("a", None, None), update(None, None, None))
    original_stage = Table.stage
    lake.bronze().append(original_df, "2025-08-31")
    with patch.object(Table, "stage", stage_with_task_retry):
        compact_bronze(lake)
    assert [folder.part for folder in lake.bronze().folders] == ["2025-08"]
    assert to_row_multiset(lake.bronze().read()) == to_row_multiset(original_df)


def test_compaction_respects_session_config_and_does_not_break_mllib(lake):
    lake.bronze().append(bronze(lake.spark, update("a", None, None)), "2025-08-31")
    with changed_settings(lake.spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        compact_bronze(lake)
    [file] = lake.bronze().read().inputFiles()
    assert file.endswith(".gz.parquet")
    labeled_df = lake.spark.range(4).selectExpr("id", "id % 2 AS label")
    training_df = VectorAssembler(inputCols=["id"], outputCol="features").transform(
        labeled_df
    )
    assert (
        len(
            LogisticRegression(maxIter=1)
            .fit(training_df)
            .transform(training_df)
            .collect()
        )
        == 4
    )
