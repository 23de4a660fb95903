"""Tests for environment setup and the end-to-end pipeline from landing files to gold."""

from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import pytest

from tests.comparison import to_row_multiset
from tests.rows import (
    bronze,
    day,
    write_landing_file,
    landed,
    silver,
    stopped_at,
    update,
)
from ticketlake.plans.consistency import validate_consistency
from ticketlake.plans.gold import GOLD_TABLES, run_gold
from ticketlake.plans.medallion import run_medallion
from ticketlake.plans.setup import describe_environment, set_up
from ticketlake.plans.silver import close_deleted
from ticketlake.sandbox import FIRST_RUN, SECOND_RUN, create_empty_lakehouse


def test_uses_configured_schema_names(spark):
    lake = replace(
        create_empty_lakehouse(spark, "prod"),
        bronze_schema="raw",
        silver_schema="clean",
        gold_schema="marts",
    )
    write_landing_file(lake, update("a", "pending", day(1)))
    report = run_medallion(lake, FIRST_RUN)
    assert (report.bronze.total_records, report.silver.current_by_status) == (
        1,
        {"PENDING": 1},
    )
    assert set_up(lake) == [
        f"{lake.catalog}_prod_{name}" for name in ("clean", "marts", "raw")
    ]
    assert (
        spark.table(f"{lake.catalog}_prod_marts.owner_workload")
        .first()
        .pending_requests
        == 1
    )
    assert to_row_multiset(
        describe_environment(lake), "schema_comment", "table_count"
    ) == Counter(
        (f"{name} layer - prod environment", count)
        for name, count in (("raw", 1), ("clean", 1), ("marts", 4))
    )


@pytest.mark.parametrize("name", ["", "Dev", "../prod", "dev; DROP SCHEMA x"])
def test_rejects_unsafe_environment_names(lake, name):
    with pytest.raises(ValueError):
        replace(lake, env=name)


def test_failed_stage_blocks_downstream_stages_until_rerun(lake):
    write_landing_file(lake, update("a", "pending", day(1)))
    run_medallion(lake, FIRST_RUN)
    write_landing_file(lake, update("a", "failed", day(2)), update("b", None, day(2)))
    for table_name, after_commit in (("raw_requests", True), ("requests_scd", False)):
        with stopped_at(table_name, after_commit):
            run_medallion(lake, SECOND_RUN)
        assert (
            lake.silver().version == lake.table("gold", "owner_workload").version == 1
        )
    with stopped_at("requests_by_location"):
        run_medallion(lake, SECOND_RUN)
    with pytest.raises(
        RuntimeError, match="disagree: {'outdated_requests_by_location': 3}"
    ):
        validate_consistency(lake)
    report = run_medallion(lake, SECOND_RUN)
    assert (
        report.bronze.total_records,
        report.silver.total_records,
        report.silver.current_records,
    ) == (3, 3, 2)
    validate_consistency(lake)


def test_restart_skips_completed_work_and_reports_all_stages(lake):
    duplicated_rows = [
        update(" a", "pending", day(1)),
        update("", None, "no time"),
        update(None, "pending", day(1)),
    ]
    write_landing_file(
        lake, *duplicated_rows, *duplicated_rows, update("a", "failed", day(2))
    )
    with stopped_at("requests_by_location"):
        run_medallion(lake, FIRST_RUN)
    with patch("ticketlake.plans.silver.merge_latest") as mock_merge:
        resumed_counts, rerun_counts = (
            run_medallion(lake, FIRST_RUN).row_counts() for _ in range(2)
        )
    mock_merge.assert_not_called()
    assert [lake.table("gold", name).version for name in GOLD_TABLES] == [1, 1, 1, 1]
    assert resumed_counts == rerun_counts
    assert [
        resumed_counts[f"{stage}_rows"]
        for stage in ("bronze", "cleaned", "silver", "gold_input")
    ] == [7, 3, 2, 2]
    validate_consistency(lake)


@pytest.mark.parametrize(
    ("is_current", "fault"), [(True, "outdated_status"), (False, "no_current_version")]
)
def test_missed_or_partial_merge_fails_validation_until_rerun(lake, is_current, fault):
    lake.bronze().append(
        bronze(
            lake.spark, update("a", "pending", day(1)), update("a", "failed", day(2))
        )
    )
    lake.silver().overwrite(
        silver(lake.spark, update("a", "PENDING", day(1), is_current=is_current))
    )
    run_gold(lake, FIRST_RUN)
    with pytest.raises(RuntimeError, match=f"disagree: {{'{fault}': 1}}"):
        validate_consistency(lake)
    run_medallion(lake, SECOND_RUN)
    validate_consistency(lake)


def test_deleted_request_passes_validation_without_current_version(lake):
    write_landing_file(
        lake, update("kept", "pending", day(1)), update("gone", "pending", day(1))
    )
    run_medallion(lake, FIRST_RUN)
    close_deleted(
        lake, landed(lake.spark, update("kept", "pending", day(1))), SECOND_RUN
    )
    assert run_gold(lake, SECOND_RUN) == 1
    validate_consistency(lake)


@pytest.mark.parametrize(
    ("incremental", "cleaned", "latest"), [(False, 5, 2), (True, 1, 1)]
)
def test_reports_row_counts_for_each_stage(lake, incremental, cleaned, latest):
    rows = [
        update(key, "new", ts)
        for key, ts in (("a", day(1)), (" a", day(1)), ("a", None), ("b", None))
    ]
    write_landing_file(lake, *rows, *rows, update(None, "new", day(1)))
    run_medallion(lake, FIRST_RUN, incremental=incremental)
    write_landing_file(lake, update("a", "done", day(2)))
    assert run_medallion(lake, SECOND_RUN, incremental=incremental).row_counts() == {
        "bronze_rows": 10,
        "null_last_updated_at": 4,
        "cleaned_rows": cleaned,
        "latest_rows": latest,
        "silver_rows": 3,
        "current_rows": 2,
        "history_rows": 1,
        "gold_input_rows": 2,
    }
