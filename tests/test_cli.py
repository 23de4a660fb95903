"""End-to-end tests for the command-line interface."""

import pytest

from tests.comparison import assert_matches_sql, to_row_multiset
from tests.rows import bronze, day, write_landing_file, silver, update
from ticketlake.cli import STREAMING_JOBS, main
from ticketlake.lakehouse import LAYERS, Lakehouse
from ticketlake.plans.queries_sql import SILVER_SCD2_MERGE
from ticketlake.plans.reports import REPORTS
from ticketlake.sandbox import create_empty_lakehouse
from ticketlake.session import changed_settings
from ticketlake.sources.datasets import dataset_path, read_dataset
from ticketlake.streaming.queries_sql import STREAM_REOPEN_ALERTS


def run_command(
    lake: Lakehouse, *command: str, clock: str = "2025-10-01T08:00+02:00"
) -> None:
    """Run a CLI command, then restore the shared Spark session's time zone."""
    with changed_settings(lake.spark, {"spark.sql.session.timeZone": "UTC"}):
        main(
            [
                "--root",
                lake.root,
                "--env",
                lake.env,
                "--catalog",
                lake.catalog,
                "--clock",
                clock,
                *command,
            ]
        )


def adopt(lake: Lakehouse, data_dir: str) -> None:
    paths = [dataset_path(data_dir, name) for name in ("raw_requests", "requests_scd")]
    run_command(lake, "adopt", "--raw-requests", paths[0], "--requests-scd", paths[1])


def table_versions(lake: Lakehouse) -> dict[str, int]:
    return {
        table.name: table.version for layer in LAYERS for table in lake.tables(layer)
    }


@pytest.fixture(scope="module")
def source(odd_dir) -> str:
    return dataset_path(odd_dir, "request_tracking")


@pytest.fixture(scope="module")
def loaded(spark, source) -> Lakehouse:
    """Return a lakehouse populated by an initial export and pipeline run."""
    lake = create_empty_lakehouse(spark, "prod")
    run_command(lake, "export", source)
    run_command(lake, "run")
    return lake


def test_export_and_run_load_source_data_into_gold(spark, odd_dir, loaded, capsys):
    assert (
        loaded.bronze().read().count()
        == read_dataset(spark, odd_dir, "request_tracking").count()
    )
    run_command(loaded, "verify")
    run_command(loaded, "show", "gold", "requests_by_status", "--rows", "50")
    output = capsys.readouterr().out
    assert "PENDING" in output and "2025-10-01 06:00:00" in output


@pytest.mark.parametrize("name", REPORTS)
def test_each_report_is_published_under_its_name(loaded, source, odd_dir, name):
    targets, holidays = (
        dataset_path(odd_dir, table)
        for table in ("service_targets", "location_holidays")
    )
    run_command(
        loaded,
        "report",
        name,
        "--source",
        source,
        "--targets",
        targets,
        "--holidays",
        holidays,
        "--days",
        "60",
    )
    assert loaded.spark.catalog.tableExists(f"{loaded.database('gold')}.{name}")


@pytest.mark.parametrize(
    "command",
    [
        *(f"stream {name}" for name in STREAMING_JOBS),
        *(
            "gold",
            "latest-state",
            "backfill",
            "event-history",
            "cube",
            "star",
            "update-locations",
            "repair",
            "compact",
        ),
        *("close-deleted {source}", "archive 2025-10-02", "rollback 2025-10-02"),
    ],
)
def test_each_job_writes_a_table(loaded, source, command):
    versions_before = table_versions(loaded)
    run_command(loaded, *command.format(source=source).split(), clock="2025-10-02")
    assert table_versions(loaded) != versions_before


def test_tracked_columns_and_end_date_source_are_configurable(spark, lake):
    for day_of_month, location in enumerate(("Oslo", "Rome"), start=1):
        lake.bronze().append(
            bronze(spark, update("a", "pending", day(day_of_month), location=location))
        )
        run_command(
            lake,
            "silver",
            "--track",
            "current_status",
            "location",
            "--end-from",
            "event",
        )
    versions = to_row_multiset(lake.silver().read(), "location", "effective_end_date")
    assert sorted(versions.elements()) == [("Oslo", day(2)), ("Rome", None)]


def test_adopted_tables_support_merges_and_cannot_be_adopted_twice(spark, odd_dir):
    lake = create_empty_lakehouse(spark)
    adopt(lake, odd_dir)
    run_command(lake, "silver", "--sql-nulls", clock="2030-01-01")
    assert_matches_sql(lake.silver().read(), odd_dir, SILVER_SCD2_MERGE)
    with pytest.raises(FileExistsError):
        run_command(
            lake, "adopt", "--requests-scd", dataset_path(odd_dir, "requests_scd")
        )


def test_reopen_alerts_emit_once_across_adoption_and_compaction_and_ignore_uncommitted_writes(
    spark, odd_dir
):
    lake = create_empty_lakehouse(spark)
    adopt(lake, odd_dir)
    run_command(lake, "stream", "reopen-alerts")
    alerts_df = lake.table("gold", "reopen_alerts").read()
    assert_matches_sql(alerts_df, odd_dir, STREAM_REOPEN_ALERTS)

    lake.bronze().stage(
        bronze(spark, update(alerts_df.first().request_id, "never committed", day(1)))
    )
    lake.bronze().append(lake.bronze().read())
    run_command(lake, "compact")
    run_command(lake, "stream", "reopen-alerts")
    assert_matches_sql(
        lake.table("gold", "reopen_alerts").read(), odd_dir, STREAM_REOPEN_ALERTS
    )


@pytest.mark.parametrize("origin", ["adopt", "silver", "silver compact"])
def test_silver_stream_ignores_stale_updates_for_table_written_by_another_job(
    spark, lake, tmp_path, origin
):
    if origin == "adopt":
        silver(
            spark, update("a", "COMPLETED", day(9)), update("b", "PENDING", day(1))
        ).write.parquet(f"{tmp_path}/old")
        run_command(lake, "adopt", "--requests-scd", f"{tmp_path}/old")
    else:
        # Silver keeps the first of the two timestamps, so the second exists only in bronze.
        for day_of_month in (2, 9):
            lake.bronze().append(
                bronze(
                    spark,
                    update("a", "completed", day(day_of_month)),
                    update("b", "pending", day(1)),
                )
            )
            for command in origin.split():
                run_command(lake, command)
    write_landing_file(
        lake, update("a", "pending", day(5)), update("b", "failed", day(5))
    )
    run_command(lake, "stream", "silver")
    versions = to_row_multiset(
        lake.silver().read(), "request_id", "current_status", "is_current"
    )
    assert sorted(versions.elements()) == [
        ("a", "COMPLETED", True),
        ("b", "FAILED", True),
        ("b", "PENDING", False),
    ]


def test_merges_rows_into_named_table(spark, tmp_path):
    lake = create_empty_lakehouse(spark)
    table_name = f"{lake.database('gold')}.site_teams"
    for day_of_month, department in enumerate(("IT", "HR"), start=1):
        df = bronze(
            spark,
            update(
                None, None, day(day_of_month), location="Oslo", department=department
            ),
        )
        df.write.parquet(f"{tmp_path}/{department}")
        run_command(
            lake,
            "merge",
            table_name,
            f"{tmp_path}/{department}",
            "--key",
            "location",
            "--track",
            "department",
        )
    assert sorted(
        to_row_multiset(spark.table(table_name), "department", "is_current").elements()
    ) == [("HR", True), ("IT", False)]


def test_dry_run_reports_counts_without_writing(loaded, capsys):
    versions_before = table_versions(loaded)
    run_command(loaded, "dry-run", "--sql-nulls")
    assert (
        "rows_to_add" in capsys.readouterr().out
        and table_versions(loaded) == versions_before
    )


def test_reconciliation_report_requires_source(loaded):
    with pytest.raises(ValueError, match="source store"):
        run_command(loaded, "report", "reconciliation")


def test_rejects_unknown_command_before_using_spark():
    with pytest.raises(SystemExit):
        main(["--root", "nowhere", "platinum"])
