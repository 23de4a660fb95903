"""Tests for gold table full refreshes, incremental updates by group and deterministic sort order."""

from collections import Counter

from tests.comparison import to_row_multiset
from tests.rows import bronze, day, silver, stopped_at, update
from ticketlake.operators.summaries import requests_by_location
from ticketlake.plans.gold import GOLD_TABLES, read_gold, run_gold
from ticketlake.plans.gold_changes import update_locations
from ticketlake.plans.history import read_current
from ticketlake.plans.silver import run_silver
from ticketlake.sandbox import FIRST_RUN, SECOND_RUN, THIRD_RUN


def test_full_refresh_overwrites_previous_results(lake):
    for status, run_time in (("PENDING", FIRST_RUN), ("FAILED", SECOND_RUN)):
        lake.silver().overwrite(
            silver(
                lake.spark,
                update("a", status, None),
                update("b", "X", None, is_current=False),
            )
        )
        run_gold(lake, run_time)
    for table_name in GOLD_TABLES:
        gold_df = lake.spark.table(f"{lake.database('gold')}.{table_name}")
        assert to_row_multiset(gold_df, "total_requests", "_updated_at") == Counter(
            [(1, SECOND_RUN)]
        )


def test_rebuilds_only_when_silver_run_time_or_gold_table_changes(lake):
    table_name = "requests_by_status"

    def refresh_and_get_count_and_version(run_time):
        return (
            run_gold(lake, run_time, [table_name]),
            lake.table("gold", table_name).version,
        )

    lake.silver().overwrite(silver(lake.spark))
    assert refresh_and_get_count_and_version(FIRST_RUN) == (0, 1)
    lake.silver().overwrite(
        silver(lake.spark, update("a", None, None), update("a", None, None))
    )
    assert refresh_and_get_count_and_version(FIRST_RUN) == (2, 2)
    assert refresh_and_get_count_and_version(SECOND_RUN) == (2, 3)
    table = lake.table("gold", table_name)
    lake.spark.sql(f"DROP TABLE {table.name}")
    assert refresh_and_get_count_and_version(SECOND_RUN) == (2, 3)
    table.overwrite(lake.spark.table(table.name).limit(0))
    assert refresh_and_get_count_and_version(SECOND_RUN) == (2, 5)


def test_sorts_groups_descending_with_nulls_last(lake):
    groups = [(None, "X"), ("HR", "X"), ("IT", "X"), ("IT", "Y"), ("IT", "Y")]
    versions = (
        update("a", status, None, department=department)
        for department, status in groups
    )
    lake.silver().overwrite(silver(lake.spark, *versions))
    run_gold(lake, FIRST_RUN)
    actual = [row[:3] for row in read_gold(lake, "requests_by_department").collect()]
    assert actual == [("IT", "Y", 2), ("IT", "X", 1), ("HR", "X", 1), (None, "X", 1)]
    assert [row[:4] for row in read_gold(lake, "requests_by_status").collect()] == [
        ("X", 3, 1, 2),
        ("Y", 2, 1, 1),
    ]


def test_incremental_updates_match_full_refresh_and_recover_from_crash(lake):
    def ingest_and_merge(run_time, *updates):
        lake.bronze().append(bronze(lake.spark, *updates))
        run_silver(lake, run_time)

    def assert_up_to_date():
        gold_df = read_gold(lake, "requests_by_location").drop("_updated_at")
        assert to_row_multiset(gold_df) == to_row_multiset(
            requests_by_location(read_current(lake.silver()))
        )

    ingest_and_merge(
        FIRST_RUN, update("a", "x", day(1), location="Oslo"), update("b", "x", day(1))
    )
    update_locations(lake, FIRST_RUN)
    ingest_and_merge(SECOND_RUN, update("b", "y", day(2)))
    update_locations(lake, SECOND_RUN)
    assert_up_to_date()
    group_timestamps = to_row_multiset(
        read_gold(lake, "requests_by_location"),
        "location",
        "current_status",
        "_updated_at",
    )
    assert group_timestamps == Counter(
        [("Oslo", "X", FIRST_RUN), (None, "Y", SECOND_RUN)]
    )
    ingest_and_merge(THIRD_RUN, update("a", "y", day(3)))
    with stopped_at("requests_by_location"):
        update_locations(lake, THIRD_RUN)
    update_locations(lake, THIRD_RUN)
    assert_up_to_date()
