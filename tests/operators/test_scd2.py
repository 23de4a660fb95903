"""Tests for the SCD Type 2 merge, using explicit cases and a two-step Python reference implementation."""

from collections import Counter
from dataclasses import replace
from random import Random

import pytest

from tests.comparison import to_row_multiset
from tests.rows import day
from ticketlake.operators.scd2 import (
    END,
    IS_CURRENT,
    START,
    Scd2Config,
    build_change_set,
    close_missing,
    merge,
)
from ticketlake.plans.history import merge_into_catalog_table, merge_latest

RULE = Scd2Config(key="id", tracked=("state",), start="at")
INCOMING_SCHEMA = "id string, state string, owner string, at timestamp_ntz"
HISTORY_SCHEMA = f"{INCOMING_SCHEMA}, {START} timestamp_ntz, {END} timestamp_ntz, {IS_CURRENT} boolean"
ABSENT = object()

# Stored state, incoming state, and the expected (state, is_current) rows with and without null-safe comparison.
CASES = {
    "new key": (ABSENT, "x", [("x", True)], [("x", True)]),
    "same state": ("x", "x", [("x", True)], [("x", True)]),
    "changed state": (
        "x",
        "y",
        [("x", False), ("y", True)],
        [("x", False), ("y", True)],
    ),
    "to null": ("x", None, [("x", False), (None, True)], [("x", True), (None, True)]),
    "from null": (None, "x", [(None, False), ("x", True)], [(None, True), ("x", True)]),
    "null again": (None, None, [(None, True)], [(None, True), (None, True)]),
    "not offered": ("x", ABSENT, [("x", True)], [("x", True)]),
}


@pytest.fixture
def cases(spark):
    history = [
        (key, old, "kim", day(1), day(1), None, True)
        for key, (old, *_) in CASES.items()
        if old is not ABSENT
    ]
    incoming = [
        (key, new, "lee", day(2))
        for key, (_, new, *_) in CASES.items()
        if new is not ABSENT
    ]
    return spark.createDataFrame(history, HISTORY_SCHEMA), spark.createDataFrame(
        incoming, INCOMING_SCHEMA
    )


@pytest.mark.parametrize("null_safe", [True, False])
def test_merge_handles_each_state_transition(cases, null_safe):
    merged_df = merge(*cases, replace(RULE, null_safe=null_safe), day(3))
    expected = [
        (key, *row)
        for key, case in CASES.items()
        for row in case[2 if null_safe else 3]
    ]
    assert to_row_multiset(merged_df, "id", "state", IS_CURRENT) == Counter(expected)


@pytest.mark.parametrize("null_safe", [True, False])
def test_change_set_matches_merge_result(cases, null_safe):
    for row in build_change_set(*cases, replace(RULE, null_safe=null_safe)).collect():
        expected = CASES[row.id][2 if null_safe else 3]
        assert row.current_rows + row.adds_row == len(expected)
        assert row.rows_to_close == sum(not is_current for _, is_current in expected)


def test_ignores_changes_to_untracked_columns(cases):
    assert to_row_multiset(
        merge(*cases, RULE, day(3)).filter("id = 'same state'"), "owner"
    ) == Counter([("kim",)])


@pytest.mark.parametrize(("end_from", "end"), [("clock", day(3)), ("event", day(2))])
def test_closes_version_at_processing_time_or_event_time(cases, end_from, end):
    merged_df = merge(*cases, replace(RULE, end_from=end_from), day(3)).filter(
        "id = 'changed state'"
    )
    assert to_row_multiset(merged_df, START, END) == Counter(
        [(day(1), end), (day(2), None)]
    )


def test_event_time_versions_stay_contiguous_with_late_or_null_timestamps(spark):
    start_times = {
        "older": (day(5), day(2)),
        "untimed": (day(5), None),
        "first timed": (None, day(2)),
        "none": (None, None),
    }
    history_df = spark.createDataFrame(
        [(key, "x", "kim", ts, ts, None, True) for key, (ts, _) in start_times.items()],
        HISTORY_SCHEMA,
    )
    incoming_df = spark.createDataFrame(
        [(key, "y", "kim", ts) for key, (_, ts) in start_times.items()], INCOMING_SCHEMA
    )
    merged_df = merge(history_df, incoming_df, replace(RULE, end_from="event"), day(9))
    expected_boundaries = Counter(
        [
            ("older", day(5)),
            ("untimed", day(5)),
            ("first timed", day(2)),
            ("none", day(9)),
        ]
    )
    assert (
        to_row_multiset(merged_df.filter("state = 'x'"), "id", END)
        == expected_boundaries
    )
    assert (
        to_row_multiset(merged_df.filter("state = 'y'"), "id", START)
        == expected_boundaries
    )


def test_closes_keys_missing_from_source(cases):
    closed_df = close_missing(*cases, "id", day(3)).filter(f"NOT {IS_CURRENT}")
    assert to_row_multiset(closed_df, "id", END) == Counter([("not offered", day(3))])


def test_preserves_rows_with_null_current_flag(spark, cases):
    null_flag_df = spark.createDataFrame(
        [("same state", "z", "kim", day(1), day(1), None, None)], HISTORY_SCHEMA
    )
    assert to_row_multiset(null_flag_df) < to_row_multiset(
        merge(null_flag_df, cases[1], RULE, day(3))
    )


def test_merges_only_latest_record_per_key(lake):
    table = lake.table("silver", "states")
    rows = [
        ("a", "z", "kim", day(1)),
        ("a", "x", "lee", day(2)),
        ("a", "y", "kim", day(2)),
    ]
    for _ in range(2):
        merge_latest(
            table, lake.spark.createDataFrame(rows * 2, INCOMING_SCHEMA), RULE, day(3)
        )
    assert to_row_multiset(table.read(), "state", IS_CURRENT) == Counter([("y", True)])


@pytest.mark.parametrize(
    "layout", [None, "USING orc", f"USING parquet PARTITIONED BY (state, {IS_CURRENT})"]
)
def test_merges_into_catalog_table_by_name(lake, layout):
    spark = lake.spark
    table_name = f"{lake.database('gold')}.made_elsewhere"
    if layout:
        spark.sql(
            f"CREATE TABLE {table_name} ({HISTORY_SCHEMA.replace('owner string', 'note string')}) {layout}"
        )
    for batch, state in enumerate(["x/1", None, "y", "y"], start=1):
        incoming_df = spark.createDataFrame(
            [("a", state, "kim", day(batch)), (None, "z", "kim", day(batch))],
            INCOMING_SCHEMA,
        )
        merge_into_catalog_table(table_name, incoming_df, RULE, day(batch, 6))
    expected = [
        ("a", "x/1", day(2, 6)),
        ("a", None, day(3, 6)),
        ("a", "y", None),
        (None, "z", None),
    ]
    assert to_row_multiset(spark.table(table_name), "id", "state", END) == Counter(
        expected
    )
    assert ("note" if layout else "owner") in spark.table(table_name).columns and len(
        spark.table(table_name).columns
    ) == 7


def reference_two_step_merge(
    history: list[dict], incoming: dict[str, dict], config: Scd2Config, clock
) -> None:
    """Update `history` in place: close changed versions, then insert incoming rows that match no current version."""

    def compare_tracked_columns(version: dict) -> list[bool | None]:
        pairs = [
            (version[column], incoming[version["id"]][column])
            for column in config.tracked
        ]
        return [
            None if None in pair and not config.null_safe else pair[0] == pair[1]
            for pair in pairs
        ]

    for version in history:
        if (
            version[IS_CURRENT]
            and version["id"] in incoming
            and False in compare_tracked_columns(version)
        ):
            version.update({END: clock, IS_CURRENT: False})
    for key, row in incoming.items():
        if not any(
            version[IS_CURRENT]
            and version["id"] == key
            and all(compare_tracked_columns(version))
            for version in history
        ):
            history.append(row | {START: row["at"], END: None, IS_CURRENT: True})


@pytest.mark.parametrize("null_safe", [True, False])
@pytest.mark.parametrize("tracked", [("state",), ("state", "owner")])
def test_random_batches_match_reference_merge(lake, null_safe, tracked):
    rng = Random(7)
    config = replace(RULE, tracked=tracked, null_safe=null_safe)
    table = lake.table("silver", "states")
    expected = []
    states, owners = ["x", "y", None], ["kim", None]
    for batch in range(1, 5):
        incoming = {
            key: {
                "id": key,
                "state": rng.choice(states),
                "owner": rng.choice(owners),
                "at": day(batch),
            }
            for key in map(str, rng.sample(range(60), 45))
        }
        incoming_df = lake.spark.createDataFrame(
            [tuple(row.values()) for row in incoming.values()], INCOMING_SCHEMA
        )
        merge_latest(table, incoming_df, config, day(batch, 6))
        reference_two_step_merge(expected, incoming, config, day(batch, 6))
    assert to_row_multiset(table.read()) == Counter(
        tuple(version.values()) for version in expected
    )


@pytest.mark.parametrize(
    "mistake", [{"tracked": "state"}, {"tracked": ()}, {"end_from": "never"}]
)
def test_rejects_invalid_config(mistake):
    with pytest.raises(ValueError):
        replace(RULE, **mistake)
