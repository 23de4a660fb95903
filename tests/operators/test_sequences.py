"""Tests that the hot-key and regular code paths both match a plain Python reference implementation."""

from collections import Counter
from datetime import timedelta
from itertools import groupby
from operator import itemgetter
from random import Random

import pytest

from tests.comparison import to_row_multiset
from tests.rows import day
from ticketlake.operators import sequences
from ticketlake.session import changed_settings

SCHEMA = "id string, at timestamp_ntz, state string"


@pytest.fixture(params=["no hot key", "some hot keys", "too many hot keys to list"])
def route(request, spark, monkeypatch):
    if request.param == "too many hot keys to list":
        monkeypatch.setattr(sequences, "MAX_LISTED_KEYS", 1)
    with changed_settings(
        spark,
        {
            sequences.HOT_KEY_SETTING: (
                "1000000" if request.param == "no hot key" else "25"
            )
        },
    ):
        yield


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    """Generate events for a frequently changing hot key, a mostly constant hot key and many low-volume keys."""
    rng = Random(3)
    states = {
        "busy": ["a", "b", None],
        "steady": ["a"] * 12 + [None],
        **dict.fromkeys("cdefghijk", ["a", "b", None]),
    }
    keys = ["busy"] * 150 + ["steady"] * 60 + rng.choices("cdefghijk", k=60)
    timestamps = [
        day(day_num, hour, minute)
        for day_num in range(1, 8)
        for hour in (0, 1, 23)
        for minute in (0, 30, 59)
    ]
    return [(key, rng.choice(timestamps), rng.choice(states[key])) for key in keys]


def sort_distinct_points(points: list[tuple]) -> list[tuple]:
    return sorted(set(points), key=lambda point: (point[0], point[1], point[2] or ""))


def max_state_per_timestamp(points: list[tuple]) -> list[tuple]:
    return list({point[:2]: point for point in sort_distinct_points(points)}.values())


@pytest.mark.parametrize("only_greatest", [True, False])
def test_deduplicate_consecutive_matches_reference(spark, route, points, only_greatest):
    expected = []
    for _, group in groupby(
        (
            max_state_per_timestamp(points)
            if only_greatest
            else sort_distinct_points(points)
        ),
        itemgetter(0),
    ):
        run_starts = [next(run) for _, run in groupby(group, itemgetter(2))]
        adjacent_runs = zip([None, *run_starts], run_starts, [*run_starts[1:], None])
        for run_no, (prev_start, start, next_start) in enumerate(
            adjacent_runs, start=1
        ):
            expected.append(
                (
                    *start,
                    run_no,
                    prev_start and prev_start[2],
                    next_start and next_start[1:],
                )
            )
    actual_df = sequences.deduplicate_consecutive(
        spark.createDataFrame(points, SCHEMA),
        "id",
        "at",
        "state",
        greatest_per_time=only_greatest,
    )
    assert to_row_multiset(
        actual_df, "id", "at", "state", "run_no", "previous_value", "next"
    ) == Counter(expected)


def test_with_previous_adds_preceding_row_per_key(spark, route, points):
    unique_points = max_state_per_timestamp(points)
    pairs = zip([(None,), *unique_points], unique_points)
    expected = [
        (*point, previous[1:] if previous[0] == point[0] else None)
        for previous, point in pairs
    ]
    actual_df = sequences.with_previous(
        spark.createDataFrame(unique_points, SCHEMA), "id", "at", ["at", "state"]
    )
    assert to_row_multiset(actual_df) == Counter(expected)


def test_as_of_join_returns_latest_state_at_or_before_timestamp(spark, route, points):
    states = points[::2]
    lookups = [*(point[:2] for point in points[1::2]), ("unknown", day(9))]
    expected = []
    for key, ts in lookups:
        candidates = [
            state[1:]
            for state in sort_distinct_points(states)
            if state[0] == key and state[1] <= ts
        ]
        expected.append((key, ts, candidates[-1] if candidates else None))
    left_df = spark.createDataFrame(lookups, "id string, at timestamp_ntz")
    assert to_row_multiset(
        sequences.as_of_join(left_df, spark.createDataFrame(states, SCHEMA), "id", "at")
    ) == Counter(expected)


def test_splits_burst_within_one_hour_into_balanced_ordered_slices(spark):
    timestamps = [
        day(1),
        *(day(2) + timedelta(seconds=i / 2) for i in range(2000)),
        day(3),
    ]
    df = spark.createDataFrame([("hot", ts, "a") for ts in timestamps], SCHEMA)
    slice_ids = [
        slice_id
        for _, slice_id in sorted(
            to_row_multiset(sequences.with_time_slices(df, "at", 20), "at", "_slice")
        )
    ]
    assert len(slice_ids) == len(timestamps) and slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) <= 130
