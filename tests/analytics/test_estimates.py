"""Test sketches and sampling against exact counts computed in plain Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparison import to_row_multiset
from tests.rows import day, silver, update
from ticketlake.analytics import queries
from ticketlake.analytics.sampling import sample_requests
from ticketlake.analytics.sketches import (
    HEAVY_HITTER_COLUMNS,
    active_requests,
    build_daily_activity_sketches,
    find_heavy_hitters,
)
from ticketlake.functions.times import time_literal
from ticketlake.sources.datasets import read_dataset


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def rows(spark, folder) -> list:
    return read_dataset(spark, folder, "raw_requests").collect()


def week_start(timestamp):
    return timestamp.date() - timedelta(days=timestamp.weekday())


def trim_spaces(text: str | None) -> str | None:
    return text and text.strip(" ")


def test_approx_active_requests_is_close_to_exact_distinct_count(spark, folder, rows):
    ids_by_group = defaultdict(list)
    for row in rows:
        if row.request_id is not None and (updated_at := row.last_updated_at):
            for period in (
                ("day", updated_at.date()),
                ("week", week_start(updated_at)),
                ("month", updated_at.date().replace(day=1)),
            ):
                ids_by_group[*period, trim_spaces(row.department)].append(
                    trim_spaces(row.request_id)
                )
    actual = queries.approx_active_requests(spark, folder).collect()
    assert {row[:3]: row.updates for row in actual} == {
        group: len(ids) for group, ids in ids_by_group.items()
    }
    for row in actual:
        assert row.active_requests == pytest.approx(
            len(set(ids_by_group[row[:3]])), rel=0.03, abs=1
        )


def test_daily_sketches_stay_small_and_deduplicate_ids_across_days(spark):
    updates_df = spark.range(600_000).select(
        (F.col("id") % 200_000).cast("string").alias("request_id"),
        (time_literal(day(4)) + F.make_dt_interval(F.col("id") % 3)).alias(
            "last_updated_at"
        ),
        F.lit("IT").alias("department"),
    )
    sketches_df = build_daily_activity_sketches(updates_df)
    assert sketches_df.agg(F.max(F.length("requests"))).first()[0] < 20_000
    week = active_requests(sketches_df).filter("grain = 'week'").first()
    assert (week.updates, week.active_requests) == (
        600_000,
        pytest.approx(200_000, rel=0.03),
    )


def test_ingest_lag_quantiles_are_within_rank_tolerance(spark, folder, rows):
    lags_by_week = defaultdict(list)
    for row in rows:
        if row.last_updated_at:
            lag = row._ingested_at.replace(microsecond=0) - row.last_updated_at.replace(
                microsecond=0
            )
            lags_by_week[week_start(row._ingested_at)].append(int(lag.total_seconds()))
    actual = queries.approx_ingest_lag_quantiles(spark, folder).collect()
    assert sorted(week.week_start for week in actual) == sorted(lags_by_week)
    for week in actual:
        sorted_lags = sorted(lags_by_week[week.week_start])
        count = len(sorted_lags)
        tolerance = 0.002 * len(sorted_lags) + 1
        assert (week.total_rows, week.max_lag_seconds) == (count, sorted_lags[-1])
        for quantile, estimate in (
            (0.5, week.p50_seconds),
            (0.9, week.p90_seconds),
            (0.99, week.p99_seconds),
        ):
            min_rank = bisect_left(sorted_lags, estimate) + 1
            max_rank = bisect_right(sorted_lags, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_heavy_hitters_include_all_frequent_values_and_no_rare_ones(
    spark, folder, rows
):
    counts = Counter()
    for row in rows:
        values = {name: trim_spaces(row[name]) for name in HEAVY_HITTER_COLUMNS}
        values["owner_email"] = values["owner_email"] and values["owner_email"].lower()
        counts.update(pair for pair in values.items() if pair[1] is not None)
    actual = queries.approx_heavy_hitters(spark, folder).collect()
    assert {row[:2] for row in actual} >= {
        value for value, count in counts.items() if count >= 0.005 * len(rows)
    }
    for row in actual:
        assert row.table_rows == len(rows) and counts[row[:2]] >= 0.004 * len(rows)
        assert abs(row.estimated_rows - counts[row[:2]]) <= 0.001 * len(rows)


def test_finds_heavy_hitter_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    row_id = F.col("id")
    value = (
        F.when(row_id % 200 == 0, "heavy")
        .when(row_id % 400 == 1, "light")
        .otherwise(row_id.cast("string"))
    )
    null_string = F.lit(None).cast("string")
    updates_df = (
        spark.range(400_000)
        .select(value, null_string, null_string)
        .toDF(*HEAVY_HITTER_COLUMNS)
    )
    (heavy_hitter,) = find_heavy_hitters(updates_df).collect()
    assert tuple(heavy_hitter) == (
        "request_id",
        "heavy",
        pytest.approx(2000, abs=400),
        400_000,
    )


def test_sample_has_up_to_five_distinct_current_requests_per_group(spark, folder):
    versions = (
        read_dataset(spark, folder, "requests_scd")
        .filter("is_current")
        .orderBy("_cleaned_at")
        .collect()
    )
    current_by_id = {row.request_id: row for row in versions}
    group_sizes = Counter(
        (row.department, row.current_status) for row in current_by_id.values()
    )
    sample = queries.review_sample_by_department(spark, folder).collect()
    expected = [
        (*group, i + 1, size)
        for group, size in group_sizes.items()
        for i in range(min(size, 5))
    ]
    assert Counter(row[:4] for row in sample) == Counter(expected)
    assert len({row.request_id for row in sample}) == len(sample)
    for name in ("department", "current_status", "latest_comment"):
        assert all(row[name] == current_by_id[row.request_id][name] for row in sample)


def test_sampling_is_uniform_and_deterministic_per_seed(spark):
    num_groups, group_size = 500, 10
    rows = (
        update(f"{group}-{n}", "X", None, department=str(group))
        for group in range(num_groups)
        for n in range(group_size)
    )
    requests_df = silver(spark, *rows)
    sample = to_row_multiset(sample_requests(requests_df, 5, seed=1))
    assert sample == to_row_multiset(
        sample_requests(requests_df.repartition(5), 5, seed=1)
    )
    assert sample != to_row_multiset(sample_requests(requests_df, 5, seed=2))
    counts_by_position = Counter(request_id[-1] for *_, request_id, _ in sample)
    assert (
        list(counts_by_position.values())
        == [pytest.approx(num_groups / 2, rel=0.2)] * group_size
    )
