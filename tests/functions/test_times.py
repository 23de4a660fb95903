"""Test that timestamps are parsed strictly and that time arithmetic is independent of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from tests.odd_tables import UNREADABLE_TIMES
from tests.rows import day
from ticketlake.functions import times

VALID_TIMESTAMPS = [
    "2024-02-29 23:59:59",
    "0001-01-01 00:00:00",
    "9999-12-31 23:59:59",
    "2025-03-09 02:30:00",
]
# Synthetic timestamps that are deliberately malformed.
MALFORMED_TIMESTAMPS = [
    *(
        "0000-01-01 00:00:00",
        "2025-8-1 1:2:3",
        "2025-08-01 10:00:0Z",
        "2025-08-01 1:0:0.55",
        "2025-13-01 00:00:00",
    ),
    *(
        "２０２５-08-01 10:00:00",
        "+025-08-01 10:00:00",
        "2025-08-01 10:00:00 ",
        "2025-08-01 10:00:0 ",
        "now",
    ),
]


def test_spark_and_python_parsers_accept_only_exact_format(spark):
    texts = [*VALID_TIMESTAMPS, *UNREADABLE_TIMES, *MALFORMED_TIMESTAMPS]
    expected = {
        text: datetime.fromisoformat(text) if text in VALID_TIMESTAMPS else None
        for text in texts
    }
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert dict(df.select("text", times.parse_timestamp("text")).collect()) == expected
    assert {text: times.parse_timestamp_value(text) for text in texts} == expected


def test_normalizes_alternate_formats_and_leaves_other_values_unchanged(spark):
    alternate_formats = [
        " 2025-09-21 10:00:00 ",
        "2025-09-21T10:00:00Z",
        "2025-9-21 10:0:0.25",
        "1758448800",
    ]
    expected = dict.fromkeys(alternate_formats, "2025-09-21 10:00:00") | {
        text: text for text in ("n/a", "2025-09-21", None)
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(df.select("text", times.normalize_timestamp("text")).collect()) == expected
    )


def test_timezone_aware_literal_is_converted_to_utc(spark):
    noon_in_oslo = datetime(2025, 8, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(times.time_literal(noon_in_oslo)).first()[0] == day(
        1, 10
    )


def test_durations_ignore_session_dst_transition(spark):
    start = times.time_literal(datetime(2025, 3, 9))
    end = times.time_literal(datetime(2025, 3, 10, 0, 0, 0, 500_000))
    durations = [
        times.seconds_between(start, end),
        times.whole_seconds(end) - times.whole_seconds(start),
    ]
    assert tuple(spark.range(1).select(*durations).first()) == (86_400.5, 86_400)


def test_weeks_begin_on_monday_and_months_on_the_first(spark):
    sunday_night = times.time_literal(day(10, 23, 59))
    period_starts = (
        spark.range(1)
        .select(times.week_start(sunday_night), times.month_start(sunday_night))
        .first()
    )
    assert tuple(period_starts) == (date(2025, 8, 4), date(2025, 8, 1))


def test_working_time_skips_nights_and_weekends(spark):
    intervals = [
        (day(4, 9), day(4, 11), 2),
        (day(8, 17), day(11, 9), 2),
        (day(9, 9), day(10, 9), 0),
        (day(4), day(18), 100),
    ]
    df = spark.createDataFrame(
        intervals, "start timestamp_ntz, end timestamp_ntz, hours int"
    )
    assert df.filter(
        times.working_seconds_between("start", "end", 8, 18) != F.col("hours") * 3600
    ).isEmpty()
