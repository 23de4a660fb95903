"""Timestamp parsing and arithmetic.

All timestamps are TIMESTAMP_NTZ values in UTC. These expressions avoid Spark functions that convert through the
session time zone, so results are the same in every session.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted timestamp format: yyyy-MM-dd HH:mm:ss, for years 1 to 9999.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# UTC formats that can be normalized: surrounding spaces, no zero padding, ISO 8601, fractional seconds, Unix seconds.
LENIENT_TIMESTAMP_PATTERN = (
    r"\A *(\d{4}-\d\d?-\d\d?[ T]\d\d?:\d\d?:\d\d?)(?:\.\d+)?Z? *\z"
)
UNIX_TIMESTAMP_PATTERN = r"\A *(\d{10}) *\z"

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
WORKING_DAYS_PER_WEEK = 5


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, for use as a job's run timestamp."""
    return as_utc(datetime.now(UTC))


def time_literal(moment: datetime | None) -> Column:
    """Return a TIMESTAMP_NTZ literal, or a typed null for None."""
    return F.lit(moment and as_utc(moment).isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: Column | str) -> Column:
    """Strictly parse a yyyy-MM-dd HH:mm:ss string. Extra spaces, fractional seconds and invalid dates yield null."""
    text = _to_column(text)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def normalize_timestamp(text: Column | str) -> Column:
    """Convert recognized timestamp formats to the one `parse_timestamp` accepts, leaving other text unchanged."""
    lenient_timestamp = F.regexp_extract(text, LENIENT_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    unix_seconds = F.regexp_extract(text, UNIX_TIMESTAMP_PATTERN, 1).try_cast("long")
    unix_timestamp = time_literal(datetime(1970, 1, 1)) + F.make_dt_interval(
        secs=unix_seconds
    )
    return F.coalesce(
        F.coalesce(lenient_timestamp, unix_timestamp).cast("string"), text
    )


def parse_timestamp_value(text: str | None) -> datetime | None:
    """Parse a Python string, such as a saved watermark, using the same rules as `parse_timestamp`."""
    try:
        parsed = datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return parsed if parsed.isoformat(" ") == text else None


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(timestamp).cast("date")


def week_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to the Monday of its week."""
    return F.trunc(day_of(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(day_of(timestamp), "month")


def whole_seconds(timestamp: Column | str) -> Column:
    """Return the whole seconds elapsed since 0001-01-01 00:00:00."""
    return (_to_column(timestamp) - time_literal(datetime.min)).cast("long")


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the time bucket of length `period_seconds` that contains the timestamp."""
    return F.floor(whole_seconds(timestamp) / period_seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end` as a double."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)").cast("double")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the hours from `start` to `end` as a double."""
    return seconds_between(start, end) / SECONDS_PER_HOUR


def working_seconds_between(
    start: Column | str, end: Column | str, open_hour: int, close_hour: int
) -> Column:
    """Count the whole seconds from `start` to `end` that fall between `open_hour` and `close_hour` on weekdays."""
    workday_seconds = (close_hour - open_hour) * SECONDS_PER_HOUR

    def cumulative_working_seconds(timestamp: Column | str) -> Column:
        # 0001-01-01 was a Monday, so day % 7 is 0 on Mondays.
        day = period_number(timestamp, SECONDS_PER_DAY)
        full_workdays = F.floor(day / 7) * WORKING_DAYS_PER_WEEK + F.least(
            day % 7, F.lit(WORKING_DAYS_PER_WEEK)
        )
        seconds_since_open = F.greatest(
            whole_seconds(timestamp) % SECONDS_PER_DAY - open_hour * SECONDS_PER_HOUR,
            F.lit(0),
        )
        partial_day_seconds = F.when(
            day % 7 < WORKING_DAYS_PER_WEEK,
            F.least(seconds_since_open, F.lit(workday_seconds)),
        ).otherwise(0)
        return full_workdays * workday_seconds + partial_day_seconds

    return cumulative_working_seconds(end) - cumulative_working_seconds(start)
