"""Service level metrics: resolution time in calendar hours, SLA attainment in working hours, and survival curves."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.analytics.lifecycle import get_status_intervals
from ticketlake.functions.text import blank_to_null
from ticketlake.functions.times import (
    SECONDS_PER_HOUR,
    day_of,
    hours_between,
    month_start,
    time_literal,
    working_seconds_between,
)
from ticketlake.operators.cleaning import (
    UPDATE_ORDER,
    clean_updates,
    get_timestamped_updates,
)
from ticketlake.operators.joins import null_safe_join
from ticketlake.operators.latest import first_per_key
from ticketlake.operators.quantiles import compute_exact_distribution
from ticketlake.schemas import TERMINAL_STATUSES, COMPLETED, ON_HOLD

_GROUP_COLUMNS = ("department", "completed_month")


def get_first_completions(bronze: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each request's `department`, `extra_columns`, `created_at` and `completed_at` at its first completion.

    Also adds `completed_month`. Completions timestamped before the request was created are ignored.
    """
    updated_at = F.col("last_updated_at")
    created_at = F.col("request_created_at")
    columns = ["department", *extra_columns]
    completions = get_timestamped_updates(
        bronze, "request_created_at", *columns, "current_status"
    ).filter((F.col("current_status") == COMPLETED) & (updated_at >= created_at))
    return first_per_key(
        completions,
        ["request_id"],
        [updated_at, created_at.desc(), *map(F.desc, columns)],
    ).select(
        "request_id",
        *columns,
        created_at.alias("created_at"),
        updated_at.alias("completed_at"),
        month_start(updated_at).alias("completed_month"),
    )


def compute_resolution_hours(bronze: DataFrame) -> DataFrame:
    """Compute the exact mean, median and 90th percentile of hours to first completion per department and month."""
    durations = get_first_completions(bronze).select(
        *_GROUP_COLUMNS, hours_between("created_at", "completed_at").alias("hours")
    )
    quantiles = {"median_hours": Fraction(1, 2), "p90_hours": Fraction(9, 10)}
    summary = compute_exact_distribution(
        durations, _GROUP_COLUMNS, "hours", quantiles, bucket_width=1
    )
    return summary.withColumnsRenamed({"count": "requests", "mean": "mean_hours"})


def compute_sla_attainment(
    bronze: DataFrame,
    targets: DataFrame,
    holidays: DataFrame,
    open_hour: int = 8,
    close_hour: int = 18,
) -> DataFrame:
    """Count requests that have an SLA target and those that met it, per department and month of first completion.

    `targets` maps each `order_type` to `target_hours` of working time. Working time is Monday to Friday from
    `open_hour` to `close_hour`, excluding time on hold and every `holiday_date` for the request's `location`.
    """

    def working_seconds(start: Column, end: Column) -> Column:
        def subtract_holiday(acc: Column, holiday: Column) -> Column:
            overlap_start = F.greatest(start, holiday.cast("timestamp_ntz"))
            overlap_end = F.least(end, F.date_add(holiday, 1).cast("timestamp_ntz"))
            return acc - working_seconds_between(
                overlap_start, overlap_end, open_hour, close_hour
            )

        weekday_seconds = working_seconds_between(start, end, open_hour, close_hour)
        holidays_in_range = F.filter(
            "days_off", lambda day: day.between(day_of(start), day_of(end))
        )
        return F.coalesce(
            F.aggregate(holidays_in_range, weekday_seconds, subtract_holiday),
            weekday_seconds,
        )

    calendars = holidays.groupBy("location").agg(
        F.collect_set("holiday_date").alias("days_off")
    )
    completions = get_first_completions(bronze, "order_type", "location").withColumn(
        "order_type", F.trim("order_type")
    )
    completions = null_safe_join(completions, calendars.dropna(), ["location"], "left")
    hold_intervals = get_status_intervals(bronze).filter(
        F.col("current_status") == ON_HOLD
    )
    hold_start = F.greatest("last_updated_at", "created_at")
    hold_end = F.least("next.last_updated_at", "completed_at")
    hold_durations = (
        null_safe_join(hold_intervals, completions, ["request_id"])
        .filter(hold_start < hold_end)
        .groupBy("request_id")
        .agg(F.sum(working_seconds(hold_start, hold_end)).alias("held"))
    )
    return (
        null_safe_join(
            completions,
            targets.select("order_type", "target_hours").dropna(),
            ["order_type"],
            "left",
        )
        .join(hold_durations, "request_id", "left")
        .fillna(0, ["held"])
        .withColumn(
            "worked",
            working_seconds(F.col("created_at"), F.col("completed_at")) - F.col("held"),
        )
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            F.count("*").alias("requests"),
            F.count("target_hours").alias("with_target"),
            F.count_if(
                F.col("worked") <= F.col("target_hours") * SECONDS_PER_HOUR
            ).alias("within_target"),
            (F.avg("worked") / SECONDS_PER_HOUR).alias("mean_working_hours"),
            (F.avg("held") / SECONDS_PER_HOUR).alias("mean_hold_hours"),
        )
    )


def compute_survival_curves(bronze: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of requests still open, per department and age in days.

    Returns one row per age at which requests `closed`, with the `open_share` remaining after that day. Averages over
    finished requests are biased low because they omit the slowest. Here a request is `at_risk` while it is observable
    in bronze: from the later of its creation and the first ingest date until it first completed, failed or was
    cancelled. Requests that never closed are right-censored at the last ingest date. Each window partition holds at
    most one row per day of age.
    """
    ingest_range = bronze.agg(F.min("_ingested_at"), F.max("_ingested_at")).first()
    first_ingest, last_ingest = (
        day_of(time_literal(timestamp)) for timestamp in ingest_range
    )
    created_on = day_of(F.min("request_created_at"))
    closed_on = day_of(
        F.min(
            F.when(
                F.col("current_status").isin(*TERMINAL_STATUSES),
                F.col("last_updated_at"),
            )
        )
    )
    observation_bounds = (
        clean_updates(bronze, "request_created_at", "department", *UPDATE_ORDER)
        .groupBy("request_id")
        .agg(
            F.min(blank_to_null("department")).alias("department"),
            F.greatest(F.datediff(first_ingest, created_on), F.lit(0)).alias(
                "first_age"
            ),
            F.datediff(F.coalesce(closed_on, last_ingest), created_on).alias(
                "last_age"
            ),
            closed_on.isNotNull().alias("has_closed"),
        )
        .filter(F.col("first_age") <= F.col("last_age"))
        .unpivot(
            ["department", "has_closed"], ["first_age", "last_age"], "edge", "age_days"
        )
    )
    is_exit = F.col("edge") == "last_age"
    age_window = Window.partitionBy("department").orderBy("age_days")
    return (
        observation_bounds.groupBy("department", "age_days")
        .agg(
            F.count_if(~is_exit).alias("entered"),
            F.count_if(is_exit).alias("left"),
            F.count_if(is_exit & F.col("has_closed")).alias("closed"),
        )
        .withColumn(
            "at_risk",
            F.sum(F.col("entered") - F.col("left")).over(age_window) + F.col("left"),
        )
        .filter(F.col("closed") > 0)
        .withColumn(
            "open_share",
            F.product(1 - F.col("closed") / F.col("at_risk")).over(age_window),
        )
        .select("department", "age_days", "at_risk", "closed", "open_share")
    )
