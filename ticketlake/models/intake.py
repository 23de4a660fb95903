"""Forecast daily request volume per department."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.text import blank_to_null
from ticketlake.functions.times import day_of, parse_timestamp
from ticketlake.functions.totals import sum_where
from ticketlake.models.scored import ModelResult, log_model_result
from ticketlake.sources.scratch import materialize

# Exponential decay factor for a department's level: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.85
# Request count at which a department's own weekday seasonality has the same weight as the global seasonality.
POOLING_REQUESTS = 500
FLAT_MEAN_DAYS = 28


def count_daily_intake(source: DataFrame) -> DataFrame:
    """Count distinct `requests` per department and creation `day`."""
    requests = source.select(
        F.trim("request_id").alias("request_id"),
        blank_to_null("department").alias("department"),
        day_of(parse_timestamp("request_created_at")).alias("day"),
    )
    return (
        requests.dropna()
        .groupBy("department", "day")
        .agg(F.count_distinct("request_id").alias("requests"))
    )


def forecast_intake(source: DataFrame, start_date: date, days: int = 28) -> ModelResult:
    """Predict each department's `forecast_requests` for `days` days from `start_date`, training only on earlier dates.

    Expected intake is the department's recent weekly level multiplied by the weekday's share. The forecast is the
    median of a Poisson distribution with that mean, which minimizes absolute error. The metrics are the total absolute
    errors of the model and of a baseline that predicts the mean of the last four weeks.
    """
    intake = materialize(count_daily_intake(source))
    history = intake.filter(F.col("day") < start_date).withColumn(
        "age", F.datediff(F.lit(start_date), "day")
    )
    forecast_dates = F.sequence(
        F.lit(start_date), F.lit(start_date + timedelta(days=days - 1))
    )
    actuals = intake.toDF("department", "forecast_date", "actual_requests")
    expected_requests = (
        F.col("weekly_level") * F.col("weekday_shares")[F.weekday("forecast_date")]
    )
    forecast = (
        _fit_department_seasonality(history)
        .withColumn("forecast_date", F.explode(forecast_dates))
        .join(actuals, ["department", "forecast_date"], "left")
        .fillna(0, ["actual_requests"])
        .withColumn("forecast_requests", _poisson_median(expected_requests))
    )
    errors = forecast.agg(
        F.sum(F.abs(F.col("actual_requests") - F.col("forecast_requests"))).alias(
            "model_error"
        ),
        F.sum(F.abs(F.col("actual_requests") - F.col("flat_mean"))).alias(
            "flat_mean_error"
        ),
    )
    predictions = forecast.select(
        "department", "forecast_date", "actual_requests", "forecast_requests"
    )
    return log_model_result("Intake forecast", predictions, errors.first().asDict())


def _fit_department_seasonality(history: DataFrame) -> DataFrame:
    """Estimate each department's `weekly_level`, `weekday_shares` (Monday first) and `flat_mean` baseline."""
    weeks_ago = F.floor((F.col("age") - 1) / 7)
    department_stats = history.groupBy("department").agg(
        F.sum("requests").alias("requests"),
        F.sum(F.col("requests") * F.pow(WEEKLY_DECAY, weeks_ago)).alias("decayed"),
        F.max("age").alias("age"),
        F.array(
            *(
                sum_where(F.weekday("day") == weekday, "requests")
                for weekday in range(7)
            )
        ).alias("by_weekday"),
        (sum_where(F.col("age") <= FLAT_MEAN_DAYS, "requests") / FLAT_MEAN_DAYS).alias(
            "flat_mean"
        ),
    )
    global_window = Window.partitionBy()

    def estimate_weekday_share(weekday: int) -> Column:
        weekday_count = F.col("by_weekday")[weekday]
        global_share = F.sum(weekday_count).over(global_window) / F.sum(
            "requests"
        ).over(global_window)
        return (weekday_count + POOLING_REQUESTS * global_share) / (
            F.col("requests") + POOLING_REQUESTS
        )

    total_weight = (1 - F.pow(WEEKLY_DECAY, F.max("age").over(global_window) / 7)) / (
        1 - WEEKLY_DECAY
    )
    return department_stats.select(
        "department",
        (F.col("decayed") / total_weight).alias("weekly_level"),
        F.array(*map(estimate_weekday_share, range(7))).alias("weekday_shares"),
        "flat_mean",
    )


def _poisson_median(mean: Column) -> Column:
    return (
        F.when(mean < F.log(F.lit(2.0)), 0)
        .otherwise(F.floor(mean + 1 / 3))
        .cast("double")
    )
