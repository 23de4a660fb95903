"""Gap filling for daily time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_days(daily_counts: DataFrame, date_col: str) -> DataFrame:
    """Add a zero-filled row for each missing date between the first and last dates.

    `daily_counts` must have one row per date, with counts in its other columns. Its size is bounded by the date range
    regardless of the source data volume, so an unpartitioned window is safe.
    """
    fill_end_date = F.coalesce(
        F.date_sub(F.lead(date_col).over(Window.orderBy(date_col)), 1), date_col
    )
    exploded = daily_counts.withColumn(
        "_days", F.sequence(date_col, fill_end_date)
    ).withColumn("_day", F.explode("_days"))
    is_observed = F.col("_day") == F.col(date_col)
    counts = (
        F.when(is_observed, F.col(name)).otherwise(0).alias(name)
        for name in daily_counts.columns
        if name != date_col
    )
    return exploded.select(F.col("_day").alias(date_col), *counts)
