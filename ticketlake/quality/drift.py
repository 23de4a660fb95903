"""Week-over-week drift detection for the distribution of source values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.times import week_start
from ticketlake.functions.totals import sum_where
from ticketlake.operators.cleaning import clean_column
from ticketlake.operators.joins import null_safe_join
from ticketlake.sources.scratch import materialize

MONITORED_COLUMNS = ("order_type", "current_status", "location", "department")

_GROUP_COLUMNS = ("week_start", "column_name")


def compute_weekly_drift(bronze: DataFrame) -> DataFrame:
    """Measure the drift of cleaned values from the previous week, per ingest week and monitored column.

    `distance` is the total variation distance: the fraction of rows that would have to change for both weeks to have
    the same distribution. Null counts as a value. A week is omitted if the previous week has no rows.
    """
    is_current_week = F.col("days_later") == 0
    weekly_counts_df = materialize(
        bronze.select(
            week_start("_ingested_at").alias("week"),
            *map(clean_column, MONITORED_COLUMNS)
        )
        .unpivot("week", list(MONITORED_COLUMNS), "column_name", "value")
        .groupBy("week", "column_name", "value")
        .count()
        .withColumn("days_later", F.explode(F.lit([0, 7])))
        .groupBy(
            F.date_add("week", "days_later").alias("week_start"), "column_name", "value"
        )
        .agg(
            sum_where(is_current_week, "count").alias("now"),
            sum_where(~is_current_week, "count").alias("before"),
        )
    )
    current_count = F.col("now")
    previous_count = F.col("before")
    totals_df = weekly_counts_df.groupBy(*_GROUP_COLUMNS).agg(
        F.sum(current_count).alias("all_now"), F.sum(previous_count).alias("all_before")
    )
    return (
        null_safe_join(
            weekly_counts_df,
            totals_df.filter(F.least("all_now", "all_before") > 0),
            _GROUP_COLUMNS,
        )
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            F.sum(current_count).alias("total_rows"),
            (
                F.sum(
                    F.abs(
                        current_count / F.col("all_now")
                        - previous_count / F.col("all_before")
                    )
                )
                / 2
            ).alias("distance"),
            F.count_if(previous_count == 0).alias("new_values"),
            F.count_if(current_count == 0).alias("vanished_values"),
        )
    )
