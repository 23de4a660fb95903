"""Status histories built from the full set of updates or versions rather than by incremental merges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.times import day_of
from ticketlake.operators.cleaning import UPDATE_ORDER, clean_updates
from ticketlake.operators.scd2 import END, IS_CURRENT, START
from ticketlake.operators.sequences import deduplicate_consecutive


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build the status history of each request as contiguous event-time intervals.

    `updates` must be cleaned rows with a non-null ID and timestamp. Ties on both resolve to the maximum status.
    """
    statuses = updates.select("request_id", *UPDATE_ORDER)
    return deduplicate_consecutive(
        statuses,
        "request_id",
        "last_updated_at",
        "current_status",
        greatest_per_time=True,
    ).select(
        "request_id",
        F.col("run_no").alias("version_no"),
        "current_status",
        F.col("last_updated_at").alias(START),
        F.col("next.last_updated_at").alias(END),
        F.col("next").isNull().alias(IS_CURRENT),
    )


def replay_daily_merges(bronze: DataFrame) -> DataFrame:
    """Rebuild the history that a null-safe merge at the start of every ingestion date would have produced.

    All dates are replayed at once. Updates are first deduplicated by request and date, so each window partition has
    at most one row per calendar day.
    """
    date_window = Window.partitionBy("request_id").orderBy("run_date")
    prev_state = F.lag("state").over(date_window)
    next_run_date = F.lead("run_date").over(date_window)
    return (
        clean_updates(bronze, *UPDATE_ORDER, "_ingested_at")
        .groupBy("request_id", day_of("_ingested_at").alias("run_date"))
        .agg(F.max(F.struct(*UPDATE_ORDER)).alias("delivered"))
        .withColumn("state", F.max("delivered").over(date_window))
        .withColumn(
            "opens",
            prev_state.isNull()
            | ~prev_state["current_status"].eqNullSafe(F.col("state.current_status")),
        )
        .filter("opens")
        .select(
            "request_id",
            "run_date",
            "state.current_status",
            F.col("state.last_updated_at").alias(START),
            next_run_date.cast("timestamp_ntz").alias(END),
            next_run_date.isNull().alias(IS_CURRENT),
        )
    )


def repair_history(silver: DataFrame) -> DataFrame:
    """Drop consecutive duplicate statuses from silver and rebuild contiguous intervals with one current row per ID.

    Each version ends at the start of the next version, or at that version's `_cleaned_at` if its start is null.
    """
    deduplicated = deduplicate_consecutive(
        silver, "request_id", "_cleaned_at", "current_status", carry=[START]
    )
    validity_cols = {
        END: F.coalesce(f"next.{START}", "next._cleaned_at"),
        IS_CURRENT: F.col("next").isNull(),
    }
    return deduplicated.withColumns(validity_cols).select(*silver.columns)
