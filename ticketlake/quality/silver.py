"""Data quality checks for the silver table and the data that the silver job retains or drops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.totals import sum_of, sum_where
from ticketlake.operators.cleaning import (
    UPDATE_ORDER,
    clean_column,
    clean_updates,
    get_current_requests,
)
from ticketlake.operators.latest import latest_per_key
from ticketlake.operators.scd2 import END, IS_CURRENT, START
from ticketlake.operators.sequences import with_previous
from ticketlake.schemas import CLEAN_COLUMNS

UNTRACKED_COLUMNS = (
    "owner_name",
    "owner_email",
    "location",
    "department",
    "latest_comment",
)


def audit_silver(silver: DataFrame) -> DataFrame:
    """Count total, current and history rows per status. Adds a grand total row (`is_total`), even for an empty table."""
    counts_df = silver.groupBy("current_status", IS_CURRENT).count()
    aggregations = [
        sum_of("count").alias("total_records"),
        sum_where(F.col(IS_CURRENT), "count").alias("current_records"),
        sum_where(~F.col(IS_CURRENT), "count").alias("history_records"),
    ]
    status_counts_df = (
        counts_df.groupBy("current_status")
        .agg(*aggregations)
        .select(F.lit(False).alias("is_total"), "*")
    )
    return status_counts_df.unionByName(
        counts_df.agg(F.lit(True).alias("is_total"), *aggregations),
        allowMissingColumns=True,
    )


def current_by_status(silver: DataFrame) -> DataFrame:
    """Return the `count` of current rows per status, most frequent first."""
    return (
        silver.filter(F.col(IS_CURRENT))
        .groupBy("current_status")
        .count()
        .orderBy(F.desc("count"))
    )


def count_rows_per_stage(bronze: DataFrame) -> DataFrame:
    """Return one row with the row count after each stage from bronze to the latest state, using a single scan."""
    update_counts_df = bronze.groupBy("request_id", "last_updated_at").count()
    request_counts_df = update_counts_df.groupBy(clean_column("request_id")).agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("updates"),
        F.count("last_updated_at").alias("timed"),
    )
    has_id = F.col("request_id").isNotNull()
    return request_counts_df.agg(
        sum_of("rows").alias("bronze_rows"),
        sum_of("updates").alias("deduplicated_rows"),
        sum_where(has_id, "updates").alias("cleaned_rows"),
        F.count_if(has_id).alias("latest_rows"),
        F.count_if(has_id & (F.col("timed") == 0)).alias("latest_without_time"),
    )


def check_integrity(silver: DataFrame) -> DataFrame:
    """Count versions, current rows, repeated statuses, overlaps, gaps and invalid intervals per request."""
    versions_df = with_previous(
        silver, "request_id", "_cleaned_at", ["current_status", END]
    )
    start = F.col(START)
    end = F.col(END)
    previous = F.col("previous")
    has_previous = previous.isNotNull()
    return versions_df.groupBy("request_id").agg(
        F.count("*").alias("versions"),
        F.count_if(IS_CURRENT).alias("current_rows"),
        F.count_if(
            has_previous
            & previous["current_status"].eqNullSafe(F.col("current_status"))
        ).alias("repeated_statuses"),
        F.count_if(
            has_previous
            & start.isNotNull()
            & (previous[END].isNull() | (previous[END] > start))
        ).alias("overlap_count"),
        F.count_if(previous[END] < start).alias("gap_count"),
        F.count_if(
            start.isNull() | (end < start) | (F.col(IS_CURRENT) == end.isNotNull())
        ).alias("bad_intervals"),
    )


def find_stale_attributes(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Find attributes that differ between a request's latest update and its current version when the status matches.

    A merge that tracks only the status never captures these changes.
    """
    latest_df = latest_per_key(
        clean_updates(bronze, *CLEAN_COLUMNS[1:]), ["request_id"], UPDATE_ORDER
    ).alias("bronze")
    current_df = get_current_requests(
        silver, "current_status", *UNTRACKED_COLUMNS
    ).alias("silver")
    value_pairs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"silver.{name}").alias("silver_value"),
            F.col(f"bronze.{name}").alias("bronze_value"),
        )
        for name in UNTRACKED_COLUMNS
    )
    return (
        current_df.join(latest_df, ["request_id", "current_status"])
        .select("request_id", F.inline(F.array(*value_pairs)))
        .filter(~F.col("silver_value").eqNullSafe(F.col("bronze_value")))
    )
