"""Reconciliation of the source store with the lakehouse."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.times import time_literal
from ticketlake.operators.cleaning import (
    clean_updates,
    get_current_requests,
    get_latest_updates,
    parse_timestamps,
)
from ticketlake.operators.joins import null_safe_join


def find_missed_updates(
    source: DataFrame,
    landed: DataFrame,
    bronze: DataFrame,
    since: datetime,
    watermark: datetime | None,
) -> DataFrame:
    """Find source updates between `since` and the watermark that are in neither the landing zone nor bronze.

    The watermark already covers them, so the export will not resend them. `newest_delivered` is the timestamp of the
    request's latest delivered update. The result is empty if there is no watermark.
    """
    in_exported_range = F.col("last_updated_at").between(
        time_literal(since), time_literal(watermark)
    )
    expected_df = clean_updates(parse_timestamps(source), "last_updated_at")
    delivered_df = clean_updates(bronze, "last_updated_at").union(
        clean_updates(parse_timestamps(landed), "last_updated_at")
    )
    missed_df = (
        expected_df.withColumn("arrived", F.lit(False))
        .union(delivered_df.withColumn("arrived", F.lit(True)))
        .groupBy("request_id", "last_updated_at")
        .agg(F.bool_and(in_exported_range & ~F.col("arrived")).alias("missed"))
        .filter("missed")
        .drop("missed")
    )
    latest_delivered_df = delivered_df.groupBy("request_id").agg(
        F.max("last_updated_at").alias("newest_delivered")
    )
    return null_safe_join(missed_df, latest_delivered_df, ["request_id"], "left")


def reconcile_statuses(source: DataFrame, silver: DataFrame) -> DataFrame:
    """Find requests that are missing from the source store or current silver rows, or whose statuses differ."""
    source_status_df = get_latest_updates(parse_timestamps(source)).select(
        "request_id", F.struct("current_status").alias("source")
    )
    silver_status_df = get_current_requests(silver, "current_status").select(
        "request_id", F.struct("current_status").alias("silver")
    )
    finding = (
        F.when(F.col("silver").isNull(), "missing_in_silver")
        .when(F.col("source").isNull(), "missing_in_source")
        .otherwise("status_differs")
    )
    return (
        source_status_df.join(silver_status_df, "request_id", "full")
        .filter(~F.col("source").eqNullSafe(F.col("silver")))
        .select(
            "request_id",
            finding.alias("finding"),
            F.col("source.current_status").alias("source_status"),
            F.col("silver.current_status").alias("silver_status"),
        )
    )
