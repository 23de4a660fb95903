"""Data quality checks for the bronze table: completeness, lineage, latency, duplicates and volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.text import is_blank, matching_condition_names
from ticketlake.functions.times import day_of, month_start, whole_seconds
from ticketlake.functions.totals import sum_where
from ticketlake.operators.calendar import fill_missing_days
from ticketlake.operators.cleaning import clean_column, get_timestamped_updates
from ticketlake.operators.joins import null_safe_join

CONFLICT_COLUMNS = ("current_status", "owner_email", "location", "department")

# Daily volume is compared with the same weekday in the previous BASELINE_WEEKS and may deviate by the tolerance factor.
BASELINE_WEEKS = 4
VOLUME_TOLERANCE_FACTOR = 2


def ingest_lag() -> Column:
    """Return the lag from update to bronze ingestion in whole seconds; negative if the source clock was ahead."""
    return whole_seconds("_ingested_at") - whole_seconds("last_updated_at")


def audit_bronze(bronze: DataFrame) -> DataFrame:
    """Return one row with counts of all records, unparseable update timestamps, null ids and blank ids."""
    return bronze.agg(
        F.count("*").alias("total_records"),
        F.count_if(F.isnull("last_updated_at")).alias("null_last_updated_at"),
        F.count_if(F.isnull("request_id")).alias("null_request_id"),
        F.count_if(is_blank("request_id")).alias("blank_request_id"),
    )


def preview(bronze: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return up to `num_rows` arbitrary rows for inspection."""
    return bronze.limit(num_rows)


def summarize_monthly_ingest(bronze: DataFrame) -> DataFrame:
    """Count total rows, distinct rows and source files per ingest month."""
    row_counts_df = bronze.groupBy(*bronze.columns).count()
    return row_counts_df.groupBy(month_start("_ingested_at").alias("ingest_month")).agg(
        F.sum("count").alias("total_rows"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct("_source_file").alias("source_files"),
    )


def compute_file_lineage(bronze: DataFrame) -> DataFrame:
    """Summarize each landing file, including how many of its rows had already been ingested.

    Duplicates within a file are aggregated first, so each update's window contains one row per source file.
    """
    file_updates_df = bronze.groupBy(
        "last_updated_at", clean_column("request_id"), "_source_file", "_ingested_at"
    ).count()
    has_update_key = (
        F.col("request_id").isNotNull() & F.col("last_updated_at").isNotNull()
    )
    update_window = Window.partitionBy(
        "last_updated_at", "request_id", F.when(~has_update_key, F.col("_source_file"))
    )
    return (
        file_updates_df.withColumn(
            "first_ingested_at", F.min("_ingested_at").over(update_window)
        )
        .groupBy("_source_file")
        .agg(
            F.min("_ingested_at").alias("ingested_at"),
            F.sum("count").alias("total_rows"),
            F.count_distinct("request_id").alias("requests"),
            F.min("last_updated_at").alias("oldest_update"),
            F.max("last_updated_at").alias("newest_update"),
            sum_where(
                has_update_key & (F.col("_ingested_at") > F.col("first_ingested_at")),
                "count",
            ).alias("redelivered_rows"),
        )
    )


def find_conflicting_updates(bronze: DataFrame) -> DataFrame:
    """Find updates with the same id and timestamp but different cleaned values, where deduplication loses data.

    Exact duplicates are aggregated first, so only the few updates with several variants are compared column by column.
    """
    updates_df = get_timestamped_updates(bronze, *CONFLICT_COLUMNS)
    update_window = Window.partitionBy("last_updated_at", "request_id")

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    return (
        updates_df.groupBy(*updates_df.columns)
        .count()
        .withColumn("disagrees", F.count("*").over(update_window) > 1)
        .filter("disagrees")
        .groupBy("request_id", "last_updated_at")
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("variants"),
            matching_condition_names(
                {name: has_conflict(name) for name in CONFLICT_COLUMNS}
            ).alias("differing_columns"),
        )
    )


def summarize_late_arrivals(bronze: DataFrame) -> DataFrame:
    """Summarize lag per ingest date and count updates superseded by a newer one ingested on an earlier date."""
    updates_df = get_timestamped_updates(bronze, "_ingested_at").withColumn(
        "ingest_date", day_of("_ingested_at")
    )
    prior_dates_window = (
        Window.partitionBy("request_id")
        .orderBy("ingest_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    out_of_order_df = (
        updates_df.groupBy("request_id", "ingest_date")
        .agg(
            F.min("last_updated_at").alias("oldest"),
            F.max("last_updated_at").alias("newest"),
        )
        .withColumn("already_known", F.max("newest").over(prior_dates_window))
        .filter(F.col("oldest") < F.col("already_known"))
    )
    superseded_df = (
        null_safe_join(updates_df, out_of_order_df, ["request_id", "ingest_date"])
        .filter(F.col("last_updated_at") < F.col("already_known"))
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("superseded_rows"),
            F.count_distinct("request_id").alias("superseded_requests"),
        )
    )
    daily_stats_df = updates_df.groupBy("ingest_date").agg(
        F.count("*").alias("total_rows"),
        F.max(ingest_lag()).alias("max_lag_seconds"),
        F.avg(ingest_lag()).alias("mean_lag_seconds"),
    )
    count_columns = ["superseded_rows", "superseded_requests"]
    return (
        daily_stats_df.join(superseded_df, "ingest_date", "left")
        .fillna(0, count_columns)
        .select(
            "ingest_date",
            "total_rows",
            *count_columns,
            "max_lag_seconds",
            "mean_lag_seconds"
        )
    )


def detect_volume_anomalies(bronze: DataFrame) -> DataFrame:
    """Compare each day's ingested row count with the median for the same weekday in the preceding weeks."""
    daily_counts_df = bronze.groupBy(day_of("_ingested_at").alias("ingest_date")).agg(
        F.count("*").alias("total_rows")
    )
    date_window = Window.orderBy("ingest_date")
    lagged_counts = [
        F.lag("total_rows", 7 * weeks).over(date_window)
        for weeks in range(1, BASELINE_WEEKS + 1)
    ]
    sorted_counts = F.sort_array(F.array(*lagged_counts))
    median = (
        sorted_counts[(BASELINE_WEEKS - 1) // 2] + sorted_counts[BASELINE_WEEKS // 2]
    ) / 2
    row_count = F.col("total_rows")
    baseline = F.col("usual_rows")
    finding = (
        F.when(row_count == 0, "missing")
        .when(baseline.isNull(), "no_baseline")
        .when(row_count > baseline * VOLUME_TOLERANCE_FACTOR, "spike")
        .when(row_count < baseline / VOLUME_TOLERANCE_FACTOR, "drop")
        .otherwise("normal")
    )
    return (
        fill_missing_days(daily_counts_df, "ingest_date")
        .withColumn("usual_rows", F.when(lagged_counts[-1].isNotNull(), median))
        .withColumn("finding", finding)
    )
