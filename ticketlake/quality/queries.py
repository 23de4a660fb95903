"""Queries that run the data quality checks against the extracts in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ticketlake.functions.times import parse_timestamp_value
from ticketlake.quality import bronze, drift, landing, reconciliation, silver, spelling
from ticketlake.sources.datasets import read_dataset, read_watermark

# Retention cutoff: earlier bronze rows were purged, so older updates cannot be reconciled.
BRONZE_KEPT_SINCE = datetime(2025, 4, 1)


def landing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, padding and distinct values for each column of each export."""
    return landing.profile_columns(read_dataset(spark, data_dir, "landed_requests"))


def bronze_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows, unparseable update timestamps and invalid ids, and create a five-row `bronze_preview` view."""
    bronze_df = read_dataset(spark, data_dir, "raw_requests")
    bronze.preview(bronze_df).createOrReplaceTempView("bronze_preview")
    return bronze.audit_bronze(bronze_df)


def bronze_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each landing file, including its number of redelivered rows."""
    return bronze.compute_file_lineage(read_dataset(spark, data_dir, "raw_requests"))


def bronze_conflicting_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates with the same request id and timestamp but different values."""
    return bronze.find_conflicting_updates(
        read_dataset(spark, data_dir, "raw_requests")
    )


def bronze_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily ingest lag and count updates that were already superseded on arrival."""
    return bronze.summarize_late_arrivals(read_dataset(spark, data_dir, "raw_requests"))


def ingest_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which the export was missing or its volume was far from the baseline."""
    return bronze.detect_volume_anomalies(read_dataset(spark, data_dir, "raw_requests"))


def bronze_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in the distributions of order type, status, location and department."""
    return drift.compute_weekly_drift(read_dataset(spark, data_dir, "raw_requests"))


def silver_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each stage of the silver job."""
    return silver.count_rows_per_stage(read_dataset(spark, data_dir, "raw_requests"))


def silver_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, current and history rows in silver, overall and per status."""
    return silver.audit_silver(read_dataset(spark, data_dir, "requests_scd"))


def silver_current_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current silver rows per status, most frequent first."""
    return silver.current_by_status(read_dataset(spark, data_dir, "requests_scd"))


def silver_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SCD2 integrity violations in each request's history."""
    return silver.check_integrity(read_dataset(spark, data_dir, "requests_scd"))


def silver_stale_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attribute changes missing from silver because the status did not change."""
    return silver.find_stale_attributes(
        read_dataset(spark, data_dir, "raw_requests"),
        read_dataset(spark, data_dir, "requests_scd"),
    )


def silver_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case or whitespace variants of a more frequent value, which split groups in gold aggregations."""
    return spelling.find_spelling_variants(
        read_dataset(spark, data_dir, "requests_scd")
    )


def export_missed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source updates up to the prod watermark that were never delivered."""
    return reconciliation.find_missed_updates(
        source=read_dataset(spark, data_dir, "request_tracking"),
        landed=read_dataset(spark, data_dir, "landed_requests"),
        bronze=read_dataset(spark, data_dir, "raw_requests"),
        since=BRONZE_KEPT_SINCE,
        watermark=parse_timestamp_value(read_watermark(spark, data_dir, "prod")),
    )


def source_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that do not match between the source store and silver."""
    return reconciliation.reconcile_statuses(
        read_dataset(spark, data_dir, "request_tracking"),
        read_dataset(spark, data_dir, "requests_scd"),
    )
