"""Clean and deduplicate raw request rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.text import standard_email, standard_status
from ticketlake.functions.times import parse_timestamp, time_literal
from ticketlake.operators.latest import latest_per_key
from ticketlake.schemas import CLEAN_COLUMNS, REQUEST_COLUMNS, TIMESTAMP_COLUMNS

# Placeholder for null comments in silver.
NO_COMMENT = "No comment"

# Updates are ordered by timestamp, with status as the tiebreaker.
UPDATE_ORDER = ("last_updated_at", "current_status")

_COLUMN_NORMALIZERS = {
    "request_id": F.trim,
    "order_type": lambda _: F.col("orderType"),
    "requested_by_name": F.trim,
    "current_status": standard_status,
    "latest_comment": lambda name: F.trim(F.coalesce(name, F.lit(NO_COMMENT))),
    "owner_name": F.trim,
    "owner_email": standard_email,
    "location": F.trim,
    "department": F.trim,
}
_SILVER_VALUE_COLUMNS = (*CLEAN_COLUMNS[1:], "_ingested_at")


def clean_column(name: str) -> Column:
    """Normalize a column to its silver format. Columns without a normalizer pass through unchanged."""
    # A redundant alias can make identical subplans look different, causing Spark to compute them twice.
    return (
        _COLUMN_NORMALIZERS[name](name).alias(name)
        if name in _COLUMN_NORMALIZERS
        else F.col(name)
    )


def parse_timestamps(raw_df: DataFrame) -> DataFrame:
    """Parse the two raw timestamp columns from strings. Unparseable values become null."""
    return raw_df.withColumns(
        {name: parse_timestamp(name) for name in TIMESTAMP_COLUMNS}
    )


def to_bronze(raw_df: DataFrame, env: str, clock: datetime) -> DataFrame:
    """Parse timestamps and add ingestion metadata to raw rows, which must have `_source_file`. No rows are dropped."""
    metadata_cols = [
        time_literal(clock).alias("_ingested_at"),
        "_source_file",
        F.lit(env).alias("_env"),
    ]
    return parse_timestamps(raw_df).select(*REQUEST_COLUMNS, *metadata_cols)


def clean_updates(bronze: DataFrame, *columns: str) -> DataFrame:
    """Return the cleaned `request_id` and given columns for rows with a non-null ID. Blank IDs are kept."""
    return bronze.filter(F.col("request_id").isNotNull()).select(
        *map(clean_column, ("request_id", *columns))
    )


def get_timestamped_updates(bronze: DataFrame, *columns: str) -> DataFrame:
    """Return the cleaned `request_id`, `last_updated_at` and given columns where the ID and timestamp are non-null."""
    return clean_updates(bronze, "last_updated_at", *columns).filter(
        F.col("last_updated_at").isNotNull()
    )


def get_updates_with_owner(bronze: DataFrame, *columns: str) -> DataFrame:
    """Return the cleaned ID, timestamp, `owner_email` and given columns where the first three are not null or blank."""
    updates = get_timestamped_updates(bronze, "owner_email", *columns)
    return updates.filter((F.col("request_id") != "") & (F.col("owner_email") != ""))


def distinct_updates(bronze: DataFrame, clock: datetime) -> DataFrame:
    """Return one cleaned row per update, deduplicating on the raw (untrimmed) request ID and the update timestamp."""
    cleaned = clean_updates(
        bronze.withColumn("_delivered_id", F.col("request_id")),
        *_SILVER_VALUE_COLUMNS,
        "_delivered_id"
    )
    deduplicated = latest_per_key(
        cleaned, ["_delivered_id", "last_updated_at"], ["current_status"]
    )
    return deduplicated.drop("_delivered_id").withColumn(
        "_cleaned_at", time_literal(clock)
    )


def get_latest_updates(bronze: DataFrame, *columns: str) -> DataFrame:
    """Return the timestamp, status and given columns of each request's latest update."""
    return latest_per_key(
        clean_updates(bronze, *UPDATE_ORDER, *columns), ["request_id"]
    )


def silver_rows(bronze: DataFrame, clock: datetime) -> DataFrame:
    """Clean all rows with a non-null ID and project them to the silver input schema."""
    return clean_updates(bronze, *_SILVER_VALUE_COLUMNS).withColumn(
        "_cleaned_at", time_literal(clock)
    )


def get_latest_requests(bronze: DataFrame, clock: datetime) -> DataFrame:
    """Return the latest cleaned row for each request.

    Deduplication always keeps the latest row, so it is selected directly from bronze to avoid an extra shuffle.
    """
    return latest_per_key(silver_rows(bronze, clock), ["request_id"], UPDATE_ORDER)


def get_current_requests(silver: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of each request's current version, using the latest if a failure left several."""
    current = silver.filter("is_current").select("request_id", "_cleaned_at", *columns)
    return latest_per_key(current, ["request_id"]).drop("_cleaned_at")
