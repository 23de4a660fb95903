"""Readers for a data folder holding extracts of the source store and of each layer, stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from ticketlake.schemas import (
    BRONZE_SCHEMA,
    DATED_LANDING_SCHEMA,
    LANDING_SCHEMA,
    SILVER_SCHEMA,
    STRING_TYPE,
    TIMESTAMP_TYPE,
    build_schema,
)

SCHEMAS = {
    "request_tracking": LANDING_SCHEMA,
    "export_watermarks": build_schema(env=STRING_TYPE, exported_until=STRING_TYPE),
    "landed_requests": DATED_LANDING_SCHEMA,
    "raw_requests": BRONZE_SCHEMA,
    "requests_scd": SILVER_SCHEMA,
    "request_files": build_schema(file_name=STRING_TYPE, file_text=STRING_TYPE),
    "service_targets": build_schema(order_type=STRING_TYPE, target_hours=LongType()),
    "location_holidays": build_schema(
        location=STRING_TYPE, holiday_date=DateType(), holiday_name=STRING_TYPE
    ),
    "events": build_schema(
        event_id=LongType(),
        ts=TIMESTAMP_TYPE,
        user_id=LongType(),
        event_type=STRING_TYPE,
    ),
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the named dataset under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def read_watermark(spark: SparkSession, data_dir: str, env: str) -> str | None:
    """Return an environment's export watermark as the raw stored string, or None if it has none."""
    row = (
        read_dataset(spark, data_dir, "export_watermarks")
        .filter(F.col("env") == env)
        .first()
    )
    return row.exported_until if row else None
