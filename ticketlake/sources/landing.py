"""Landing folder I/O. Parquet files arrive at any nesting depth and are ingested as a stream."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketlake.functions.times import (
    SECONDS_PER_DAY,
    day_of,
    month_start,
    time_literal,
    utc_now,
)
from ticketlake.schemas import DATED_LANDING_SCHEMA, LANDING_SCHEMA, REQUEST_COLUMNS
from ticketlake.session import map_in_parallel
from ticketlake.sources.storage import StoragePath, TemporaryPath, unique_name

FILES_PER_BATCH = 1000

# By default Spark skips files over a week older than the newest one, which would drop restored or backfilled files.
_MAX_FILE_AGE = "36500d"


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: StructType = LANDING_SCHEMA,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream each Parquet file under `folder` once.

    Columns are resolved by name: missing columns are null and extra columns are ignored. Partition columns are not
    inferred from folder names.
    """
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": _MAX_FILE_AGE,
    }
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all rows currently under `folder`, ingested or not, with their `export_date`."""
    return with_export_date(
        spark.read.schema(DATED_LANDING_SCHEMA).parquet(
            folder, recursiveFileLookup=True
        )
    )


def with_export_date(df: DataFrame) -> DataFrame:
    """Fill null `export_date` values with the source file's UTC modification date."""
    epoch_days = F.floor(
        F.unix_seconds("_metadata.file_modification_time") / SECONDS_PER_DAY
    )
    return df.withColumn(
        "export_date", F.coalesce("export_date", F.date_from_unix_date(epoch_days))
    )


def with_source_file(df: DataFrame) -> DataFrame:
    """Add `_source_file` to a file-based batch or streaming DataFrame."""
    return df.withColumn("_source_file", F.col("_metadata.file_path"))


def land_files(df: DataFrame, folder: str) -> None:
    """Write `df` to a landing folder as one new delivery, keeping its schema."""
    df.write.parquet(f"{folder}/delivery-{unique_name()}")


def land_exports(exports_df: DataFrame, folder: str) -> None:
    """Write archived export rows to a landing folder, partitioned by the month of `export_date`."""
    output_df = exports_df.select(
        *REQUEST_COLUMNS, month_start("export_date").alias("month")
    )
    output_df.write.partitionBy("month").parquet(f"{folder}/delivery-{unique_name()}")


def replay_deliveries(
    df: DataFrame, arrival_col: str, folder: str, deliveries: int
) -> Iterator[datetime]:
    """Replay historical rows as consecutive deliveries, yielding each delivery's end date after it lands.

    Each delivery covers roughly the same number of days. `arrival_col` must be a non-null date or timestamp column.
    All deliveries are staged in parallel where no stream can see them, then moved into the landing folder one at a
    time. Empty input produces a single empty delivery.
    """
    spark, day = df.sparkSession, day_of(arrival_col)
    days_df = df.select(day.cast("timestamp_ntz").alias("day")).distinct()
    quantiles = [index / deliveries for index in range(1, deliveries + 1)]
    end_dates = sorted(
        set(
            days_df.agg(F.percentile_approx("day", quantiles)).first()[0] or [utc_now()]
        )
    )
    landing = StoragePath(spark, folder)
    staging = TemporaryPath(landing.parent, "replay-")

    def stage_delivery(index: int) -> None:
        is_after_previous = (
            day > day_of(time_literal(end_dates[index - 1])) if index else F.lit(True)
        )
        df.filter(
            is_after_previous & (day <= day_of(time_literal(end_dates[index])))
        ).write.parquet(f"{staging}/{index}")

    try:
        map_in_parallel(spark, stage_delivery, range(len(end_dates)))
        for index, end_date in enumerate(end_dates):
            (staging / str(index)).move_to(landing / f"delivery-{unique_name()}")
            yield end_date
    finally:
        staging.remove()
