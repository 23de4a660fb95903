"""Count updates and failures per department in hourly event-time windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.text import standard_status
from ticketlake.functions.times import day_of, parse_timestamp
from ticketlake.lakehouse import Lakehouse
from ticketlake.operators.cleaning import clean_column, parse_timestamps
from ticketlake.plans.erasure import exclude_erased
from ticketlake.schemas import DATED_LANDING_SCHEMA, FAILED
from ticketlake.sources.landing import stream_files, with_export_date
from ticketlake.sources.tables import Table
from ticketlake.streaming.batches import (
    SMALL_STATE,
    MicroBatch,
    build_batch_writer,
    drain_streams,
)

_HOURLY_COUNTS_TABLE = ("gold", "hourly_updates")
_QUARANTINE_TABLE = ("bronze", "set_aside_updates")


def set_aside_updates(lake: Lakehouse) -> Table:
    """Open the quarantine table, which holds the raw rows excluded from the hourly counts."""
    return lake.table(*_QUARANTINE_TABLE)


def aggregate_hourly_counts(raw_updates: DataFrame) -> DataFrame:
    """Count total and failed updates per department and hour in a batch or streaming DataFrame of landed rows."""
    return (
        parse_timestamps(raw_updates)
        .groupBy(F.window("last_updated_at", "1 hour"), clean_column("department"))
        .agg(
            F.count("*").alias("updates"),
            F.count_if(standard_status("current_status") == FAILED).alias(
                "failed_updates"
            ),
        )
        .select(
            F.col("window.start").alias("hour_start"),
            "department",
            "updates",
            "failed_updates",
        )
    )


def count_hourly_updates(lake: Lakehouse, source: str, max_days_late: int = 3) -> Table:
    """Maintain hourly counts from the landing files under `source`.

    A row is quarantined if its timestamp is unparseable, dated after its export date, or more than `max_days_late` days
    before it. Unlike a watermark, this rule depends only on the row, so batch boundaries do not affect the counts. The
    output has one row per hour and department regardless of input volume, and is fully overwritten on each batch.
    """

    def write_counts(batch: MicroBatch) -> None:
        lake.table(*_HOURLY_COUNTS_TABLE).overwrite(batch.rows)

    def quarantine_batch(batch: MicroBatch) -> None:
        batch.append_to(set_aside_updates(lake), batch.rows)

    raw_updates = exclude_erased(
        lake, with_export_date(stream_files(lake.spark, source, DATED_LANDING_SCHEMA))
    )
    on_time = _is_on_time(max_days_late)
    drain_streams(
        lake.spark,
        build_batch_writer(
            aggregate_hourly_counts(raw_updates.filter(on_time)),
            lake.checkpoint(*_HOURLY_COUNTS_TABLE),
            write_counts,
        ).outputMode("complete"),
        build_batch_writer(
            raw_updates.filter(~on_time),
            lake.checkpoint(*_QUARANTINE_TABLE),
            quarantine_batch,
        ),
        settings=SMALL_STATE,
    )
    return lake.table(*_HOURLY_COUNTS_TABLE)


def _is_on_time(max_days_late: int) -> Column:
    delay_days = F.datediff("export_date", day_of(parse_timestamp("last_updated_at")))
    return F.coalesce(delay_days.between(0, max_days_late), F.lit(False))
