"""Log updates for reprocessing when late data arrives, partitioned by ID range and month."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.times import month_start
from ticketlake.sources.partitions import id_range
from ticketlake.sources.tables import Table
from ticketlake.streaming.batches import MicroBatch


class LoggedBatch(NamedTuple):
    """A batch's rows, their ID ranges, and each range's logged rows from its earliest month in the batch onward."""

    arrived: DataFrame
    ranges: set[str]
    recent: DataFrame


def log_updates(update_log: Table, batch: MicroBatch) -> LoggedBatch:
    """Idempotently append a batch to the update log. Every update must have a request ID and a timestamp."""
    batch.append_to(
        update_log,
        batch.rows,
        F.concat_ws("_", id_range(), month_start("last_updated_at")),
    )
    new_folders = update_log.folders_after(update_log.version - 1)
    min_month_by_range = dict(
        sorted((folder.part.split("_") for folder in new_folders), reverse=True)
    )

    def is_recent(range_label: str, month: str) -> bool:
        return (
            range_label in min_month_by_range
            and month >= min_month_by_range[range_label]
        )

    recent_folders = [
        folder for folder in update_log.folders if is_recent(*folder.part.split("_"))
    ]
    return LoggedBatch(
        update_log.read(new_folders),
        set(min_month_by_range),
        update_log.read(recent_folders),
    )
