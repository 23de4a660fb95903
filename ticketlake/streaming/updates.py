"""Deduplicate streaming updates, regardless of how often or how late they are delivered."""

from pyspark.sql import functions as F

from ticketlake.lakehouse import Lakehouse
from ticketlake.operators.cleaning import parse_timestamps
from ticketlake.plans.erasure import exclude_erased
from ticketlake.sources.landing import stream_files
from ticketlake.sources.tables import Table
from ticketlake.streaming.batches import MicroBatch, run_batches

_TABLE = ("bronze", "distinct_updates")
_UPDATE_KEY = ["request_id", "last_updated_at"]


def deduplicate_updates(lake: Lakehouse, source: str) -> Table:
    """Append one row per raw request ID and update timestamp from the landing files under `source`."""

    def process_batch(batch: MicroBatch) -> None:
        batch.append_unseen(lake.table(*_TABLE), batch.rows, _UPDATE_KEY)

    updates = parse_timestamps(stream_files(lake.spark, source)).filter(
        F.col("request_id").isNotNull()
    )
    run_batches(exclude_erased(lake, updates), lake.checkpoint(*_TABLE), process_batch)
    return lake.table(*_TABLE)
