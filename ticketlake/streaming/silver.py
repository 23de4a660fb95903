"""Merge landed rows into silver as they arrive."""

from collections.abc import Callable
from datetime import datetime

from ticketlake.functions.times import utc_now
from ticketlake.lakehouse import Lakehouse
from ticketlake.operators.cleaning import to_bronze
from ticketlake.plans.erasure import exclude_erased
from ticketlake.plans.silver import merge_new_files
from ticketlake.sources.landing import stream_files, with_source_file
from ticketlake.sources.tables import Table
from ticketlake.streaming.batches import MicroBatch, run_batches


def merge_into_silver(
    lake: Lakehouse, source: str, clock: Callable[[], datetime] = utc_now
) -> Table:
    """Merge each micro-batch of the landing files under `source` into silver. `clock` is called once per batch.

    A row is applied only if it is newer than every other row for its request in the stream, bronze and silver. Stale
    late-arriving rows therefore never replace newer data, whichever job wrote it, and replaying a batch is a no-op.
    """

    def merge_batch(batch: MicroBatch) -> None:
        now = clock()
        merge_new_files(lake, now, streamed=to_bronze(batch.rows, lake.env, now))

    raw_updates = with_source_file(stream_files(lake.spark, source))
    run_batches(
        exclude_erased(lake, raw_updates),
        lake.checkpoint("silver", "requests_scd"),
        merge_batch,
    )
    return lake.silver()
