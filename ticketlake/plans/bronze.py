"""Bronze job: ingest landing files into an append-only table with parsed timestamps and lineage metadata."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Row

from ticketlake.lakehouse import Lakehouse
from ticketlake.operators.cleaning import to_bronze
from ticketlake.plans.erasure import exclude_erased
from ticketlake.plans.quarantine import validate_and_append
from ticketlake.quality.bronze import audit_bronze
from ticketlake.schemas import BRONZE_SCHEMA
from ticketlake.sources.counts import update_running_counts
from ticketlake.sources.landing import FILES_PER_BATCH, stream_files, with_source_file
from ticketlake.streaming.batches import MicroBatch, run_batches

log = logging.getLogger(__name__)


def run_bronze(
    lake: Lakehouse,
    clock: datetime,
    screen: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> Row:
    """Append all landing files that this environment has not yet ingested, and return the table's audit counts.

    If `screen` is set, rows that fail validation are quarantined instead. Rows for erased requests are always dropped.
    """

    def ingest_batch(batch: MicroBatch) -> None:
        bronze = lake.bronze()
        if batch.is_stored_in(bronze):
            return
        if screen:
            validate_and_append(lake, batch.rows, clock, batch.marks)
        else:
            bronze.append(
                to_bronze(batch.rows, lake.env, clock),
                clock.date().isoformat(),
                batch.marks,
            )

    landing_stream = with_source_file(
        stream_files(lake.spark, lake.landing, files_per_batch=files_per_batch)
    )
    run_batches(
        exclude_erased(lake, landing_stream),
        lake.checkpoint("bronze", "raw_requests"),
        ingest_batch,
    )
    bronze = lake.bronze()
    if not bronze.exists:
        bronze.commit([], [], BRONZE_SCHEMA)
    counts = update_running_counts(bronze, bronze.folders, _audit) or _audit(
        bronze.read()
    )
    log.info("%s: %s", bronze.name, counts)
    return Row(**counts)


def _audit(rows: DataFrame) -> dict[str, int]:
    return audit_bronze(rows).first().asDict()
