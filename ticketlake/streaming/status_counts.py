"""Maintain live request counts per status, counting each request only under its latest status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.lakehouse import Lakehouse
from ticketlake.operators.cleaning import UPDATE_ORDER, clean_updates, parse_timestamps
from ticketlake.operators.latest import latest_per_key
from ticketlake.plans.erasure import exclude_erased
from ticketlake.sources.landing import stream_files
from ticketlake.sources.partitions import (
    id_range,
    get_partition_folders,
    collect_partition_labels,
    read_folders,
    overwrite_id_ranges,
)
from ticketlake.sources.tables import Table
from ticketlake.streaming.batches import MicroBatch, run_batches

_TABLE = ("gold", "live_requests_by_status")


def maintain_status_counts(lake: Lakehouse, source: str) -> Table:
    """Maintain request and distinct department counts per latest status from the landing files under `source`.

    Request state is partitioned by ID range, and a small intermediate table holds partial counts per range, status and
    department. A batch upserts and recounts only the ranges that it affects, and is idempotent on replay.
    """

    def process_batch(batch: MicroBatch) -> None:
        state_table = lake.table("silver", "live_request_states")
        partial_counts_table = lake.table("gold", "live_status_cells")
        id_ranges = collect_partition_labels(batch.rows, id_range())
        existing_states = read_folders(
            state_table, get_partition_folders(state_table, id_ranges), like=batch.rows
        )
        overwrite_id_ranges(
            state_table,
            latest_per_key(existing_states.unionByName(batch.rows), ["request_id"]),
            id_ranges,
        )

        updated_states = state_table.read(get_partition_folders(state_table, id_ranges))
        updated_counts = updated_states.groupBy(
            id_range().alias("ids"), "current_status", "department"
        ).count()
        unchanged_counts = read_folders(
            partial_counts_table, partial_counts_table.folders, like=updated_counts
        ).filter(~F.col("ids").isin(*id_ranges))
        partial_counts_table.overwrite(unchanged_counts.unionByName(updated_counts))
        lake.table(*_TABLE).overwrite(_aggregate_by_status(partial_counts_table.read()))

    updates = clean_updates(
        parse_timestamps(stream_files(lake.spark, source)), *UPDATE_ORDER, "department"
    )
    run_batches(exclude_erased(lake, updates), lake.checkpoint(*_TABLE), process_batch)
    return lake.table(*_TABLE)


def _aggregate_by_status(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.groupBy("current_status").agg(
        F.sum("count").alias("total_requests"),
        F.count_distinct("department").alias("departments_affected"),
    )
