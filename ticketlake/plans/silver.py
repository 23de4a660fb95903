"""Silver jobs: maintain an SCD Type 2 table with one version per observed status change of a request."""

import logging
from collections import Counter
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ticketlake.functions.times import utc_now
from ticketlake.functions.totals import sum_of
from ticketlake.lakehouse import Lakehouse
from ticketlake.operators.cleaning import (
    UPDATE_ORDER,
    clean_updates,
    get_latest_requests,
    silver_rows,
    get_timestamped_updates,
)
from ticketlake.operators.histories import (
    replay_daily_merges,
    build_status_history,
    repair_history,
)
from ticketlake.operators.latest import latest_per_key
from ticketlake.operators.recorded import get_history_before
from ticketlake.operators.scd2 import (
    IS_CURRENT,
    Scd2Config,
    build_change_set,
    close_missing,
)
from ticketlake.plans.history import (
    update_current_versions,
    list_closed_folders,
    merge_latest,
    list_open_folders,
    read_current,
    version_partition_label,
)
from ticketlake.quality.silver import count_rows_per_stage
from ticketlake.session import run_in_parallel
from ticketlake.sources.counts import update_running_counts
from ticketlake.sources.partitions import (
    cluster_by_partition,
    id_range,
    get_partition_folders,
    collect_partition_labels,
    read_folders,
    overwrite_id_ranges,
)
from ticketlake.sources.scratch import materialized
from ticketlake.sources.tables import Folder, Table

log = logging.getLogger(__name__)

STATUS_HISTORY = Scd2Config(
    key="request_id", tracked=("current_status",), start="last_updated_at"
)


@dataclass(frozen=True)
class SilverReport:
    """Silver row counts after a run, plus the `count_rows_per_stage` result for the bronze rows it read."""

    total_records: int
    current_records: int
    history_records: int
    current_by_status: dict[str | None, int]
    stages: Row | None = field(default=None, compare=False)


def run_silver(
    lake: Lakehouse,
    clock: datetime,
    config: Scd2Config = STATUS_HISTORY,
    incremental: bool = False,
) -> SilverReport:
    """Merge the latest state of every request in bronze into silver, creating the table if it is missing.

    With `incremental`, only new bronze files are read. The result is the same, but the default config is required.
    A full merge is skipped if it has already been applied, e.g. when retrying after a failure in gold.
    """
    if incremental and config != STATUS_HISTORY:
        raise ValueError("Only the default rule can be merged incrementally")
    bronze, silver = lake.bronze(), lake.silver()
    bronze_df = bronze.read(
        _list_unmerged_folders(bronze, _newest_merged_table(lake))
        if incremental
        else None
    )
    inputs = [bronze.snapshot_id, repr(config)]
    if incremental:
        merge_new_files(lake, clock)
    elif not (_is_idempotent(config) and silver.is_written_from(inputs)):
        merge_latest(
            silver,
            silver_rows(bronze_df, clock),
            config,
            clock,
            UPDATE_ORDER,
            marks=silver.marks_for(inputs),
        )

    base_report, stage_counts = run_in_parallel(
        lake.spark,
        lambda: build_silver_report(lake.silver()),
        lambda: count_rows_per_stage(bronze_df).first(),
    )
    report = replace(base_report, stages=stage_counts)
    log.info("Silver of %s: %s", lake.env, report)
    return report


def merge_new_files(
    lake: Lakehouse, clock: datetime, streamed: DataFrame | None = None
) -> None:
    """Merge unprocessed bronze files into silver, touching only the affected id ranges.

    A state table stores the timestamp and status of the latest merged update per request, so that late-arriving older
    rows are ignored. Silver alone is not enough: a version keeps its first timestamp while the status is unchanged.
    Silver is written first. If the job fails after that, retrying is safe because the merge is idempotent.

    `streamed` rows use the bronze schema and are merged along with the files. Their source may not have a request's
    full history, so in that case silver's current versions are also treated as merged updates.
    """
    bronze = lake.bronze()
    silver = lake.silver()
    state_table = _newest_merged_table(lake)
    unmerged_folders = _list_unmerged_folders(bronze, state_table)
    if streamed is not None:
        incoming_df = streamed.unionByName(
            read_folders(bronze, unmerged_folders, like=streamed),
            allowMissingColumns=True,
        )
    elif unmerged_folders or not silver.exists:
        incoming_df = bronze.read(unmerged_folders)
    else:
        return
    updates_df = silver_rows(incoming_df, clock)
    state_columns = ["request_id", *UPDATE_ORDER]
    ranges = collect_partition_labels(updates_df, id_range())
    state_df = read_folders(
        state_table, get_partition_folders(state_table, ranges), like=updates_df
    ).select(*state_columns)
    if streamed is not None and silver.exists:
        state_df = state_df.union(
            read_current(silver, ranges)
            .filter(id_range().isin(*ranges))
            .select(*state_columns)
        )

    # Already merged updates take precedence on ties, so one shuffle yields both the newer updates and the next state.
    candidates_df = updates_df.unionByName(
        state_df.withColumn("_known", F.lit(True)), allowMissingColumns=True
    )
    with materialized(
        latest_per_key(candidates_df, ["request_id"], [*UPDATE_ORDER, "_known"])
    ) as latest_df:
        merge_latest(
            silver,
            latest_df.filter("_known IS NULL").drop("_known"),
            STATUS_HISTORY,
            clock,
            ranges=ranges,
        )
        overwrite_id_ranges(
            state_table,
            latest_df.select(*state_columns),
            ranges,
            {"bronze_version": bronze.version},
        )


def count_pending_changes(
    lake: Lakehouse, config: Scd2Config = STATUS_HISTORY
) -> DataFrame:
    """Return one row counting the versions `run_silver` would close and insert, without writing anything."""
    changes_df = build_change_set(
        read_current(lake.silver()),
        get_latest_requests(lake.bronze().read(), utc_now()),
        config,
    )
    return changes_df.agg(
        sum_of("rows_to_close").alias("rows_to_close"),
        F.count_if("adds_row").alias("rows_to_add"),
    )


def build_silver_report(silver: Table) -> SilverReport:
    """Count the total, current and history rows, and the current rows per status, most frequent first."""
    open_counts, closed_counts = run_in_parallel(
        silver.spark,
        silver.read(list_open_folders(silver))
        .groupBy(IS_CURRENT, "current_status")
        .count()
        .collect,
        lambda: update_running_counts(
            silver, list_closed_folders(silver), lambda df: {"closed": df.count()}
        ),
    )
    current_counts = Counter(
        {status: count for is_current, status, count in open_counts if is_current}
    )
    history_count = closed_counts.get("closed", 0) + sum(
        count for is_current, _, count in open_counts if not is_current
    )
    return SilverReport(
        current_counts.total() + history_count,
        current_counts.total(),
        history_count,
        dict(current_counts.most_common()),
    )


def deleted_requests_table(lake: Lakehouse) -> Table:
    """Return the table of silver request ids that were missing from the source when `close_deleted` last ran."""
    return lake.table("silver", "deleted_requests")


def close_deleted(lake: Lakehouse, source: DataFrame, clock: datetime) -> None:
    """Close the current versions of requests missing from `source`, a full snapshot of the source store.

    Their ids are recorded first, so checks can distinguish deletions from requests that lost their current version.
    """
    silver = lake.silver()
    source_ids_df = clean_updates(source)
    deleted_requests_table(lake).overwrite(
        silver.read().select("request_id").distinct().subtract(source_ids_df.distinct())
    )
    update_current_versions(
        silver,
        lambda versions_df: close_missing(
            versions_df, source_ids_df, "request_id", clock
        ),
        version_partition_label(clock),
    )


def repair_silver(lake: Lakehouse, clock: datetime) -> None:
    """Replace silver with its repaired history after validating that each request has exactly one current row."""
    silver = lake.silver()
    partition_label = version_partition_label(clock)
    staged_folders = silver.stage(
        cluster_by_partition(repair_history(silver.read()), partition_label),
        partition_label,
    )
    current_counts_df = (
        silver.read(staged_folders)
        .groupBy("request_id")
        .agg(F.count_if(IS_CURRENT).alias("rows"))
    )
    if invalid_count := current_counts_df.filter(F.col("rows") != 1).count():
        raise RuntimeError(
            f"{invalid_count} requests would not have exactly one current row; silver is unchanged"
        )
    silver.commit(staged_folders, replacing=silver.folders)


def roll_back_silver(lake: Lakehouse, cutoff: datetime) -> None:
    """Roll back runs at or after `cutoff`, e.g. after a bad batch. The next run reprocesses all of bronze."""
    silver = lake.silver()
    state_table = _newest_merged_table(lake)
    partition_label = version_partition_label(cutoff)
    if state_table.exists:
        state_table.commit(
            [], replacing=state_table.folders, marks={"bronze_version": 0}
        )
    silver.overwrite(
        cluster_by_partition(
            get_history_before(silver.read(), cutoff), partition_label
        ),
        partition_label,
    )


def backfill_history(lake: Lakehouse) -> Table:
    """Replay the daily merges and write the resulting history to a separate silver table."""
    table = lake.table("silver", "requests_by_run")
    table.overwrite(replay_daily_merges(lake.bronze().read()))
    return table


def build_event_time_history(lake: Lakehouse) -> Table:
    """Write the complete event-time status history to a separate silver table."""
    table = lake.table("silver", "status_history")
    table.overwrite(
        build_status_history(
            get_timestamped_updates(lake.bronze().read(), "current_status")
        )
    )
    return table


def _is_idempotent(config: Scd2Config) -> bool:
    """Check if repeating a merge is a no-op at any run time. Without null-safe equality, nulls are always reinserted."""
    return config.null_safe and "_cleaned_at" not in (config.key, *config.tracked)


def _newest_merged_table(lake: Lakehouse) -> Table:
    return lake.table("silver", "newest_merged")


def _list_unmerged_folders(bronze: Table, state_table: Table) -> list[Folder]:
    return bronze.folders_after(state_table.marks.get("bronze_version", 0))
