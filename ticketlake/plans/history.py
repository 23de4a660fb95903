"""Store SCD Type 2 history for any key and set of tracked columns.

Current versions are partitioned by ID range, and closed versions are stored separately. A merge first reads a few
columns to detect the changed keys. It then rewrites only the affected current partitions and appends the newly closed
versions, so its cost does not grow with the history or the unchanged ranges. All changes are committed atomically.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.times import time_literal
from ticketlake.operators.latest import latest_by_sort_key, latest_per_key
from ticketlake.operators.scd2 import (
    IS_CURRENT,
    Scd2Config,
    apply_changes,
    find_changes,
    to_current_versions,
)
from ticketlake.sources.catalog import overwrite_table
from ticketlake.sources.partitions import (
    cluster_by_partition,
    id_range,
    collect_partition_labels,
)
from ticketlake.sources.scratch import materialized
from ticketlake.sources.tables import Folder, CommitMetadata, Table

_CURRENT, _CLOSED = "current-", "closed-"


def version_partition_label(clock: datetime, key: str = "request_id") -> Column:
    """Return a version's partition label: its ID range if current, or the month of `clock` if closed."""
    return F.when(
        F.col(IS_CURRENT), F.concat(F.lit(_CURRENT), id_range(key))
    ).otherwise(f"{_CLOSED}{clock:%Y-%m}")


def list_closed_folders(table: Table) -> list[Folder]:
    """List the folders that contain only closed versions."""
    return [
        folder for folder in table.folders if (folder.part or "").startswith(_CLOSED)
    ]


def list_open_folders(
    table: Table, ranges: Collection[str] | None = None
) -> list[Folder]:
    """List the folders that may contain current versions in the given ID ranges (all ranges by default).

    Adopted folders are always included.
    """

    def may_contain_current(label: str) -> bool:
        if label.startswith(_CURRENT):
            return ranges is None or label.removeprefix(_CURRENT) in ranges
        return not label.startswith(_CLOSED)

    return [
        folder for folder in table.folders if may_contain_current(folder.part or "")
    ]


def read_current(table: Table, ranges: Collection[str] | None = None) -> DataFrame:
    """Read the current versions with partition pruning. The result may include rows outside the given ID `ranges`."""
    return table.read(list_open_folders(table, ranges)).filter(F.col(IS_CURRENT))


def merge_latest(
    table: Table,
    df: DataFrame,
    config: Scd2Config,
    clock: datetime,
    order_by: Sequence[str] | None = None,
    ranges: Collection[str] | None = None,
    marks: CommitMetadata | None = None,
) -> None:
    """Merge the latest row per key into an SCD Type 2 table, creating the table on the initial load.

    The latest row is the greatest by `order_by`, which defaults to the start and tracked columns, with ties broken by
    the remaining columns. Pass the input's ID `ranges`, if known, to skip reading other partitions. A no-op merge
    writes nothing, except for a one-time repartitioning of adopted files. `marks` are committed with the write.
    """
    order_by = order_by or [config.start, *config.tracked]
    label_col = version_partition_label(clock, config.key)
    range_col = id_range(config.key)
    if not table.exists:
        initial_df = to_current_versions(
            latest_per_key(df, [config.key], order_by), config
        )
        ranges = ranges or collect_partition_labels(df, range_col)
        # A constant partition label lets the writer skip its sort.
        table.overwrite(
            cluster_by_partition(initial_df, label_col, ranges),
            _CURRENT + min(ranges) if len(ranges) == 1 else label_col,
            marks,
        )
        return
    incoming_df = latest_by_sort_key(df, config.key, order_by)
    with materialized(
        find_changes(read_current(table, ranges), incoming_df, config, clock)
    ) as changes_df:
        keys_df = changes_df.select(config.key)
        if adopted_folders := list_open_folders(table, ranges=()):
            keys_df = keys_df.union(table.read(adopted_folders).select(config.key))
        if affected_ranges := collect_partition_labels(keys_df, range_col):
            update_current_versions(
                table,
                lambda target_df: apply_changes(target_df, changes_df, config),
                label_col,
                affected_ranges,
                marks,
            )


def merge_into_catalog_table(
    table_name: str, df: DataFrame, config: Scd2Config, clock: datetime
) -> None:
    """Merge like `merge_latest`, but into a catalog table outside any environment, creating it if needed.

    An existing table keeps its schema. Columns missing from the input are null in new versions, except `_cleaned_at`,
    which is set to `clock`. Extra input columns are dropped.
    """
    spark = df.sparkSession
    order_by = [config.start, *config.tracked]
    if not spark.catalog.tableExists(table_name):
        to_current_versions(
            latest_per_key(df, [config.key], order_by), config
        ).write.saveAsTable(table_name)
        return
    history_df = spark.table(table_name)
    incoming_df = latest_by_sort_key(df, config.key, order_by)
    if "_cleaned_at" not in df.columns:
        incoming_df = incoming_df.withColumn("_cleaned_at", time_literal(clock))
    extra_columns = [
        column for column in incoming_df.columns if column not in history_df.columns
    ]
    with materialized(
        find_changes(
            history_df.filter(F.col(IS_CURRENT)), incoming_df, config, clock
        ).drop(*extra_columns)
    ) as changes_df:
        if not changes_df.isEmpty():
            missing_columns = {
                column: F.lit(None)
                for column in history_df.columns
                if column not in changes_df.columns
            }
            overwrite_table(
                table_name,
                apply_changes(
                    history_df, changes_df.withColumns(missing_columns), config
                ),
            )


def update_current_versions(
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
    label_col: Column,
    ranges: Collection[str] | None = None,
    marks: CommitMetadata | None = None,
) -> None:
    """Apply `transform` to the folders that may contain current versions in the ID ranges, and overwrite them.

    `transform` must only update or insert current versions in those ranges and pass all other rows through.
    """
    folders = list_open_folders(table, ranges)
    table.overwrite(
        cluster_by_partition(transform(table.read(folders)), label_col, ranges),
        label_col,
        marks,
        replacing=folders,
    )
