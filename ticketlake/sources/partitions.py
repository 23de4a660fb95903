"""Table partitioning helpers that let a job read and overwrite only the partitions affected by new rows."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.times import day_of
from ticketlake.sources.tables import PARTITION_COLUMN, Folder, CommitMetadata, Table

IDS_PER_RANGE = 1_000_000
UNDATED = "undated"


def id_range(id_col: str = "request_id") -> Column:
    """Return the id range partition label. Up to ten digits of the id are used, giving at most 10,000 ranges.

    Ids increase with creation time, so older ranges are rarely updated. Ids without digits fall in the first range.
    """
    numeric_id = F.regexp_extract(
        F.col(id_col).cast("string"), "[0-9]{1,10}", 0
    ).try_cast("long")
    return F.concat(
        F.lit("ids"), F.floor(F.coalesce(numeric_id, F.lit(0)) / IDS_PER_RANGE)
    )


def event_date(timestamp_col: Column | str = "last_updated_at") -> Column:
    """Return the date partition label for a timestamp, or `UNDATED` if it is null."""
    return F.coalesce(day_of(timestamp_col).cast("string"), F.lit(UNDATED))


def collect_partition_labels(df: DataFrame, partition_expr: Column) -> set[str]:
    """Collect the distinct partition labels in `df`. The result is bounded by the number of dates or id ranges."""
    return {label for [label] in df.select(partition_expr).distinct().collect()}


def get_partition_folders(table: Table, labels: Collection[str | None]) -> list[Folder]:
    """Return the table's folders that belong to the given partitions."""
    return [folder for folder in table.folders if folder.part in labels]


def read_folders(table: Table, folders: Iterable[Folder], like: DataFrame) -> DataFrame:
    """Read the given folders, or return an empty DataFrame with the schema of `like` if the table does not exist."""
    return table.read(list(folders)) if table.exists else like.limit(0)


def cluster_by_partition(
    df: DataFrame, partition_expr: Column, ranges: Collection[str] | None = None
) -> DataFrame:
    """Rebalance by partition so that each task does not write a file to every folder. Large partitions are split.

    The shuffle is skipped when `ranges` shows that the rows span at most one id range.
    """
    if ranges is not None and len(ranges) <= 1:
        return df
    return (
        df.withColumn(PARTITION_COLUMN, partition_expr)
        .hint("rebalance", PARTITION_COLUMN)
        .drop(PARTITION_COLUMN)
    )


def overwrite_id_ranges(
    table: Table,
    df: DataFrame,
    ranges: Collection[str],
    metadata: CommitMetadata | None = None,
) -> None:
    """Overwrite the given id range partitions with `df`, creating the table if needed."""
    table.overwrite(
        cluster_by_partition(df, id_range(), ranges),
        id_range(),
        metadata,
        replacing=get_partition_folders(table, ranges),
    )
