"""Table maintenance: compact small files, and archive superseded bronze rows so that silver rescans less data."""

from collections import Counter
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.times import day_of, time_literal
from ticketlake.lakehouse import LAYERS, Lakehouse
from ticketlake.operators.cleaning import clean_updates
from ticketlake.operators.joins import null_safe_join
from ticketlake.sources.compaction import TARGET_FILE_BYTES, compact, get_file_sizes
from ticketlake.sources.tables import PARTITION_COLUMN, Table, inherit_folder_version

_MONTH_LENGTH = len("yyyy-MM")


def month_label(label: str) -> str:
    """Extract the month from a bronze partition label, which is either an ingest date or a month."""
    return label[:_MONTH_LENGTH]


def compact_bronze(lake: Lakehouse, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact daily bronze partitions into one per ingest month, skipping months that are already compacted."""
    compact(lake.bronze(), month_label, _ingest_month(), target_file_bytes)


def compact_layers(lake: Lakehouse) -> None:
    """Compact bronze and silver's monthly partitions of closed versions."""
    compact_bronze(lake)
    compact(lake.silver())


def count_files_per_month(bronze: Table) -> Counter[date]:
    """Count the data files for each ingest month."""
    file_counts: Counter[date] = Counter()
    for folder in bronze.folders:
        if folder.part:
            file_counts[date.fromisoformat(f"{month_label(folder.part)}-01")] += len(
                get_file_sizes(bronze, [folder])
            )
    return file_counts


def bronze_archive_table(lake: Lakehouse) -> Table:
    """Return the table of rows archived from bronze."""
    return lake.table("bronze", "archived_requests")


def archive_superseded(lake: Lakehouse, ingested_before: datetime) -> None:
    """Archive rows ingested before the cutoff that cannot be the latest update of any request.

    Archived and retained rows are staged in one pass, and the archive commits before bronze drops its old folders.
    The archive partition is labelled with a run number that advances only when bronze commits, so a retry after a
    failure between the two commits replaces the earlier attempt instead of archiving duplicates.
    """
    bronze = lake.bronze()
    archive = bronze_archive_table(lake)
    run_no = bronze.marks.get("archive_runs", 0) + 1
    label = f"archived-{run_no}"
    folders = [
        folder
        for folder in bronze.folders
        if (folder.part or "") <= ingested_before.date().isoformat()
    ]
    df = bronze.read(folders).withColumn(PARTITION_COLUMN, _ingest_month())
    is_before_cutoff = F.col("_ingested_at") < time_literal(ingested_before)
    labelled_df = _label_superseded(df.filter(is_before_cutoff), bronze.read(), label)
    staged_folders = bronze.stage(
        labelled_df.unionByName(df.filter(~is_before_cutoff)), F.col(PARTITION_COLUMN)
    )
    stale_folders = [folder for folder in archive.folders if folder.part == label]
    archive.commit(
        [folder for folder in staged_folders if folder.part == label],
        stale_folders,
        bronze.schema,
    )
    retained_folders = inherit_folder_version(
        folders, [folder for folder in staged_folders if folder.part != label]
    )
    bronze.commit(retained_folders, folders, marks={"archive_runs": run_no})


def unused_folders(lake: Lakehouse) -> list[str]:
    """List the folders that no table in the environment references, for storage lifecycle rules to delete."""
    tables = [table for layer in LAYERS for table in lake.tables(layer)]
    referenced_paths = {folder.path for table in tables for folder in table.folders}
    return sorted(
        {path for table in tables for path in table.unused_folders(referenced_paths)}
    )


def _label_superseded(df: DataFrame, bronze_df: DataFrame, label: str) -> DataFrame:
    """Assign partition `label` to rows that have no ID or do not have their ID's latest timestamp.

    Including the timestamp in the join key reduces skew from hot IDs.
    """
    latest_df = (
        clean_updates(bronze_df, "last_updated_at")
        .groupBy(F.col("request_id").alias("_clean_id"))
        .agg(
            F.max("last_updated_at").alias("last_updated_at"),
            F.lit(True).alias("_is_latest"),
        )
    )
    joined_df = null_safe_join(
        df.withColumn("_clean_id", F.trim("request_id")),
        latest_df,
        latest_df.columns[:2],
        "left",
    )
    label_col = F.when(F.col("_is_latest"), F.col(PARTITION_COLUMN)).otherwise(label)
    return joined_df.withColumn(PARTITION_COLUMN, label_col).select(*df.columns)


def _ingest_month() -> Column:
    return F.substring(day_of("_ingested_at").cast("string"), 1, _MONTH_LENGTH)
