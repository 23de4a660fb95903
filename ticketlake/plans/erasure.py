"""Hard-delete requests that were deleted at the source, including their history, and prevent re-ingestion.

IDs are trimmed before comparison. An empty string is a valid ID, and rows with a null ID are never erased.
"""

import logging
from datetime import datetime
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.lakehouse import LAYERS, Lakehouse
from ticketlake.operators.cleaning import clean_updates
from ticketlake.plans.gold import run_gold
from ticketlake.session import map_in_parallel
from ticketlake.sources.storage import StoragePath
from ticketlake.sources.tables import Folder, Table

log = logging.getLogger(__name__)


def erased_requests_table(lake: Lakehouse) -> Table:
    """Return the tombstone table of erased IDs, which all later ingests exclude."""
    return lake.table("bronze", "erased_requests")


def exclude_erased(lake: Lakehouse, df: DataFrame) -> DataFrame:
    """Filter erased requests out of a batch or streaming DataFrame."""
    tombstones = erased_requests_table(lake)
    return (
        _join_erased_ids(df, tombstones.read(), "left_anti")
        if tombstones.exists
        else df
    )


def erase_deleted(lake: Lakehouse, source_df: DataFrame, clock: datetime) -> list[str]:
    """Erase bronze and silver requests that are missing from `source_df`, a full snapshot of the source store.

    Their rows are deleted from every table in the environment with a `request_id` column, and the four gold tables
    are rebuilt. Tombstones are written first, so if the run is interrupted, the IDs are already excluded and the next
    run completes the erasure.

    Only folders with matching rows are rewritten. Returns the paths of the replaced folders. No table references them
    any more, but the erasure is not complete until their owner deletes them and all other unused folders.
    """
    tombstones = erased_requests_table(lake)
    stored_id_dfs = [
        clean_updates(table.read())
        for table in (lake.bronze(), lake.silver())
        if table.exists
    ]
    if not stored_id_dfs:
        return []
    known_ids_df = (
        clean_updates(source_df).union(tombstones.read())
        if tombstones.exists
        else clean_updates(source_df)
    )
    tombstones.append(
        _find_missing_ids(known_ids_df, reduce(DataFrame.union, stored_id_dfs))
    )

    tables = [table for layer in LAYERS for table in lake.tables(layer)]
    target_tables = [
        table
        for table in tables
        if "request_id" in table.schema.names and table.name != tombstones.name
    ]
    replaced_paths = [
        path
        for table in target_tables
        for path in _erase_from(table, tombstones.read())
    ]
    if lake.silver().exists:
        run_gold(lake, clock)
    log.info(
        "Erasure replaced these folders, which are now to be deleted: %s",
        replaced_paths,
    )
    return replaced_paths


def _find_missing_ids(known_ids_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the distinct IDs not in `known_ids_df`, deduplicating and excluding known IDs in a single shuffle."""
    flagged_df = ids_df.withColumn("_known", F.lit(False)).union(
        known_ids_df.withColumn("_known", F.lit(True))
    )
    return (
        flagged_df.groupBy("request_id")
        .agg(F.bool_or("_known").alias("_known"))
        .filter("NOT _known")
        .drop("_known")
    )


def _join_erased_ids(df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    return df.join(
        ids_df.toDF("_erased_id"), F.trim("request_id") == F.col("_erased_id"), how
    )


def _erase_from(table: Table, ids_df: DataFrame) -> list[str]:
    """Delete rows with the given IDs and return the paths of the replaced folders.

    Rewritten folders keep their partition label and version, so incremental jobs do not reprocess the remaining rows.
    """

    def rewrite_folder(folder: Folder) -> Folder:
        [staged_folder] = table.stage(
            _join_erased_ids(table.read([folder]), ids_df, "left_anti"), folder.part
        )
        return staged_folder._replace(version=folder.version)

    if folders := _find_folders_with_ids(table, ids_df):
        table.commit(map_in_parallel(table.spark, rewrite_folder, folders), folders)
    return [folder.path for folder in folders]


def _find_folders_with_ids(table: Table, ids_df: DataFrame) -> list[Folder]:
    """Find the folders that contain any of the given IDs, using a single scan of the ID column.

    An adopted folder may be a single file or contain subfolders.
    """
    if not table.folders:
        return []
    if len(table.folders) == 1:
        # With only one folder, the scan can stop at the first match.
        return (
            table.folders
            if _join_erased_ids(
                table.read().select("request_id"), ids_df, "left_semi"
            ).take(1)
            else []
        )
    df = table.read().select("request_id", "_metadata.file_path")
    path_prefixes = set()
    for [file_path] in (
        _join_erased_ids(df, ids_df, "left_semi")
        .select("file_path")
        .distinct()
        .collect()
    ):
        segments = str(StoragePath(table.spark, unquote(file_path))).split("/")
        path_prefixes.update(
            "/".join(segments[:depth]) for depth in range(1, len(segments) + 1)
        )
    return [folder for folder in table.folders if folder.path in path_prefixes]
