"""Compaction of the small files produced by frequent appends."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ticketlake.functions.totals import sum_of
from ticketlake.session import map_in_parallel, clone_session
from ticketlake.sources.storage import StoragePath
from ticketlake.sources.tables import Folder, Table, inherit_folder_version

TARGET_FILE_BYTES = 128 * 2**20


def get_file_sizes(table: Table, folders: Sequence[Folder]) -> list[int]:
    """Return the size in bytes of each data file in the given folders."""
    return [
        size
        for folder in folders
        for size in StoragePath(table.spark, folder.path).sizes().values()
    ]


def compact(
    table: Table,
    partition_mapper: Callable[[str], str] = str,
    fallback_partition_expr: Column | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact each partition's folders into a single folder of large files, without a shuffle.

    Partition labels are first mapped through `partition_mapper`, e.g. from day to month. Unpartitioned folders are
    split by `fallback_partition_expr`, if given. The new files atomically replace the old ones after checksum
    verification. The old files are scanned only once, as their checksum is computed during the rewrite.
    """
    partitions: dict[str | None, list[Folder]] = defaultdict(list)
    for folder in table.folders:
        partitions[folder.part and partition_mapper(folder.part)].append(folder)

    def needs_rewrite(label: str | None) -> bool:
        must_split = label is None and fallback_partition_expr is not None
        return must_split or [folder.part for folder in partitions[label]] != [label]

    def rewrite_partition(
        source: Table, label: str | None
    ) -> tuple[list[Folder], Observation]:
        old_folders = partitions[label]
        sizes = get_file_sizes(table, old_folders)
        num_files = max(1, min(len(sizes), math.ceil(sum(sizes) / target_file_bytes)))
        df = source.read(old_folders).coalesce(num_files)
        checksum = Observation()
        new_folders = table.stage(
            df.observe(checksum, *_checksum_columns(df)),
            label or fallback_partition_expr,
        )
        return inherit_folder_version(old_folders, new_folders), checksum

    if to_compact := [label for label in partitions if needs_rewrite(label)]:
        # In Spark 4.1, using an Observation makes the session unserializable, which breaks MLlib models.
        source = Table(clone_session(table.spark), table.name, str(table.path))
        rewritten, checksums = zip(
            *map_in_parallel(
                table.spark, partial(rewrite_partition, source), to_compact
            )
        )
        added = [folder for folders in rewritten for folder in folders]
        _verify_checksum(checksums, table.read(added))
        table.commit(
            added,
            replacing=[folder for label in to_compact for folder in partitions[label]],
        )


def _checksum_columns(df: DataFrame) -> list[Column]:
    """Return row count and row hash sum aggregates, which are additive across partitions and need no row shuffle."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(28,0)")
    return [F.count("*").alias("rows"), sum_of(row_hash).alias("hashes")]


def _verify_checksum(
    source_checksums: Sequence[Observation], compacted_df: DataFrame
) -> None:
    """Scan the compacted files once and raise if their checksum differs from the sum of the source checksums."""
    expected = [checksum.get for checksum in source_checksums]
    actual = compacted_df.agg(*_checksum_columns(compacted_df)).first().asDict()
    if any(
        total != sum(int(metrics[name]) for metrics in expected)
        for name, total in actual.items()
    ):
        raise RuntimeError(
            "The rewritten files do not hold the rows of the old ones; the table is unchanged"
        )
