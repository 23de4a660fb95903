"""Incremental counts over an append-only set of folders, scanning each folder only once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ticketlake.sources.tables import Folder, Table


def update_running_counts(
    table: Table,
    folders: Sequence[Folder],
    count_fn: Callable[[DataFrame], dict[str, int]],
) -> dict[str, int]:
    """Update and return the totals of `count_fn` over the folders, or an empty dict if there are no folders.

    Each table stores one set of totals in a sidecar file. Only new folders are scanned, unless a previously counted
    folder is missing, which triggers a full recount.
    """
    state_file = table.path / "_audit.json"
    paths = {folder.path for folder in folders}
    counted_paths, totals = state_file.read_json() if state_file.exists() else ([], {})
    if not paths.issuperset(counted_paths):
        counted_paths, totals = [], {}
    if new_paths := paths.difference(counted_paths):
        new_counts = count_fn(
            table.read([folder for folder in folders if folder.path in new_paths])
        )
        totals = {
            name: totals.get(name, 0) + count for name, count in new_counts.items()
        }
        state_file.save_json([sorted(paths), totals])
    return totals
