"""Type 2 slowly changing dimensions (SCD2): one row per version of a key, with its validity interval."""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.times import time_literal
from ticketlake.operators.joins import null_safe_join
from ticketlake.operators.latest import SORT_KEY, build_sort_key

START = "effective_start_date"
END = "effective_end_date"
IS_CURRENT = "is_current"


@dataclass(frozen=True)
class Scd2Config:
    """Configuration for SCD2 change detection and versioning.

    Attributes:
        key: The business key column.
        tracked: The columns that trigger a new version when they change. Changes to other columns alone are ignored.
        start: The column holding the effective start time of an incoming row.
        null_safe: Whether tracked columns use null-safe equality. If not, null compares as unknown, as in a SQL MERGE
            on `=` and `<>`: it neither closes nor matches a version, so every merge inserts the row again.
        end_from: Whether a version ends at merge time ("clock") or when its successor starts ("event"). In event
            time, a successor with a null timestamp, or one older than the version it replaces, takes that version's
            start (or the merge time if both are null), so intervals are contiguous and never end before they start.
    """

    key: str
    tracked: tuple[str, ...]
    start: str
    null_safe: bool = True
    end_from: Literal["clock", "event"] = "clock"

    def __post_init__(self) -> None:
        if isinstance(self.tracked, str) or not self.tracked:
            raise ValueError("tracked must list at least one column")
        if self.end_from not in ("clock", "event"):
            raise ValueError(
                f"end_from must be 'clock' or 'event', not {self.end_from!r}"
            )

    def agrees_with(self, other: Column) -> Column:
        """Return whether a row's tracked columns match the struct `other`, or null if the comparison is unknown."""
        pairs = [(F.col(name), other[name]) for name in self.tracked]
        return reduce(
            and_,
            (
                left.eqNullSafe(right) if self.null_safe else left == right
                for left, right in pairs
            ),
        )


def to_current_versions(incoming: DataFrame, config: Scd2Config) -> DataFrame:
    """Add the SCD2 columns that mark the incoming rows as current versions."""
    return incoming.withColumns(
        {START: F.col(config.start), END: time_literal(None), IS_CURRENT: F.lit(True)}
    )


def find_changes(
    current: DataFrame, incoming: DataFrame, config: Scd2Config, clock: datetime
) -> DataFrame:
    """Return the incoming rows that close or insert a version, as input for `apply_changes`.

    `incoming` must have at most one row per key. Only the keys and tracked values of the current versions are
    shuffled. After a merge, a key's current versions have at most one distinct non-null value, and duplicates are
    combined map-side, however many there are.
    """
    current_values = current.groupBy(build_sort_key(config.key).alias(SORT_KEY)).agg(
        F.collect_set(F.struct(*config.tracked)).alias("_held"),
        F.max(START).alias("_held_since"),
    )
    if SORT_KEY not in incoming.columns:
        incoming = incoming.withColumn(SORT_KEY, build_sort_key(config.key))
    should_close = F.exists("_held", lambda values: ~config.agrees_with(values))
    should_insert = ~F.exists("_held", config.agrees_with).eqNullSafe(True)
    start, end = F.col(START), time_literal(clock)
    if config.end_from == "event":
        end = F.coalesce(F.greatest(START, "_held_since"), end)
        start = F.when(should_close, end).otherwise(start)
    changes = (
        to_current_versions(incoming, config)
        .join(current_values, SORT_KEY, "left")
        .filter(should_close | should_insert)
    )
    return changes.withColumns(
        {START: start, "_end": end, "_adds": should_insert}
    ).drop(SORT_KEY, "_held", "_held_since")


def apply_changes(
    history: DataFrame, changes: DataFrame, config: Scd2Config
) -> DataFrame:
    """Close the current versions that differ from the change for their key, and insert the new versions.

    Both operations are evaluated against the pre-merge history: a version that prevents an insert is never one that
    gets closed. This lets the merge complete in a single write.
    """
    update = F.col("_offer")
    updates = changes.select(
        config.key, F.struct(*config.tracked, "_end").alias("_offer")
    )
    joined = null_safe_join(
        history.filter(F.col(IS_CURRENT)), updates, [config.key], "left"
    )
    updated_versions = _close_versions(
        joined, update.isNotNull() & ~config.agrees_with(update), update["_end"]
    ).drop("_offer")
    return updated_versions.unionByName(
        changes.filter("_adds").drop("_end", "_adds")
    ).unionByName(_filter_non_current(history))


def merge(
    history: DataFrame, incoming: DataFrame, config: Scd2Config, clock: datetime
) -> DataFrame:
    """Merge `incoming` (at most one row per key) into the history. Keys with no incoming row are unchanged."""
    return apply_changes(
        history,
        find_changes(history.filter(F.col(IS_CURRENT)), incoming, config, clock),
        config,
    )


def close_missing(
    history: DataFrame, snapshot: DataFrame, key: str, clock: datetime
) -> DataFrame:
    """Close the current versions of keys missing from `snapshot`, using `clock` as their end time."""
    snapshot_keys = snapshot.select(key, F.lit(True).alias("_found")).distinct()
    joined = null_safe_join(
        history.filter(F.col(IS_CURRENT)), snapshot_keys, [key], "left"
    )
    updated_versions = _close_versions(
        joined, F.col("_found").isNull(), time_literal(clock)
    ).drop("_found")
    return updated_versions.unionByName(_filter_non_current(history))


def build_change_set(
    history: DataFrame, incoming: DataFrame, config: Scd2Config
) -> DataFrame:
    """Preview the effect of `merge` on each key that has an incoming row or a current version.

    Returns the key, `incoming` (a struct of the tracked values, null if there is no incoming row), `current_rows`,
    `rows_to_close` and `adds_row`.
    """
    current_counts = (
        history.filter(F.col(IS_CURRENT))
        .groupBy(config.key, *config.tracked)
        .agg(F.count("*").alias("_rows"))
    )
    updates = incoming.select(config.key, F.struct(*config.tracked).alias("incoming"))
    row_count = F.coalesce("_rows", F.lit(0))
    has_incoming = F.col("incoming").isNotNull()
    is_match = config.agrees_with(F.col("incoming"))
    return (
        current_counts.join(updates, config.key, "full")
        .groupBy(config.key, "incoming")
        .agg(
            F.sum(row_count).alias("current_rows"),
            F.sum(F.when(has_incoming & ~is_match, row_count).otherwise(0)).alias(
                "rows_to_close"
            ),
            (has_incoming & (F.count_if(is_match & (row_count > 0)) == 0)).alias(
                "adds_row"
            ),
        )
    )


def _filter_non_current(history: DataFrame) -> DataFrame:
    return history.filter(~F.col(IS_CURRENT).eqNullSafe(True))


def _close_versions(
    versions: DataFrame, should_close: Column, end: Column
) -> DataFrame:
    return versions.withColumns(
        {
            END: F.when(should_close, end).otherwise(F.col(END)),
            IS_CURRENT: F.when(should_close, False).otherwise(F.col(IS_CURRENT)),
        }
    )
