"""Processing-time queries on silver: point-in-time snapshots and net changes over a period.

Each run records its timestamp in `_cleaned_at` for versions it inserts and in the end date for versions it closes, so
no earlier copy of the table is needed. This requires versions to be closed at merge time rather than event time.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.times import time_literal
from ticketlake.operators.scd2 import END, IS_CURRENT


def was_current(cutoff: datetime) -> Column:
    """Return whether a version was current immediately before `cutoff`. The result is never null."""
    cutoff_ts = time_literal(cutoff)
    return (F.col("_cleaned_at") < cutoff_ts) & (
        F.col(IS_CURRENT) | (F.col(END).isNotNull() & (F.col(END) >= cutoff_ts))
    )


def get_history_before(silver: DataFrame, cutoff: datetime) -> DataFrame:
    """Return silver as of just before `cutoff`, dropping versions inserted since and reopening those closed since."""
    current_at_cutoff = was_current(cutoff)
    prior_versions = silver.filter(F.col("_cleaned_at") < time_literal(cutoff))
    return prior_versions.withColumns(
        {END: F.when(~current_at_cutoff, F.col(END)), IS_CURRENT: current_at_cutoff}
    )


def compute_net_changes(
    silver: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Build a change feed for downstream systems, with one row per request changed by runs in [`since`, `until`).

    `change_type` is 'insert' if the request had no current version before the period, 'delete' if it has none after
    it, and 'update' otherwise. If several versions are current, values come from the latest. Versions that were both
    inserted and closed within the period are excluded.
    """
    current_at_start = was_current(since)
    current_at_end = was_current(until)
    version = F.struct("_cleaned_at", "current_status", "owner_email", "department")
    old, new = F.col("old"), F.col("new")
    return (
        silver.filter(current_at_start | current_at_end)
        .groupBy("request_id")
        .agg(
            F.max(F.when(current_at_start, version)).alias("old"),
            F.max(F.when(current_at_end, version)).alias("new"),
            F.max(
                F.when(~current_at_start, F.col("_cleaned_at")).when(
                    ~current_at_end, F.col(END)
                )
            ).alias("changed_at"),
        )
        .filter(F.col("changed_at").isNotNull())
        .select(
            "request_id",
            F.when(old.isNull(), "insert")
            .when(new.isNull(), "delete")
            .otherwise("update")
            .alias("change_type"),
            "changed_at",
            old["current_status"].alias("previous_status"),
            "new.current_status",
            "new.owner_email",
            "new.department",
        )
    )
