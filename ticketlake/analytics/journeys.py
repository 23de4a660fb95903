"""Reports on per-request milestones and common status paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.analytics.lifecycle import first_finished_at, get_status_intervals
from ticketlake.functions.times import hours_between
from ticketlake.functions.totals import sum_of
from ticketlake.operators.joins import null_safe_join
from ticketlake.schemas import ON_HOLD, PENDING
from ticketlake.sources.scratch import materialize


def compute_milestones(bronze: DataFrame) -> DataFrame:
    """Return each request's first seen, first non-pending and first finished times, plus hours pending and on hold.

    Durations include only closed status intervals; a request's latest interval is still open.
    """
    updated_at = F.col("last_updated_at")
    status = F.col("current_status")
    hours = hours_between(updated_at, "next.last_updated_at")
    return (
        get_status_intervals(bronze)
        .groupBy("request_id")
        .agg(
            F.min(updated_at).alias("first_seen_at"),
            F.min(F.when(status != PENDING, updated_at)).alias("first_response_at"),
            first_finished_at().alias("first_finished_at"),
            F.count("next").alias("status_changes"),
            sum_of(F.when(status == PENDING, hours)).alias("hours_pending"),
            sum_of(F.when(status == ON_HOLD, hours)).alias("hours_on_hold"),
        )
    )


def compute_status_paths(bronze: DataFrame) -> DataFrame:
    """Return one row per step of each distinct path, with its request count and `mean_hours` from first to last step.

    A path is a request's full status sequence, including revisited and nonstandard statuses. `path_id` is the minimum
    request ID with that path. Paths are compared by XORing per-step hashes, which avoids collecting steps into an
    array, even for a request with a very long history.
    """
    updated_at = F.col("last_updated_at")
    steps = materialize(
        get_status_intervals(bronze).select(
            "request_id", F.col("run_no").alias("step_no"), "current_status", updated_at
        )
    )
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "step_no", "current_status"))
        for seed in range(2)
    ]
    paths = (
        steps.groupBy("request_id")
        .agg(
            F.array(*hashes).alias("path"),
            F.count("*").alias("steps"),
            hours_between(F.min(updated_at), F.max(updated_at)).alias("hours"),
        )
        .groupBy("path", "steps")
        .agg(
            F.min("request_id").alias("request_id"),
            F.count("*").alias("requests"),
            F.avg("hours").alias("mean_hours"),
        )
    )
    return null_safe_join(steps, paths, ["request_id"]).select(
        F.col("request_id").alias("path_id"),
        "step_no",
        "current_status",
        "steps",
        "requests",
        "mean_hours",
    )
