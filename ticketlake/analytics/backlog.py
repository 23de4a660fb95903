"""Current and point-in-time backlog reports, built from the silver SCD Type 2 history.

A version is valid over the half-open interval [start, end). Versions may overlap because start is an event time and
end is a processing time. When they do, the most recently added version takes precedence.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.times import day_of, time_literal
from ticketlake.operators.cleaning import get_current_requests
from ticketlake.operators.joins import null_safe_join
from ticketlake.operators.latest import latest_per_key
from ticketlake.operators.scd2 import END, START
from ticketlake.schemas import PENDING

# Each bitmask uses one bit per day and must fit in a positive long.
_DAYS_PER_MASK = 62


def get_states_as_of(silver: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return each request's status, owner and department as of each timestamp at which it had a valid version."""
    as_of = F.col("as_of")
    valid_versions = (
        silver.withColumn("as_of", F.explode(F.array(*map(time_literal, timestamps))))
        .filter((F.col(START) <= as_of) & (F.col(END).isNull() | (F.col(END) > as_of)))
        .select(
            "as_of",
            "request_id",
            "_cleaned_at",
            "current_status",
            "owner_email",
            "department",
            START,
        )
    )
    return latest_per_key(valid_versions, ["request_id", "as_of"]).drop("_cleaned_at")


def compute_daily_backlog(
    silver: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count requests by department and status at the start of each day from `start_date` to `end_date`, inclusive.

    To avoid exploding versions into one row per day, each version's valid days are encoded as a bitmask, and bits
    covered by later versions of the request are cleared. Rows are counted per mask, and only those counts are exploded
    by day. Deduplicating to the latest version per mask first keeps every window partition under 2,000 rows.
    """
    num_days = (end_date - start_date).days + 1

    def ceil_to_day_index(time_column: str) -> Column:
        is_after_midnight = F.col(time_column) > day_of(time_column).cast(
            "timestamp_ntz"
        )
        return F.datediff(
            day_of(time_column), F.lit(start_date)
        ) + is_after_midnight.cast("int")

    def build_mask_before(day_column: str) -> Column:
        num_bits = F.least(
            F.greatest(F.col(day_column) - F.col("offset"), F.lit(0)),
            F.lit(_DAYS_PER_MASK),
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), num_bits) - 1

    masks = (
        silver.filter(F.col(START).isNotNull())
        .withColumns(
            {
                "since": ceil_to_day_index(START),
                "until": F.least(ceil_to_day_index(END), F.lit(num_days)),
            }
        )
        .withColumn(
            "offset", F.explode(F.lit(list(range(0, num_days, _DAYS_PER_MASK))))
        )
        .withColumn(
            "mask",
            build_mask_before("until").bitwiseAND(
                F.bitwise_not(build_mask_before("since"))
            ),
        )
        .filter(F.col("mask") != 0)
        .select(
            "request_id",
            "offset",
            "mask",
            "_cleaned_at",
            "department",
            "current_status",
        )
    )
    recency_window = Window.partitionBy("request_id", "offset").orderBy(
        F.desc("_cleaned_at")
    )
    superseded_mask = F.coalesce(
        F.bit_or("mask").over(
            recency_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    snapshot_date = F.date_add(F.lit(start_date), F.col("offset") + F.col("bit"))
    return (
        latest_per_key(masks, ["request_id", "offset", "mask"])
        .withColumn("mask", F.col("mask").bitwiseAND(F.bitwise_not(superseded_mask)))
        .groupBy("department", "current_status", "offset", "mask")
        .count()
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_MASK - 1))))
        .filter(F.getbit("mask", "bit") == 1)
        .groupBy(snapshot_date.alias("snapshot_date"), "department", "current_status")
        .agg(F.sum("count").alias("total_requests"))
    )


def count_pending_by_age(silver: DataFrame, as_of_date: date) -> DataFrame:
    """Count pending requests by department and age band, measured in calendar days since creation."""
    age = F.datediff(F.lit(as_of_date), day_of("request_created_at"))
    band = (
        F.when(age > 30, "31+")
        .when(age > 7, "8-30")
        .when(age > 2, "3-7")
        .when(age >= 0, "0-2")
        .otherwise("unknown")
    )
    return (
        _get_pending_requests(silver, "department", "owner_email", "request_created_at")
        .groupBy("department", band.alias("age_band"))
        .agg(
            F.count("*").alias("pending_requests"),
            F.count_if(~_has_owner()).alias("unassigned_requests"),
            F.min("request_created_at").alias("oldest_created_at"),
        )
    )


def get_top_pending_owners(silver: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each department's `top_n` owners by pending request count, with their share of its backlog."""
    owner_counts = (
        _get_pending_requests(silver, "department", "owner_email")
        .groupBy("department", "owner_email")
        .agg(F.count("*").alias("pending_requests"))
    )
    department_totals = owner_counts.groupBy("department").agg(
        F.sum("pending_requests").alias("backlog")
    )
    rank_window = Window.partitionBy("department").orderBy(
        F.desc("pending_requests"), "owner_email"
    )
    ranked = owner_counts.filter(_has_owner()).withColumn(
        "owner_rank", F.row_number().over(rank_window)
    )
    return null_safe_join(
        ranked.filter(F.col("owner_rank") <= top_n), department_totals, ["department"]
    ).select(
        "department",
        "owner_rank",
        "owner_email",
        "pending_requests",
        (F.col("pending_requests") / F.col("backlog")).alias("backlog_share"),
    )


def _get_pending_requests(silver: DataFrame, *columns: str) -> DataFrame:
    return get_current_requests(silver, "current_status", *columns).filter(
        F.col("current_status") == PENDING
    )


def _has_owner() -> Column:
    return F.col("owner_email").isNotNull() & (F.col("owner_email") != "")
