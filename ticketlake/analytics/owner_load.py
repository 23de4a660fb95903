"""Reports on concurrent open requests per owner."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.times import day_of
from ticketlake.operators.cleaning import get_timestamped_updates
from ticketlake.operators.sequences import deduplicate_consecutive
from ticketlake.schemas import TERMINAL_STATUSES


def compute_load_deltas(bronze: DataFrame) -> DataFrame:
    """Emit a `change` of +1 when an owner is assigned a request, and -1 when it is reassigned, finished or cancelled.

    Updates with a terminal status apply regardless of owner. Non-terminal updates with no owner and all updates with
    a null status are ignored. On timestamp ties, an update that keeps the request open takes precedence.
    """
    is_terminal = F.col("current_status").isin(*TERMINAL_STATUSES)
    updates = (
        get_timestamped_updates(bronze, "owner_email", "current_status")
        .filter(
            (F.col("request_id") != "")
            & is_terminal.isNotNull()
            & (is_terminal | (F.col("owner_email") != ""))
        )
        .select(
            "request_id",
            "last_updated_at",
            F.when(~is_terminal, F.col("owner_email")).alias("holder"),
        )
    )
    owner_by_delta = F.create_map(
        F.lit(1), F.col("holder"), F.lit(-1), F.col("previous_value")
    )
    return (
        deduplicate_consecutive(
            updates, "request_id", "last_updated_at", "holder", greatest_per_time=True
        )
        .select(
            "last_updated_at", F.explode(owner_by_delta).alias("change", "owner_email")
        )
        .filter(F.col("owner_email").isNotNull())
    )


def compute_peak_loads(bronze: DataFrame) -> DataFrame:
    """Return each owner's peak concurrent request count, when it was last reached, and their current open count.

    The running total is computed within each day and then across days, so a hot key such as a shared queue is
    distributed across tasks.
    """
    intraday_window = Window.partitionBy("day", "owner_email").orderBy(
        "last_updated_at"
    )
    daily_stats = (
        compute_load_deltas(bronze)
        .groupBy("owner_email", "last_updated_at")
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
        .withColumn("day", day_of("last_updated_at"))
        .withColumn("rise", F.sum("change").over(intraday_window))
        .groupBy("day", "owner_email")
        .agg(
            F.sum("change").alias("change"),
            F.max(F.struct("rise", "last_updated_at")).alias("peak"),
        )
    )
    start_of_day_load = F.sum("change").over(
        Window.partitionBy("owner_email").orderBy("day")
    ) - F.col("change")
    peak = F.max(F.struct("held", "peak.last_updated_at"))
    return (
        daily_stats.withColumn("held", start_of_day_load + F.col("peak.rise"))
        .groupBy("owner_email")
        .agg(
            peak["held"].alias("peak_requests"),
            peak["last_updated_at"].alias("peak_at"),
            F.sum("change").alias("open_requests"),
        )
    )
