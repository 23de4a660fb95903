"""Reports on status transitions and durations, built from the full bronze update history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.text import blank_to_null
from ticketlake.functions.times import day_of, seconds_between
from ticketlake.operators.calendar import fill_missing_days
from ticketlake.operators.cleaning import (
    UPDATE_ORDER,
    clean_updates,
    get_timestamped_updates,
)
from ticketlake.operators.sequences import deduplicate_consecutive
from ticketlake.schemas import FAILED, FINISHED_STATUSES


def get_status_intervals(bronze: DataFrame) -> DataFrame:
    """Return the first update of each status interval per request, with the columns `deduplicate_consecutive` adds."""
    updates = get_timestamped_updates(bronze, "current_status").filter(
        F.col("current_status").isNotNull()
    )
    return deduplicate_consecutive(
        updates, "request_id", "last_updated_at", "current_status"
    )


def get_status_changes(bronze: DataFrame) -> DataFrame:
    """Return one row per transition: `request_id`, `from_status`, `to_status` and `seconds` spent in `from_status`."""
    return (
        get_status_intervals(bronze)
        .filter(F.col("next").isNotNull())
        .select(
            "request_id",
            F.col("current_status").alias("from_status"),
            F.col("next.current_status").alias("to_status"),
            seconds_between("last_updated_at", "next.last_updated_at").alias("seconds"),
        )
    )


def aggregate_transitions(bronze: DataFrame) -> DataFrame:
    """Count transitions and distinct requests per status pair, with the mean and max time spent in `from_status`."""
    return (
        get_status_changes(bronze)
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("request_id").alias("requests"),
            F.avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def find_reopened_requests(bronze: DataFrame) -> DataFrame:
    """Return requests reopened after completing or failing, with reopen counts, timestamps and latest status."""
    is_reopened = F.col("previous_value").isin(*FINISHED_STATUSES) & ~F.col(
        "current_status"
    ).isin(*FINISHED_STATUSES)
    is_last = F.col("next").isNull()
    reopened_at = F.when(is_reopened, F.col("last_updated_at"))
    return (
        get_status_intervals(bronze)
        .filter(is_reopened | is_last)
        .groupBy("request_id")
        .agg(
            F.count_if(is_reopened).alias("reopenings"),
            F.count_if(is_reopened & (F.col("previous_value") == FAILED)).alias(
                "after_failure"
            ),
            F.min(reopened_at).alias("first_reopened_at"),
            F.max(reopened_at).alias("last_reopened_at"),
            F.max(F.when(is_last, F.col("current_status"))).alias("last_status"),
        )
        .filter(F.col("reopenings") > 0)
    )


def first_finished_at() -> Column:
    """Return an aggregate expression over a request's cleaned updates for the time it first completed or failed."""
    return F.min(
        F.when(
            F.col("current_status").isin(*FINISHED_STATUSES), F.col("last_updated_at")
        )
    )


def compute_intake_and_closure(bronze: DataFrame) -> DataFrame:
    """Count requests created and first finished on each date, with rolling 7-day totals and a running balance."""
    milestones = (
        clean_updates(bronze, "request_created_at", *UPDATE_ORDER)
        .groupBy("request_id")
        .agg(
            day_of(F.min("request_created_at")).alias("raised"),
            day_of(first_finished_at()).alias("finished"),
        )
        .unpivot([], ["raised", "finished"], "milestone", "activity_date")
        .filter(F.col("activity_date").isNotNull())
    )
    daily_counts = milestones.groupBy("activity_date").agg(
        *(
            F.count_if(F.col("milestone") == name).alias(name)
            for name in ("raised", "finished")
        )
    )
    date_window = Window.orderBy("activity_date")
    rolling_7d_window = date_window.rowsBetween(-6, Window.currentRow)
    return fill_missing_days(daily_counts, "activity_date").withColumns(
        {
            "raised_7d": F.sum("raised").over(rolling_7d_window),
            "finished_7d": F.sum("finished").over(rolling_7d_window),
            "balance": F.sum(F.col("raised") - F.col("finished")).over(date_window),
        }
    )


def compute_outcome_probabilities(bronze: DataFrame, max_steps: int = 20) -> DataFrame:
    """Compute completion and failure probabilities within `max_steps` transitions, by order type and unfinished status.

    Observed transitions define one Markov chain per order type. Counting them dominates the cost; each chain has only
    one state per status and is iterated within a single row.
    """
    order_types = (
        clean_updates(bronze, "order_type")
        .groupBy("request_id")
        .agg(F.min(blank_to_null("order_type")).alias("order_type"))
    )
    states = (
        get_status_changes(bronze)
        .filter(~F.col("from_status").isin(*FINISHED_STATUSES))
        .groupBy("request_id", "from_status", "to_status")
        .count()
        .join(order_types, "request_id")
        .groupBy(
            "order_type", F.col("from_status").alias("current_status"), "to_status"
        )
        .agg(F.sum("count").alias("count"))
        .groupBy("order_type", "current_status")
        .agg(
            F.sum("count").alias("moves"),
            F.sort_array(F.collect_list(F.struct("to_status", "count"))).alias("exits"),
        )
    )
    chains = states.groupBy("order_type").agg(
        F.collect_list(F.struct("current_status", "moves", "exits")).alias("states")
    )
    probability_columns = {
        f"{outcome.lower()}_probability": _absorption_probabilities(
            outcome, F.col("states"), max_steps
        )
        for outcome in FINISHED_STATUSES
    }
    return (
        chains.withColumns(probability_columns)
        .select("order_type", F.inline("states"), *probability_columns)
        .withColumns(
            {name: F.col(name)[F.col("current_status")] for name in probability_columns}
        )
        .drop("exits")
    )


def _absorption_probabilities(outcome: str, states: Column, max_steps: int) -> Column:
    """Return a map from each status to its probability of reaching `outcome` within `max_steps` transitions."""
    statuses = states["current_status"]

    def update_probabilities(probabilities: Column, _: Column) -> Column:
        def add_transition(acc: Column, transition: Column) -> Column:
            next_probability = F.when(
                transition["to_status"] == outcome, 1.0
            ).otherwise(F.try_element_at(probabilities, transition["to_status"]))
            return acc + transition["count"] * F.coalesce(next_probability, F.lit(0.0))

        return F.map_from_arrays(
            statuses,
            F.transform(
                states,
                lambda state: F.aggregate(state["exits"], F.lit(0.0), add_transition)
                / state["moves"],
            ),
        )

    initial_probabilities = F.map_from_arrays(
        statuses, F.transform(states, lambda _: F.lit(None).cast("double"))
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), max_steps), initial_probabilities, update_probabilities
    )
