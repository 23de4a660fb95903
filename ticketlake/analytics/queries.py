"""Entry points that compute each analytics report from the extracts in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ticketlake.analytics import (
    backlog,
    duplicates,
    handoffs,
    journeys,
    lifecycle,
    owner_load,
    repeats,
    sampling,
    service_levels,
    sketches,
)
from ticketlake.sandbox import sandbox
from ticketlake.sources.datasets import read_dataset

# Reporting period for queries on the silver extract.
FIRST_REPORT_DATE = date(2025, 1, 1)
REPORT_DATE = date(2025, 4, 1)
MONTH_STARTS = (datetime(2025, 2, 1), datetime(2025, 3, 1), datetime(2025, 4, 1))


def requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status, owner and department as of the start of February, March and April."""
    return backlog.get_states_as_of(
        read_dataset(spark, data_dir, "requests_scd"), MONTH_STARTS
    )


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by department and status for each day of the reporting period."""
    return backlog.compute_daily_backlog(
        read_dataset(spark, data_dir, "requests_scd"), FIRST_REPORT_DATE, REPORT_DATE
    )


def pending_request_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending requests by department and age band."""
    return backlog.count_pending_by_age(
        read_dataset(spark, data_dir, "requests_scd"), REPORT_DATE
    )


def top_owners_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three owners with the most pending requests in each department."""
    return backlog.get_top_pending_owners(read_dataset(spark, data_dir, "requests_scd"))


def review_sample_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of five current requests per department and status."""
    return sampling.sample_requests(
        read_dataset(spark, data_dir, "requests_scd"), size=5, seed=42
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status transitions and the time spent in the preceding status."""
    return lifecycle.aggregate_transitions(
        read_dataset(spark, data_dir, "raw_requests")
    )


def request_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per request with its milestone timestamps and wait times in hours."""
    return journeys.compute_milestones(read_dataset(spark, data_dir, "raw_requests"))


def status_path_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct status paths through the workflow, with the request count for each."""
    return journeys.compute_status_paths(read_dataset(spark, data_dir, "raw_requests"))


def resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hours from creation to first completion by department and month."""
    return service_levels.compute_resolution_hours(
        read_dataset(spark, data_dir, "raw_requests")
    )


def service_target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SLA attainment by department and month against each order type's business-hours completion target."""
    tables = (
        read_dataset(spark, data_dir, name)
        for name in ("raw_requests", "service_targets", "location_holidays")
    )
    return service_levels.compute_sla_attainment(*tables)


def request_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each department's requests still open at each age, including unfinished requests."""
    return service_levels.compute_survival_curves(
        read_dataset(spark, data_dir, "raw_requests")
    )


def repeat_request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of requests created within a week of a similar one completing, by order type and week."""
    return repeats.compute_repeat_rates(read_dataset(spark, data_dir, "requests_scd"))


def reopened_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that were reopened after completing or failing."""
    return lifecycle.find_reopened_requests(
        read_dataset(spark, data_dir, "raw_requests")
    )


def daily_intake_and_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily counts of created and finished requests."""
    return lifecycle.compute_intake_and_closure(
        read_dataset(spark, data_dir, "raw_requests")
    )


def status_outcome_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate completion and failure probabilities by order type and status."""
    return lifecycle.compute_outcome_probabilities(
        read_dataset(spark, data_dir, "raw_requests")
    )


def owner_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count handoffs and direct handbacks for each (from, to) owner pair."""
    return handoffs.aggregate_handoff_pairs(
        read_dataset(spark, data_dir, "raw_requests")
    )


def owner_handoff_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score owners with PageRank, based on the handoffs they receive directly or indirectly."""
    return handoffs.rank_owners(read_dataset(spark, data_dir, "raw_requests"))


def owner_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's peak concurrent request count and when it was last reached."""
    return owner_load.compute_peak_loads(read_dataset(spark, data_dir, "raw_requests"))


def duplicate_request_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group requests that are marked as duplicates of each other."""
    return duplicates.find_duplicate_groups(
        read_dataset(spark, data_dir, "raw_requests")
    )


def duplicate_original_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each original request's status as of when another request was marked as its duplicate."""
    return duplicates.get_original_statuses(
        read_dataset(spark, data_dir, "raw_requests")
    )


def approx_active_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct updated requests per day, week and month from a persisted table of daily sketches."""
    activity_table = sandbox(spark).table("gold", "daily_activity")
    activity_table.overwrite(
        sketches.build_daily_activity_sketches(
            read_dataset(spark, data_dir, "raw_requests")
        )
    )
    return sketches.active_requests(activity_table.read())


def approx_ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly median and tail quantiles of the lag between an update and its ingestion."""
    return sketches.estimate_weekly_lag_quantiles(
        read_dataset(spark, data_dir, "raw_requests")
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests, requesters and owners that each account for at least 0.5% of bronze rows."""
    return sketches.find_heavy_hitters(read_dataset(spark, data_dir, "raw_requests"))
