"""Train and apply each model on the extracts in a data directory, logging its holdout metrics."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ticketlake.models.intake import forecast_intake
from ticketlake.models.outcomes import predict_durations, predict_failures
from ticketlake.models.routing import predict_departments
from ticketlake.models.themes import extract_failure_themes
from ticketlake.models.workloads import cluster_workloads
from ticketlake.sandbox import sandbox
from ticketlake.sources.datasets import read_dataset

# Requests created before these cutoffs are used for training; the rest form the holdout set.
OUTCOMES_HOLDOUT_START = datetime(2025, 6, 15)
ROUTING_HOLDOUT_START = datetime(2025, 8, 1)
INTAKE_HOLDOUT_START = date(2025, 9, 17)


def predict_request_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted failure probability and actual outcome of each holdout request."""
    return predict_failures(
        read_dataset(spark, data_dir, "raw_requests"), OUTCOMES_HOLDOUT_START
    ).predictions


def predict_resolution_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual resolution hours of each holdout request."""
    return predict_durations(
        read_dataset(spark, data_dir, "raw_requests"), OUTCOMES_HOLDOUT_START
    ).predictions


def predict_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual department of each holdout or unrouted request."""
    return predict_departments(
        read_dataset(spark, data_dir, "request_tracking"), ROUTING_HOLDOUT_START
    ).predictions


def forecast_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four weeks of forecast and actual daily intake per department."""
    return forecast_intake(
        read_dataset(spark, data_dir, "request_tracking"), INTAKE_HOLDOUT_START
    ).predictions


def cluster_owner_workloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's workload profile and write the cluster centroids and sizes to a gold table."""
    profiles = cluster_workloads(read_dataset(spark, data_dir, "requests_scd"))
    sandbox(spark).table("gold", "workload_profiles").overwrite(profiles.centres)
    return profiles.owners


def failure_comment_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recurring failure reasons per department."""
    return extract_failure_themes(read_dataset(spark, data_dir, "raw_requests"))
