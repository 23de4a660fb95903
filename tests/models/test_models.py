"""Tests for model quality on held-out requests and for data leakage. Comments and addresses are synthetic."""

import math
from collections import Counter
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from tests.comparison import to_row_multiset
from tests.rows import bronze, day, landed, silver, update
from ticketlake.functions.times import time_literal
from ticketlake.models import queries
from ticketlake.models.intake import forecast_intake
from ticketlake.models.outcomes import predict_durations, predict_failures
from ticketlake.models.routing import predict_departments
from ticketlake.models.themes import (
    NO_COMMENT_THEME,
    OTHER_THEME,
    extract_failure_themes,
)
from ticketlake.models.workloads import cluster_workloads
from ticketlake.sources.datasets import read_dataset

# Maps each model query to a SQL predicate that every output row must satisfy.
VALID_ROW_PREDICATES = {
    queries.predict_request_failure: "failure_probability BETWEEN 0 AND 1",
    queries.predict_resolution_hours: "predicted_hours BETWEEN 0 AND 1e9",
    queries.predict_department: "predicted_department IN ('IT', 'it', 'R&D')",
    queries.forecast_daily_intake: "forecast_requests BETWEEN 0 AND 1e9 AND actual_requests >= 0",
    queries.cluster_owner_workloads: "profile BETWEEN 0 AND 3",
    queries.failure_comment_themes: "share BETWEEN 0 AND 1",
}


@pytest.mark.parametrize("query", VALID_ROW_PREDICATES)
def test_queries_handle_edge_case_rows_and_empty_input(
    spark, odd_dir, empty_dir, query
):
    assert set(
        to_row_multiset(
            query(spark, odd_dir).selectExpr(f"{VALID_ROW_PREDICATES[query]} AS sound")
        )
    ) == {(True,)}
    assert query(spark, empty_dir).isEmpty()


def test_failure_model_meets_auc_threshold(spark, data_dir):
    result = predict_failures(
        read_dataset(spark, data_dir, "raw_requests"), queries.OUTCOMES_HOLDOUT_START
    )
    rows = result.predictions.collect()
    failed_scores, completed_scores = (
        [row.failure_probability for row in rows if row.failed is label]
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(failed_scores, completed_scores)).mean() + 1) / 2
    assert auc >= 0.68
    assert result.quality["area_under_roc"] == pytest.approx(auc, abs=0.002)


def test_duration_model_beats_median_baseline(spark, data_dir):
    result = predict_durations(
        read_dataset(spark, data_dir, "raw_requests"), queries.OUTCOMES_HOLDOUT_START
    )
    rows = result.predictions.dropna().collect()
    log_mae = fmean(
        abs(math.log1p(row.actual_hours) - math.log1p(row.predicted_hours))
        for row in rows
    )
    assert result.quality["model_error"] == pytest.approx(log_mae)
    assert log_mae <= 0.95 * result.quality["median_error"]


@pytest.mark.parametrize("predict", [predict_failures, predict_durations])
def test_holdout_outcomes_do_not_leak_into_predictions(spark, predict):
    def make_request(index: int) -> dict:
        order_type = "ab"[index % 2]
        created_at = day(1 + index % 20)
        status = "failed" if index % 4 == 1 else "completed"
        finished_at = created_at + timedelta(hours=index % 6)
        return update(
            str(index),
            status,
            finished_at,
            orderType=order_type,
            request_created_at=created_at,
        )

    requests_df = bronze(spark, *map(make_request, range(120)))
    is_holdout = F.col("request_created_at") >= time_literal(day(15))
    masked_df = requests_df.withColumns(
        {
            name: F.when(~is_holdout, F.col(name))
            for name in ("current_status", "last_updated_at")
        }
    )
    original_predictions = {
        row[0]: row[2] for row in predict(requests_df, day(15)).predictions.collect()
    }
    masked_predictions = {
        row[0]: row[2] for row in predict(masked_df, day(15)).predictions.collect()
    }
    assert len(original_predictions) == 36 and masked_predictions == pytest.approx(
        original_predictions
    )


def test_routing_meets_holdout_accuracy_threshold(spark, data_dir):
    result = predict_departments(
        read_dataset(spark, data_dir, "request_tracking"), queries.ROUTING_HOLDOUT_START
    )
    labelled_rows = result.predictions.dropna(subset=["department"]).collect()
    accuracy = fmean(
        row.department == row.predicted_department for row in labelled_rows
    )
    assert accuracy >= 0.72
    assert result.quality["accuracy"] == pytest.approx(accuracy)


def test_routing_uses_full_comment_and_predicts_only_training_labels(spark):
    def make_request(request_id, created_at, department, comment):
        return update(
            request_id,
            None,
            None,
            request_created_at=created_at,
            department=department,
            latest_comment=comment,
        )

    source_df = landed(
        spark,
        *[
            make_request("known", day(1), "IT", "printer"),
            make_request("known", day(1), " HR ", "payroll"),
        ]
        * 3,
        make_request("unrouted", day(1), " ", "filler " * 20_000 + "payroll"),
        make_request(None, day(9), "Legal", "printer"),
        make_request("undated", "n/a", "IT", "printer"),
    )
    actual = to_row_multiset(predict_departments(source_df, day(5)).predictions)
    assert actual == Counter([("unrouted", None, "HR"), (None, "Legal", "IT")])


def routed(
    spark, training_pairs: list[tuple[str, str | None]], comments: list[str | None]
) -> list[str]:
    """Train on (department, comment) pairs and return the predicted department for each of `comments`."""
    rows = [
        update(
            "",
            None,
            None,
            request_created_at=day(1),
            department=label,
            latest_comment=text,
        )
        for label, text in training_pairs
    ]
    for i, text in enumerate(comments):
        rows.append(
            update(str(i), None, None, request_created_at=day(9), latest_comment=text)
        )
    predictions = predict_departments(
        landed(spark, *rows), day(5)
    ).predictions.collect()
    return [
        row.predicted_department
        for row in sorted(predictions, key=lambda row: int(row.request_id))
    ]


def test_routing_uses_every_discriminative_term_in_large_vocabulary(spark):
    terms = [
        "".join(chr(ord("a") + int(digit)) for digit in str(i)) for i in range(20_000)
    ]
    training_pairs = [("HR", " ".join(terms[::2])), ("IT", " ".join(terms[1::2]))] * 4
    assert routed(spark, training_pairs, terms) == ["HR", "IT"] * 10_000


def test_routing_without_features_predicts_majority_class_regardless_of_word_count(
    spark,
):
    long_comment = " ".join("z" * length for length in range(1, 200))
    assert routed(spark, [("HR", None)] * 90 + [("IT", long_comment)] * 10, [None]) == [
        "HR"
    ]


@pytest.mark.parametrize("predict", [predict_failures, predict_durations])
def test_training_loss_converges(spark, data_dir, monkeypatch, predict):
    models, original_fit = [], Estimator.fit
    monkeypatch.setattr(
        Estimator, "fit", lambda *args: models.append(original_fit(*args)) or models[-1]
    )
    predict(
        read_dataset(spark, data_dir, "raw_requests"), queries.OUTCOMES_HOLDOUT_START
    )
    losses = models[0].summary.objectiveHistory
    assert losses[-5] == pytest.approx(losses[-1], rel=1e-6)


def test_forecast_beats_mean_baseline(spark, data_dir):
    result = forecast_intake(
        read_dataset(spark, data_dir, "request_tracking"), queries.INTAKE_HOLDOUT_START
    )
    total_abs_error = sum(
        abs(row.actual_requests - row.forecast_requests)
        for row in result.predictions.collect()
    )
    assert result.quality["model_error"] == pytest.approx(total_abs_error)
    assert total_abs_error <= 0.9 * result.quality["flat_mean_error"]


def test_forecast_follows_weekly_seasonality_without_leakage(spark):
    holdout_start = date(2025, 8, 4)
    timestamps = [day(4) + timedelta(days=offset) for offset in range(-56, 7)]
    volumes = {
        ts: 0 if ts.weekday() > 4 else 10 if ts.date() < holdout_start else 3
        for ts in timestamps
    }
    rows = (
        update(f"{i}", "x", ts, request_created_at=ts, department="IT")
        for ts in timestamps
        for i in range(volumes[ts])
    )
    forecast_df = forecast_intake(
        landed(spark, *rows), holdout_start, days=7
    ).predictions.orderBy("forecast_date")
    assert [row[2:] for row in forecast_df.collect()] == [(3, 10)] * 5 + [(0, 0)] * 2


def test_four_workload_clusters_meet_explained_variance_threshold(spark, data_dir):
    profiles = cluster_workloads(read_dataset(spark, data_dir, "requests_scd"))
    owners = profiles.owners.collect()
    points = np.array([row[2:5] for row in owners])
    labels = np.array([row.profile for row in owners])
    within_cluster_variance = sum(
        points[labels == label].var(axis=0).sum() * (labels == label).mean()
        for label in range(4)
    )
    assert within_cluster_variance <= 0.55 * points.var(axis=0).sum()
    for centroid in profiles.centres.collect():
        members = points[labels == centroid.profile]
        assert centroid.owners == len(members) and centroid[2:] == pytest.approx(
            members.mean(axis=0)
        )


def test_owners_with_identical_workloads_share_one_cluster(spark):
    requests_df = silver(
        spark,
        *(
            update(name, "PENDING", None, owner_email=f"{name}@example.org")
            for name in "abcdef"
        ),
    )
    assert to_row_multiset(cluster_workloads(requests_df).owners, "profile") == Counter(
        {(0,): 6}
    )


def test_themes_are_phrases_specific_to_failed_requests(spark):
    comments = [
        *[
            ("failed", "Hello there team, vendor never answered"),
            ("failed", "Sadly the vendor never answered!"),
        ]
        * 4,
        *[
            ("failed", "Hello there team, budget was refused"),
            ("failed", "BUDGET WAS REFUSED again"),
        ]
        * 3,
        *[("completed", "Hello there team, all done")] * 14,
        *[("failed", "struck by lightning"), ("failed", None)],
    ]
    updates = [
        update(str(i), status, day(1), latest_comment=text)
        for i, (status, text) in enumerate(comments)
    ]
    themes_df = extract_failure_themes(bronze(spark, *updates, *updates))
    expected = {
        "vendor never answered": 8,
        "budget was refused": 6,
        OTHER_THEME: 1,
        NO_COMMENT_THEME: 1,
    }
    assert {row.theme: row.failed_requests for row in themes_df.collect()} == expected
