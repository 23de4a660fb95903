"""Test reports on small inputs against hand-computed results. Names and addresses are fictional."""

from collections import Counter

import pytest

from tests.comparison import to_row_multiset
from tests.rows import bronze, day, silver, update
from ticketlake.analytics.duplicates import get_original_statuses
from ticketlake.analytics.journeys import compute_milestones, compute_status_paths
from ticketlake.analytics.owner_load import compute_peak_loads
from ticketlake.analytics.repeats import compute_repeat_rates
from ticketlake.analytics.service_levels import (
    compute_survival_curves,
    compute_sla_attainment,
)
from ticketlake.operators.recorded import compute_net_changes
from ticketlake.quality.drift import compute_weekly_drift
from ticketlake.quality.spelling import find_spelling_variants
from ticketlake.sources.datasets import SCHEMAS

KIM, LEE = "kim@example.org", "lee@example.org"


def make_daily_updates(
    request_id: str, *statuses: str | None, **fields: object
) -> list[dict]:
    """Build one update per status on consecutive days, starting on the 1st."""
    return [
        update(request_id, status, day(day_of_month), **fields)
        for day_of_month, status in enumerate(statuses, start=1)
    ]


def test_status_paths_keep_revisited_and_unknown_statuses(spark):
    bronze_df = bronze(
        spark,
        *make_daily_updates("a", "pending", "completed", "pending"),
        *make_daily_updates("b", "pending", "pending", "completed", None, "pending"),
        *make_daily_updates("c", "pending", "completed"),
        *make_daily_updates("d", "completed", "pending"),
        *make_daily_updates("e", "geprüft"),
    )
    assert sorted(to_row_multiset(compute_status_paths(bronze_df)).elements()) == [
        ("a", 1, "PENDING", 3, 2, 72),
        ("a", 2, "COMPLETED", 3, 2, 72),
        ("a", 3, "PENDING", 3, 2, 72),
        ("c", 1, "PENDING", 2, 1, 24),
        ("c", 2, "COMPLETED", 2, 1, 24),
        ("d", 1, "COMPLETED", 2, 1, 24),
        ("d", 2, "PENDING", 2, 1, 24),
        ("e", 1, "GEPRÜFT", 1, 1, 0),
    ]


def test_milestones_sum_all_closed_wait_intervals(spark):
    bronze_df = bronze(
        spark,
        *make_daily_updates(
            "a",
            "pending",
            "pending",
            "on hold",
            "pending",
            "failed",
            "completed",
            "on hold",
        ),
        *make_daily_updates("b", "pending"),
        update("b", "completed", None),
    )
    assert to_row_multiset(compute_milestones(bronze_df)) == Counter(
        [("a", day(1), day(3), day(5), 5, 72, 24), ("b", day(1), None, None, 0, 0, 0)]
    )


def test_survival_curves_treat_cancelled_requests_as_closed(spark):
    common_fields = {"request_created_at": day(1), "department": "IT"}
    bronze_df = bronze(
        spark,
        *make_daily_updates(
            "cancelled", "pending", "cancelled", **common_fields, _ingested_at=day(1)
        ),
        *make_daily_updates(
            "completed", "pending", "pending", "completed", **common_fields
        ),
        *make_daily_updates("open", "pending", **common_fields),
        update(
            "young", "pending", day(30), request_created_at=day(30), department="IT"
        ),
    )
    assert to_row_multiset(compute_survival_curves(bronze_df)) == Counter(
        [("IT", 1, 4, 1, 3 / 4), ("IT", 2, 2, 1, 3 / 8)]
    )


def test_sla_excludes_nights_weekends_holidays_and_time_on_hold(spark):
    def make_update(
        request_id,
        status,
        updated_at,
        created_at=day(4, 8),
        order_type="Laptop",
        location="Rome",
    ):
        return update(
            request_id,
            status,
            updated_at,
            request_created_at=created_at,
            orderType=order_type,
            location=location,
        )

    bronze_df = bronze(
        spark,
        make_update(
            "3 hours over the weekend", "completed", day(4, 9), day(1, 16), " Desk"
        ),
        make_update("40 hours and 2 on hold", "on hold", day(5, 17)),
        make_update("40 hours and 2 on hold", "approved", day(6, 9)),
        make_update("40 hours and 2 on hold", "completed", day(8, 10)),
        make_update("41 hours", "completed", day(8, 9)),
        make_update(
            "30 hours around holidays", "completed", day(8, 9), location="Oslo"
        ),
        make_update(
            "1 hour without a target", "completed", day(4, 9), order_type="Other"
        ),
    )
    targets_df = spark.createDataFrame(
        [("Laptop", 40), ("Desk", 2), ("Other", None)], SCHEMAS["service_targets"]
    )
    holidays = [
        ("Oslo", day(day_of_month).date(), None) for day_of_month in (6, 6, 8, 9)
    ]
    report_df = compute_sla_attainment(
        bronze_df,
        targets_df,
        spark.createDataFrame(holidays, SCHEMAS["location_holidays"]),
    )
    assert report_df.first()[2:] == pytest.approx(
        (5, 4, 2, (3 + 40 + 41 + 30 + 1) / 5, 2 / 5)
    )


def test_closing_update_without_owner_still_reduces_owner_load(spark):
    bronze_df = bronze(
        spark,
        update("a", "pending", day(1), owner_email=KIM),
        update("b", "pending", day(2), owner_email=KIM),
        update("b", "on hold", day(3)),
        update("a", "completed", day(4)),
        update("c", "pending", day(5), owner_email=LEE),
        update("c", "cancelled", day(6), owner_email=" "),
    )
    assert to_row_multiset(compute_peak_loads(bronze_df)) == Counter(
        [(KIM, 2, day(2), 1), (LEE, 1, day(5), 0)]
    )


def test_repeat_window_spans_exactly_one_week_from_completion(spark):
    def make_request(
        request_id, created_at, requester="Kim", status="PENDING", effective_start=None
    ):
        repeat_key = {"requested_by_name": requester, "order_type": "Laptop"}
        return update(
            request_id,
            status,
            None,
            request_created_at=created_at,
            effective_start_date=effective_start,
            **repeat_key,
        )

    silver_df = silver(
        spark,
        make_request(
            "first", day(4, 8), status="COMPLETED", effective_start=day(4, 12)
        ),
        make_request("before the completion", day(4, 11)),
        make_request("hours later", day(4, 15)),
        make_request("done at once", day(5), "Lee", "COMPLETED", day(5)),
        make_request("a week later", day(11, 12)),
        make_request("a minute more", day(11, 12, 1)),
    )
    assert to_row_multiset(compute_repeat_rates(silver_df)) == Counter(
        [("Laptop", day(4).date(), 4, 1), ("Laptop", day(11).date(), 2, 1)]
    )


def test_net_changes_never_report_already_current_request_as_insert(spark):
    def make_version(request_id, status, cleaned_at, effective_end=None):
        return update(
            request_id,
            status,
            None,
            _cleaned_at=cleaned_at,
            effective_end_date=effective_end,
            is_current=not effective_end,
        )

    silver_df = silver(
        spark,
        make_version("new", "A", day(6)),
        *(
            make_version("changed", "A", day(1), day(6)),
            make_version("changed", "B", day(6)),
        ),
        *(make_version("doubled", None, day(1)), make_version("doubled", "B", day(7))),
        *(
            make_version("halved", None, day(1)),
            make_version("halved", "B", day(2), day(7)),
        ),
        make_version("deleted", "A", day(1), day(8)),
        make_version("fleeting", "A", day(6), day(7)),
        make_version("quiet", "A", day(1), day(10)),
    )
    assert {
        row[:5] for row in compute_net_changes(silver_df, day(5), day(10)).collect()
    } == {
        ("new", "insert", day(6), None, "A"),
        ("changed", "update", day(6), "A", "B"),
        ("doubled", "update", day(7), None, "B"),
        ("halved", "update", day(7), "B", None),
        ("deleted", "delete", day(8), "A", None),
    }


def test_weekly_drift_is_total_variation_distance(spark):
    locations_by_week = {
        4: ["Oslo", "Oslo", "Oslo", "Rome"],
        11: [" Oslo", None],
        25: ["Rome"],
    }
    rows = (
        update("a", "x", None, location=location, _ingested_at=day(start))
        for start in locations_by_week
        for location in locations_by_week[start]
    )
    drift_df = compute_weekly_drift(bronze(spark, *rows)).filter(
        "column_name IN ('location', 'current_status')"
    )
    assert to_row_multiset(drift_df) == Counter(
        [
            (day(11).date(), "location", 2, 0.5, 1, 1),
            (day(11).date(), "current_status", 2, 0, 0, 0),
        ]
    )


def test_spelling_variants_differ_from_most_common_only_in_case_or_whitespace(spark):
    locations = (
        ["New Delhi"] * 3 + ["new delhi"] * 2 + ["New Delhi\t", "NewDelhi", None]
    )
    expired_versions = [
        update("a", None, None, location="NEW DELHI", is_current=False)
    ] * 9
    silver_df = silver(
        spark,
        *(update("a", None, None, location=location) for location in locations),
        *expired_versions,
    )
    assert to_row_multiset(find_spelling_variants(silver_df)) == Counter(
        [
            ("location", "new delhi", 2, "New Delhi", 3),
            ("location", "New Delhi\t", 1, "New Delhi", 3),
        ]
    )


def test_original_status_is_as_of_first_duplicate_comment(spark):
    bronze_df = bronze(
        spark,
        *make_daily_updates("REQ1", "pending", "completed", "pending"),
        update("REQ2", "cancelled", day(2, 12), latest_comment="duplicate of REQ1"),
        update("REQ2", "cancelled", day(9), latest_comment="Duplicate of REQ1"),
        update(
            "REQ3",
            "pending",
            day(1),
            latest_comment="Duplicate of REQ1. Duplicate of REQ2. See also REQ4",
        ),
    )
    assert to_row_multiset(get_original_statuses(bronze_df)) == Counter(
        [
            ("REQ2", "REQ1", day(2, 12), "COMPLETED", day(2)),
            ("REQ3", "REQ1", day(1), "PENDING", day(1)),
            ("REQ3", "REQ2", day(1), None, None),
        ]
    )
