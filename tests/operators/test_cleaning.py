"""Tests for cleaning, deduplication and selecting the latest record per request."""

from collections import Counter

from tests.comparison import to_row_multiset
from tests.rows import bronze, day, update
from ticketlake.operators.cleaning import distinct_updates, get_latest_requests
from ticketlake.sandbox import FIRST_RUN


def test_trims_only_spaces_and_preserves_order_type(spark):
    # Synthetic values.
    dirty_values = {
        "orderType": " Laptop ",
        "owner_email": " ÉMILE@Example.org ",
        "location": " \tOslo ",
        "department": "  ",
    }
    (row,) = distinct_updates(
        bronze(spark, update(" a ", " geprüft ", day(1), **dirty_values)), FIRST_RUN
    ).collect()
    assert (row.request_id, row.order_type, row.current_status) == (
        "a",
        " Laptop ",
        "GEPRÜFT",
    )
    assert (row.owner_email, row.location, row.department, row.owner_name) == (
        "émile@example.org",
        "\tOslo",
        "",
        None,
    )
    assert (row._ingested_at, row._cleaned_at) == (day(31), FIRST_RUN)


def test_fills_only_null_comments_and_drops_only_null_ids(spark):
    bronze_df = bronze(
        spark,
        update("a", "x", None),
        update(" ", "x", None, latest_comment=" "),
        update(None, "x", None),
    )
    cleaned = to_row_multiset(
        distinct_updates(bronze_df, FIRST_RUN), "request_id", "latest_comment"
    )
    assert cleaned == Counter([("a", "No comment"), ("", "")])


def test_deduplicates_before_trimming_ids(spark):
    bronze_df = bronze(
        spark,
        update("7", "a", day(1)),
        update("7", "b", day(1)),
        update(" 7 ", "a", day(1)),
    )
    deduplicated = to_row_multiset(
        distinct_updates(bronze_df, FIRST_RUN), "request_id", "current_status"
    )
    assert deduplicated == Counter([("7", "B"), ("7", "A")])


def test_selects_entire_latest_record_regardless_of_input_order(spark):
    updates = [
        update("a", "z", None, department="untimed"),
        update("a", "z", day(1), department="older"),
        update("a", "b", day(2), department="lesser status"),
        update(" a", "c", day(2), owner_name="Kim", department="lesser owner"),
        update("a ", "c", day(2), owner_name="Lee", department="chosen"),
        update("b", None, None, department="only row"),
    ]
    for bronze_df in (
        bronze(spark, *updates),
        bronze(spark, *reversed(updates)).repartition(3),
    ):
        latest = to_row_multiset(
            get_latest_requests(bronze_df, FIRST_RUN), "request_id", "department"
        )
        assert latest == Counter([("a", "chosen"), ("b", "only row")])
