"""Check that each query matches its reference SQL, where one exists, on real, edge-case and empty datasets."""

import pytest

from tests.comparison import assert_matches_sql
from ticketlake.analytics import queries as analytics
from ticketlake.analytics import queries_sql as analytics_sql
from ticketlake.plans import queries as plans
from ticketlake.plans import queries_sql as plans_sql
from ticketlake.quality import queries as quality
from ticketlake.quality import queries_sql as quality_sql
from ticketlake.session import map_in_parallel
from ticketlake.streaming import queries as streaming
from ticketlake.streaming import queries_sql as streaming_sql

SQL_MODULES = {
    plans: plans_sql,
    quality: quality_sql,
    streaming: streaming_sql,
    analytics: analytics_sql,
}
SQL_TEST_CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for query_module, sql_module in SQL_MODULES.items()
    for name, query in vars(query_module).items()
    if hasattr(sql_module, name.upper())
    and getattr(query, "__module__", None) == query_module.__name__
]

# These columns depend on file layout or batching, and are covered by each job's own tests.
EXCLUDED_COLUMNS = {
    "bronze_ingest": ("_source_file",),
    "bronze_compaction": ("files_before", "files_after"),
    "gold_star_schema": (
        "owner_key",
        "requester_key",
        "department_key",
        "location_key",
    ),
    "stream_silver_merge": ("effective_start_date", "versions"),
    "stream_dedup_updates": (
        *(
            "orderType",
            "requested_by_name",
            "request_created_at",
            "current_status",
            "latest_comment",
        ),
        *("owner_name", "owner_email", "location", "department"),
    ),
}


@pytest.mark.parametrize(("query", "sql"), SQL_TEST_CASES)
def test_query_matches_reference_sql(spark, all_dirs, query, sql):
    excluded_columns = EXCLUDED_COLUMNS.get(query.__name__, ())
    map_in_parallel(
        spark,
        lambda data_dir: assert_matches_sql(
            query(spark, data_dir), data_dir, sql, excluded_columns
        ),
        all_dirs,
    )
