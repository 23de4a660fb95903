"""DuckDB SQL equivalents of the cleaning rules, used to build the reference SQL for the queries.

Every query that can be expressed in SQL has a reference statement next to it, written for readability rather than
speed. It reads the datasets in a data folder as views, and the tests assert that it returns the same rows as Spark.
"""


def parse_timestamp_sql(column: str) -> str:
    """Return SQL that strictly parses a string column as a timestamp, yielding null for invalid values."""
    return f"""CASE
        WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            AND {column} >= '0001'
        THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S') END"""


def parse_landed_sql(table: str) -> str:
    """Return a subquery that parses the two timestamp columns of a landing table."""
    return f"""(SELECT * REPLACE (
        {parse_timestamp_sql("request_created_at")} AS request_created_at, {parse_timestamp_sql("last_updated_at")} AS last_updated_at
    ) FROM {table})"""


def clean_requests_sql(table: str, *extra_exprs: str) -> str:
    """Return a subquery that selects the cleaned request columns and `extra_exprs` from rows with a non-null ID."""
    return f"""(SELECT
        trim(request_id, ' ') AS request_id, orderType AS order_type,
        trim(requested_by_name, ' ') AS requested_by_name, request_created_at,
        upper(trim(current_status, ' ')) AS current_status, last_updated_at,
        trim(coalesce(latest_comment, 'No comment'), ' ') AS latest_comment, trim(owner_name, ' ') AS owner_name,
        lower(trim(owner_email, ' ')) AS owner_email, trim(location, ' ') AS location,
        trim(department, ' ') AS department, {", ".join(extra_exprs)}
    FROM {table} AS delivered WHERE delivered.request_id IS NOT NULL)"""


def descending(*columns: str) -> str:
    """Return an ORDER BY list that sorts the columns in descending order with nulls last."""
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns)


LATEST_FIRST = descending(
    "last_updated_at",
    "current_status",
    "order_type",
    "requested_by_name",
    "request_created_at",
    "latest_comment",
    "owner_name",
    "owner_email",
    "location",
    "department",
)


def latest_requests_sql(table: str, *extra_exprs: str) -> str:
    """Return a subquery that selects the latest cleaned row for each request."""
    order_by = ", ".join([LATEST_FIRST, *map(descending, extra_exprs)])
    return f"(FROM {clean_requests_sql(table, *extra_exprs)} QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY {order_by}) = 1)"


def event_time_history_sql(updates_table: str) -> str:
    """Return a query that builds the event-time status history from cleaned updates."""
    return f"""
    WITH statuses AS (
        SELECT request_id, last_updated_at, max(current_status) AS current_status
        FROM {updates_table} WHERE last_updated_at IS NOT NULL GROUP BY ALL
    ), changes AS (
        FROM statuses WINDOW w AS (PARTITION BY request_id ORDER BY last_updated_at)
        QUALIFY row_number() OVER w = 1 OR lag(current_status) OVER w IS DISTINCT FROM current_status
    )
    SELECT request_id, row_number() OVER w AS version_no, current_status, last_updated_at AS effective_start_date,
        lead(last_updated_at) OVER w AS effective_end_date, effective_end_date IS NULL AS is_current
    FROM changes WINDOW w AS (PARTITION BY request_id ORDER BY last_updated_at)"""


CLEAN_BRONZE = clean_requests_sql("raw_requests", "_ingested_at")
LATEST_BRONZE = latest_requests_sql("raw_requests", "_ingested_at")
PARSED_LANDED = parse_landed_sql("landed_requests")
CLEAN_LANDED = clean_requests_sql(PARSED_LANDED)
CURRENT_SILVER = """(FROM requests_scd WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY _cleaned_at DESC) = 1)"""
PROD_WATERMARK = f"(SELECT {parse_timestamp_sql('exported_until')} FROM export_watermarks WHERE env = 'prod')"
