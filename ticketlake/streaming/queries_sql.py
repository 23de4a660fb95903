"""DuckDB reference queries for the streaming jobs' final tables, omitting columns that depend on batch boundaries."""

from ticketlake.operators.cleaning_sql import (
    CLEAN_BRONZE,
    CLEAN_LANDED,
    CURRENT_SILVER,
    PARSED_LANDED,
    descending,
    event_time_history_sql,
    latest_requests_sql,
)

STREAM_DEDUP_UPDATES = f"SELECT DISTINCT request_id, last_updated_at FROM {PARSED_LANDED} WHERE request_id IS NOT NULL"

STREAM_SILVER_MERGE = (
    f"SELECT request_id, current_status FROM {latest_requests_sql(PARSED_LANDED)}"
)

STREAM_STATUS_HISTORY = event_time_history_sql(CLEAN_LANDED)

STREAM_GOLD_BY_STATUS = f"""
SELECT current_status, count(*) AS total_requests, count(DISTINCT department) AS departments_affected
FROM (
    FROM {CLEAN_LANDED} QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY {descending("last_updated_at", "current_status", "department")}) = 1
) GROUP BY current_status"""

STREAM_HOURLY_UPDATES = f"""
SELECT date_trunc('hour', last_updated_at) AS hour_start, trim(department, ' ') AS department, count(*) AS updates,
    count(*) FILTER (upper(trim(current_status, ' ')) = 'FAILED') AS failed_updates
FROM {PARSED_LANDED} WHERE export_date - last_updated_at::DATE BETWEEN 0 AND 3 GROUP BY 1, 2"""

STREAM_OWNER_SESSIONS = f"""
WITH updates AS (
    SELECT DISTINCT owner_email, request_id, last_updated_at FROM {CLEAN_LANDED}
    WHERE request_id <> '' AND owner_email <> '' AND last_updated_at IS NOT NULL
), marked AS (
    SELECT *, last_updated_at > lag(last_updated_at) OVER (PARTITION BY owner_email ORDER BY last_updated_at)
        + INTERVAL 30 MINUTE AS after_pause
    FROM updates
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY owner_email ORDER BY last_updated_at) AS session_no
    FROM marked
)
SELECT owner_email, min(last_updated_at) AS session_start, max(last_updated_at) AS session_end, count(*) AS updates
FROM numbered GROUP BY owner_email, session_no"""

STREAM_REOPEN_ALERTS = f"""
SELECT DISTINCT n.request_id, n.last_updated_at, n.current_status AS new_status, s.current_status AS finished_status,
    s.last_updated_at AS finished_at, s.owner_email
FROM {CLEAN_BRONZE} n JOIN {CURRENT_SILVER} s USING (request_id)
WHERE s.current_status IN ('COMPLETED', 'FAILED') AND n.current_status NOT IN ('COMPLETED', 'FAILED')
    AND n.last_updated_at > s.last_updated_at"""

STREAM_PENDING_TIMEOUTS = f"""
WITH updates AS (
    SELECT *, min(last_updated_at) FILTER (current_status = 'PENDING') OVER (PARTITION BY request_id) AS pending_at
    FROM {CLEAN_LANDED}
), requests AS (
    SELECT request_id, pending_at, pending_at + INTERVAL 72 HOUR AS deadline,
        min(last_updated_at) FILTER (current_status <> 'PENDING' AND last_updated_at >= pending_at) AS answered_at
    FROM updates GROUP BY request_id, pending_at
)
FROM requests WHERE deadline <= TIMESTAMP '2025-09-30 06:00:00' AND (answered_at IS NULL OR answered_at > deadline)"""
