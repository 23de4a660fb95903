"""DuckDB SQL reference queries for the data quality checks."""

from ticketlake.operators.cleaning_sql import (
    CLEAN_BRONZE,
    CLEAN_LANDED,
    CURRENT_SILVER,
    LATEST_BRONZE,
    PROD_WATERMARK,
    clean_requests_sql,
    latest_requests_sql,
    parse_landed_sql,
)

LANDING_COLUMN_PROFILE = """
SELECT export_date, column_name, count(*) AS total_rows, count(*) FILTER (content IS NULL) AS null_rows,
    count(*) FILTER (trim(content, ' ') = '') AS blank_rows,
    count(*) FILTER (trim(content, ' ') <> '' AND (content LIKE ' %' OR content LIKE '% ')) AS padded_rows,
    count(DISTINCT content) AS distinct_values, max(length(content))::INT AS max_length
FROM landed_requests UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (export_date))))
GROUP BY export_date, column_name"""

BRONZE_AUDIT = """
SELECT count(*) AS total_records, count(*) - count(last_updated_at) AS null_last_updated_at,
    count(*) - count(request_id) AS null_request_id, count(*) FILTER (trim(request_id, ' ') = '') AS blank_request_id
FROM raw_requests"""

BRONZE_FILE_LINEAGE = """
SELECT _source_file, min(_ingested_at) AS ingested_at, count(*) AS total_rows, count(DISTINCT id) AS requests,
    min(last_updated_at) AS oldest_update, max(last_updated_at) AS newest_update,
    count(*) FILTER (id IS NOT NULL AND last_updated_at IS NOT NULL AND delivery > 1) AS redelivered_rows
FROM (
    SELECT *, trim(request_id, ' ') AS id,
        rank() OVER (PARTITION BY trim(request_id, ' '), last_updated_at ORDER BY _ingested_at) AS delivery
    FROM raw_requests
) GROUP BY _source_file"""

BRONZE_CONFLICTING_UPDATES = f"""
SELECT request_id, last_updated_at, count(*) AS copies,
    count(DISTINCT [current_status, owner_email, location, department]) AS variants,
    concat_ws(',',
        CASE WHEN count(DISTINCT [current_status]) > 1 THEN 'current_status' END,
        CASE WHEN count(DISTINCT [owner_email]) > 1 THEN 'owner_email' END,
        CASE WHEN count(DISTINCT [location]) > 1 THEN 'location' END,
        CASE WHEN count(DISTINCT [department]) > 1 THEN 'department' END) AS differing_columns
FROM {CLEAN_BRONZE} WHERE last_updated_at IS NOT NULL GROUP BY request_id, last_updated_at HAVING variants > 1"""

BRONZE_LATE_ARRIVALS = f"""
WITH arrivals AS (
    SELECT request_id, _ingested_at::DATE AS ingest_date, date_diff('second', last_updated_at, _ingested_at) AS delay,
        last_updated_at < max(last_updated_at) OVER (PARTITION BY request_id ORDER BY _ingested_at::DATE
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS superseded
    FROM {CLEAN_BRONZE} WHERE last_updated_at IS NOT NULL
)
SELECT ingest_date, count(*) AS total_rows, count(*) FILTER (superseded) AS superseded_rows,
    count(DISTINCT request_id) FILTER (superseded) AS superseded_requests, max(delay) AS max_lag_seconds,
    avg(delay) AS mean_lag_seconds
FROM arrivals GROUP BY ingest_date"""

INGEST_VOLUME_ANOMALIES = """
WITH calendar AS (
    SELECT unnest(generate_series(min(_ingested_at::DATE), max(_ingested_at::DATE), INTERVAL 1 DAY))::DATE
        AS ingest_date FROM raw_requests
), days AS (
    SELECT ingest_date, count(_ingested_at) AS total_rows
    FROM calendar LEFT JOIN raw_requests ON _ingested_at::DATE = ingest_date GROUP BY ingest_date
), compared AS (
    SELECT *, (
        SELECT CASE WHEN count(*) = 4 THEN median(e.total_rows) END FROM days e
        WHERE d.ingest_date - e.ingest_date IN (7, 14, 21, 28)
    )::DOUBLE AS usual_rows FROM days d
)
SELECT *, CASE WHEN total_rows = 0 THEN 'missing' WHEN usual_rows IS NULL THEN 'no_baseline'
    WHEN total_rows > 2 * usual_rows THEN 'spike' WHEN 2 * total_rows < usual_rows THEN 'drop'
    ELSE 'normal' END AS finding
FROM compared"""

BRONZE_VALUE_DRIFT = """
WITH mixes AS (
    SELECT date_trunc('week', _ingested_at)::DATE AS monday, column_name, content, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY monday, column_name) AS part
    FROM (
        SELECT _ingested_at, unnest(['order_type', 'current_status', 'location', 'department']) AS column_name,
            unnest([orderType, upper(trim(current_status, ' ')), trim(location, ' '), trim(department, ' ')]) AS content
        FROM raw_requests
    ) GROUP BY 1, 2, 3
)
SELECT coalesce(a.monday, b.monday + 7) AS week_start, coalesce(a.column_name, b.column_name) AS column_name,
    sum(a.n)::BIGINT AS total_rows, sum(abs(coalesce(a.part, 0) - coalesce(b.part, 0))) / 2 AS distance,
    count(*) - count(b.n) AS new_values, count(*) - count(a.n) AS vanished_values
FROM mixes a FULL JOIN mixes b
    ON a.monday = b.monday + 7 AND a.column_name = b.column_name AND (a.content IS NOT DISTINCT FROM b.content)
GROUP BY 1, 2 HAVING count(a.n) > 0 AND count(b.n) > 0"""

SILVER_STAGE_COUNTS = """
WITH pairs AS (SELECT DISTINCT request_id, last_updated_at FROM raw_requests), ids AS (
    SELECT max(last_updated_at) AS newest FROM raw_requests WHERE request_id IS NOT NULL GROUP BY trim(request_id, ' ')
)
SELECT (SELECT count(*) FROM raw_requests) AS bronze_rows, (SELECT count(*) FROM pairs) AS deduplicated_rows,
    (SELECT count(request_id) FROM pairs) AS cleaned_rows, (SELECT count(*) FROM ids) AS latest_rows,
    (SELECT count(*) FROM ids WHERE newest IS NULL) AS latest_without_time"""

SILVER_AUDIT = """
SELECT grouping(current_status) = 1 AS is_total, current_status, count(*) AS total_records,
    count(*) FILTER (is_current) AS current_records, count(*) FILTER (NOT is_current) AS history_records
FROM requests_scd GROUP BY ROLLUP (current_status)"""

SILVER_CURRENT_BY_STATUS = """
SELECT current_status, count(*) AS count FROM requests_scd WHERE is_current GROUP BY current_status ORDER BY 2 DESC"""

SILVER_INTEGRITY_CHECK = """
WITH pairs AS (
    SELECT *, effective_start_date AS starts, effective_end_date AS ends, row_number() OVER w > 1 AS follows,
        lag(current_status) OVER w AS status_before, lag(effective_end_date) OVER w AS end_before
    FROM requests_scd WINDOW w AS (PARTITION BY request_id ORDER BY _cleaned_at)
)
SELECT request_id, count(*) AS versions, count(*) FILTER (is_current) AS current_rows,
    count(*) FILTER (follows AND (status_before IS NOT DISTINCT FROM current_status)) AS repeated_statuses,
    count(starts) FILTER (follows AND (end_before IS NULL OR end_before > starts)) AS overlap_count,
    count(*) FILTER (end_before < starts) AS gap_count,
    count(*) FILTER (starts IS NULL OR ends < starts OR (is_current AND ends IS NOT NULL)
        OR (NOT is_current AND ends IS NULL)) AS bad_intervals
FROM pairs GROUP BY request_id"""

SILVER_STALE_ATTRIBUTES = f"""
FROM (
    SELECT s.request_id,
        unnest(['owner_name', 'owner_email', 'location', 'department', 'latest_comment']) AS column_name,
        unnest([s.owner_name, s.owner_email, s.location, s.department, s.latest_comment]) AS silver_value,
        unnest([n.owner_name, n.owner_email, n.location, n.department, n.latest_comment]) AS bronze_value
    FROM {CURRENT_SILVER} s JOIN {LATEST_BRONZE} n USING (request_id, current_status)
) WHERE silver_value IS DISTINCT FROM bronze_value"""

SILVER_SPELLING_VARIANTS = r"""
SELECT column_name, spelling, count(*) AS current_rows, first(spelling) OVER w AS usual_spelling,
    first(count(*)) OVER w AS usual_rows
FROM requests_scd UNPIVOT (spelling FOR column_name IN (order_type, current_status, owner_name, location, department))
WHERE is_current GROUP BY column_name, spelling
WINDOW w AS (
    PARTITION BY column_name, lower(trim(regexp_replace(spelling, '[\t\n\r\p{Z}]+', ' ', 'g'), ' '))
    ORDER BY count(*) DESC, spelling DESC
) QUALIFY spelling <> usual_spelling"""

EXPORT_MISSED_UPDATES = f"""
WITH arrived AS (
    SELECT request_id, last_updated_at FROM {CLEAN_BRONZE} UNION SELECT request_id, last_updated_at FROM {CLEAN_LANDED}
), missed AS (
    SELECT request_id, last_updated_at FROM {clean_requests_sql(parse_landed_sql("request_tracking"))}
    WHERE last_updated_at BETWEEN TIMESTAMP '2025-04-01' AND {PROD_WATERMARK}
    EXCEPT FROM arrived
)
SELECT *, (SELECT max(a.last_updated_at) FROM arrived a WHERE a.request_id = m.request_id) AS newest_delivered
FROM missed m"""

SOURCE_SILVER_RECONCILIATION = f"""
SELECT coalesce(n.request_id, s.request_id) AS request_id,
    CASE WHEN s.request_id IS NULL THEN 'missing_in_silver' WHEN n.request_id IS NULL THEN 'missing_in_source'
        WHEN n.current_status IS DISTINCT FROM s.current_status THEN 'status_differs' END AS finding,
    n.current_status AS source_status, s.current_status AS silver_status
FROM {latest_requests_sql(parse_landed_sql("request_tracking"))} n FULL JOIN {CURRENT_SILVER} s ON n.request_id = s.request_id
WHERE finding IS NOT NULL"""
