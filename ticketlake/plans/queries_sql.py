"""DuckDB reference queries for the batch job outputs, excluding file paths, file counts and surrogate keys."""

from ticketlake.operators.cleaning_sql import (
    CLEAN_BRONZE,
    LATEST_BRONZE,
    LATEST_FIRST,
    PARSED_LANDED,
    PROD_WATERMARK,
    clean_requests_sql,
    event_time_history_sql,
    latest_requests_sql,
    parse_landed_sql,
    parse_timestamp_sql,
)
from ticketlake.quality.queries_sql import EXPORT_MISSED_UPDATES
from ticketlake.schemas import CLEAN_COLUMNS, REQUEST_COLUMNS

FIRST_CLOCK = "TIMESTAMP '2030-01-01'"
SECOND_CLOCK = "TIMESTAMP '2030-01-02'"

_CURRENT = "(FROM requests_scd WHERE is_current)"


def current_versions_sql(incoming: str, clock: str) -> str:
    """Build SQL that adds SCD2 columns to the incoming rows, marking them as current versions."""
    return f"""(SELECT *, {clock} AS _cleaned_at, last_updated_at AS effective_start_date,
        NULL::TIMESTAMP AS effective_end_date, true AS is_current FROM {incoming})"""


def scd2_merge_sql(
    history: str,
    incoming: str,
    clock: str,
    equals: str = "IS NOT DISTINCT FROM",
    tracked: tuple[str, ...] = ("current_status",),
) -> str:
    """Build SQL for a two-step SCD2 merge: close the changed versions (`s`), then insert the new ones (`n`)."""
    tracked_match = " AND ".join(f"(s.{name} {equals} n.{name})" for name in tracked)
    return f"""(
    WITH offered AS {current_versions_sql(incoming, clock)}, closed AS (
        SELECT s.* REPLACE (
            coalesce(n._cleaned_at, s.effective_end_date) AS effective_end_date,
            s.is_current AND n.request_id IS NULL AS is_current
        ) FROM {history} s LEFT JOIN offered n ON n.request_id = s.request_id AND s.is_current AND NOT ({tracked_match})
    )
    FROM closed UNION ALL
    FROM offered n WHERE NOT EXISTS (FROM closed s WHERE s.request_id = n.request_id AND s.is_current AND {tracked_match}))"""


def _parse_lenient_timestamp_sql(text: str) -> str:
    normalized = (
        rf"replace(regexp_replace(trim({text}, ' '), '(\.[0-9]+)?Z?$', ''), 'T', ' ')"
    )
    return f"""CASE
        WHEN regexp_full_match({text}, ' *[0-9]{{10}} *') THEN make_timestamp(try_cast({text} AS BIGINT) * 1000000)
        WHEN regexp_full_match({normalized}, '[0-9]{{4}}[-0-9]+ [0-9:]+') THEN try_strptime({normalized}, '%Y-%m-%d %H:%M:%S')
    END"""


def _current_before_sql(day: str) -> str:
    cutoff = f"TIMESTAMP '{day}'"
    return f"FROM requests_scd WHERE _cleaned_at < {cutoff} AND (is_current OR effective_end_date >= {cutoff})"


def _by_status_sql(current: str) -> str:
    return f"""SELECT current_status, count(*) AS total_requests, count(DISTINCT request_id) AS unique_requests,
        count(DISTINCT department) AS departments_affected, {FIRST_CLOCK} AS _updated_at
    FROM {current} GROUP BY current_status ORDER BY total_requests DESC"""


def _by_department_sql(current: str) -> str:
    return f"""SELECT department, current_status, count(*) AS total_requests,
        count(DISTINCT order_type) AS order_types_count, {FIRST_CLOCK} AS _updated_at
    FROM {current} GROUP BY department, current_status ORDER BY department DESC NULLS LAST, total_requests DESC"""


def _by_location_sql(current: str) -> str:
    return f"""SELECT location, current_status, count(*) AS total_requests,
        count(DISTINCT department) AS departments_count, count(DISTINCT order_type) AS order_types_count,
        {FIRST_CLOCK} AS _updated_at
    FROM {current} GROUP BY location, current_status ORDER BY location DESC NULLS LAST, total_requests DESC"""


def _owner_workload_sql(current: str) -> str:
    return f"""SELECT owner_name, owner_email, department, count(*) AS total_requests,
        count(*) FILTER (current_status = 'PENDING') AS pending_requests,
        count(*) FILTER (current_status = 'COMPLETED') AS completed_requests,
        count(*) FILTER (current_status = 'FAILED') AS failed_requests, {FIRST_CLOCK} AS _updated_at
    FROM {current} GROUP BY owner_name, owner_email, department ORDER BY total_requests DESC"""


SETUP_ENVIRONMENTS = """
SELECT env, layer, layer || ' layer - ' || env || ' environment' AS schema_comment,
    (layer = 'bronze')::BIGINT AS table_count,
    (SELECT count(*) FROM landed_requests
        WHERE layer = 'bronze' AND (env = 'dev' OR export_date < DATE '2025-09-01')) AS total_rows
FROM (SELECT env, unnest(['bronze', 'silver', 'gold']) AS layer FROM (VALUES ('dev'), ('prod')) AS envs(env))"""

EXPORT_INCREMENTAL = f"""
FROM request_tracking WHERE {PROD_WATERMARK} IS NULL OR {parse_timestamp_sql("last_updated_at")} > {PROD_WATERMARK}"""

EXPORT_RESEND_MISSED = f"""
WITH missed AS MATERIALIZED (SELECT request_id AS id, last_updated_at AS updated FROM ({EXPORT_MISSED_UPDATES})),
    source AS MATERIALIZED (
        SELECT *, trim(request_id, ' ') AS id, {parse_timestamp_sql("last_updated_at")} AS updated FROM request_tracking
    )
SELECT * EXCLUDE (id, updated) FROM source JOIN missed USING (id, updated)"""

BRONZE_INGEST = f"SELECT * EXCLUDE (export_date), {FIRST_CLOCK} AS _ingested_at, 'dev' AS _env FROM {PARSED_LANDED}"

LANDING_QUARANTINE = f"""
SELECT *, concat_ws(',',
    CASE WHEN coalesce(trim(request_id, ' '), '') = '' THEN 'missing_id' END,
    CASE WHEN coalesce(trim(current_status, ' '), '') = '' THEN 'missing_status' END,
    CASE WHEN {parse_timestamp_sql("request_created_at")} IS NULL THEN 'bad_created_at' END,
    CASE WHEN {parse_timestamp_sql("last_updated_at")} IS NULL THEN 'bad_updated_at' END,
    CASE WHEN {parse_timestamp_sql("last_updated_at")} < {parse_timestamp_sql("request_created_at")} THEN 'updated_before_created' END
) AS reasons
FROM landed_requests WHERE reasons <> ''"""

LANDING_QUARANTINE_RELEASE = f"""
SELECT * EXCLUDE (export_date, reasons), {SECOND_CLOCK} AS _ingested_at, 'dev' AS _env FROM (
    SELECT * REPLACE (
        {_parse_lenient_timestamp_sql("request_created_at")} AS request_created_at, {_parse_lenient_timestamp_sql("last_updated_at")} AS last_updated_at
    ) FROM ({LANDING_QUARANTINE})
) WHERE reasons NOT LIKE '%missing%' AND last_updated_at >= request_created_at"""

LOAD_JSON_FILES = f"""
WITH files AS (
    SELECT file_name, json_extract(try_cast(file_text AS JSON), '$[*]') AS entries
    FROM request_files WHERE lower(file_name) LIKE '%.json'
), objects AS (
    SELECT file_name, unnest(entries) AS entry FROM files
    WHERE list_bool_and([json_type(item) = 'OBJECT' FOR item IN entries])
)
SELECT file_name, {", ".join(f"json_extract_string(entry, '$.{name}') AS {name}" for name in REQUEST_COLUMNS)}
FROM objects"""

BRONZE_COMPACTION = """
SELECT date_trunc('month', _ingested_at)::DATE AS ingest_month, count(*) AS total_rows,
    count(DISTINCT raw_requests) AS distinct_rows, count(DISTINCT _source_file) AS source_files
FROM raw_requests GROUP BY 1"""

BRONZE_RETENTION_ARCHIVE = """
FROM raw_requests
QUALIFY _ingested_at >= TIMESTAMP '2025-07-01' OR (request_id IS NOT NULL
    AND rank() OVER (PARTITION BY trim(request_id, ' ') ORDER BY last_updated_at DESC NULLS LAST) = 1)"""

SILVER_CLEAN_REQUESTS = f"""
SELECT * EXCLUDE (delivered_id), {FIRST_CLOCK} AS _cleaned_at
FROM {clean_requests_sql("raw_requests", "_ingested_at", "delivered.request_id AS delivered_id")}
QUALIFY row_number() OVER (PARTITION BY delivered_id, last_updated_at ORDER BY {LATEST_FIRST}, _ingested_at DESC) = 1"""

SILVER_INITIAL_LOAD = "FROM " + current_versions_sql(LATEST_BRONZE, FIRST_CLOCK)

SILVER_SCD2_MERGE = "FROM " + scd2_merge_sql(
    "requests_scd", LATEST_BRONZE, FIRST_CLOCK, equals="="
)

SILVER_SCD2_MERGE_NULL_SAFE = "FROM " + scd2_merge_sql(
    "requests_scd", LATEST_BRONZE, FIRST_CLOCK
)

SILVER_SCD2_MERGE_ADJOINING = f"""
WITH versions AS (
    SELECT *, _cleaned_at = {FIRST_CLOCK} AS added, effective_end_date = {FIRST_CLOCK} AS ended
    FROM {scd2_merge_sql("requests_scd", LATEST_BRONZE, FIRST_CLOCK)}
), handovers AS (
    SELECT request_id, coalesce(max(greatest(effective_start_date, n.last_updated_at)), {FIRST_CLOCK}) AS moment
    FROM versions JOIN {LATEST_BRONZE} n USING (request_id)
    WHERE is_current OR ended GROUP BY request_id HAVING bool_or(ended)
)
SELECT versions.* EXCLUDE (added, ended) REPLACE (
    coalesce(CASE WHEN added THEN moment END, effective_start_date) AS effective_start_date,
    CASE WHEN ended THEN moment ELSE effective_end_date END AS effective_end_date
) FROM versions LEFT JOIN handovers USING (request_id)"""

SCD2_MERGE_BY_TABLE_NAME = f"""
WITH offered AS (
    SELECT DISTINCT ON (request_id) request_id, owner_email, last_updated_at FROM {CLEAN_BRONZE}
    ORDER BY last_updated_at DESC NULLS LAST, owner_email DESC NULLS LAST
)
SELECT s.request_id, s.owner_email, _cleaned_at, effective_start_date,
    CASE WHEN n.request_id IS NULL THEN effective_end_date ELSE {FIRST_CLOCK} END AS effective_end_date,
    is_current AND n.request_id IS NULL AS is_current
FROM requests_scd s
LEFT JOIN offered n ON n.request_id = s.request_id AND is_current AND n.owner_email IS DISTINCT FROM s.owner_email
UNION ALL
SELECT request_id, owner_email, {FIRST_CLOCK}, last_updated_at, NULL, true
FROM offered n
ANTI JOIN {_CURRENT} s ON s.request_id = n.request_id AND s.owner_email IS NOT DISTINCT FROM n.owner_email"""

SILVER_SCD2_MULTI_COLUMN = "FROM " + scd2_merge_sql(
    "requests_scd",
    LATEST_BRONZE,
    FIRST_CLOCK,
    tracked=("current_status", "owner_email", "department", "location"),
)

_EARLY_BRONZE = latest_requests_sql(
    "(FROM raw_requests WHERE _ingested_at < TIMESTAMP '2025-06-01')", "_ingested_at"
)
SILVER_INCREMENTAL_MERGE = f"""
SELECT request_id, _cleaned_at, current_status, effective_start_date, effective_end_date, is_current
FROM {scd2_merge_sql(scd2_merge_sql("requests_scd", _EARLY_BRONZE, FIRST_CLOCK), LATEST_BRONZE, SECOND_CLOCK)}"""

SCD2_CHANGE_SET = f"""
SELECT coalesce(n.request_id, s.request_id) AS request_id, n.request_id IS NOT NULL AS in_bronze,
    n.current_status AS incoming_status, count(s.request_id) AS current_rows,
    count(*) FILTER (s.current_status <> n.current_status) AS rows_to_close,
    count(n.request_id) > 0 AND count(*) FILTER (s.current_status = n.current_status) = 0 AS adds_row
FROM {LATEST_BRONZE} n FULL JOIN {_CURRENT} s ON n.request_id = s.request_id GROUP BY 1, 2, 3"""

SCD2_GENERIC_MERGE = """
WITH offered AS (
    SELECT user_id, load_no, event_type, event_id, ts, clock
    FROM events JOIN (VALUES
        (1, TIMESTAMP '2024-01-11', TIMESTAMP '2030-01-01'),
        (2, TIMESTAMP '2024-01-21', TIMESTAMP '2030-01-02'),
        (3, TIMESTAMP 'infinity', TIMESTAMP '2030-01-03')
    ) AS loads(load_no, seen_before, clock) ON ts < seen_before
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, load_no ORDER BY ts DESC, event_type DESC NULLS LAST, event_id DESC NULLS LAST) = 1
), versions AS (
    FROM offered WINDOW w AS (PARTITION BY user_id ORDER BY load_no)
    QUALIFY row_number() OVER w = 1 OR lag(event_type) OVER w IS DISTINCT FROM event_type
)
SELECT user_id, load_no, event_type, event_id, ts AS effective_start_date,
    lead(clock) OVER (PARTITION BY user_id ORDER BY load_no) AS effective_end_date,
    effective_end_date IS NULL AS is_current
FROM versions"""

SILVER_BACKFILL_DAILY_RUNS = f"""
WITH ranked AS (
    SELECT request_id, _ingested_at::DATE AS run_date, last_updated_at, current_status, row_number() OVER (
        PARTITION BY request_id ORDER BY last_updated_at DESC NULLS LAST, current_status DESC NULLS LAST) AS place
    FROM {CLEAN_BRONZE}
), states AS (
    FROM ranked QUALIFY place = min(place) OVER (PARTITION BY request_id ORDER BY run_date)
), versions AS (
    FROM states WINDOW w AS (PARTITION BY request_id ORDER BY run_date)
    QUALIFY row_number() OVER w = 1 OR lag(current_status) OVER w IS DISTINCT FROM current_status
)
SELECT request_id, run_date, current_status, last_updated_at AS effective_start_date,
    (lead(run_date) OVER (PARTITION BY request_id ORDER BY run_date))::TIMESTAMP AS effective_end_date,
    effective_end_date IS NULL AS is_current
FROM versions"""

SILVER_EVENT_TIME_HISTORY = event_time_history_sql(CLEAN_BRONZE)

SILVER_REPAIR_HISTORY = """
WITH kept AS (
    FROM requests_scd WINDOW w AS (PARTITION BY request_id ORDER BY _cleaned_at)
    QUALIFY row_number() OVER w = 1 OR lag(current_status) OVER w IS DISTINCT FROM current_status
)
SELECT * REPLACE (
    lead(coalesce(effective_start_date, _cleaned_at)) OVER w AS effective_end_date,
    lead(_cleaned_at) OVER w IS NULL AS is_current
) FROM kept WINDOW w AS (PARTITION BY request_id ORDER BY _cleaned_at)"""

SILVER_CLOSE_DELETED = f"""
SELECT * EXCLUDE (ends) REPLACE (
    CASE WHEN ends THEN {FIRST_CLOCK} ELSE effective_end_date END AS effective_end_date,
    is_current AND NOT ends AS is_current
) FROM (
    SELECT *, is_current AND NOT EXISTS (FROM request_tracking t WHERE trim(t.request_id, ' ') = s.request_id) AS ends
    FROM requests_scd s
)"""

SILVER_ROLLBACK = """
SELECT * EXCLUDE (was_open) REPLACE (
    CASE WHEN NOT was_open THEN effective_end_date END AS effective_end_date, was_open AS is_current
) FROM (
    SELECT *, is_current OR coalesce(effective_end_date >= TIMESTAMP '2025-03-15', false) AS was_open
    FROM requests_scd WHERE _cleaned_at < TIMESTAMP '2025-03-15'
)"""

SILVER_CHANGE_FEED = f"""
WITH earlier AS ({_current_before_sql("2025-03-01")}), later AS ({_current_before_sql("2025-04-01")}),
    changes AS (
        SELECT request_id, max(moment) AS changed_at FROM (
            SELECT request_id, effective_end_date AS moment FROM (FROM earlier EXCEPT FROM later)
            UNION ALL SELECT request_id, _cleaned_at FROM (FROM later EXCEPT FROM earlier)
        ) GROUP BY request_id
    )
SELECT request_id,
    CASE WHEN old._cleaned_at IS NULL THEN 'insert' WHEN new._cleaned_at IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    changed_at, old.current_status AS previous_status, new.current_status, new.owner_email, new.department
FROM changes
LEFT JOIN (SELECT DISTINCT ON (request_id) * FROM earlier ORDER BY _cleaned_at DESC) old USING (request_id)
LEFT JOIN (SELECT DISTINCT ON (request_id) * FROM later ORDER BY _cleaned_at DESC) new USING (request_id)"""

LATEST_STATE_UPSERT = f"""
WITH stored AS (
    SELECT {", ".join(CLEAN_COLUMNS)} FROM requests_scd
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY _cleaned_at DESC) = 1
), written AS (
    SELECT n.*, CASE WHEN s.request_id IS NULL THEN 'inserted' ELSE 'updated' END AS last_action
    FROM {latest_requests_sql("raw_requests")} n LEFT JOIN stored s ON n.request_id = s.request_id
    WHERE s.request_id IS NULL OR n.last_updated_at > coalesce(s.last_updated_at, TIMESTAMP '-infinity')
)
FROM written UNION ALL SELECT stored.*, 'kept' FROM stored ANTI JOIN written USING (request_id)"""

GOLD_REQUESTS_BY_STATUS = _by_status_sql(_CURRENT)

GOLD_REQUESTS_BY_DEPARTMENT = _by_department_sql(_CURRENT)

GOLD_REQUESTS_BY_LOCATION = _by_location_sql(_CURRENT)

GOLD_OWNER_WORKLOAD = _owner_workload_sql(_CURRENT)

GOLD_REQUESTS_CUBE = f"""
SELECT grouping(department, location, current_status)::INT AS level, department, location, current_status,
    count(*) AS total_requests, count(DISTINCT request_id) AS unique_requests, count(DISTINCT owner_email) AS owners
FROM {_CURRENT} GROUP BY CUBE (department, location, current_status) HAVING count(*) > 0"""

GOLD_REFRESH_ALL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS group_rows, coalesce(sum(g.total_requests), 0)::BIGINT
        AS total_requests, coalesce(max(g.total_requests), 0) AS largest_group, 0::BIGINT AS stale_rows
    FROM ({sql}) g"""
    for name, sql in {
        "requests_by_status": GOLD_REQUESTS_BY_STATUS,
        "requests_by_department": GOLD_REQUESTS_BY_DEPARTMENT,
        "requests_by_location": GOLD_REQUESTS_BY_LOCATION,
        "owner_workload": GOLD_OWNER_WORKLOAD,
    }.items()
)

GOLD_INCREMENTAL_UPDATE = f"""
WITH changed AS (
    FROM requests_scd WHERE is_current <> coalesce(_cleaned_at < TIMESTAMP '2025-03-25'
        AND (is_current OR effective_end_date >= TIMESTAMP '2025-03-25'), false)
)
SELECT * REPLACE (CASE WHEN EXISTS (
    FROM changed c
    WHERE (c.location IS NOT DISTINCT FROM g.location) AND (c.current_status IS NOT DISTINCT FROM g.current_status)
) THEN {FIRST_CLOCK} ELSE TIMESTAMP '2025-03-25' END AS _updated_at)
FROM ({GOLD_REQUESTS_BY_LOCATION}) g"""

GOLD_STAR_SCHEMA = """
SELECT request_id, _cleaned_at, order_type, current_status, effective_start_date, effective_end_date, is_current,
    owner_name, owner_email, requested_by_name, department, location
FROM requests_scd"""

MEDALLION_FIRST_RUN = _by_department_sql(latest_requests_sql(PARSED_LANDED))

_ALL_BRONZE = f"(FROM raw_requests UNION ALL BY NAME {BRONZE_INGEST})"
_DAILY_SILVER = scd2_merge_sql(
    "requests_scd",
    latest_requests_sql(_ALL_BRONZE, "_ingested_at"),
    FIRST_CLOCK,
    equals="=",
)
MEDALLION_DAILY_RUN = _owner_workload_sql(f"(FROM {_DAILY_SILVER} WHERE is_current)")

MEDALLION_RUN_REPORT = f"""
FROM (
    SELECT count(*) AS bronze_rows, count(*) - count(last_updated_at) AS null_last_updated_at,
        count(DISTINCT (request_id, last_updated_at)) FILTER (request_id IS NOT NULL) AS cleaned_rows,
        count(DISTINCT trim(request_id, ' ')) AS latest_rows
    FROM {_ALL_BRONZE}
) POSITIONAL JOIN (
    SELECT count(*) AS silver_rows, count(*) FILTER (is_current) AS current_rows,
        count(*) FILTER (NOT is_current) AS history_rows, current_rows AS gold_input_rows
    FROM {_DAILY_SILVER}
)"""

_LATE_MARCH = f"({_current_before_sql('2025-03-25')})"
MEDALLION_CONSISTENCY_CHECK = f"""
SELECT 'missing_from_silver' AS check_name, count(DISTINCT request_id) AS violations
FROM {CLEAN_BRONZE} ANTI JOIN requests_scd USING (request_id)
UNION ALL SELECT 'no_current_version', count(DISTINCT request_id)
FROM requests_scd ANTI JOIN {_CURRENT} USING (request_id)
UNION ALL SELECT 'several_current_versions', count(*)
FROM (SELECT request_id FROM {_CURRENT} GROUP BY request_id HAVING count(*) > 1)
UNION ALL SELECT 'outdated_status', count(DISTINCT request_id)
FROM {_CURRENT} s JOIN {LATEST_BRONZE} b USING (request_id) WHERE s.current_status IS DISTINCT FROM b.current_status
""" + "".join(
    f""" UNION ALL SELECT 'outdated_{name}', count(*) FROM (
        (({build_sql(_CURRENT)}) EXCEPT ({build_sql(_LATE_MARCH)}))
        UNION ALL (({build_sql(_LATE_MARCH)}) EXCEPT ({build_sql(_CURRENT)})))"""
    for name, build_sql in {
        "requests_by_status": _by_status_sql,
        "requests_by_department": _by_department_sql,
        "requests_by_location": _by_location_sql,
        "owner_workload": _owner_workload_sql,
    }.items()
)

SOURCE_TO_GOLD_RUN = _by_location_sql(
    latest_requests_sql(parse_landed_sql("request_tracking"))
)

MEDALLION_ERASE_DELETED = """
    WITH ids AS (
        SELECT trim(request_id, ' ') AS request_id, 'bronze' AS origin FROM raw_requests
        UNION ALL SELECT trim(request_id, ' '), 'silver' FROM requests_scd
        UNION ALL SELECT trim(request_id, ' '), 'landed' FROM landed_requests
        UNION ALL SELECT trim(request_id, ' '), 'source' FROM request_tracking),
    counts AS (
        SELECT request_id, count(*) FILTER (origin = 'bronze') AS bronze, count(*) FILTER (origin = 'silver') AS silver,
            count(*) FILTER (origin = 'landed') AS landed,
            bronze + silver > 0 AND NOT bool_or(origin = 'source') AS erased
        FROM ids WHERE request_id IS NOT NULL GROUP BY request_id)
    SELECT request_id, erased, if(erased, bronze + silver, 0) AS removed_rows, if(erased, landed, 0) AS withheld_rows,
        if(erased, 0, bronze + landed) AS bronze_rows, if(erased, 0, silver) AS silver_rows
    FROM counts WHERE bronze + silver + landed > 0"""
