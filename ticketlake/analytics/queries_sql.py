"""DuckDB SQL reference queries for the exact (non-approximate) reports."""

from ticketlake.operators.cleaning_sql import CLEAN_BRONZE, CURRENT_SILVER, descending


def _versions_as_of_sql(timestamps: str) -> str:
    return f"""(
    FROM requests_scd JOIN (SELECT unnest({timestamps}) AS as_of)
        ON effective_start_date <= as_of AND coalesce(effective_end_date, TIMESTAMP 'infinity') > as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, request_id ORDER BY _cleaned_at DESC) = 1)"""


def _working_seconds_sql(start: str, end: str) -> str:
    return f"""list_sum([
        greatest(0, date_diff('second', greatest({start}, d + INTERVAL 8 HOUR), least({end}, d + INTERVAL 18 HOUR)))
            * (isodow(d) <= 5 AND NOT list_contains(days_off, d::DATE))::INT
        FOR d IN generate_series(date_trunc('day', {start}), {end}, INTERVAL 1 DAY)])"""


_IN_ORDER = (
    "WINDOW w AS (PARTITION BY request_id ORDER BY last_updated_at, current_status)"
)

_UPDATES = f"""(
    SELECT *, lag(current_status) OVER w AS status_before FROM (
        SELECT DISTINCT request_id, last_updated_at, current_status FROM {CLEAN_BRONZE}
        WHERE last_updated_at IS NOT NULL AND current_status IS NOT NULL
    ) {_IN_ORDER})"""

_MOVES = f"""(
    SELECT request_id, current_status AS from_status, lead(current_status) OVER w AS to_status,
        epoch(lead(last_updated_at) OVER w - last_updated_at) AS stay_seconds
    FROM {_UPDATES} WHERE status_before IS DISTINCT FROM current_status {_IN_ORDER} QUALIFY to_status IS NOT NULL)"""

_HANDOFFS = f"""(
    SELECT *, lag(to_owner) OVER (PARTITION BY request_id ORDER BY last_updated_at) AS from_owner FROM (
        SELECT request_id, last_updated_at, max(owner_email) AS to_owner FROM {CLEAN_BRONZE}
        WHERE request_id <> '' AND owner_email <> '' AND last_updated_at IS NOT NULL GROUP BY ALL
    ) QUALIFY from_owner <> to_owner)"""

_COMPLETIONS = f"""(
    SELECT request_id, department, request_created_at AS created_at, last_updated_at AS completed_at,
        date_trunc('month', last_updated_at)::DATE AS completed_month, trim(order_type, ' ') AS kind,
        ARRAY(SELECT holiday_date FROM location_holidays h WHERE h.location = b.location AND holiday_date IS NOT NULL)
            AS days_off
    FROM {CLEAN_BRONZE} b WHERE current_status = 'COMPLETED' AND last_updated_at >= request_created_at
    QUALIFY row_number() OVER (PARTITION BY request_id
        ORDER BY last_updated_at, {descending("request_created_at", "department", "order_type", "location")}) = 1)"""

_MENTIONS = f"""(
    SELECT request_id AS here, last_updated_at,
        unnest(regexp_extract_all(latest_comment, '(?i:duplicate of )(REQ[0-9]+)', 1)) AS there
    FROM {CLEAN_BRONZE} WHERE request_id <> '')"""

REQUESTS_AS_OF = f"""
SELECT as_of, request_id, current_status, owner_email, department, effective_start_date
FROM {_versions_as_of_sql("[TIMESTAMP '2025-02-01', TIMESTAMP '2025-03-01', TIMESTAMP '2025-04-01']")}"""

DAILY_BACKLOG = f"""
SELECT as_of::DATE AS snapshot_date, department, current_status, count(*) AS total_requests
FROM {_versions_as_of_sql("generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-04-01', INTERVAL 1 DAY)")} GROUP BY ALL"""

PENDING_REQUEST_AGEING = f"""
SELECT department,
    CASE WHEN days_old BETWEEN 0 AND 2 THEN '0-2' WHEN days_old BETWEEN 3 AND 7 THEN '3-7'
        WHEN days_old BETWEEN 8 AND 30 THEN '8-30' WHEN days_old >= 31 THEN '31+' ELSE 'unknown' END AS age_band,
    count(*) AS pending_requests, count(*) FILTER (coalesce(owner_email, '') = '') AS unassigned_requests,
    min(request_created_at) AS oldest_created_at
FROM (SELECT *, DATE '2025-04-01' - request_created_at::DATE AS days_old FROM {CURRENT_SILVER})
WHERE current_status = 'PENDING' GROUP BY ALL"""

TOP_OWNERS_PER_DEPARTMENT = f"""
SELECT department,
    (row_number() OVER (PARTITION BY department ORDER BY pending_requests DESC, owner_email))::INT AS owner_rank,
    owner_email, pending_requests, pending_requests / backlog AS backlog_share
FROM (
    SELECT department, owner_email, count(*) AS pending_requests,
        sum(count(*)) OVER (PARTITION BY department) AS backlog
    FROM {CURRENT_SILVER} WHERE current_status = 'PENDING' GROUP BY department, owner_email
) WHERE owner_email <> '' QUALIFY owner_rank <= 3"""

STATUS_TRANSITIONS = f"""
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT request_id) AS requests,
    avg(stay_seconds) AS mean_seconds, max(stay_seconds) AS max_seconds
FROM {_MOVES} GROUP BY ALL"""

REQUEST_MILESTONES = f"""
WITH waits AS (
    SELECT request_id, count(*) AS moves, sum(stay_seconds) FILTER (from_status = 'PENDING') AS pending,
        sum(stay_seconds) FILTER (from_status = 'ON HOLD') AS held
    FROM {_MOVES} GROUP BY request_id
)
SELECT request_id, min(last_updated_at) AS first_seen_at,
    min(last_updated_at) FILTER (current_status <> 'PENDING') AS first_response_at,
    min(last_updated_at) FILTER (current_status IN ('COMPLETED', 'FAILED')) AS first_finished_at,
    coalesce(moves, 0) AS status_changes, coalesce(pending, 0) / 3600 AS hours_pending,
    coalesce(held, 0) / 3600 AS hours_on_hold
FROM {_UPDATES} LEFT JOIN waits USING (request_id) GROUP BY request_id, moves, pending, held"""

STATUS_PATH_VARIANTS = f"""
WITH taken AS (
    SELECT request_id, list(current_status ORDER BY last_updated_at, current_status) AS path,
        epoch(max(last_updated_at) - min(last_updated_at)) / 3600 AS duration
    FROM {_UPDATES} WHERE status_before IS DISTINCT FROM current_status GROUP BY request_id
), paths AS (
    SELECT path, min(request_id) AS path_id, count(*) AS requests, avg(duration) AS mean_hours FROM taken GROUP BY path
)
SELECT path_id, generate_subscripts(path, 1) AS step_no, unnest(path) AS current_status, len(path) AS steps,
    requests, mean_hours
FROM paths"""

RESOLUTION_TIMES = f"""
SELECT department, completed_month, count(*) AS requests, avg(duration) AS mean_hours,
    list_sort(list(duration))[(count(*) + 1) // 2] AS median_hours,
    list_sort(list(duration))[(9 * count(*) + 9) // 10] AS p90_hours
FROM (SELECT *, epoch(completed_at - created_at) / 3600 AS duration FROM {_COMPLETIONS})
GROUP BY department, completed_month"""

SERVICE_TARGET_ATTAINMENT = f"""
WITH holds AS (
    SELECT request_id, last_updated_at AS since, lead(last_updated_at) OVER w AS ended
    FROM {_UPDATES} {_IN_ORDER} QUALIFY current_status = 'ON HOLD'
), held AS (
    SELECT request_id, sum({_working_seconds_sql("greatest(since, created_at)", "least(ended, completed_at)")}) AS held
    FROM holds JOIN {_COMPLETIONS} USING (request_id) GROUP BY request_id
), timed AS (
    SELECT *, {_working_seconds_sql("created_at", "completed_at")} - coalesce(held, 0) AS worked
    FROM {_COMPLETIONS} LEFT JOIN held USING (request_id) LEFT JOIN service_targets ON order_type = kind
)
SELECT department, completed_month, count(*) AS requests, count(target_hours) AS with_target,
    count(*) FILTER (worked <= target_hours * 3600) AS within_target,
    avg(worked) / 3600 AS mean_working_hours, avg(coalesce(held, 0)) / 3600 AS mean_hold_hours
FROM timed GROUP BY department, completed_month"""

REQUEST_SURVIVAL_CURVES = f"""
WITH requests AS (
    SELECT min(nullif(department, '')) AS department, min(request_created_at)::DATE AS created_on,
        (min(last_updated_at) FILTER (current_status IN ('COMPLETED', 'FAILED', 'CANCELLED')))::DATE AS closed_on
    FROM {CLEAN_BRONZE} GROUP BY request_id
), observed AS (
    SELECT *, greatest((SELECT min(_ingested_at)::DATE FROM raw_requests) - created_on, 0) AS first_age,
        coalesce(closed_on, (SELECT max(_ingested_at)::DATE FROM raw_requests)) - created_on AS last_age
    FROM requests WHERE first_age <= last_age
), ages AS (
    SELECT department, last_age::INT AS age_days, count(*) AS closed
    FROM observed WHERE closed_on IS NOT NULL GROUP BY ALL
), risks AS (
    SELECT department, age_days, (
        SELECT count(*) FROM observed o
        WHERE (o.department IS NOT DISTINCT FROM ages.department) AND age_days BETWEEN first_age AND last_age
    ) AS at_risk, closed FROM ages
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY department ORDER BY age_days) AS open_share FROM risks"""

REPEAT_REQUEST_RATES = f"""
WITH requests AS (
    SELECT * REPLACE (trim(requested_by_name, ' ') AS requested_by_name, trim(order_type, ' ') AS order_type)
    FROM {CURRENT_SILVER} WHERE request_created_at IS NOT NULL
), judged AS (
    SELECT *, EXISTS (
        FROM requests e
        WHERE e.requested_by_name = r.requested_by_name AND e.order_type = r.order_type
            AND e.current_status = 'COMPLETED' AND e.effective_start_date >= e.request_created_at
            AND e.effective_start_date < r.request_created_at
            AND r.request_created_at <= e.effective_start_date + INTERVAL 7 DAY
    ) AS repeats FROM requests r WHERE requested_by_name <> '' AND order_type <> ''
)
SELECT order_type, date_trunc('week', request_created_at)::DATE AS week_start, count(*) AS requests,
    count(*) FILTER (repeats) AS repeat_requests
FROM judged GROUP BY ALL"""

REOPENED_REQUESTS = f"""
SELECT request_id, count(*) FILTER (reopens) AS reopenings,
    count(*) FILTER (reopens AND status_before = 'FAILED') AS after_failure,
    min(last_updated_at) FILTER (reopens) AS first_reopened_at,
    max(last_updated_at) FILTER (reopens) AS last_reopened_at,
    last(current_status ORDER BY last_updated_at, current_status) AS last_status
FROM (
    SELECT *, status_before IN ('COMPLETED', 'FAILED') AND current_status NOT IN ('COMPLETED', 'FAILED') AS reopens
    FROM {_UPDATES}
) GROUP BY request_id HAVING reopenings > 0"""

DAILY_INTAKE_AND_CLOSURE = f"""
WITH requests AS (
    SELECT min(request_created_at)::DATE AS raised_on,
        (min(last_updated_at) FILTER (current_status IN ('COMPLETED', 'FAILED')))::DATE AS finished_on
    FROM {CLEAN_BRONZE} GROUP BY request_id
), calendar AS (
    SELECT unnest(generate_series(
        min(least(raised_on, finished_on)), max(greatest(raised_on, finished_on)), INTERVAL 1 DAY
    ))::DATE AS activity_date FROM requests
), days AS (
    SELECT activity_date, (SELECT count(*) FROM requests WHERE raised_on = activity_date) AS raised,
        (SELECT count(*) FROM requests WHERE finished_on = activity_date) AS finished
    FROM calendar
)
SELECT *, (sum(raised) OVER w)::BIGINT AS raised_7d, (sum(finished) OVER w)::BIGINT AS finished_7d,
    (sum(raised - finished) OVER (ORDER BY activity_date))::BIGINT AS balance
FROM days WINDOW w AS (ORDER BY activity_date ROWS 6 PRECEDING)"""

STATUS_OUTCOME_PROBABILITY = f"""
WITH RECURSIVE kinds AS (
    SELECT request_id, min(nullif(trim(order_type, ' '), '')) AS order_type FROM {CLEAN_BRONZE} GROUP BY request_id
), exits AS MATERIALIZED (
    SELECT order_type, from_status, to_status,
        (sum(count(*)) OVER (PARTITION BY order_type, from_status))::BIGINT AS moves, count(*) AS taken
    FROM {_MOVES} JOIN kinds USING (request_id) WHERE from_status NOT IN ('COMPLETED', 'FAILED')
    GROUP BY order_type, from_status, to_status
), walks AS (
    SELECT order_type, from_status AS origin, moves, to_status AS reached, taken / moves AS chance, 1 AS steps
    FROM exits
    UNION ALL
    SELECT w.order_type, origin, w.moves, e.to_status, sum(chance * taken / e.moves), steps + 1
    FROM walks w JOIN exits e ON (e.order_type IS NOT DISTINCT FROM w.order_type) AND e.from_status = reached
    WHERE steps < 20 GROUP BY w.order_type, origin, w.moves, e.to_status, steps
)
SELECT order_type, origin AS current_status, moves,
    coalesce(sum(chance) FILTER (reached = 'COMPLETED'), 0) AS completed_probability,
    coalesce(sum(chance) FILTER (reached = 'FAILED'), 0) AS failed_probability
FROM walks GROUP BY ALL"""

OWNER_HANDOFFS = f"""
SELECT from_owner, to_owner, count(*) AS handoffs, count(DISTINCT request_id) AS requests,
    count(*) FILTER (next_owner = from_owner) AS handed_back, max(last_updated_at) AS last_handoff_at
FROM (SELECT *, lead(to_owner) OVER (PARTITION BY request_id ORDER BY last_updated_at) AS next_owner FROM {_HANDOFFS})
GROUP BY ALL"""

OWNER_HANDOFF_RANK = f"""
WITH RECURSIVE handoffs AS MATERIALIZED {_HANDOFFS}, owners AS MATERIALIZED (
    SELECT owner_email, count(*) FILTER (received) AS handoffs_in, count(*) FILTER (NOT received) AS handoffs_out,
        count(*) OVER () AS n
    FROM (
        SELECT to_owner AS owner_email, true AS received FROM handoffs UNION ALL SELECT from_owner, false FROM handoffs
    ) GROUP BY owner_email
), scores AS (
    SELECT *, 1 / n AS score, 0 AS iteration FROM owners
    UNION ALL
    SELECT s.owner_email, handoffs_in, handoffs_out, n, 0.15 / n
        + 0.85 * (coalesce(passed, 0) + sum(CASE WHEN handoffs_out = 0 THEN score ELSE 0 END) OVER () / n),
        iteration + 1
    FROM scores s LEFT JOIN (
        SELECT to_owner, sum(score / handoffs_out) AS passed FROM handoffs JOIN scores ON owner_email = from_owner
        GROUP BY to_owner
    ) ON to_owner = s.owner_email
    WHERE iteration < 20
)
SELECT owner_email, handoffs_in, handoffs_out, score FROM scores WHERE iteration = 20"""

OWNER_PEAK_LOAD = f"""
WITH holders AS (
    SELECT request_id, last_updated_at AS since,
        max(owner_email) FILTER (current_status NOT IN ('COMPLETED', 'FAILED', 'CANCELLED')) AS owner_email,
        lead(last_updated_at) OVER (PARTITION BY request_id ORDER BY last_updated_at) AS ended
    FROM {CLEAN_BRONZE} b
    WHERE request_id <> '' AND last_updated_at IS NOT NULL AND current_status IS NOT NULL
        AND (b.owner_email <> '' OR current_status IN ('COMPLETED', 'FAILED', 'CANCELLED'))
    GROUP BY request_id, last_updated_at
), changes AS (
    SELECT owner_email, unnest([since, ended]) AS moment, unnest([1, -1]) AS change FROM holders
), loads AS (
    SELECT owner_email, moment, (sum(sum(change)) OVER (PARTITION BY owner_email ORDER BY moment))::BIGINT AS held
    FROM changes WHERE owner_email IS NOT NULL AND moment IS NOT NULL
    GROUP BY owner_email, moment HAVING sum(change) <> 0
)
SELECT owner_email, max(held) AS peak_requests, last(moment ORDER BY held, moment) AS peak_at,
    last(held ORDER BY moment) AS open_requests
FROM loads GROUP BY owner_email"""

DUPLICATE_ORIGINAL_STATUSES = f"""
WITH marks AS (
    SELECT here, there, min(last_updated_at) AS marked_at FROM {_MENTIONS}
    WHERE here <> there AND last_updated_at IS NOT NULL GROUP BY ALL
)
SELECT here AS request_id, there AS original_id, marked_at, u.current_status AS original_status,
    u.last_updated_at AS original_updated_at
FROM marks LEFT JOIN {_UPDATES} u ON u.request_id = there AND u.last_updated_at <= marked_at
QUALIFY row_number() OVER (PARTITION BY here, there ORDER BY u.last_updated_at DESC, u.current_status DESC) = 1"""

DUPLICATE_REQUEST_GROUPS = f"""
WITH RECURSIVE mentions AS {_MENTIONS}, links AS MATERIALIZED (
    SELECT here, there FROM mentions WHERE here <> there UNION SELECT there, here FROM mentions WHERE here <> there
), reached AS (
    SELECT here AS request_id, here AS origin FROM links GROUP BY here HAVING here < min(there)
    UNION
    SELECT there, origin FROM reached JOIN links ON here = request_id WHERE origin < there
)
SELECT request_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY request_id"""
