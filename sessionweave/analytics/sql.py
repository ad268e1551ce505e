"""Reference implementations of the session reports in DuckDB SQL."""

from sessionweave.operators.sql import (
    COMPLETE_LOGS,
    IS_USER,
    LOG_COLUMNS_SQL,
    SESSION_ID,
    day,
    build_session_start_sql,
    sessions,
)

_SESSIONIZED_ROWS = build_session_start_sql(COMPLETE_LOGS)
_SESSIONS = sessions(COMPLETE_LOGS)

SESSION_SUMMARY = f"""
SELECT device_id, product, start_ms, {SESSION_ID} AS session_id, max(timestamp) AS end_ms, count(*) AS n_rows,
       count(*) FILTER ({IS_USER}) AS n_user_events, count(DISTINCT arrival_date) AS n_arrival_days,
       row_number() OVER w AS session_no, start_ms - lag(max(timestamp)) OVER w AS idle_before_ms
FROM {_SESSIONIZED_ROWS} WHERE start_ms IS NOT NULL GROUP BY device_id, product, start_ms
WINDOW w AS (PARTITION BY device_id, product ORDER BY start_ms)
"""

PRODUCT_DAILY_ROLLUP = f"""
SELECT session_date, product, count(*) AS n_sessions, count(DISTINCT device_id) AS n_devices,
       sum(n_rows)::BIGINT AS n_rows, avg(end_ms - start_ms) AS mean_duration_ms,
       avg((n_user_events = 1)::INT) AS bounce_share
FROM (SELECT *, {day("start_ms")} AS session_date FROM {_SESSIONS})
GROUP BY CUBE (session_date, product) HAVING count(*) > 0
"""

SESSION_DURATION_PERCENTILES = f"""
SELECT product, n_sessions, durations[(50 * n_sessions + 99) // 100] AS p50_ms,
       durations[(90 * n_sessions + 99) // 100] AS p90_ms, durations[(99 * n_sessions + 99) // 100] AS p99_ms,
       durations[n_sessions] AS max_ms
FROM (SELECT product, count(*) AS n_sessions, list_sort(list(end_ms - start_ms)) AS durations
      FROM {_SESSIONS} GROUP BY product)
"""

SESSION_SETTLING_CURVE = f"""
WITH delays AS (
    SELECT product, min(arrival_date) FILTER ({IS_USER} AND timestamp = start_ms) - {day("start_ms")} AS named_after,
           max(arrival_date) - {day("start_ms")} AS complete_after, unnest([1, 2, 3, 4, 5, 6]) AS wait_days
    FROM {_SESSIONIZED_ROWS} WHERE (SELECT max(arrival_date) FROM {COMPLETE_LOGS}) - {day("start_ms")} >= 6
    GROUP BY device_id, product, start_ms)
SELECT product, wait_days, count(*) AS n_sessions, avg((named_after <= wait_days)::INT) AS named_share,
       avg((complete_after <= wait_days)::INT) AS complete_share
FROM delays GROUP BY ALL
"""

_RAW_AND_STORED = f"(SELECT {LOG_COLUMNS_SQL} FROM {COMPLETE_LOGS} UNION ALL SELECT {LOG_COLUMNS_SQL} FROM session_logs)"
RETENTION_COHORTS = f"""
WITH active AS (
    SELECT device_id, product, {day("start_ms")} AS active_date,
           min({day("start_ms")}) OVER (PARTITION BY device_id, product) AS cohort_date
    FROM {sessions(_RAW_AND_STORED)}),
counts AS (
    SELECT product, cohort_date, (active_date - cohort_date)::INT AS day_offset, count(DISTINCT device_id) AS n_devices
    FROM active GROUP BY ALL)
SELECT c.*, c.n_devices / base.n_devices AS retention
FROM counts c JOIN counts base USING (product, cohort_date) WHERE base.day_offset = 0
"""

GAP_SENSITIVITY = " UNION ALL ".join(f"""
    SELECT {minutes} AS gap_minutes, product, count(start_ms) AS n_sessions,
           sum(if(start_ms IS NULL, n_rows, 0))::BIGINT AS outside_rows, coalesce(sum(active), 0)::BIGINT AS active_ms
    FROM (SELECT device_id, product, start_ms, count(*) AS n_rows,
                 max(timestamp - start_ms) FILTER ({IS_USER}) AS active
          FROM {build_session_start_sql(COMPLETE_LOGS, minutes * 60_000)} GROUP BY ALL)
    GROUP BY product""" for minutes in (1, 2, 5, 10, 30, 60))

OUTSIDE_SESSION_EVENTS = f"""
WITH placed AS (
    SELECT product, event, CASE
        WHEN start_ms IS NOT NULL THEN 'inside'
        WHEN min(start_ms) OVER (w ORDER BY timestamp DESC) - timestamp <= 300000 THEN 'lead_in'
        WHEN count(start_ms) OVER w = 0 THEN 'sessionless' ELSE 'idle' END AS place
    FROM {_SESSIONIZED_ROWS} WINDOW w AS (PARTITION BY device_id, product))
SELECT product, event, count(*) AS n_rows, count(*) FILTER (place = 'inside') AS inside_rows,
       count(*) FILTER (place = 'lead_in') AS lead_in_rows,
       count(*) FILTER (place = 'sessionless') AS sessionless_rows, count(*) FILTER (place = 'idle') AS idle_rows
FROM placed WHERE NOT {IS_USER} GROUP BY ALL
"""

EVENT_TRANSITIONS = f"""
WITH pairs AS (
    SELECT product, lag(event) OVER w AS from_event, event AS to_event, timestamp - lag(timestamp) OVER w AS pause_ms
    FROM {_SESSIONIZED_ROWS} WHERE start_ms IS NOT NULL
    WINDOW w AS (PARTITION BY device_id, product, start_ms ORDER BY timestamp, event))
SELECT product, from_event, to_event, count(*) AS n_transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY product, from_event) AS share, avg(pause_ms) AS mean_pause_ms
FROM pairs WHERE from_event IS NOT NULL GROUP BY product, from_event, to_event
"""

SESSION_FUNNEL = f"""
WITH timelines AS (
    SELECT device_id, product, start_ms, list({{'ms': timestamp, 'event': event}}) AS events
    FROM {_SESSIONIZED_ROWS} WHERE start_ms IS NOT NULL GROUP BY ALL),
step_a AS (SELECT *, list_min([e.ms FOR e IN events IF e.event = 'a']) AS a_ms FROM timelines),
step_b AS (SELECT *, list_min([e.ms FOR e IN events IF e.event = 'b' AND e.ms > a_ms]) AS b_ms FROM step_a),
step_c AS (SELECT *, list_min([e.ms FOR e IN events IF e.event = 'c' AND e.ms > b_ms]) AS c_ms FROM step_b)
SELECT product, count(*) AS n_sessions, count(a_ms) AS reached_a, count(b_ms) AS reached_b, count(c_ms) AS reached_c,
       avg(c_ms - a_ms) AS mean_completion_ms
FROM step_c GROUP BY product
"""

TOP_SESSION_PATHS = f"""
WITH steps AS (
    SELECT * FROM {_SESSIONIZED_ROWS} WHERE {IS_USER}
    QUALIFY event IS DISTINCT FROM lag(event)
        OVER (PARTITION BY device_id, product, start_ms ORDER BY timestamp, event)),
paths AS (
    SELECT product, string_agg(event, '>' ORDER BY timestamp, event) AS path
    FROM steps GROUP BY device_id, product, start_ms)
SELECT product, (row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, path))::INT AS position,
       path, count(*) AS n_sessions
FROM paths GROUP BY product, path QUALIFY position <= 10
"""

PEAK_CONCURRENT_SESSIONS = f"""
WITH session_days AS (
    SELECT product, start_ms, last_user_ms + 300000 AS until_ms,
           unnest(generate_series({day("start_ms")}, {day("last_user_ms + 300000")}, INTERVAL 1 DAY)) AS midnight
    FROM {_SESSIONS}),
openings AS (SELECT DISTINCT product, midnight, greatest(start_ms, epoch_ms(midnight)) AS at_ms FROM session_days),
levels AS (
    SELECT product, midnight, at_ms, count(*) AS n_sessions,
           count(*) FILTER (at_ms BETWEEN start_ms AND until_ms) AS n_open
    FROM openings JOIN session_days USING (product, midnight) GROUP BY ALL)
SELECT product, midnight::DATE AS open_date, n_sessions, n_open AS peak_sessions, at_ms AS peak_ms
FROM levels QUALIFY row_number() OVER (PARTITION BY product, midnight ORDER BY n_open DESC, at_ms) = 1
"""

CROSS_PRODUCT_OVERLAP = f"""
WITH spans AS {_SESSIONS}
SELECT a.product AS product_a, b.product AS product_b, count(*) AS n_overlaps,
       count(DISTINCT a.device_id) AS n_devices,
       sum(least(a.last_user_ms, b.last_user_ms) - greatest(a.start_ms, b.start_ms))::BIGINT AS overlap_ms
FROM spans a JOIN spans b ON a.device_id = b.device_id AND a.product < b.product
 AND a.start_ms <= b.last_user_ms AND b.start_ms <= a.last_user_ms
GROUP BY ALL
"""

_PRODUCT_AGNOSTIC_ROWS = f"""(
    SELECT device_id, timestamp, event, '' AS product, product AS used, start_ms AS session_ms
    FROM {_SESSIONIZED_ROWS} WHERE {IS_USER})"""
CROSS_PRODUCT_VISITS = f"""
SELECT device_id, start_ms, max(timestamp) AS last_user_ms, count(DISTINCT (used, session_ms)) AS n_sessions,
       count(DISTINCT used) AS n_products, first(used ORDER BY timestamp, used) AS entry_product
FROM {build_session_start_sql(_PRODUCT_AGNOSTIC_ROWS)} GROUP BY ALL
"""
