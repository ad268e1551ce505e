"""DuckDB SQL reference queries for the maintenance jobs."""

from sessionweave.operators.sql import (
    COMPLETE_LOGS,
    IS_MARKED,
    IS_USER,
    LOG_COLUMNS_SQL,
    SESSION_ID,
    day,
    build_enrichment_sql,
    build_session_start_sql,
    with_history,
)

_STORED = f"SELECT {LOG_COLUMNS_SQL}, session_id AS old_session_id, 'update' AS action FROM session_logs"

STORE_REPAIR = f"""
SELECT {LOG_COLUMNS_SQL}, old_session_id, {SESSION_ID} AS session_id FROM {build_session_start_sql(f"({_STORED})")}
WHERE old_session_id IS DISTINCT FROM session_id
"""

_WITHOUT_RECENT_IDS = f"""(
    SELECT *, CASE WHEN {day()} < DATE '2021-04-08' THEN old_session_id END AS session_id FROM ({_STORED})
    WHERE old_session_id IS NOT NULL OR {day()} >= DATE '2021-04-08')"""
RECENT_DAYS_REPAIR = f"""
SELECT {LOG_COLUMNS_SQL}, old_session_id, session_id FROM {build_enrichment_sql(_WITHOUT_RECENT_IDS, sets_clock=f"kind = 0 OR {IS_USER}")}
WHERE old_session_id IS DISTINCT FROM session_id
"""

_MERGED = f"""(
    {_STORED} SEMI JOIN {COMPLETE_LOGS} USING (device_id, product)
    UNION ALL SELECT {LOG_COLUMNS_SQL}, NULL, 'insert' FROM {COMPLETE_LOGS})"""
LATE_DATA_RELABEL_MERGE = f"""
SELECT {LOG_COLUMNS_SQL}, old_session_id, {SESSION_ID} AS session_id, action FROM {build_session_start_sql(_MERGED)}
WHERE old_session_id IS DISTINCT FROM session_id
"""

_MISSING = f"(SELECT {LOG_COLUMNS_SQL} FROM raw_logs EXCEPT SELECT {LOG_COLUMNS_SQL} FROM session_logs)"
INSERT_ONLY_MERGE = f"""
SELECT {LOG_COLUMNS_SQL}, session_id FROM {build_enrichment_sql(with_history(_MISSING, "session_logs WHERE session_id IS NOT NULL"))}
"""

STORE_DEDUP = f"""
SELECT {LOG_COLUMNS_SQL}, coalesce(max(nullif(session_id, 'n/a')), max(session_id)) AS session_id,
       count(*) AS n_copies, count(DISTINCT session_id) AS n_labels
FROM session_logs GROUP BY {LOG_COLUMNS_SQL}
"""

STORE_RETENTION = f"""
SELECT *, if(session_id <> 'n/a', max({day()}) OVER (PARTITION BY device_id, product, session_id), {day()})
              < DATE '2021-04-08' AS archived
FROM session_logs
"""

WITHDRAW_DELIVERY = f"""
WITH withdrawn AS (
    SELECT {LOG_COLUMNS_SQL} FROM raw_logs WHERE arrival_date = DATE '2021-04-14' AND ends_with(file_path, '.csv') AND {IS_MARKED}),
affected AS (FROM session_logs SEMI JOIN withdrawn USING ({LOG_COLUMNS_SQL})),
remaining AS (SELECT {LOG_COLUMNS_SQL} FROM session_logs SEMI JOIN affected USING (device_id, product) EXCEPT ALL FROM withdrawn)
SELECT {LOG_COLUMNS_SQL}, {SESSION_ID} AS session_id FROM {build_session_start_sql("remaining")}
UNION ALL FROM session_logs ANTI JOIN affected USING (device_id, product)
"""

SESSION_TABLE_UPSERT = f"""
SELECT device_id, product, session_id, min(timestamp) AS first_ms, max(timestamp) AS last_ms, count(*) AS n_rows,
       count(*) FILTER (is_new) AS new_rows,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS action
FROM (SELECT {LOG_COLUMNS_SQL}, session_id, false AS is_new FROM session_logs
      UNION ALL SELECT {LOG_COLUMNS_SQL}, session_id, true FROM {build_enrichment_sql(with_history("raw_logs", "session_logs"))})
WHERE session_id <> 'n/a' GROUP BY device_id, product, session_id
"""

SESSION_FRAGMENT_STITCHING = f"""
WITH RECURSIVE fragments AS (
    SELECT device_id, product, session_id, min(timestamp) AS first_ms
    FROM session_logs WHERE session_id <> 'n/a' GROUP BY ALL),
neighbours AS (
    SELECT DISTINCT device_id, product, session_id AS one, lag(session_id) OVER w AS other
    FROM session_logs WHERE session_id <> 'n/a' AND {IS_USER}
    WINDOW w AS (PARTITION BY device_id, product ORDER BY timestamp, session_id)
    QUALIFY timestamp - lag(timestamp) OVER w <= 300000),
touching AS (FROM neighbours UNION SELECT device_id, product, other, one FROM neighbours),
linked AS (
    SELECT device_id, product, session_id, session_id AS member FROM fragments
    UNION
    SELECT device_id, product, session_id, other FROM linked JOIN touching USING (device_id, product)
    WHERE one = member)
SELECT device_id, product, l.session_id, first(member ORDER BY first_ms, member) AS stitched_id,
       count(*) AS n_fragments
FROM linked l JOIN fragments f USING (device_id, product) WHERE f.session_id = member
GROUP BY ALL HAVING count(*) > 1
"""
