"""DuckDB reference queries for the expected final output of the streaming jobs."""

from sessionweave.operators.sql import (
    COMPLETE_LOGS,
    IS_COMPLETE,
    IS_USER,
    LOG_COLUMNS_SQL,
    SESSION_ID,
    day,
    build_session_start_sql,
    sessions,
)

_LAG = f"arrival_date - {day()}"
_ACCEPTED = f"(FROM {COMPLETE_LOGS} WHERE {_LAG} BETWEEN 0 AND 5)"

STREAM_FILE_INGEST = f"""
SELECT arrival_date, CASE WHEN NOT ({IS_COMPLETE}) THEN 'invalid' WHEN {_LAG} < 0 THEN 'future'
                          WHEN {_LAG} > 5 THEN 'too_late' ELSE 'accepted' END AS route,
       count(*) AS n_rows, count(DISTINCT device_id) AS n_devices
FROM raw_logs WHERE ends_with(file_path, '.csv') GROUP BY ALL
"""

STREAM_SESSION_ENRICHMENT = f"SELECT {LOG_COLUMNS_SQL}, {SESSION_ID} AS session_id FROM {build_session_start_sql(_ACCEPTED)}"

STREAM_CLOSED_SESSIONS = f"""
SELECT device_id, product, start_ms, {SESSION_ID} AS session_id, last_user_ms, n_rows, n_user_events
FROM {sessions(_ACCEPTED)} WHERE last_user_ms + 300000 < (SELECT epoch_ms(max(arrival_date) - 5) FROM {_ACCEPTED})
"""

STREAM_LATEST_SESSION_UPSERT = f"""
SELECT device_id, product, start_ms, {SESSION_ID} AS session_id, last_user_ms, n_user_events
FROM {sessions(_ACCEPTED)} QUALIFY start_ms = max(start_ms) OVER (PARTITION BY device_id, product)
"""

STREAM_REDELIVERY_DEDUP = f"SELECT {LOG_COLUMNS_SQL}, min(arrival_date) AS arrival_date FROM {_ACCEPTED} GROUP BY {LOG_COLUMNS_SQL}"

STREAM_ACTIVITY_WINDOWS = f"""
SELECT product, timestamp - (timestamp % 300000 + 300000) % 300000 AS window_start_ms,
       count(*) FILTER ({IS_USER}) AS user_events, count(*) FILTER (NOT {IS_USER}) AS technical_events,
       count(*) FILTER ({_LAG} >= 2) AS late_rows
FROM {_ACCEPTED} GROUP BY ALL
"""
