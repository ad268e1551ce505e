"""Sessionization rules expressed in DuckDB SQL over a snapshot's tables.

Each package defines its reference queries in a ``sql`` module built from these fragments. The queries specify
expected results without regard for scalability, and the tests compare the Spark jobs against them.
"""

IS_USER = "event IN ('a', 'b', 'c')"
IS_COMPLETE = "device_id IS NOT NULL AND timestamp IS NOT NULL AND event IS NOT NULL AND product IS NOT NULL"
LOG_COLUMNS_SQL = "device_id, timestamp, event, product"
COMPLETE_LOGS = f"(SELECT * FROM raw_logs WHERE {IS_COMPLETE})"
SESSION_ID = "coalesce(device_id || '#' || product || '#' || start_ms, 'n/a')"
IS_MARKED = (
    "file_path || '.processed' IN (SELECT path FROM storage_listing WHERE NOT is_dir)"
)


def day(epoch_ms_expr: str = "timestamp") -> str:
    """Return a SQL expression that converts epoch milliseconds to a UTC date."""
    return f"CAST(epoch_ms({epoch_ms_expr}) AS DATE)"


def build_session_start_sql(logs_sql: str, gap_ms: int = 300_000) -> str:
    """Build a subquery that adds the session's ``start_ms`` to each row, or null if the row is in no session."""
    return f"""(
        WITH clocked AS (
            SELECT *, timestamp::HUGEINT - max(timestamp) FILTER ({IS_USER}) OVER (
                PARTITION BY device_id, product ORDER BY timestamp, NOT {IS_USER}
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) <= {gap_ms} AS alive
            FROM {logs_sql})
        SELECT * EXCLUDE (alive), CASE WHEN {IS_USER} OR alive THEN
            max(timestamp) FILTER ({IS_USER} AND alive IS NOT TRUE)
                OVER (PARTITION BY device_id, product ORDER BY timestamp) END AS start_ms
        FROM clocked)"""


def sessions(logs_sql: str, gap_ms: int = 300_000) -> str:
    """Build a subquery that aggregates ``logs_sql`` to one row per session."""
    return f"""(
        SELECT device_id, product, start_ms, max(timestamp) AS end_ms, count(*) AS n_rows,
               max(timestamp) FILTER ({IS_USER}) AS last_user_ms, count(*) FILTER ({IS_USER}) AS n_user_events
        FROM {build_session_start_sql(logs_sql, gap_ms)} WHERE start_ms IS NOT NULL GROUP BY ALL)"""


def with_history(raw_sql: str, history_sql: str) -> str:
    """Build a subquery that unions raw and stored rows. A null ``session_id`` identifies a new row."""
    return f"(SELECT {LOG_COLUMNS_SQL}, NULL::VARCHAR AS session_id FROM {raw_sql} UNION ALL SELECT {LOG_COLUMNS_SQL}, session_id FROM {history_sql})"


def build_enrichment_sql(
    logs_sql: str,
    sets_clock: str = "kind < 3",
    is_user: str = IS_USER,
    gap_ms: str = "300000",
    key: str = "device_id, product",
) -> str:
    """Build a subquery that returns the new rows with their ``session_id``, ``anchor`` and ``alive`` flag."""
    return f"""(
        WITH classed AS (
            SELECT *, CASE WHEN session_id = 'n/a' THEN 0 WHEN session_id IS NOT NULL THEN 1
                           WHEN {is_user} THEN 2 ELSE 3 END AS kind
            FROM {logs_sql} WHERE {IS_COMPLETE}),
        numbered AS MATERIALIZED (
            SELECT *, row_number() OVER (ORDER BY timestamp, kind, session_id, event) AS n FROM classed),
        anchored AS (
            SELECT *, max({{'ms': timestamp, 'kind': kind}}) FILTER ({sets_clock}) OVER (
                PARTITION BY {key} ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS anchor
            FROM numbered),
        judged AS (
            SELECT *, coalesce(anchor.kind > 0 AND timestamp::HUGEINT - anchor.ms <= {gap_ms}, false) AS alive
            FROM anchored),
        sourced AS (
            SELECT *, last_value(coalesce(session_id, CASE WHEN kind = 2 AND NOT alive
                THEN device_id || '#' || product || '#' || timestamp END) IGNORE NULLS)
                OVER (PARTITION BY {key} ORDER BY n) AS source_id
            FROM judged)
        SELECT * REPLACE (CASE WHEN kind = 2 OR alive THEN source_id ELSE 'n/a' END AS session_id)
        FROM sourced WHERE kind >= 2)"""
