"""Reference implementations of the audit queries in DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase

from sessionweave.operators.sql import (
    COMPLETE_LOGS,
    IS_MARKED,
    IS_USER,
    LOG_COLUMNS_SQL,
    day,
    build_enrichment_sql,
    with_history,
)


def _day_files_sql(root: str, suffix: str) -> str:
    pattern = f"{root}/year=([0-9]{{4}})/month=([0-9]{{2}})/day=([0-9]{{2}})/[^/]*"
    return f"""(
        SELECT path, path AS file_path, size_bytes, modified_ms,
               TRY_CAST(regexp_replace(path, '{pattern}', '\\1-\\2-\\3') AS DATE) AS folder_date
        FROM storage_listing
        WHERE NOT is_dir AND ends_with(path, '{suffix}') AND regexp_full_match(path, '{pattern}')
          AND year(folder_date) > 0)"""


_RUN_DATES = "(SELECT DISTINCT run_date FROM run_schedule)"

UNPROCESSED_RAW_FILES = f"""
SELECT path, folder_date AS arrival_date, size_bytes FROM {_day_files_sql("data/raw", ".csv")} WHERE NOT {IS_MARKED}
"""

LOOKBACK_HISTORY_FILES = f"""
SELECT run_date, path, folder_date AS event_date, size_bytes
FROM {_day_files_sql("data/processed", ".parquet")} JOIN {_RUN_DATES} ON run_date - folder_date BETWEEN 1 AND 6
"""

LOOKBACK_HISTORY_ROWS = f"""
SELECT run_date, {day()} AS event_date, count(*) AS n_rows, count(*) FILTER (session_id = 'n/a') AS outside_rows,
       count(*) - count(session_id) AS unprocessed_rows, count(DISTINCT (device_id, product)) AS n_keys,
       min(timestamp) AS first_ms, max(timestamp) AS last_ms
FROM session_logs JOIN {_RUN_DATES} ON run_date - {day()} BETWEEN 1 AND 6 GROUP BY ALL
"""

STRAY_FILES = " UNION ALL ".join(
    f"""
    SELECT path, '{area}' AS area,
           CASE WHEN path NOT IN (SELECT path FROM {_day_files_sql(root, "")}) THEN 'misplaced'
                WHEN NOT ends_with(path, '{suffix}') THEN 'wrong_suffix'
                WHEN area = 'store' AND string_split(path, '/')[-1][1] IN ('.', '_') THEN 'hidden' END AS reason,
           size_bytes
    FROM storage_listing
    WHERE NOT is_dir AND starts_with(path, '{root}/') AND reason IS NOT NULL
      AND NOT (contains(path, '/_journal/') OR contains(path, '/_temporary/') OR ends_with(path, '/_SUCCESS')
               OR ends_with(path, '.crc') OR ends_with(path, '.processed'))"""
    for area, root, suffix in (
        ("landing", "data/raw", ".csv"),
        ("store", "data/processed", ".parquet"),
    )
)

COMPACTION_BACKLOG = f"""
SELECT folder_date AS event_date, count(*) AS n_files, sum(size_bytes)::BIGINT AS total_bytes,
       max(size_bytes) AS largest_bytes, max(modified_ms) AS last_written_ms,
       greatest(n_files - greatest(ceil(total_bytes / (128 * 1024 * 1024)), 1), 0)::BIGINT AS surplus_files
FROM {_day_files_sql("data/processed", ".parquet")} GROUP BY folder_date
"""

MARKER_AUDIT = """
SELECT m.path AS marker_path, left(m.path, -10) AS file_path,
       CASE WHEN m.is_dir THEN 'directory' WHEN f.path IS NULL THEN 'orphan'
            WHEN f.modified_ms > m.modified_ms THEN 'stale' WHEN m.size_bytes <> 0 THEN 'not_empty' END AS problem
FROM storage_listing m LEFT JOIN storage_listing f ON f.path || '.processed' = m.path AND NOT f.is_dir
WHERE starts_with(m.path, 'data/raw/') AND ends_with(m.path, '.processed') AND problem IS NOT NULL
"""

FILE_PICKUP_BY_RUN = f"""
WITH waiting AS (
    SELECT arrival_date, file_path, count(*) AS n_rows FROM raw_logs
    WHERE ends_with(file_path, '.csv') AND NOT {IS_MARKED} GROUP BY ALL)
SELECT arrival_date, file_path, n_rows, modified_ms AS landed_ms, run_id, started_ms - modified_ms AS wait_ms
FROM waiting
LEFT JOIN storage_listing ON path = file_path AND NOT is_dir
LEFT JOIN run_schedule ON run_date = arrival_date AND started_ms >= modified_ms
QUALIFY row_number() OVER (PARTITION BY arrival_date, file_path ORDER BY started_ms, run_id) = 1
"""

RAW_STORE_RECONCILIATION = f"""
SELECT *, CASE WHEN stored_rows = n_rows THEN if(marked, 'done', 'stored_unmarked')
               ELSE if(marked, 'lost', 'pending') END AS status
FROM (
    SELECT file_path, count(*) AS n_rows, count(is_stored) AS stored_rows, {IS_MARKED} AS marked
    FROM {COMPLETE_LOGS} LEFT JOIN (SELECT DISTINCT {LOG_COLUMNS_SQL}, true AS is_stored FROM session_logs) USING ({LOG_COLUMNS_SQL})
    GROUP BY file_path)
"""

RESENT_FILES = f"""
WITH files AS (
    SELECT file_path, count(*) AS n_rows, list_sort(list(json_array({LOG_COLUMNS_SQL})::VARCHAR)) AS content
    FROM raw_logs GROUP BY ALL)
SELECT file_path, min(file_path) OVER (PARTITION BY content) AS original_path, n_rows
FROM files QUALIFY file_path <> original_path
"""

ARRIVAL_LATENESS_MATRIX = f"""
WITH counts AS (
    SELECT {day()} AS event_date, arrival_date, count(*) AS n_rows, count(DISTINCT device_id) AS n_devices
    FROM {COMPLETE_LOGS} GROUP BY ALL)
SELECT event_date, arrival_date, (arrival_date - event_date)::INT AS lag_days,
       CASE WHEN lag_days < 0 THEN 'future' WHEN lag_days < 2 THEN 'on_time' WHEN lag_days < 6 THEN 'late'
            ELSE 'too_late' END AS status,
       n_rows, n_devices,
       sum(n_rows) OVER (PARTITION BY event_date ORDER BY arrival_date)
           / sum(n_rows) OVER (PARTITION BY event_date) AS complete_share
FROM counts
"""

DELIVERY_VOLUME_ALERTS = f"""
WITH calendar AS (
    SELECT product, unnest(generate_series(
        min(arrival_date), (SELECT max(arrival_date) FROM {COMPLETE_LOGS}), INTERVAL 1 DAY))::DATE AS arrival_date
    FROM {COMPLETE_LOGS} GROUP BY product),
volumes AS (
    SELECT product, arrival_date, count(event) AS n_rows
    FROM calendar LEFT JOIN {COMPLETE_LOGS} USING (product, arrival_date) GROUP BY ALL),
compared AS (
    SELECT v.*, median(earlier.n_rows) AS usual_rows FROM volumes v JOIN volumes earlier USING (product)
    WHERE v.arrival_date - earlier.arrival_date BETWEEN 1 AND 7 GROUP BY ALL)
SELECT *, CASE WHEN n_rows = 0 THEN 'missing' WHEN n_rows < usual_rows / 2 THEN 'low'
               WHEN n_rows > usual_rows * 2 THEN 'high' END AS status
FROM compared WHERE status IS NOT NULL
"""

DEVICE_CLOCK_FAULTS = f"""
SELECT device_id, count(*) AS n_rows, count(*) FILTER (lag_days < 0) AS future_rows,
       count(*) FILTER (lag_days > 5) AS stale_rows, min(lag_days) AS min_lag_days, max(lag_days) AS max_lag_days,
       avg((lag_days NOT BETWEEN 0 AND 5)::INT) AS fault_share
FROM (SELECT device_id, (arrival_date - {day()})::INT AS lag_days FROM {COMPLETE_LOGS})
GROUP BY device_id HAVING fault_share > 0
"""

DEVICE_ID_SPELLINGS = f"""
SELECT device_id, n_rows, first(device_id) OVER (w ORDER BY n_rows DESC, device_id) AS usual_id,
       count(*) OVER w AS n_spellings
FROM (SELECT device_id, count(*) AS n_rows FROM {COMPLETE_LOGS} GROUP BY device_id)
WINDOW w AS (PARTITION BY ltrim(translate(trim(device_id, ' '), '{ascii_uppercase}', '{ascii_lowercase}'), '0'))
QUALIFY n_spellings > 1
"""

REDELIVERY_DEDUP = f"""
SELECT {LOG_COLUMNS_SQL}, min(arrival_date) AS arrival_date, first(file_path ORDER BY arrival_date, file_path) AS file_path,
       count(*) AS n_copies, count(DISTINCT file_path) AS n_files
FROM {COMPLETE_LOGS} GROUP BY {LOG_COLUMNS_SQL}
"""

HOT_SESSION_KEYS = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, device_id, product))::INT AS position, device_id, product,
       count(file_path) AS raw_rows, count(*) - count(file_path) AS stored_rows,
       count(*) / sum(count(*)) OVER () AS share
FROM (FROM {COMPLETE_LOGS} UNION ALL BY NAME FROM session_logs)
GROUP BY device_id, product QUALIFY position <= 100
"""

STORED_SESSION_AUDIT = f"""
WITH paused AS (
    SELECT *, timestamp - lag(timestamp)
        OVER (PARTITION BY device_id, product, session_id, {IS_USER} ORDER BY timestamp) AS pause_ms
    FROM session_logs WHERE session_id <> 'n/a'),
spans AS (
    SELECT device_id, product, session_id, min(timestamp) AS first_ms, max(timestamp) AS last_ms,
           session_id <> device_id || '#' || product || '#' || min(timestamp) AS wrong_id,
           min(timestamp) FILTER ({IS_USER}) IS DISTINCT FROM min(timestamp) AS no_user_start,
           count(*) FILTER ({IS_USER} AND pause_ms > 300000) > 0 AS long_pause
    FROM paused GROUP BY device_id, product, session_id),
flagged AS (
    SELECT *, EXISTS (
        FROM spans o WHERE o.device_id = s.device_id AND o.product = s.product AND o.session_id <> s.session_id
                       AND o.first_ms <= s.last_ms AND s.first_ms <= o.last_ms) AS has_overlap
    FROM spans s)
SELECT * FROM flagged WHERE wrong_id OR no_user_start OR long_pause OR has_overlap
"""

SHARED_SESSION_IDS = """
SELECT session_id, count(DISTINCT (device_id, product)) AS n_keys, count(*) AS n_rows,
       min(timestamp) AS first_ms, max(timestamp) AS last_ms
FROM session_logs WHERE session_id <> 'n/a' GROUP BY session_id HAVING n_keys > 1
"""

SESSION_DECISION_TRACE = f"""
SELECT {LOG_COLUMNS_SQL}, session_id, anchor.ms AS anchor_ms, anchor.kind < 2 AS anchor_is_history,
       CASE WHEN anchor IS NULL THEN 'no_anchor' WHEN anchor.kind = 0 THEN 'anchor_outside'
            WHEN alive THEN 'continued' ELSE 'gap_exceeded' END AS reason,
       kind = 2 AND NOT alive AS starts_session
FROM {build_enrichment_sql(with_history("raw_logs", "session_logs"))}
"""

_DELIVERY = "raw_logs WHERE arrival_date = DATE '2021-04-14'"
_PROCESSED = "session_logs WHERE session_id IS NOT NULL"
_RECENT = f"{_PROCESSED} AND DATE '2021-04-14' - {day()} BETWEEN 1 AND 6"
LOOKBACK_MISS_REPORT = f"""
SELECT {LOG_COLUMNS_SQL}, session_id AS lookback_session_id, full_session_id
FROM {build_enrichment_sql(with_history(_DELIVERY, _RECENT))}
JOIN (SELECT DISTINCT {LOG_COLUMNS_SQL}, session_id AS full_session_id FROM {build_enrichment_sql(with_history(_DELIVERY, _PROCESSED))})
    USING ({LOG_COLUMNS_SQL})
WHERE session_id <> full_session_id
"""

LOOKBACK_SIZING = f"""
WITH continued AS (
    SELECT *, {day("anchor.ms")} AS event_date FROM {build_enrichment_sql(with_history(_DELIVERY, _PROCESSED))}
    WHERE alive AND anchor.kind = 1)
SELECT event_date, (DATE '2021-04-14' - event_date)::INT AS age_days, stored_rows, count(event) AS continued_rows,
       count(DISTINCT (device_id, product, session_id)) FILTER (event IS NOT NULL) AS continued_sessions
FROM (SELECT {day()} AS event_date, count(*) AS stored_rows FROM {_PROCESSED} GROUP BY ALL)
LEFT JOIN continued USING (event_date) GROUP BY ALL
"""
