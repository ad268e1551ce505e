"""DuckDB reference queries for the expected output of the batch jobs."""

from sessionweave.operators.sql import (
    COMPLETE_LOGS,
    IS_COMPLETE,
    IS_MARKED,
    IS_USER,
    LOG_COLUMNS_SQL,
    SESSION_ID,
    day,
    build_enrichment_sql,
    build_session_start_sql,
    with_history,
)

_PARTITION_COLUMNS = f"strftime({day()}, '%Y') AS year, strftime({day()}, '%m') AS month, strftime({day()}, '%d') AS day"
_DAILY_RUN = build_enrichment_sql(
    with_history(
        f"raw_logs WHERE arrival_date = DATE '2021-04-14' AND ends_with(file_path, '.csv') AND NOT {IS_MARKED}",
        f"session_logs WHERE DATE '2021-04-14' - {day()} BETWEEN 1 AND 6",
    )
)
_STORE_AFTER_DAILY_RUN = f"FROM session_logs UNION ALL SELECT {LOG_COLUMNS_SQL}, session_id FROM {_DAILY_RUN}"
_ALL_LOGS = with_history("raw_logs", "session_logs")

DAILY_SESSION_RUN = (
    f"SELECT {LOG_COLUMNS_SQL}, session_id, {_PARTITION_COLUMNS} FROM {_DAILY_RUN}"
)

ENRICH_FILES_WITH_HISTORY = f"SELECT {LOG_COLUMNS_SQL}, session_id, {_PARTITION_COLUMNS} FROM {build_enrichment_sql(_ALL_LOGS)}"

FIRST_RUN_WITHOUT_HISTORY = f"SELECT {LOG_COLUMNS_SQL}, {SESSION_ID} AS session_id, {_PARTITION_COLUMNS} FROM {build_session_start_sql(COMPLETE_LOGS)}"

ENRICH_STRICT_CLOCK = f"SELECT {LOG_COLUMNS_SQL}, session_id FROM {build_enrichment_sql(_ALL_LOGS, sets_clock=f'kind = 0 OR {IS_USER}')}"

RESTART_AFTER_FAILED_WRITE = _STORE_AFTER_DAILY_RUN

RESTART_AFTER_UNMARKED_APPEND = f"""
SELECT {day()} AS event_date, count(*) AS n_rows, count(*) FILTER (session_id = 'n/a') AS outside_rows,
       count(DISTINCT nullif(session_id, 'n/a')) AS n_ids
FROM ({_STORE_AFTER_DAILY_RUN}) GROUP BY ALL
"""

_PROFILE_LOGS = with_history(
    "raw_logs WHERE arrival_date = DATE '2021-04-14'",
    f"session_logs WHERE DATE '2021-04-14' - {day()} BETWEEN 1 AND coalesce(lookback_days, 6)",
)
_ENRICHED_PER_PROFILE = build_enrichment_sql(
    f"(SELECT * FROM job_profiles, LATERAL {_PROFILE_LOGS})",
    is_user="list_contains(coalesce(user_events, ['a', 'b', 'c']), event)",
    gap_ms="coalesce(gap_minutes, 5)::BIGINT * 60000",
    key="profile, device_id, product",
)
CONFIGURED_RUNS = (
    f"SELECT profile, {LOG_COLUMNS_SQL}, session_id FROM {_ENRICHED_PER_PROFILE}"
)

STRICT_DELIVERY_VALIDATION = f"""
SELECT arrival_date, count(*) AS n_rows,
       count(*) - count(device_id) AS null_device_ids, count(*) - count(timestamp) AS null_timestamps,
       count(*) - count(event) AS null_events, count(*) - count(product) AS null_products,
       count(*) FILTER (NOT ({IS_COMPLETE})) AS bad_rows,
       count(DISTINCT file_path) FILTER (NOT ({IS_COMPLETE})) AS bad_files,
       bool_and({IS_COMPLETE}) AS accepted
FROM raw_logs GROUP BY arrival_date
"""

_FIELD = '("([^"]|"")*"|[^",]*)'
_VALIDATED_LINES = f"""(
    WITH bare AS (
        SELECT *, CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN line[2:] ELSE line END AS text
        FROM csv_lines),
    split AS (
        SELECT *, CASE WHEN regexp_full_match(text, '{_FIELD}(,{_FIELD})*') THEN [
            CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(text || ',', '{_FIELD},', 1)] END AS fields
        FROM bare),
    headers AS (
        SELECT file_path, [lower(field) FOR field IN fields] AS names FROM split
        WHERE line_no = 1
          AND list_sort([name FOR name IN names IF name IN ('device_id', 'timestamp', 'event', 'product')])
              = ['device_id', 'event', 'product', 'timestamp']),
    bound AS (
        SELECT *, fields[list_position(names, 'device_id')] AS device_id,
               fields[list_position(names, 'timestamp')] AS digits,
               fields[list_position(names, 'event')] AS event, fields[list_position(names, 'product')] AS product
        FROM split LEFT JOIN headers USING (file_path)
        WHERE names IS NULL OR (line_no > 1 AND line <> ''))
    SELECT *, CASE WHEN regexp_full_match(digits, '-?[0-9]+') THEN TRY_CAST(digits AS BIGINT) END AS timestamp,
           CASE WHEN names IS NULL THEN 'bad_header' WHEN fields IS NULL THEN 'bad_quoting'
                WHEN len(fields) <> len(names) THEN 'field_count'
                WHEN '' IN (device_id, digits, event, product) THEN 'missing_value'
                WHEN timestamp IS NULL THEN 'bad_timestamp' END AS reason
    FROM bound)"""

CSV_BIND_BY_HEADER = f"SELECT file_path, line_no, {LOG_COLUMNS_SQL} FROM {_VALIDATED_LINES} WHERE reason IS NULL"

CSV_LINE_QUARANTINE = f"SELECT file_path, line_no, line, reason FROM {_VALIDATED_LINES} WHERE reason IS NOT NULL"

UNBINDABLE_FILE_REFUSAL = f"""
WITH judged AS (
    SELECT file_path, bool_or(reason = 'bad_header') AS is_refused, count(*) - count(reason) AS n_good,
           count(*) FILTER (reason <> 'bad_header') AS n_bad
    FROM {_VALIDATED_LINES} GROUP BY file_path)
SELECT file_path,
       bool_or(is_refused IS TRUE) OVER (PARTITION BY regexp_replace(file_path, '[^/]*$', '')) AS run_stopped,
       is_refused IS NOT TRUE AS marked, n_lines,
       coalesce(n_good, 0) AS stored_rows, coalesce(n_bad, 0) AS rejected_lines
FROM (SELECT file_path, count(*) AS n_lines FROM csv_lines GROUP BY file_path) LEFT JOIN judged USING (file_path)
"""

CSV_TEXT_TO_SESSION_STORE = f"SELECT {LOG_COLUMNS_SQL}, {SESSION_ID} AS session_id FROM {build_session_start_sql(f'({CSV_BIND_BY_HEADER})')}"

RAW_CSV_DELIVERY = f"SELECT strftime({day()} + 1, 'year=%Y/month=%m/day=%d') AS folder, {LOG_COLUMNS_SQL} FROM {COMPLETE_LOGS}"

RETIMED_REPLAY_DELIVERY = f"""
WITH numbered AS (
    SELECT row_number() OVER w AS position, {LOG_COLUMNS_SQL}, least(greatest(lead(timestamp) OVER w - timestamp, 1), 100) AS step
    FROM {COMPLETE_LOGS} WINDOW w AS (ORDER BY timestamp, device_id, product, event))
SELECT position, {LOG_COLUMNS_SQL}, (1618272000000 + sum(step) OVER (ORDER BY position) - step)::BIGINT AS replay_ms FROM numbered
"""
