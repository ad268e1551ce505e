"""DuckDB reference queries for the models that have an exact result."""

from sessionweave.operators.sql import COMPLETE_LOGS, day

LATE_VOLUME_FORECAST = f"""
WITH timely AS (
    SELECT product, {day()} AS event_date, arrival_date - {day()} AS lag_days,
           min(arrival_date) OVER () AS first_arrival, max(arrival_date) OVER () AS last_arrival
    FROM {COMPLETE_LOGS} WHERE arrival_date - {day()} BETWEEN 0 AND 5),
complete AS (FROM timely WHERE event_date BETWEEN first_arrival - 1 AND last_arrival - 5),
open_days AS (
    SELECT product, event_date, (last_arrival - event_date)::INT AS age_days, count(*) AS seen_rows
    FROM timely WHERE last_arrival - event_date BETWEEN 1 AND 4 GROUP BY ALL)
SELECT o.*, seen_rows * count(lag_days) / nullif(count(*) FILTER (lag_days <= age_days), 0) AS forecast_rows
FROM open_days o LEFT JOIN complete c ON c.product = o.product
GROUP BY o.product, o.event_date, age_days, seen_rows
"""
