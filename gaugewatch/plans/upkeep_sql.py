"""DuckDB SQL equivalents of ``upkeep``."""

from gaugewatch.plans.common_sql import (
    PACKED_ANALYSIS_EXPR,
    IS_PACKED_ANOMALY,
    SENSOR_COLUMNS_SQL,
    day,
    parse_decimal_sql,
    expand_template,
    fill_missing_sql,
    floor_time_sql,
    scored,
    to_utc_sql,
)

COMPACT_HISTORY = """
SELECT date, device_id, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM (
    SELECT *, count(*) AS copies
    FROM (SELECT * REPLACE (nullif(device_id, '') AS device_id) FROM history_rows) GROUP BY ALL
) GROUP BY date, device_id
"""

EXPIRE_HISTORY = f"""
SELECT date, count(*) AS rows_before, count(*) FILTER (date < '2025-03-12' AND NOT {IS_PACKED_ANOMALY}) AS rows_removed,
       rows_before - rows_removed AS rows_after
FROM history_rows GROUP BY date
"""

_JOIN_KEYS = ("device_id", "second", "temp", "humidity", "smoke")
_JOIN_CONDITION = expand_template(
    "h.{x} IS NOT DISTINCT FROM s.{x}", _JOIN_KEYS, " AND "
)


def _number_duplicates_sql(table: str, order_by: str) -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {", ".join(_JOIN_KEYS)} ORDER BY {order_by}) AS copy
        FROM (SELECT *, {floor_time_sql("timestamp", 1)} AS second FROM {table} WHERE timestamp IS NOT NULL)
    )"""


RECONCILE_SINKS = f"""
SELECT {to_utc_sql("coalesce(h.second, s.second)")}::DATE AS day, coalesce(h.device_id, s.device_id) AS device_id,
       count(*) FILTER (h.copy = s.copy) AS n_matched, count(*) FILTER (s.copy IS NULL) AS only_history,
       count(*) FILTER (h.copy IS NULL) AS only_serving
FROM {_number_duplicates_sql("history_rows", "timestamp")} h
FULL JOIN {_number_duplicates_sql("serving_rows", "seq")} s ON {_JOIN_CONDITION} AND h.copy = s.copy
GROUP BY 1, 2
"""

_COMPLETE_SERVING_ROWS = "(FROM serving_rows WHERE device_id || status || cause IS NOT NULL AND NOT isnan(score))"

REPAIR_HISTORY_FROM_SERVING = f"""
SELECT seq, device_id, timestamp, {day("timestamp")} AS date, temp, humidity, smoke, cluster, {PACKED_ANALYSIS_EXPR} AS analysis
FROM {_number_duplicates_sql(_COMPLETE_SERVING_ROWS, "seq")} s
WHERE copy = 1 AND NOT EXISTS (FROM {_number_duplicates_sql("history_rows", "timestamp")} h WHERE {_JOIN_CONDITION})
"""

RESCORE_SERVING_TABLE = f"""
SELECT seq, cluster, status, score, cause, old_status, old_status IS DISTINCT FROM status AS changed
FROM {scored(fill_missing_sql(f"(SELECT seq, status AS old_status, {SENSOR_COLUMNS_SQL} FROM serving_rows)"))}
"""

DAILY_DEVICE_SUMMARY = f"""
SELECT {to_utc_sql("timestamp")}::DATE AS day, device_id, count(*) AS n_rows,
       count(*) FILTER ({IS_PACKED_ANOMALY}) AS n_anomalies,
       count(*) FILTER (temp > 50 AND NOT isnan(temp)) AS n_hot,
       avg(score) FILTER (isfinite(score)) AS avg_score, max(score) FILTER (isfinite(score)) AS max_score,
       min(temp) FILTER (isfinite(temp)) AS min_temp, avg(temp) FILTER (isfinite(temp)) AS avg_temp,
       max(temp) FILTER (isfinite(temp)) AS max_temp
FROM (SELECT *, {parse_decimal_sql("split_part(analysis, '|', 2)")} AS score FROM history_rows)
WHERE device_id IS NOT NULL GROUP BY 1, 2
"""

UPSERT_DEVICE_STATE = f"""
SELECT device AS device_id, reading_id, ts, {SENSOR_COLUMNS_SQL}, min(ts) OVER (PARTITION BY device) AS first_ts,
       count(*) OVER (PARTITION BY device) AS n_readings
FROM train_readings WHERE device IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device ORDER BY ts DESC, reading_id DESC) = 1
"""
