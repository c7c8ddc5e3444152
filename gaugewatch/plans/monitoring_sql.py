"""DuckDB SQL equivalents of the ``monitoring`` plans, excluding approximate aggregations."""

from gaugewatch.plans.common_sql import (
    HOUR_AGO,
    IS_PACKED_ANOMALY,
    SENSOR_NAMES_SQL,
    SERVING_TEXT,
    unpivot_sensors_sql,
    decode_messages_sql,
    expand_template,
    floor_time_sql,
    number,
    parse_timestamp_sql,
    fill_zero_sql,
)
from gaugewatch.schema import MONITORED_NUMERIC_FIELDS

MONITORED_ROWS = f"""(
    SELECT * REPLACE ({expand_template(fill_zero_sql("{x}") + " AS {x}", MONITORED_NUMERIC_FIELDS)}) FROM serving_rows WHERE device_id IS NOT NULL
)"""

LOAD_SERVING_LINES = rf"""
SELECT * REPLACE (
    {expand_template(f"coalesce({number('{x}')}, 0) AS {{x}}", MONITORED_NUMERIC_FIELDS)},
    {expand_template(number("{x}") + " AS {x}", ["motion", "light"])},
    CASE WHEN regexp_full_match(cluster, ' *[+-]?\d+ *') THEN try_cast(cluster AS INT) END AS cluster,
    {parse_timestamp_sql("timestamp")} AS timestamp
) FROM {SERVING_TEXT}
"""


def indicators(relation: str) -> str:
    return f"""
    SELECT device_id, temp, CASE WHEN temp > 50 THEN 'HOT' ELSE 'OK' END AS temp_flag, status, score,
           count(*) FILTER (status = 'ANOMALY' AND timestamp > {HOUR_AGO}) OVER () AS recent_anomalies
    FROM {relation} WHERE device_id IS NOT NULL ORDER BY seq DESC LIMIT 1
    """


REFRESH_MONITOR = indicators(f"({LOAD_SERVING_LINES})")

TOP_FAILURES = f"""
WITH anomalies AS (FROM {MONITORED_ROWS} WHERE status = 'ANOMALY')
SELECT device_id, count(*) AS n_anomalies, row_number() OVER (ORDER BY count(*) DESC, device_id)::INT AS place
FROM anomalies WHERE EXISTS (FROM anomalies WHERE timestamp > {HOUR_AGO}) GROUP BY device_id
"""

INDEXED_INDICATORS = indicators(MONITORED_ROWS)

INDEXED_TOP_FAILURES = TOP_FAILURES

RECENT_SCORE_SERIES = f"""
SELECT row_number() OVER (ORDER BY seq)::INT AS place, seq, timestamp, score
FROM (FROM {MONITORED_ROWS} ORDER BY seq DESC LIMIT 50)
"""

RECENT_FEED = f"""
SELECT row_number() OVER (ORDER BY seq DESC)::INT AS place, timestamp, device_id, status, temp, humidity, smoke, co,
       lpg, cause
FROM {MONITORED_ROWS} ORDER BY seq DESC LIMIT 10
"""

LABEL_SERVING_ROWS = f"""
SELECT seq, device_id, CASE WHEN temp > 50 THEN 'HOT' ELSE 'OK' END AS temp_flag,
       printf('%.1f °C', temp::DOUBLE) AS temp_label, printf('Score: %.2f', score) AS score_label,
       coalesce(status = 'ANOMALY', false) AS is_alert,
       CASE WHEN is_alert THEN CASE cause {expand_template("WHEN '{x}' THEN {x}", separator=" ")} END END AS cause_value
FROM {MONITORED_ROWS}
"""

WORST_ANOMALIES_PER_DEVICE = f"""
SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY score DESC, seq DESC)::INT AS place, seq,
       timestamp, score, cause
FROM {MONITORED_ROWS} WHERE status = 'ANOMALY' QUALIFY place <= 3
"""

UNPACK_HISTORY_VERDICTS = f"""
SELECT device_id, timestamp, date, cluster, nullif(pieces[1], '') AS status, {number("pieces[2]")} AS score,
       nullif(pieces[3], '') AS cause
FROM (SELECT *, string_split(analysis, '|') AS pieces FROM history_rows)
"""

COUNT_RECENT_ANOMALIES = f"""
SELECT count(*) AS recent_anomalies FROM history_rows
WHERE device_id IS NOT NULL AND {IS_PACKED_ANOMALY} AND {floor_time_sql("timestamp", 1)} > {HOUR_AGO}
"""

RANK_DEVICES_BY_ANOMALIES = f"""
SELECT device_id, count(*) FILTER ({IS_PACKED_ANOMALY}) AS n_anomalies, count(*) AS n_rows,
       n_anomalies / n_rows AS anomaly_share, row_number() OVER (ORDER BY n_anomalies DESC, device_id)::INT AS place
FROM history_rows WHERE device_id IS NOT NULL GROUP BY device_id HAVING n_anomalies > 0
"""

STREAM_DEVICE_MONITOR = f"""
SELECT device_id, count(*) OVER device AS n_rows, count(*) FILTER (status = 'ANOMALY') OVER device AS n_anomalies,
       seq AS last_seq, status AS last_status, score AS last_score, temp AS last_temp, timestamp AS last_timestamp,
       CASE WHEN temp > 50 THEN 'HOT' ELSE 'OK' END AS temp_flag
FROM {MONITORED_ROWS} WINDOW device AS (PARTITION BY device_id) QUALIFY seq = max(seq) OVER device
"""

STREAM_TRAILING_HOUR_ANOMALIES = f"""
SELECT {floor_time_sql("timestamp", 300)} - to_minutes(5 * back) AS window_start,
       {floor_time_sql("timestamp", 300)} + to_minutes(60 - 5 * back) AS window_end,
       count(*) AS n_rows, count(*) FILTER (status = 'ANOMALY') AS n_anomalies, max(score) AS max_score
FROM {MONITORED_ROWS}, range(12) slides(back) WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

STREAM_SILENT_DEVICES = f"""
SELECT device_id, count(*) AS n_messages, max(broker_ts) AS last_seen,
       ((SELECT epoch_us(max(broker_ts)) FROM sensor_messages) - epoch_us(max(broker_ts))) / 1e6 AS silent_seconds,
       ((SELECT epoch_us(max(broker_ts)) FROM sensor_messages) - epoch_us(max(broker_ts))) > 3600e6 AS is_silent
FROM {decode_messages_sql()} WHERE device_id IS NOT NULL GROUP BY device_id
"""

STREAM_RUNNING_SCALER = f"""
WITH scaler AS (
    SELECT unnest({SENSOR_NAMES_SQL}) AS sensor, unnest(mean) AS model_mean, unnest(std) AS model_std
    FROM stored_models WHERE model_name = 'live'
)
SELECT sensor, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std,
       (avg(value) - model_mean) / nullif(model_std, 0) AS mean_shift,
       stddev_samp(value) / nullif(model_std, 0) AS std_ratio
FROM scaler LEFT JOIN (FROM {unpivot_sensors_sql(decode_messages_sql())} WHERE isfinite(value)) USING (sensor)
GROUP BY sensor, model_mean, model_std
"""

STREAM_ALERT_COOLDOWN = """
WITH RECURSIVE anomalies AS (
    SELECT device_id, seq, timestamp, cause, row_number() OVER (PARTITION BY device_id ORDER BY seq) AS position
    FROM serving_rows WHERE status = 'ANOMALY' AND device_id IS NOT NULL AND timestamp IS NOT NULL
), notified AS (
    SELECT *, 0::BIGINT AS n_suppressed_before FROM anomalies WHERE position = 1
    UNION ALL
    SELECT a.*, a.position - n.position - 1
    FROM notified n JOIN anomalies a
      ON a.device_id = n.device_id AND a.seq > n.seq AND a.timestamp >= n.timestamp + INTERVAL 600 SECONDS
    QUALIFY a.seq = min(a.seq) OVER (PARTITION BY a.device_id)
)
SELECT * EXCLUDE (position) FROM notified
"""
