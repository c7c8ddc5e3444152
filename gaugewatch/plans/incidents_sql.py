"""DuckDB reference SQL for the ``incidents`` queries, except those that sample rows or fit a model."""

from gaugewatch.plans.common_sql import IS_PACKED_ANOMALY, floor_time_sql
from gaugewatch.plans.monitoring_sql import MONITORED_ROWS

ANOMALY_CAUSE_ROLLUP = f"""
WITH anomalies AS (FROM {MONITORED_ROWS} WHERE status = 'ANOMALY')
SELECT ['device_cause', 'device', 'cause', 'all'][grouping(device_id, cause) + 1] AS level, device_id, cause,
       count(*) AS n_anomalies, count(*) / (SELECT count(*) FROM anomalies) AS share, max(score) AS max_score
FROM anomalies GROUP BY CUBE (device_id, cause) HAVING count(*) > 0
"""

ANOMALY_EPISODES = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (status IS DISTINCT FROM 'ANOMALY') OVER (PARTITION BY device_id ORDER BY seq) AS episode,
           seq = max(seq) OVER (PARTITION BY device_id) AS is_last
    FROM {MONITORED_ROWS}
), anomalies AS (
    SELECT *, count(*) OVER (PARTITION BY device_id, episode, cause) AS frequency FROM numbered WHERE status = 'ANOMALY'
)
SELECT device_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_rows, min(timestamp) AS started_at,
       max(timestamp) AS ended_at, max(score) AS peak_score,
       first(cause ORDER BY frequency DESC, cause) FILTER (cause IS NOT NULL) AS main_cause, bool_or(is_last) AS is_open
FROM anomalies GROUP BY device_id, episode
"""

DEVICE_RELIABILITY = f"""
WITH times AS (SELECT DISTINCT device_id, timestamp FROM history_rows WHERE {IS_PACKED_ANOMALY}),
paused AS (
    SELECT *, epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY device_id ORDER BY timestamp)) AS pause
    FROM times
)
SELECT device_id, count(timestamp) FILTER (pause IS NULL OR pause > 600e6) AS n_failures,
       coalesce(sum(pause) FILTER (pause <= 600e6), 0) / 1e6 AS failing_seconds,
       avg(pause) FILTER (pause > 600e6) / 1e6 AS mean_seconds_between,
       max(timestamp) FILTER (pause IS NULL OR pause > 600e6) AS last_failure_at
FROM (SELECT DISTINCT device_id FROM history_rows WHERE device_id IS NOT NULL) LEFT JOIN paused USING (device_id)
GROUP BY device_id
"""

FLEET_WIDE_INCIDENTS = f"""
WITH devices AS (
    SELECT {floor_time_sql("timestamp", 300)} AS window_start, device_id, count(*) AS n_rows,
           count(*) FILTER (status = 'ANOMALY') AS anomalies
    FROM {MONITORED_ROWS} WHERE timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT window_start, count(*) AS n_reporting, count(*) FILTER (2 * anomalies > n_rows) AS n_failing,
       sum(anomalies)::BIGINT AS n_anomalies
FROM devices GROUP BY window_start HAVING n_failing >= 3 AND 5 * n_failing >= n_reporting
"""

ROLLING_SCORE_TREND = f"""
SELECT seq, device_id,
       avg(score) FILTER (isfinite(score)) OVER (
           PARTITION BY device_id ORDER BY seq ROWS 49 PRECEDING
       ) AS mean_score_50,
       CASE WHEN timestamp IS NOT NULL THEN count(*) FILTER (status = 'ANOMALY') OVER (
           PARTITION BY device_id ORDER BY epoch_us(timestamp) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
       ) END AS anomalies_last_hour
FROM {MONITORED_ROWS}
"""
