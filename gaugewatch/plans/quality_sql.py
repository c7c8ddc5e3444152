"""DuckDB SQL equivalents of the ``quality`` plans, excluding approximate aggregations."""

from gaugewatch.plans.common_sql import (
    SENSOR_NAMES_SQL,
    unpivot_sensors_sql,
    expand_template,
    cast_sensors_sql,
)
from gaugewatch.schema import CONTINUOUS_SENSORS

SENSOR_QUALITY_PROFILE = f"""
SELECT device AS device_id, sensor, count(*) AS n_rows, count(*) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (NOT isfinite(value)) AS n_not_finite, (n_null + n_not_finite) / n_rows AS missing_share,
       min(value) FILTER (isfinite(value)) AS min_value, avg(value) FILTER (isfinite(value)) AS mean_value,
       max(value) FILTER (isfinite(value)) AS max_value
FROM {unpivot_sensors_sql("train_readings")} GROUP BY device, sensor
"""

SENSOR_CORRELATIONS = f"""
SELECT {SENSOR_NAMES_SQL}[a] AS sensor_a, {SENSOR_NAMES_SQL}[b] AS sensor_b, count(x) AS n_readings,
       CASE WHEN min(x[a]) < max(x[a]) AND min(x[b]) < max(x[b]) THEN corr(x[a], x[b]) END AS correlation
FROM range(1, 8) first(a) JOIN range(1, 8) second(b) ON a < b
LEFT JOIN (SELECT [{expand_template("{x}::DOUBLE")}] AS x FROM train_readings) ON isfinite(x[a]) AND isfinite(x[b])
GROUP BY a, b
"""

SENSOR_DRIFT = f"""
WITH baseline AS (
    SELECT device AS device_id, sensor, count(*) AS n_baseline, avg(value) AS baseline_mean,
           CASE WHEN min(value) < max(value) THEN stddev_samp(value) END AS std
    FROM {unpivot_sensors_sql(cast_sensors_sql("train_readings"))} WHERE isfinite(value) GROUP BY 1, 2
), recent AS (
    SELECT device_id, sensor, count(*) AS n_recent, avg(value) AS recent_mean
    FROM {unpivot_sensors_sql("serving_rows")} WHERE status = 'NORMAL' AND isfinite(value) GROUP BY 1, 2
)
SELECT * EXCLUDE (std), (recent_mean - baseline_mean) / std AS shift, coalesce(abs(shift) >= 1, false) AS drifted
FROM baseline JOIN recent USING (device_id, sensor)
"""

SILENT_DEVICE_GAPS = """
SELECT device AS device_id, lag(ts) OVER (PARTITION BY device ORDER BY ts) AS gap_start, ts AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM train_readings WHERE device IS NOT NULL AND ts IS NOT NULL QUALIFY gap_seconds > 3600
"""

STUCK_SENSOR_RUNS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device, sensor ORDER BY ts, reading_id)
              - row_number() OVER (PARTITION BY device, sensor, value ORDER BY ts, reading_id) AS run
    FROM {unpivot_sensors_sql("train_readings", CONTINUOUS_SENSORS)} WHERE device IS NOT NULL AND ts IS NOT NULL
)
SELECT device AS device_id, sensor, first(reading_id ORDER BY ts, reading_id) AS first_reading_id, value,
       min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_readings
FROM numbered WHERE NOT isnan(value) GROUP BY device, sensor, value, run HAVING count(*) >= 10
"""

RESAMPLE_DEVICE_SERIES = f"""
WITH minutes AS (
    SELECT device AS device_id, floor(epoch_us(ts) / 60e6)::BIGINT AS minute, count(*) AS n,
           {expand_template("avg({x}::DOUBLE) FILTER (isfinite({x}::DOUBLE)) AS {x}")}
    FROM train_readings WHERE device IS NOT NULL AND ts IS NOT NULL GROUP BY device_id, minute
), grid AS (SELECT DISTINCT device_id, minute + later AS minute FROM minutes, range(6) steps(later))
SELECT device_id, to_timestamp(minute * 60) AS minute_start, coalesce(n, 0) AS n_readings,
       {expand_template("last_value({x} IGNORE NULLS) OVER recent AS {x}")}
FROM grid LEFT JOIN minutes USING (device_id, minute)
WINDOW recent AS (PARTITION BY device_id ORDER BY minute RANGE BETWEEN 5 PRECEDING AND CURRENT ROW)
"""
