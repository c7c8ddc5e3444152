"""DuckDB SQL equivalents of ``steps``, excluding steps that use random sampling or initialisation."""

from gaugewatch.plans.common_sql import (
    HOUR_AGO,
    PACKED_ANALYSIS_EXPR,
    SCORED_MESSAGES,
    SENSOR_COLUMNS_SQL,
    SENSOR_NAMES_SQL,
    unpivot_sensors_sql,
    clock,
    day,
    decode_messages_sql,
    expand_template,
    fill_missing_sql,
    filter_finite_sql,
    cast_sensors_sql,
    number,
    scored,
    fill_zero_sql,
)
from gaugewatch.plans.monitoring_sql import (
    LOAD_SERVING_LINES,
    MONITORED_ROWS,
    indicators,
)
from gaugewatch.plans.scoring_sql import COMMIT_SCORED_BATCHES
from gaugewatch.plans.training_sql import REFINE_STORED_CENTRES
from gaugewatch.schema import CONTINUOUS_SENSORS, SENSORS

_SCORED_DRILL = scored(fill_missing_sql("drill_readings"))

READING_PROJECTION = f"SELECT reading_id, device AS device_id, {expand_template('{x}::DOUBLE AS {x}')} FROM train_readings"

CAST_FEATURES = f"FROM {cast_sensors_sql('train_readings')}"

FILL_MISSING = f"SELECT * REPLACE ({expand_template(fill_zero_sql('{x}') + ' AS {x}', CONTINUOUS_SENSORS)}) FROM train_readings"

JSON_DECODE = f"SELECT partition_id, msg_offset, well_formed, device_id, {SENSOR_COLUMNS_SQL} FROM {decode_messages_sql()}"

MESSAGE_SOURCE = "SELECT partition_id, msg_offset, broker_ts, sha256(payload) AS payload_sha256 FROM sensor_messages"

MESSAGE_SINK = MESSAGE_SOURCE

STREAM_REPLAY = "FROM train_readings"

ASSEMBLE_FEATURES = f"""
SELECT reading_id, {", ".join(f"{sensor}::DOUBLE AS feature_{i}" for i, sensor in enumerate(SENSORS))}
FROM {fill_missing_sql("train_readings")}
"""

SCALER_FIT = f"""
SELECT sensor, coalesce(avg(value), 0) AS mean, coalesce(stddev_samp(value), 0) AS std
FROM (SELECT unnest({SENSOR_NAMES_SQL}) AS sensor) LEFT JOIN {unpivot_sensors_sql(filter_finite_sql("train_readings"))} USING (sensor)
GROUP BY sensor
"""

SCALER_TRANSFORM = f"""
SELECT reading_id, {", ".join(f"z[{i}] AS z_{sensor}" for i, sensor in enumerate(SENSORS, 1))} FROM {_SCORED_DRILL}
"""

KMEANS_ASSIGN = f"SELECT reading_id, cluster FROM {_SCORED_DRILL}"

CLUSTER_CENTERS = f"""
SELECT cluster, sensor, mean, std, centre, mean + std * centre AS centre_raw
FROM ({REFINE_STORED_CENTRES}) JOIN (
    SELECT unnest({SENSOR_NAMES_SQL}) AS sensor, unnest(mean) AS mean, unnest(std) AS std
    FROM stored_models WHERE model_name = 'live'
) USING (sensor)
"""

MODEL_SAVE = CLUSTER_CENTERS

MODEL_LOAD = f"""
SELECT cluster, status, count(*) AS n_readings
FROM {scored(fill_missing_sql("drill_readings"), "model_name = 'candidate'")} GROUP BY ALL
"""

CENTROID_DISTANCE = f"SELECT reading_id, cluster, distance FROM {_SCORED_DRILL}"

CLASSIFY_STATUS = f"SELECT reading_id, status, score FROM {_SCORED_DRILL}"

ROOT_CAUSE = f"SELECT reading_id, cause FROM {_SCORED_DRILL}"

SCORE_READINGS = (
    f"SELECT reading_id, distance, cluster, status, score, cause FROM {_SCORED_DRILL}"
)

STAMP_TIME = (
    "SELECT partition_id, msg_offset, broker_ts AS timestamp FROM sensor_messages"
)

FORMAT_TIME = f"SELECT *, {day('timestamp')} AS date, {clock('timestamp')} AS timestamp_text FROM ({STAMP_TIME})"

HISTORY_PROJECTION = f"""
SELECT device AS device_id, ts AS timestamp, {day("ts")} AS date, temp, humidity, smoke, cluster,
       {PACKED_ANALYSIS_EXPR} AS analysis, reading_id
FROM {_SCORED_DRILL}
"""

SERVING_PROJECTION = f"""
SELECT device AS device_id, temp, humidity, smoke, co, lpg, motion, light, cluster, status, score, cause,
       {clock("ts")} AS timestamp, reading_id
FROM {_SCORED_DRILL}
"""

PACK_ANALYSIS = (
    f"SELECT reading_id, {PACKED_ANALYSIS_EXPR} AS analysis FROM {_SCORED_DRILL}"
)

UNPACK_ANALYSIS = f"""
SELECT analysis, nullif(pieces[1], '') AS status, {number("pieces[2]")} AS score, nullif(pieces[3], '') AS cause
FROM (SELECT analysis, string_split(analysis, '|') AS pieces FROM history_rows)
"""

STREAM_SCORE = f"""
SELECT partition_id, msg_offset, device_id, broker_ts AS timestamp, distance, cluster, status, score, cause
FROM {SCORED_MESSAGES}
"""

STREAM_FANOUT = f"""
SELECT sink, count(*) AS n_rows, count(*) FILTER (distance >= 3) AS n_anomalies
FROM (SELECT unnest(['history', 'serving']) AS sink, distance FROM {SCORED_MESSAGES}) GROUP BY sink
"""

STREAM_RUN = f"SELECT status, count(*) AS n_rows FROM {SCORED_MESSAGES} GROUP BY status"

STREAM_MONITOR = f"""
SELECT device_id, count(*) OVER device AS n_rows, count(*) FILTER (distance >= 3) OVER device AS n_anomalies,
       broker_ts AS last_broker_ts, partition_id AS last_partition_id, msg_offset AS last_msg_offset,
       status AS last_status, score AS last_score, temp AS last_temp, broker_ts AS last_timestamp,
       CASE WHEN temp > 50 THEN 'HOT' ELSE 'OK' END AS temp_flag
FROM {SCORED_MESSAGES} WHERE device_id IS NOT NULL WINDOW device AS (PARTITION BY device_id)
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY broker_ts DESC, partition_id DESC, msg_offset DESC) = 1
"""

HISTORY_SINK = "FROM history_rows"

SERVING_SINK = (
    "SELECT * REPLACE (date_trunc('second', timestamp) AS timestamp) FROM serving_rows"
)

SERVING_RESET = "SELECT 'before' AS moment, count(*) AS n_rows FROM serving_rows UNION ALL SELECT 'after', 0"

PARSE_TIMESTAMP = f"SELECT seq, timestamp FROM ({LOAD_SERVING_LINES})"

COERCE_NUMERIC = (
    f"SELECT seq, temp, humidity, smoke, co, lpg, score FROM ({LOAD_SERVING_LINES})"
)

DROP_MISSING_DEVICE = "FROM serving_rows WHERE device_id IS NOT NULL"

FILTER_ANOMALIES = "FROM serving_rows WHERE status = 'ANOMALY'"

FILTER_TRAILING = f"FROM serving_rows WHERE timestamp > {HOUR_AGO}"

SELECT_AVAILABLE = (
    "SELECT timestamp, device_id, temp, humidity, smoke FROM history_rows"
)

TEMPERATURE_FLAG = """
SELECT seq, temp, CASE WHEN temp > 50 AND NOT isnan(temp) THEN 'HOT' ELSE 'OK' END AS temp_flag FROM serving_rows
"""

FORMAT_METRICS = f"""
SELECT *, printf('%.1f °C', temp::DOUBLE) AS temp_label, printf('Score: %.2f', score) AS score_label
FROM (SELECT seq, {fill_zero_sql("temp")} AS temp, {fill_zero_sql("score")} AS score FROM serving_rows)
"""

FLAG_CAUSE = f"""
SELECT seq, coalesce(status = 'ANOMALY', false) AS is_alert, cause,
       CASE WHEN is_alert THEN CASE cause {expand_template("WHEN '{x}' THEN {x}", separator=" ")} END END AS cause_value
FROM serving_rows
"""

BATCH_COUNT = f"""
SELECT row_number() OVER (ORDER BY batch_no) - 1 AS batch_id, n_messages, n_anomalies FROM ({COMMIT_SCORED_BATCHES})
"""

SERVED_BATCH_SIZES = (
    "SELECT timestamp, count(*) AS n_rows FROM serving_rows GROUP BY timestamp"
)

RECENT_ANOMALY_COUNT = f"""
SELECT count(*) AS recent_anomalies FROM {MONITORED_ROWS} WHERE status = 'ANOMALY' AND timestamp > {HOUR_AGO}
"""

ANOMALIES_BY_DEVICE = f"""
SELECT device_id, count(*) FILTER (status = 'ANOMALY') AS n_anomalies, count(*) AS n_rows,
       n_anomalies / n_rows AS anomaly_share, row_number() OVER (ORDER BY n_anomalies DESC, device_id)::INT AS place
FROM {MONITORED_ROWS} GROUP BY device_id HAVING n_anomalies > 0
"""

KPI_SNAPSHOT = indicators(MONITORED_ROWS)

LATEST_READING = f"FROM {MONITORED_ROWS} ORDER BY seq DESC LIMIT 1"

SCORE_SERIES = f"""
SELECT row_number() OVER (ORDER BY seq)::INT AS place, seq, timestamp, score
FROM (FROM ({LOAD_SERVING_LINES}) WHERE device_id IS NOT NULL ORDER BY seq DESC LIMIT 50)
"""
