"""DuckDB SQL equivalents of the ``scoring`` plans."""

from gaugewatch.plans.common_sql import (
    PACKED_ANALYSIS_EXPR,
    IS_PACKED_ANOMALY,
    SCORED_MESSAGES,
    SENSOR_NAMES_SQL,
    UPLOAD_READINGS,
    clock,
    day,
    decode_messages_sql,
    expand_template,
    fill_missing_sql,
    filter_finite_sql,
    scored,
)

SCORE_STORED_READINGS = f"""
SELECT reading_id, device AS device_id, cluster, distance, status, score, cause FROM {scored(fill_missing_sql("train_readings"))}
"""

_HAS_MISSING_SENSOR = expand_template(
    "{x} IS NULL OR isnan({x}::DOUBLE)", separator=" OR "
)

SCORE_READINGS_WITHOUT_FILL = f"""
SELECT reading_id, CASE WHEN NOT incomplete THEN cluster END AS cluster,
       CASE WHEN incomplete THEN 'ERROR|0|NONE' ELSE {PACKED_ANALYSIS_EXPR} END AS analysis
FROM {scored(fill_missing_sql(f"(SELECT *, {_HAS_MISSING_SENSOR} AS incomplete FROM drill_readings)"))}
"""

EXPLAIN_ANOMALIES = f"""
SELECT reading_id, {SENSOR_NAMES_SQL}[i] AS sensor, x[i] AS value, mean[i] + std[i] * centres[cluster + 1][i] AS expected,
       offsets[i] AS deviation, offsets[i] ** 2 / distance ** 2 AS share,
       row_number() OVER (PARTITION BY reading_id ORDER BY abs(offsets[i]) DESC, i)::INT AS place
FROM {scored(filter_finite_sql("drill_readings"))}, range(1, 8) sensors(i) WHERE distance >= 3
"""

SCORE_MESSAGE_STREAM = f"""
SELECT partition_id, msg_offset, device_id, temp, humidity, smoke, co, lpg, motion, light, cluster, status, score,
       cause, {clock("broker_ts")} AS timestamp
FROM {SCORED_MESSAGES}
"""

ARCHIVE_SCORED_HISTORY = f"""
SELECT nullif(device_id, '') AS device_id, broker_ts AS timestamp, {day("broker_ts")} AS date, temp, humidity, smoke,
       cluster, {PACKED_ANALYSIS_EXPR} AS analysis
FROM {SCORED_MESSAGES}
"""

START_FRESH_SCORING_RUN = f"""
WITH stored AS (
    SELECT 'history' AS sink, date, {IS_PACKED_ANOMALY} AS is_anomaly FROM history_rows
    UNION ALL
    SELECT unnest(['history', 'serving']), {day("broker_ts")}, distance >= 3 FROM {SCORED_MESSAGES}
)
SELECT sink, date, count(*) AS n_rows, count(*) FILTER (is_anomaly) AS n_anomalies FROM stored GROUP BY ALL
"""

RESUME_SCORING_AFTER_STOP = f"""
SELECT nullif(device_id, '') AS device_id, count(*) AS history_count, count(*) AS serving_count,
       count(*) FILTER (distance >= 3) AS history_anomalies, count(*) FILTER (distance >= 3) AS serving_anomalies
FROM {SCORED_MESSAGES} GROUP BY 1
"""

COMMIT_SCORED_BATCHES = f"""
WITH numbered AS (
    SELECT distance, (4 * (msg_offset::HUGEINT - min(msg_offset) OVER part))
                     // (max(msg_offset::HUGEINT) OVER part - min(msg_offset) OVER part + 1) AS batch_no
    FROM {SCORED_MESSAGES} WINDOW part AS (PARTITION BY partition_id)
), batches AS (
    SELECT batch_no, count(*) AS n_messages, count(*) FILTER (distance >= 3) AS n_anomalies,
           (sum(count(*)) OVER (ORDER BY batch_no))::BIGINT AS so_far
    FROM numbered GROUP BY batch_no
)
SELECT batch_no::INT AS batch_no, n_messages, n_anomalies,
       so_far - n_messages AS history_between, so_far - n_messages AS serving_between,
       so_far AS history_after, so_far AS serving_after
FROM batches
"""

_MODEL_SWITCH_CONDITION = "model_name = CASE WHEN broker_ts < TIMESTAMPTZ '2025-03-15 12:00:00+00' THEN 'live' ELSE 'candidate' END"

STREAM_MODEL_SWITCH = f"""
SELECT partition_id, msg_offset, model_name, cluster, distance, status FROM {scored(fill_missing_sql(decode_messages_sql()), _MODEL_SWITCH_CONDITION)}
"""

REPLAY_SCORE_AND_COUNT = f"""
SELECT device_id, count(*) AS n_messages, count(*) FILTER (distance >= 3) AS n_anomalies, max(score) AS max_score
FROM {scored(fill_missing_sql(UPLOAD_READINGS))} WHERE device_id IS NOT NULL GROUP BY device_id
"""
