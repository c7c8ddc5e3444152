"""DuckDB SQL equivalents of the ``ingestion`` plans."""

from gaugewatch.plans.common_sql import (
    DECIMAL_PATTERN_SQL,
    SENSOR_COLUMNS_SQL,
    SENSOR_NAMES_SQL,
    UPLOAD_LINES,
    UPLOAD_READINGS,
    UPLOADS,
    decode_messages_sql,
    expand_template,
)

VALIDATE_REPLAY_FILES = f"""
SELECT f.file_name, list_contains(f.header, 'device') AS accepted,
       coalesce(array_to_string([s FOR s IN {SENSOR_NAMES_SQL} IF NOT list_contains(f.header, s)], ','), '')
           AS missing_sensors,
       count(line_no) AS n_lines,
       count(line_no) FILTER (len(fields) != len(f.header)) AS n_ragged,
       count(line_no) FILTER (coalesce(fields[list_position(f.header, 'device')], '') = '') AS n_without_device
FROM {UPLOADS} f LEFT JOIN {UPLOAD_LINES} l USING (file_name)
GROUP BY f.file_name, f.header
"""

INFER_REPLAY_COLUMN_TYPES = rf"""
WITH columns AS (
    SELECT file_name, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name FROM {UPLOADS}
), cells AS (
    SELECT c.*, nullif(trim(l.fields[column_no], ' '), '') AS value
    FROM columns c LEFT JOIN {UPLOAD_LINES} l USING (file_name)
)
SELECT file_name, column_no, column_name, count(value) AS n_values,
       CASE WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(regexp_full_match(value, '[+-]?\d+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, {DECIMAL_PATTERN_SQL}) OR value = 'NaN') THEN 'double'
            ELSE 'string' END AS inferred_type
FROM cells GROUP BY ALL
"""

STREAM_REPLAY_BACKFILL = f"FROM {UPLOAD_READINGS}"

DECODE_MESSAGES = f"SELECT partition_id, msg_offset, broker_ts, device_id, {SENSOR_COLUMNS_SQL} FROM {decode_messages_sql()}"

_INVALID_SENSOR_EXPRS = expand_template(
    "CASE WHEN isfinite({x}) THEN NULL ELSE '{x}' END"
)

QUARANTINE_BAD_MESSAGES = f"""
WITH measured AS (
    SELECT *, CASE WHEN well_formed THEN concat_ws(',', {_INVALID_SENSOR_EXPRS}) END AS bad_sensors,
           coalesce(octet_length(payload), 0)::INT AS payload_bytes
    FROM {decode_messages_sql()}
)
SELECT partition_id, msg_offset,
       CASE WHEN payload_bytes = 0 THEN 'empty' WHEN NOT well_formed THEN 'not_object'
            WHEN device_id IS NULL THEN 'no_device' WHEN bad_sensors != '' THEN 'bad_sensor' END AS reason,
       bad_sensors, payload_bytes
FROM measured WHERE reason IS NOT NULL
"""

LATE_MESSAGES_BY_PARTITION = """
WITH delayed AS (
    SELECT *, epoch_us(max(broker_ts) OVER arrival) - epoch_us(broker_ts) AS delay,
           coalesce(msg_offset - lag(msg_offset) OVER arrival - 1, 0) AS skipped
    FROM sensor_messages WINDOW arrival AS (PARTITION BY partition_id ORDER BY msg_offset)
)
SELECT partition_id, count(*) AS n_messages, sum(skipped)::BIGINT AS n_skipped_offsets,
       count(*) FILTER (delay > 60e6) AS n_late, max(delay) / 1e6 AS max_delay_seconds
FROM delayed GROUP BY partition_id
"""

STREAM_DROP_RESENT_MESSAGES = """
WITH marked AS (
    SELECT *, coalesce(epoch_us(broker_ts) - epoch_us(lag(broker_ts) OVER sent) > 10e6, true) AS is_first
    FROM sensor_messages WINDOW sent AS (PARTITION BY payload ORDER BY broker_ts, partition_id, msg_offset)
), chained AS (
    SELECT *, sum(is_first::INT) OVER (PARTITION BY payload ORDER BY broker_ts, partition_id, msg_offset) AS chain
    FROM marked
)
SELECT partition_id, msg_offset, broker_ts, count(*) OVER (PARTITION BY payload, chain) AS n_copies
FROM chained QUALIFY is_first
"""

PROFILE_MESSAGE_KEYS = f"""
WITH objects AS (
    SELECT partition_id, msg_offset, broker_ts, try(decode(payload)) AS doc,
           (broker_ts AT TIME ZONE 'UTC')::DATE AS day, count(*) OVER (PARTITION BY day) AS n_objects
    FROM {decode_messages_sql()} WHERE well_formed
), members AS (
    SELECT day, n_objects, broker_ts, member.key AS key_name, arg_max(member.type, member.id) AS kind
    FROM objects, json_each(doc) member GROUP BY partition_id, msg_offset, day, n_objects, broker_ts, key_name
)
SELECT day, key_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(kind) END AS value_type,
       count(*) AS n_messages, n_messages / any_value(n_objects) AS share,
       min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
       key_name = 'device_id' OR list_contains({SENSOR_NAMES_SQL}, key_name) AS in_schema
FROM members GROUP BY day, key_name, value_type
"""
