"""DuckDB SQL fragments shared by the reference queries. A ``source`` is a subquery or a table name."""

from collections.abc import Sequence

from gaugewatch.schema import SENSORS, SERVING_FIELDS

SENSOR_NAMES_SQL = "[" + ", ".join(f"'{name}'" for name in SENSORS) + "]"
SENSOR_COLUMNS_SQL = ", ".join(SENSORS)
HOUR_AGO = "TIMESTAMPTZ '2025-03-14 23:00:00+00'"
IS_PACKED_ANOMALY = "coalesce(split_part(analysis, '|', 1) = 'ANOMALY', false)"
ALL_SENSORS_FINITE = " AND ".join(f"isfinite({name})" for name in SENSORS)
DECIMAL_PATTERN_SQL = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"


def expand_template(
    template: str, names: Sequence[str] = SENSORS, separator: str = ", "
) -> str:
    """Substitute each name for ``{x}`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("{x}", name) for name in names)


def fill_zero_sql(value: str) -> str:
    return f"CASE WHEN {value} IS NULL OR isnan({value}) THEN 0 ELSE {value} END"


def to_utc_sql(timestamp: str) -> str:
    return f"({timestamp} AT TIME ZONE 'UTC')"


def clock(timestamp: str) -> str:
    return f"strftime({to_utc_sql(timestamp)}, '%Y-%m-%d %H:%M:%S')"


def day(timestamp: str) -> str:
    return f"strftime({to_utc_sql(timestamp)}, '%Y-%m-%d')"


def floor_time_sql(timestamp: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch_us({timestamp}) / {seconds}e6) * {seconds})"


def parse_decimal_sql(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, {DECIMAL_PATTERN_SQL}) THEN try_cast({field} AS DOUBLE) END"


def number(field: str) -> str:
    is_infinite = f"regexp_full_match(lower({field}), '[+-]?inf(inity)?')"
    return f"CASE WHEN {is_infinite} THEN if({field}[1] = '-', '-inf', 'inf')::DOUBLE ELSE {parse_decimal_sql(field)} END"


def parse_timestamp_sql(field: str) -> str:
    matches_format = rf"regexp_full_match({field}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')"
    return f"CASE WHEN {matches_format} THEN try_strptime({field}, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' END"


PACKED_ANALYSIS_EXPR = "status || '|' || CASE WHEN status = 'ERROR' THEN '0' ELSE printf('%.2f', score) END || '|' || cause"


def cast_sensors_sql(source: str) -> str:
    return f"(SELECT * REPLACE ({expand_template('{x}::FLOAT AS {x}')}) FROM {source})"


def fill_missing_sql(source: str) -> str:
    return f"(SELECT * REPLACE ({expand_template(fill_zero_sql('{x}') + '::FLOAT AS {x}')}) FROM {cast_sensors_sql(source)})"


def filter_finite_sql(source: str) -> str:
    return f"(FROM {fill_missing_sql(source)} WHERE {ALL_SENSORS_FINITE})"


def unpivot_sensors_sql(source: str, names: Sequence[str] = SENSORS) -> str:
    """Build SQL that unpivots the sensor columns into one row per reading and sensor, with its ``value``."""
    sensors = expand_template("'{x}'", names)
    return f"(SELECT *, unnest([{sensors}]) AS sensor, unnest([{expand_template('{x}::DOUBLE', names)}]) AS value FROM {source})"


def scored(source: str, model_filter: str = "model_name = 'live'") -> str:
    """Build SQL that adds ``z``, ``offsets``, ``distance`` and the verdict columns per row and matching model."""
    return f"""(
        WITH standard AS (
            SELECT r.*, m.*, [{expand_template("{x}::DOUBLE")}] AS x,
                   [CASE WHEN std[i] = 0 THEN 0 ELSE (x[i] - mean[i]) / std[i] END FOR i IN range(1, 8)] AS z
            FROM {source} r JOIN stored_models m ON {model_filter}
        ), nearest AS (
            SELECT *, [list_sum([(z[i] - c[i]) ** 2 FOR i IN range(1, 8)]) FOR c IN centres] AS squares,
                   (list_position(squares, list_min(squares)) - 1)::INT AS cluster,
                   sqrt(list_min(squares)) AS distance
            FROM standard
        ), apart AS (
            SELECT *, [z[i] - centres[cluster + 1][i] FOR i IN range(1, 8)] AS offsets FROM nearest
        )
        SELECT *, CASE WHEN distance < 3 THEN 'NORMAL' ELSE 'ANOMALY' END AS status,
               printf('%.2f', distance)::DOUBLE AS score,
               CASE WHEN distance < 3 THEN 'RAS' ELSE
                   {SENSOR_NAMES_SQL}[list_position([abs(o) FOR o IN offsets], list_max([abs(o) FOR o IN offsets]))]
               END AS cause
        FROM apart
    )"""


def decode_messages_sql(source: str = "sensor_messages") -> str:
    """Build SQL that decodes messages into ``well_formed``, ``device_id`` and sensors. Floats overflow to infinity."""
    sensor_template = """CASE WHEN json_type(doc, '$.{x}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN coalesce(
                    try_cast((doc ->> '$.{x}')::DOUBLE AS FLOAT), sign((doc ->> '$.{x}')::DOUBLE) * 'inf'::FLOAT
                ) END AS {x}"""
    return f"""(
        WITH texts AS (SELECT *, try(decode(payload)) AS body FROM {source}),
        valid AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS parsed FROM texts),
        objects AS (SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS doc FROM valid)
        SELECT * EXCLUDE (body, parsed, doc), doc IS NOT NULL AS well_formed, doc ->> '$.device_id' AS device_id,
               {expand_template(sensor_template)}
        FROM objects
    )"""


def split_csv_line_sql(line: str) -> str:
    """Build SQL that splits a CSV line into a list of fields and unquotes them."""
    quoted_pattern = """'^"((?:[^"]|"")*)"?(.*)'"""
    raw_fields = (
        f"""regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)"""
    )
    unquoted = f"""replace(regexp_extract(f, {quoted_pattern}, 1), '""', '"') || regexp_extract(f, {quoted_pattern}, 2)"""
    return (
        f"""[CASE WHEN f[1] = '"' THEN {unquoted} ELSE f END FOR f IN {raw_fields}]"""
    )


SCORED_MESSAGES = scored(fill_missing_sql(decode_messages_sql()))

UPLOADS = f"""(
    WITH split AS (SELECT *, regexp_split_to_array(coalesce(content, ''), '\\r?\\n') AS lines FROM replay_files)
    SELECT file_name, [line FOR line IN lines[2:] IF line != ''] AS data,
           CASE WHEN content != '' THEN [trim(name, ' ') FOR name IN {split_csv_line_sql("lines[1]")}] ELSE [] END AS header
    FROM split
)"""

UPLOAD_LINES = f"""(
    SELECT file_name, header, line_no::INT AS line_no, {split_csv_line_sql("line")} AS fields
    FROM (SELECT *, unnest(data) AS line, generate_subscripts(data, 1) AS line_no FROM {UPLOADS})
)"""

_FIELD_TEMPLATE = "fields[list_position(header, '{x}')]"
_PARSE_SENSOR_TEMPLATE = f"CASE lower(trim({_FIELD_TEMPLATE})) WHEN 'true' THEN 1 WHEN 'false' THEN 0 ELSE {parse_decimal_sql(_FIELD_TEMPLATE)} END AS {{x}}"

UPLOAD_READINGS = f"""(
    SELECT file_name, line_no, nullif({expand_template(_FIELD_TEMPLATE, ["device"])}, '') AS device_id, {expand_template(_PARSE_SENSOR_TEMPLATE)}
    FROM {UPLOAD_LINES} WHERE list_contains(header, 'device')
)"""

SERVING_TEXT = f"""(
    SELECT seq, {", ".join(f"nullif(fields[{index}], '') AS {name}" for index, name in enumerate(SERVING_FIELDS, 1))}
    FROM (SELECT seq, {split_csv_line_sql("line")} AS fields FROM serving_lines WHERE line != '') WHERE len(fields) <= 13
)"""
