"""DuckDB SQL equivalents of ``training``, excluding plans that use random initialisation."""

from gaugewatch.plans.common_sql import (
    SENSOR_NAMES_SQL,
    unpivot_sensors_sql,
    expand_template,
    filter_finite_sql,
    cast_sensors_sql,
    scored,
)
from gaugewatch.schema import CONTINUOUS_SENSORS, SENSORS

_OBSERVED_VALUE_TEMPLATE = (
    "if(isfinite({x}::DOUBLE), {'at': epoch_us(ts), 'value': {x}}, NULL) AS real_{x}"
)
_NEIGHBOURS_TEMPLATE = (
    "last_value(real_{x} IGNORE NULLS) OVER (PARTITION BY device ORDER BY ts) AS a_{x}, "
    "last_value(real_{x} IGNORE NULLS) OVER (PARTITION BY device ORDER BY ts DESC) AS b_{x}"
)
_FILL_BOOLEAN_TEMPLATE = "coalesce(a_{x}.value, b_{x}.value) AS {x}"
_INTERPOLATE_TEMPLATE = """coalesce(real_{x}.value,
    a_{x}.value + (b_{x}.value - a_{x}.value) * ((epoch_us(ts) - a_{x}['at']) / (b_{x}['at'] - a_{x}['at'])),
    a_{x}.value, b_{x}.value) AS {x}"""
_IMPUTED_FLAG_TEMPLATE = (
    "(real_{x} IS NULL AND coalesce(a_{x}, b_{x}) IS NOT NULL)::INT"
)

CLEAN_TRAINING_READINGS = f"""
WITH kept AS (
    SELECT *, {expand_template(_OBSERVED_VALUE_TEMPLATE)} FROM train_readings WHERE device IS NOT NULL AND ts IS NOT NULL
    QUALIFY reading_id = min(reading_id) OVER (PARTITION BY device, ts)
)
SELECT reading_id, ts, device,
       {", ".join(expand_template(_INTERPOLATE_TEMPLATE if sensor in CONTINUOUS_SENSORS else _FILL_BOOLEAN_TEMPLATE, [sensor]) for sensor in SENSORS)},
       {expand_template(_IMPUTED_FLAG_TEMPLATE, separator=" + ")} AS n_estimated
FROM (SELECT *, {expand_template(_NEIGHBOURS_TEMPLATE)} FROM kept)
"""

_Z_SCORE_TEMPLATE = (
    "CASE WHEN min({x}) OVER () = max({x}) OVER () THEN 0 "
    "ELSE ({x}::DOUBLE - avg({x}::DOUBLE) OVER ()) / stddev_samp({x}::DOUBLE) OVER () END AS {x}"
)

STANDARDISE_READINGS = f"SELECT reading_id, {expand_template(_Z_SCORE_TEMPLATE)} FROM {filter_finite_sql('train_readings')}"

_LIVE_CENTROIDS = f"""(
    SELECT (c - 1)::INT AS cluster, i, {SENSOR_NAMES_SQL}[i] AS sensor, centres[c][i] AS centre,
           mean[i] + std[i] * centres[c][i] AS centre_raw
    FROM stored_models, unnest(range(1, len(centres) + 1)) clusters(c), range(1, 8) sensors(i)
    WHERE model_name = 'live'
)"""

PROFILE_CLUSTERS = f"""
SELECT cluster, sensor, centre, centre_raw, count(value) AS n_readings,
       count(value) FILTER (distance >= 3) AS n_anomalies,
       avg(value) AS observed_mean, min(value) AS observed_min, max(value) AS observed_max
FROM {_LIVE_CENTROIDS} LEFT JOIN {unpivot_sensors_sql(scored(filter_finite_sql("train_readings")))} USING (cluster, sensor)
GROUP BY ALL
"""


def _refit_centroids_sql(table: str, radius: str) -> str:
    """Build SQL that refits the live centroids for up to 20 iterations and counts the readings per cluster."""
    nearest_centroid_sql = f"""SELECT *, [list_sum([(z[i] - c[i]) ** 2 FOR i IN range(1, 8)]) FOR c IN centres] AS squares,
                         list_position(squares, list_min(squares)) AS c, sqrt(list_min(squares)) < {radius} AS kept"""
    return f"""
    WITH RECURSIVE points AS (SELECT z FROM {scored(filter_finite_sql(table))}),
    steps(step, centres, moved) AS (
        SELECT 0, centres, 'inf'::DOUBLE FROM stored_models WHERE model_name = 'live'
        UNION ALL (
            WITH current AS (FROM steps WHERE step < 20 AND moved > 1e-4),
            means AS (
                SELECT c, [{", ".join(f"avg(z[{i}])" for i in range(1, 8))}] AS mean
                FROM ({nearest_centroid_sql} FROM points, current) WHERE kept GROUP BY c
            ), moves AS (
                SELECT step, c, centres[c] AS old, coalesce(mean, centres[c]) AS new
                FROM (SELECT *, unnest(range(1, len(centres) + 1)) AS c FROM current) LEFT JOIN means USING (c)
            )
            SELECT step + 1, list(new ORDER BY c), max(list_distance(old, new)) FROM moves GROUP BY step
        )
    ), final AS (SELECT centres FROM steps ORDER BY step DESC LIMIT 1),
    counts AS (
        SELECT c - 1 AS cluster, count_if(kept) AS n_kept, count_if(NOT kept) AS n_trimmed
        FROM ({nearest_centroid_sql} FROM points, final) GROUP BY c
    )
    SELECT cluster::INT AS cluster, sensor, centre AS old_centre, centres[cluster + 1][i] AS centre,
           coalesce(n_kept, 0)::BIGINT AS n_kept, coalesce(n_trimmed, 0)::BIGINT AS n_trimmed
    FROM {_LIVE_CENTROIDS} LEFT JOIN counts USING (cluster), final
    """


REFINE_STORED_CENTRES = f"""
SELECT cluster, sensor, old_centre, centre, n_kept AS n_readings
FROM ({_refit_centroids_sql("train_readings", "'inf'::DOUBLE")})
"""

TRAIN_TRIMMED_DETECTOR = f"SELECT * EXCLUDE (old_centre) FROM ({_refit_centroids_sql('drill_readings', '3')})"

FIT_CLIPPED_SCALER = f"""
WITH RECURSIVE usable AS (SELECT sensor, value FROM {unpivot_sensors_sql(cast_sensors_sql("drill_readings"))} WHERE isfinite(value)),
steps AS (
    SELECT sensor, 0 AS clips, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std,
           min(value) AS low, max(value) AS high
    FROM usable GROUP BY sensor
    UNION ALL
    SELECT sensor, clips + 1, count(*), avg(value), stddev_samp(value), min(value), max(value)
    FROM steps JOIN usable USING (sensor)
    WHERE clips < 20 AND low < high AND greatest(high - mean, mean - low) > 3 * std
      AND value BETWEEN low AND high AND abs(value - mean) <= 3 * std
    GROUP BY sensor, clips
)
SELECT sensor, coalesce(max(n), 0) AS n_values, coalesce(min(n), 0) AS n_kept, arg_max_null(mean, clips) AS mean,
       arg_max_null(std, clips) AS std, coalesce(max(clips), 0)::INT AS rounds
FROM (SELECT unnest({SENSOR_NAMES_SQL}) AS sensor) LEFT JOIN steps USING (sensor) GROUP BY sensor
"""
