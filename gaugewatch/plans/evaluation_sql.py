"""DuckDB reference SQL for the ``evaluation`` queries, except the randomised or approximate ones."""

from gaugewatch.plans.common_sql import expand_template, fill_missing_sql, scored

_LABELLED_READINGS = fill_missing_sql(
    "(SELECT *, scenario != 'none' AS is_fault FROM drill_readings WHERE scenario IS NOT NULL)"
)

EVALUATE_DETECTOR_BY_SCENARIO = f"""
SELECT scenario, count(*) AS n_readings, count(*) FILTER (distance >= 3) AS n_detected,
       n_detected / n_readings AS detection_rate,
       count(*) FILTER (scenario || ':' || cause IN (
           'overheat:temp', 'freeze:temp', 'gas_leak:co', 'gas_leak:lpg', 'fire:temp', 'fire:smoke', 'humidity:humidity'
       )) AS n_right_cause
FROM {scored(_LABELLED_READINGS)} GROUP BY scenario
"""

SWEEP_ALERT_THRESHOLDS = f"""
SELECT threshold,
       count(*) FILTER (is_fault AND distance >= threshold) AS true_pos,
       count(*) FILTER (NOT is_fault AND distance >= threshold) AS false_pos,
       count(*) FILTER (is_fault AND distance < threshold) AS false_neg,
       count(*) FILTER (NOT is_fault AND distance < threshold) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision, true_pos / nullif(true_pos + false_neg, 0) AS recall
FROM (SELECT half / 2 AS threshold FROM range(2, 21) halves(half)) LEFT JOIN {scored(_LABELLED_READINGS)} ON true
GROUP BY threshold
"""

COMPARE_STORED_MODELS = f"""
WITH alerting AS (
    SELECT model_name, is_fault, distance >= 3 AS alerts,
           bool_or(model_name = 'live' AND distance >= 3) OVER (PARTITION BY reading_id) AS live_alerts,
           rank() OVER (PARTITION BY model_name ORDER BY distance)
               + (count(*) OVER (PARTITION BY model_name, distance) - 1) / 2 AS middle_rank
    FROM {scored(_LABELLED_READINGS, "true")}
), totals AS (
    SELECT model_name, count(*) FILTER (is_fault AND alerts) AS true_pos,
           count(*) FILTER (NOT is_fault AND alerts) AS false_pos,
           count(*) FILTER (is_fault AND NOT alerts) AS false_neg,
           count(*) FILTER (alerts != live_alerts) AS n_disagree, count(*) FILTER (is_fault) AS faults,
           count(*) FILTER (NOT is_fault) AS others, sum(middle_rank) FILTER (is_fault) AS fault_ranks
    FROM stored_models LEFT JOIN alerting USING (model_name) GROUP BY model_name
)
SELECT model_name, true_pos, false_pos, false_neg,
       (fault_ranks - faults * (faults + 1) / 2) / nullif(faults * others, 0) AS auc, n_disagree
FROM totals
"""

_READINGS_WITH_MISSING_FLAGS = f"(SELECT *, [{expand_template('{x} IS NULL OR isnan({x}::DOUBLE)')}] AS missing FROM train_readings)"

ALERTS_CAUSED_BY_FILL = f"""
SELECT device AS device_id, count(*) AS n_readings, count(*) FILTER (list_contains(missing, true)) AS n_incomplete,
       count(*) FILTER (distance >= 3) AS n_anomalies,
       count(*) FILTER (distance >= 3 AND partial_distance < 3) AS n_fill_only
FROM (
    SELECT *, sqrt(list_min([
        list_sum([CASE WHEN missing[i] THEN 0 ELSE (z[i] - c[i]) ** 2 END FOR i IN range(1, 8)]) FOR c IN centres
    ])) AS partial_distance
    FROM {scored(fill_missing_sql(_READINGS_WITH_MISSING_FLAGS))}
) GROUP BY device
"""

MEASURE_DETECTION_DELAY = f"""
WITH marked AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER w) AS pause,
           coalesce(scenario = lag(scenario) OVER w AND pause <= 600e6, false) AS continues
    FROM {scored(_LABELLED_READINGS)} WHERE device IS NOT NULL AND ts IS NOT NULL
    WINDOW w AS (PARTITION BY device ORDER BY ts, reading_id)
), runs AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY device ORDER BY ts, reading_id) AS run FROM marked
), watched AS (
    SELECT *, bool_or(distance >= 3) OVER (PARTITION BY device, run ORDER BY ts, reading_id) AS detected FROM runs
)
SELECT first(reading_id ORDER BY ts, reading_id) AS first_reading_id, device AS device_id, scenario,
       min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_readings, count(*) FILTER (NOT detected) AS n_missed,
       (epoch_us(min(ts) FILTER (detected)) - epoch_us(started_at)) / 1e6 AS delay_seconds
FROM watched WHERE is_fault GROUP BY device, run, scenario
"""
