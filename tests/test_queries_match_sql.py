"""Check every query that has reference SQL against DuckDB, on realistic, edge-case and empty tables."""

import shutil

import pyarrow.parquet as pq
import pytest

from gaugewatch.plans import catalog, steps
from gaugewatch.plans.tables import SCHEMAS, get_table_path
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in catalog.queries().items()
    if catalog.get_reference_sql(query)
}
END_TO_END_QUERIES = [
    name
    for name, query in QUERIES_WITH_SQL.items()
    if query.__module__ != steps.__name__
]

# On empty input, these must still return a row per sensor, threshold or model, or have no data to fit or rank.
EMPTY_SENSITIVE_QUERIES = [
    "anomaly_cause_rollup",
    "clean_training_readings",
    "commit_scored_batches",
    "compare_stored_models",
    "count_recent_anomalies",
    "fit_clipped_scaler",
    "indexed_indicators",
    "measure_detection_delay",
    "profile_clusters",
    "profile_message_keys",
    "refresh_monitor",
    "repair_history_from_serving",
    "score_message_stream",
    "sensor_correlations",
    "stream_running_scaler",
    "stuck_sensor_runs",
    "sweep_alert_thresholds",
    "upsert_device_state",
]


@pytest.fixture(scope="module")
def empty(awkward, tmp_path_factory) -> str:
    """Create a directory of empty tables with a copy of the stored models."""
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        pq.write_table(
            pq.read_table(get_table_path(awkward, name)).slice(0, 0),
            get_table_path(folder, name),
        )
    shutil.copytree(
        get_table_path(awkward, "stored_models"),
        get_table_path(folder, "stored_models"),
    )
    return folder


@pytest.mark.parametrize("name", END_TO_END_QUERIES)
def test_matches_sql_on_realistic_tables(spark, tables, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, tables),
        tables,
        catalog.get_reference_sql(QUERIES_WITH_SQL[name]),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, awkward),
        awkward,
        catalog.get_reference_sql(QUERIES_WITH_SQL[name]),
    )


@pytest.mark.parametrize("name", EMPTY_SENSITIVE_QUERIES)
def test_matches_sql_on_empty_tables(spark, empty, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, empty),
        empty,
        catalog.get_reference_sql(QUERIES_WITH_SQL[name]),
    )
