"""Run each job step in isolation to inspect its output."""

from datetime import datetime

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from gaugewatch.frames import create_small_df
from gaugewatch.functions.sql import named_columns
from gaugewatch.functions.verdicts import IS_ANOMALY
from gaugewatch.jobs.score import (
    BROKER_TIME,
    ScorerPaths,
    score_replay_batches,
    read_sink_rows,
    start_scoring,
)
from gaugewatch.model import Detector
from gaugewatch.operators import (
    clustering,
    faults,
    messages,
    monitor,
    prepare,
    records,
    scaling,
    scoring,
    training,
)
from gaugewatch.plans.monitoring import run_to_final_state
from gaugewatch.plans.scoring import CANDIDATE_MODEL
from gaugewatch.plans.tables import (
    DEFAULT_AS_OF,
    get_table_path,
    readings,
    load_stored_model,
    stream,
    table,
)
from gaugewatch.plans.upkeep import load_history, load_serving
from gaugewatch.schema import (
    ARRIVAL_ORDER,
    DEFAULT_NUM_CLUSTERS,
    FEED_FIELDS,
    MESSAGE_POSITION,
    SENSORS,
    SERVING_FIELDS,
)
from gaugewatch.session import new_scratch_path
from gaugewatch.sources import history, models, serving, topics
from gaugewatch.streaming import delivery, monitors, running, scorer
from gaugewatch.streaming.replay import OrderedReplay


def reading_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Select the message payload columns from the training readings."""
    return prepare.select_reading_columns(
        table(spark, folder, "train_readings"), keep=["reading_id"]
    )


def cast_features(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the sensor columns of the training readings to 32-bit floats."""
    return prepare.cast_features(table(spark, folder, "train_readings"))


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing numeric values in the training readings with 0."""
    return prepare.fill_missing(table(spark, folder, "train_readings"))


def fault_select(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fault scenario, if any, assigned to each training reading with the default seed."""
    return faults.assign_fault_scenarios(
        table(spark, folder, "train_readings").select("reading_id"), ["reading_id"]
    )


def fault_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Inject each drill reading's labelled fault by resampling the affected sensors."""
    drill_df = prepare.select_reading_columns(
        table(spark, folder, "drill_readings"), keep=["reading_id", "scenario"]
    )
    return faults.inject_faults(drill_df, ["reading_id"])


def json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Serialise each training reading as a JSON message."""
    encoded_df = messages.json_encode(reading_projection(spark, folder))
    return encoded_df.selectExpr("reading_id", "string(payload) AS message")


def json_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each message and flag whether its payload is a valid JSON object."""
    decoded_df = messages.json_decode(table(spark, folder, "sensor_messages"))
    return decoded_df.select(*MESSAGE_POSITION, "well_formed", "device_id", *SENSORS)


def _select_envelopes(messages_df: DataFrame) -> DataFrame:
    return messages_df.selectExpr(
        *MESSAGE_POSITION, "broker_ts", "sha2(payload, 256) AS payload_sha256"
    )


def message_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the messages to a scratch topic and read back their envelopes."""
    topic = topics.Topic(topics.FILE_FORMAT, new_scratch_path(spark, "topic"))
    topics.publish_messages(table(spark, folder, "sensor_messages"), topic)
    return _select_envelopes(topics.read_messages(spark, topic.location))


def message_source(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the topic as a stream and return the message envelopes."""
    messages_df = topics.read_message_stream(
        spark, topics.Topic.parse(get_table_path(folder, "sensor_messages"))
    )
    return running.drain(
        _select_envelopes(messages_df), new_scratch_path(spark, "received")
    )


def stream_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the training readings as a stream and return the output."""
    return running.drain(
        stream(spark, folder, "train_readings"), new_scratch_path(spark, "replayed")
    )


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble each training reading's feature vector and return one column per element."""
    vectors_df = scaling.assemble_features(
        prepare.prepare_readings(table(spark, folder, "train_readings"))
    )
    arrays_df = vectors_df.select(
        "reading_id", vector_to_array("features").alias("vector")
    )
    return arrays_df.selectExpr(
        "reading_id", *(f"vector[{i}] AS feature_{i}" for i in range(len(SENSORS)))
    )


def scaler_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sensor's mean and standard deviation over the training readings."""
    scaler = scaling.scaler_fit(
        prepare.prepare_finite_readings(table(spark, folder, "train_readings"))
    )
    return create_small_df(
        spark,
        zip(scaler.features, scaler.mean, scaler.std),
        "sensor string, mean double, std double",
    )


def _load_drill_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, Detector]:
    return prepare.prepare_readings(
        readings(spark, folder, "drill_readings")
    ), load_stored_model(spark, folder)


def scaler_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise the drill readings with the live model's scaler."""
    drill_df, model = _load_drill_inputs(spark, folder)
    return scaling.scaler_transform(drill_df, model.scaler).select(
        "reading_id", *scaling.scaled_names(SENSORS)
    )


def kmeans_fit(
    spark: SparkSession, folder: str, k: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Fit centroids from scratch on the training readings, standardised with the live model's scaler."""
    scaler = load_stored_model(spark, folder).scaler
    scaled_df = scaling.scaler_transform(
        prepare.prepare_finite_readings(table(spark, folder, "train_readings")), scaler
    )
    fit = clustering.kmeans_fit(scaled_df, scaling.scaled_names(SENSORS), k)
    summary_df = training.describe_fit(spark, Detector(scaler, fit.centres), fit)
    return summary_df.selectExpr("cluster", "sensor", "centre", "n_kept AS n_readings")


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each drill reading to a cluster using the live model."""
    drill_df, model = _load_drill_inputs(spark, folder)
    return scoring.kmeans_assign(
        scaling.scaler_transform(drill_df, model.scaler), model
    ).select("reading_id", "cluster")


def _refit_live_model(spark: SparkSession, folder: str) -> Detector:
    live_model = load_stored_model(spark, folder)
    return Detector(
        live_model.scaler,
        training.refit_centroids(
            table(spark, folder, "train_readings"), live_model
        ).centres,
    )


def cluster_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the live model on the training readings and return its centroids in standardised and physical units."""
    return training.cluster_centers(spark, _refit_live_model(spark, folder))


def model_save(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a copy of the live model with the refitted model, reload it and return its centroids."""
    path = new_scratch_path(spark, "model")
    models.save_model(spark, load_stored_model(spark, folder), path)
    models.save_model(spark, _refit_live_model(spark, folder), path)
    return training.cluster_centers(spark, models.load_model(spark, path))


def model_load(spark: SparkSession, folder: str) -> DataFrame:
    """Score the drill readings with the stored candidate model and count them by cluster and status."""
    model = models.load_model(
        spark, get_table_path(folder, "stored_models"), CANDIDATE_MODEL
    )
    scored_df = scoring.score_readings(
        prepare.prepare_readings(table(spark, folder, "drill_readings")), model
    )
    return scored_df.groupBy("cluster", "status").agg(
        *named_columns(n_readings="count(*)")
    )


def centroid_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each drill reading's distance to the live model's nearest centroid."""
    return scoring.with_centroid_distance(*_load_drill_inputs(spark, folder)).select(
        "reading_id", "cluster", "distance"
    )


def classify_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each drill reading's status and score."""
    return scoring.classify_status(centroid_distance(spark, folder)).select(
        "reading_id", "status", "score"
    )


def root_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the root-cause sensor for each drill reading."""
    drill_df, model = _load_drill_inputs(spark, folder)
    classified_df = scoring.classify_status(
        scoring.with_centroid_distance(drill_df, model)
    )
    return scoring.with_root_cause(classified_df, model).select("reading_id", "cause")


def score_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Score the drill readings and return the distance and all verdict columns."""
    return scoring.score_readings(*_load_drill_inputs(spark, folder)).select(
        "reading_id", "distance", *scoring.VERDICT_COLUMNS
    )


def stamp_time(spark: SparkSession, folder: str) -> DataFrame:
    """Set each message's timestamp to its broker time."""
    timestamped_df = records.with_timestamp(
        table(spark, folder, "sensor_messages"), BROKER_TIME
    )
    return timestamped_df.select(*MESSAGE_POSITION, "timestamp")


def format_time(spark: SparkSession, folder: str) -> DataFrame:
    """Format each message's timestamp as a history partition date and a serving table string."""
    return records.format_time(stamp_time(spark, folder))


def _score_and_timestamp_drill(spark: SparkSession, folder: str) -> DataFrame:
    return records.with_timestamp(
        scoring.score_readings(*_load_drill_inputs(spark, folder)), "ts"
    )


def history_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the scored drill readings to the history schema."""
    return records.to_history_rows(
        _score_and_timestamp_drill(spark, folder), keep=["reading_id"]
    )


def serving_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the scored drill readings to the serving schema."""
    return records.to_serving_rows(
        _score_and_timestamp_drill(spark, folder), keep=["reading_id"]
    )


def pack_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Serialise each drill reading's verdict as a delimited string."""
    return records.pack_analysis(score_readings(spark, folder)).select(
        "reading_id", "analysis"
    )


def unpack_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return each history row's ``analysis`` string with its parsed fields."""
    return records.unpack_analysis(
        table(spark, folder, "history_rows").select("analysis")
    )


def _build_scored_stream(spark: SparkSession, folder: str) -> DataFrame:
    return scorer.score_stream(
        stream(spark, folder, "sensor_messages"),
        load_stored_model(spark, folder),
        clock=BROKER_TIME,
    )


def stream_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score the message stream and return the verdicts before any sink processes them."""
    scored_df = _build_scored_stream(spark, folder)
    verdicts_df = scored_df.select(
        *MESSAGE_POSITION,
        "device_id",
        "timestamp",
        "distance",
        *scoring.VERDICT_COLUMNS,
    )
    return running.drain(verdicts_df, new_scratch_path(spark, "verdicts"))


def stream_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Write the scored stream to the history and serving sinks, and count the rows and anomalies in each."""
    paths = ScorerPaths.under(new_scratch_path(spark, "scorer"))
    scored_df = _build_scored_stream(spark, folder)
    sinks = [
        delivery.ScoredBatchSink(paths.ledger, paths.history, paths.serving),
        running.log_batch,
    ]
    writer = running.fan_out_stream(
        scored_df, sinks, resumed=False, metrics=delivery.METRICS
    )
    running.start_query(
        writer, paths.checkpoint, running.AVAILABLE_NOW
    ).awaitTermination()
    return (
        read_sink_rows(spark, paths)
        .groupBy("sink")
        .agg(*named_columns(n_rows="count(*)", n_anomalies=f"count_if({IS_ANOMALY})"))
    )


def stream_run(spark: SparkSession, folder: str) -> DataFrame:
    """Score all available messages on the two-second trigger, then count serving rows by status."""
    paths = ScorerPaths.under(new_scratch_path(spark, "scorer"), history=False)
    query = start_scoring(
        stream(spark, folder, "sensor_messages"),
        load_stored_model(spark, folder),
        paths,
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return (
        serving.read_serving(spark, paths.serving)
        .groupBy("status")
        .agg(*named_columns(n_rows="count(*)"))
    )


def stream_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each device's counts and latest verdict directly from the scored message stream."""
    scored_df = _build_scored_stream(spark, folder)
    return run_to_final_state(
        monitors.stream_monitor(scored_df, ["broker_ts", *MESSAGE_POSITION])
    )


def history_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history rows partitioned by date and device, and read them back."""
    return history.read_history(
        spark, load_history(spark, folder, new_scratch_path(spark, "history"))
    )


def serving_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the serving rows as CSV and read them back."""
    serving_df = serving.read_serving(
        spark, load_serving(spark, folder, new_scratch_path(spark, "serving"))
    )
    return records.parse_timestamp(serving_df).selectExpr(
        f"{ARRIVAL_ORDER[-1]} AS seq", *SERVING_FIELDS
    )


def serving_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in a serving table before and after truncating it."""
    path = load_serving(spark, folder, new_scratch_path(spark, "serving"))
    before_df = serving.read_serving(spark, path).selectExpr(
        "'before' AS moment", "count(*) AS n_rows"
    )
    serving.reset_serving(spark, path)
    return before_df.unionByName(
        serving.read_serving(spark, path).selectExpr(
            "'after' AS moment", "count(*) AS n_rows"
        )
    )


def _read_serving_fields(spark: SparkSession, folder: str) -> DataFrame:
    return records.parse_csv_lines(
        table(spark, folder, "serving_lines"), SERVING_FIELDS
    )


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the timestamp of each serving file line, returning null if it is malformed."""
    return records.parse_timestamp(_read_serving_fields(spark, folder)).select(
        "seq", "timestamp"
    )


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the monitored numeric fields of each serving file line, replacing invalid values with 0."""
    coerced_df = records.coerce_numeric(_read_serving_fields(spark, folder))
    return coerced_df.select("seq", "temp", "humidity", "smoke", "co", "lpg", "score")


def drop_missing_device(spark: SparkSession, folder: str) -> DataFrame:
    """Drop serving rows with no device ID."""
    return monitor.drop_missing_device(table(spark, folder, "serving_rows"))


def filter_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the serving rows classified as anomalies."""
    return monitor.filter_anomalies(table(spark, folder, "serving_rows"))


def filter_trailing(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the serving rows from the trailing hour."""
    return monitor.filter_trailing(table(spark, folder, "serving_rows"), as_of)


def select_available(spark: SparkSession, folder: str) -> DataFrame:
    """Select the live feed columns that exist in the history table."""
    return prepare.select_available(table(spark, folder, "history_rows"), FEED_FIELDS)


def temperature_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag serving rows that exceed the temperature threshold."""
    return monitor.flag_temperature(
        table(spark, folder, "serving_rows").select("seq", "temp")
    )


def format_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Format each serving row's temperature and score for the dashboard."""
    metrics_df = table(spark, folder, "serving_rows").select("seq", "temp", "score")
    return monitor.format_metrics(records.coerce_numeric(metrics_df))


def flag_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Flag serving rows as dashboard alerts and return the root-cause sensor's value."""
    return monitor.flag_cause(table(spark, folder, "serving_rows")).select(
        "seq", "is_alert", "cause", "cause_value"
    )


def batch_count(spark: SparkSession, folder: str, n_batches: int = 4) -> DataFrame:
    """Score the messages in micro-batches and return each batch's ID and observed counts."""
    work_dir = new_scratch_path(spark, "scorer")
    batched_df = messages.with_batch_number(
        table(spark, folder, "sensor_messages"), n_batches
    )
    replay = OrderedReplay(batched_df, "batch_no", None, f"{work_dir}/topic")
    return score_replay_batches(
        replay, load_stored_model(spark, folder), ScorerPaths(f"{work_dir}/checkpoint")
    ).drop("committed_at")


def served_batch_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each of the legacy scorer's batches, identified by their shared timestamp."""
    return monitor.count_batch_rows(table(spark, folder, "serving_rows"), "timestamp")


def recent_anomaly_count(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the serving table's anomalies in the trailing hour."""
    return monitor.count_recent_anomalies(table(spark, folder, "serving_rows"), as_of)


def anomalies_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Rank devices by their anomaly count in the serving table."""
    return monitor.summarise_device_anomalies(table(spark, folder, "serving_rows"))


def kpi_snapshot(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the dashboard's headline KPIs."""
    return monitor.build_kpi_snapshot(table(spark, folder, "serving_rows"), as_of=as_of)


def latest_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest serving row."""
    return monitor.get_latest_reading(table(spark, folder, "serving_rows"))


def score_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build the score chart's time series from the raw serving file."""
    return monitor.score_series(
        records.parse_serving_lines(table(spark, folder, "serving_lines"))
    )
