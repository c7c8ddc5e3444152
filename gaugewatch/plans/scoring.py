"""Batch and streaming scoring plans."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.functions.sql import named_columns
from gaugewatch.functions.verdicts import IS_ANOMALY
from gaugewatch.jobs import score, train, workflows
from gaugewatch.operators import scoring
from gaugewatch.operators.device_models import score_by_device
from gaugewatch.operators.prepare import cast_features, prepare_readings
from gaugewatch.operators.records import pack_analysis
from gaugewatch.plans.tables import readings, load_stored_model, stream, table
from gaugewatch.plans.upkeep import load_history, load_serving
from gaugewatch.schema import LIVE_MODEL, MESSAGE_POSITION, SERVING_FIELDS
from gaugewatch.session import new_scratch_path
from gaugewatch.sources.history import read_history
from gaugewatch.sources.serving import read_serving
from gaugewatch.streaming.online import OnlineScorer
from gaugewatch.streaming.replay import OrderedReplay
from gaugewatch.streaming.running import AVAILABLE_NOW, drain
from gaugewatch.streaming.scorer import score_stream_with_cutover

CANDIDATE_MODEL = "candidate"
SWITCH_AT = datetime(2025, 3, 15, 12, tzinfo=timezone.utc)


def score_stored_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Score every training reading with the same logic as the streaming scorer."""
    scored_df = scoring.score_readings(
        prepare_readings(readings(spark, folder)), load_stored_model(spark, folder)
    )
    return scored_df.select(
        "reading_id", "device_id", "cluster", "distance", "status", "score", "cause"
    )


def score_readings_without_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Score ``drill_readings`` without imputation, so incomplete readings are errors instead of false positives."""
    scored_df = scoring.score_readings(
        cast_features(table(spark, folder, "drill_readings")),
        load_stored_model(spark, folder),
    )
    return pack_analysis(scored_df).select("reading_id", "cluster", "analysis")


def score_with_device_models(spark: SparkSession, folder: str) -> DataFrame:
    """Score ``drill_readings`` with per-device models, using the live model for devices without training data."""
    device_models = train.train_devices(
        table(spark, folder, "train_readings"), new_scratch_path(spark, "device-models")
    )
    scored_df = score_by_device(
        readings(spark, folder, "drill_readings"),
        device_models,
        load_stored_model(spark, folder),
    )
    return scored_df.select(
        "reading_id",
        "device_id",
        "model_scope",
        "cluster",
        "distance",
        "status",
        "score",
        "cause",
    )


def explain_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sensor's deviation and contribution to the distance for every anomaly in ``drill_readings``."""
    drill_df = table(spark, folder, "drill_readings")
    return scoring.explain_anomalies(
        drill_df, load_stored_model(spark, folder), ["reading_id"]
    )


def _score_messages(spark: SparkSession, folder: str, paths: score.ScorerPaths) -> None:
    score.score_available(
        stream(spark, folder, "sensor_messages"),
        load_stored_model(spark, folder),
        paths,
    )


def score_message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Score the message stream into the history and serving tables, and return the serving table."""
    paths = score.ScorerPaths.under(new_scratch_path(spark, "scorer"))
    _score_messages(spark, folder, paths)
    return read_serving(spark, paths.serving).select(*MESSAGE_POSITION, *SERVING_FIELDS)


def archive_scored_history(spark: SparkSession, folder: str) -> DataFrame:
    """Score the message stream into a history table partitioned by date and device, and return that table."""
    paths = score.ScorerPaths.under(new_scratch_path(spark, "scorer"), serving=False)
    _score_messages(spark, folder, paths)
    return read_history(spark, paths.history)


def start_fresh_scoring_run(spark: SparkSession, folder: str) -> DataFrame:
    """Start a new scoring run on a previous run's tables, then count rows and anomalies by sink and date."""
    paths = score.ScorerPaths.under(new_scratch_path(spark, "scorer"))
    load_history(spark, folder, paths.history)
    load_serving(spark, folder, paths.serving)
    _score_messages(spark, folder, paths)
    by_sink_and_date = score.read_sink_rows(spark, paths).groupBy("sink", "date")
    return by_sink_and_date.agg(
        *named_columns(n_rows="count(*)", n_anomalies=f"count_if({IS_ANOMALY})")
    )


def resume_scoring_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Count each device's rows in both sinks after the scorer fails between its two writes and is restarted."""
    messages_df = table(spark, folder, "sensor_messages")
    return score.run_recovery_check(
        messages_df,
        load_stored_model(spark, folder),
        new_scratch_path(spark, "recovery"),
    )


def commit_scored_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the commit log of a four-batch run, with each sink's visible row count before and after every commit."""
    messages_df = table(spark, folder, "sensor_messages")
    return score.run_atomic_commit_check(
        messages_df,
        load_stored_model(spark, folder),
        new_scratch_path(spark, "commits"),
    )


def stream_model_switch(
    spark: SparkSession, folder: str, switch_at: datetime = SWITCH_AT
) -> DataFrame:
    """Score the stream with the live model until ``switch_at`` and then the candidate, recording the model used."""
    models = {
        name: load_stored_model(spark, folder, name)
        for name in (LIVE_MODEL, CANDIDATE_MODEL)
    }
    scored_df = score_stream_with_cutover(
        stream(spark, folder, "sensor_messages"), models, *models, switch_at
    )
    predictions_df = scored_df.select(
        *MESSAGE_POSITION, "model_name", "cluster", "distance", "status"
    )
    return drain(predictions_df, new_scratch_path(spark, "model-switch"))


def stream_online_centres(
    spark: SparkSession, folder: str, n_batches: int = 3
) -> DataFrame:
    """Score messages in broker timestamp order and return the online updates to the live model's centroids."""
    work_dir = new_scratch_path(spark, "online")
    scorer = OnlineScorer(f"{work_dir}/scorer", load_stored_model(spark, folder))
    messages_df = table(spark, folder, "sensor_messages")
    replay = OrderedReplay(
        messages_df, "unix_micros(broker_ts)", n_batches, f"{work_dir}/topic"
    )
    while replay.deliver():
        scorer.start(replay.stream(), AVAILABLE_NOW).awaitTermination()
    return scorer.steps(spark)


def train_score_and_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline end to end: train a model, score the message stream and rank devices by anomaly count."""
    training_df = table(spark, folder, "train_readings")
    messages_df = stream(spark, folder, "sensor_messages")
    return workflows.train_score_and_rank(
        training_df, messages_df, new_scratch_path(spark, "system")
    )


def replay_score_and_count(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the uploads, score the resulting stream and count each device's anomalies."""
    uploads_df = table(spark, folder, "replay_files")
    return workflows.replay_score_and_count(
        uploads_df, load_stored_model(spark, folder), new_scratch_path(spark, "replay")
    )
