"""End-to-end workflows that run jobs in sequence, each reading the previous job's output."""

from pyspark.sql import DataFrame

from gaugewatch.jobs.publish import publish
from gaugewatch.jobs.score import ScorerPaths, score_available
from gaugewatch.jobs.train import train
from gaugewatch.model import Detector
from gaugewatch.operators.monitor import count_by_device, rank_devices
from gaugewatch.schema import DEFAULT_NUM_CLUSTERS, DEFAULT_SEED, ANOMALY_THRESHOLD
from gaugewatch.sources.serving import read_serving
from gaugewatch.sources.topics import FILE_FORMAT, Topic, read_message_stream


def _score_and_read_serving(
    messages: DataFrame, model: Detector, base_dir: str, threshold: float
) -> DataFrame:
    paths = ScorerPaths.under(base_dir, history=False)
    score_available(messages, model, paths, threshold)
    return read_serving(messages.sparkSession, paths.serving)


def train_score_and_rank(
    readings: DataFrame,
    messages: DataFrame,
    base_dir: str,
    k: int = DEFAULT_NUM_CLUSTERS,
    seed: int = DEFAULT_SEED,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Train on ``readings``, score the ``messages`` stream with the saved model, and rank the devices."""
    model, _ = train(readings, f"{base_dir}/model", k, seed)
    counts = count_by_device(
        _score_and_read_serving(messages, model, base_dir, threshold)
    )
    return rank_devices(counts.withColumnRenamed("n_rows", "n_messages"))


def replay_score_and_count(
    uploads: DataFrame,
    model: Detector,
    base_dir: str,
    rate: float = 0.0,
    seed: int = DEFAULT_SEED,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Publish ``uploads``, score their messages as a stream, and count each device's anomalies."""
    topic = Topic(FILE_FORMAT, f"{base_dir}/topic")
    publish(uploads, topic, rate, seed)
    serving_df = _score_and_read_serving(
        read_message_stream(uploads.sparkSession, topic), model, base_dir, threshold
    )
    return count_by_device(serving_df, max_score="max(score)").withColumnRenamed(
        "n_rows", "n_messages"
    )
