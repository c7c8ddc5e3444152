"""Score a stream of messages."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from gaugewatch.functions.sql import timestamp_literal, text
from gaugewatch.model import Detector, get_required_features
from gaugewatch.operators.messages import json_decode
from gaugewatch.operators.prepare import fill_missing
from gaugewatch.operators.records import PROCESSING_TIME, with_timestamp
from gaugewatch.operators.scoring import score_readings, score_with_selected_model
from gaugewatch.schema import ANOMALY_THRESHOLD


def _decode_readings(messages: DataFrame, features: tuple[str, ...]) -> DataFrame:
    return fill_missing(
        json_decode(messages, features).drop("payload", "well_formed"), columns=features
    )


def score_stream(
    messages: DataFrame,
    model: Detector,
    threshold: float = ANOMALY_THRESHOLD,
    clock: str = PROCESSING_TIME,
) -> DataFrame:
    """Decode messages, fill missing values, score the readings and add a timestamp.

    Emits one row per message, with no state or shuffle. A malformed payload is scored as an all-zero reading with a
    null device ID.
    """
    return with_timestamp(
        score_readings(_decode_readings(messages, model.features), model, threshold),
        clock,
    )


def score_stream_with_cutover(
    messages: DataFrame,
    models: Mapping[str, Detector],
    old_model_name: str,
    new_model_name: str,
    cutover_ts: datetime,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Score with ``old_model_name`` before ``cutover_ts`` and with ``new_model_name`` from then on.

    The model is selected by each message's ``broker_ts``, so the choice is deterministic for late and replayed messages.
    """
    selected_models = {name: models[name] for name in (old_model_name, new_model_name)}
    model_name_expr = f"if(broker_ts < {timestamp_literal(cutover_ts)}, {text(old_model_name)}, {text(new_model_name)})"
    return score_with_selected_model(
        _decode_readings(messages, get_required_features(selected_models.values())),
        selected_models,
        model_name_expr,
        threshold,
    )
