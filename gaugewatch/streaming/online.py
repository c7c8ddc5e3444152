"""Online learning: update the cluster centres to track gradual drift while scoring continues."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugewatch.frames import create_small_df
from gaugewatch.functions.numbers import is_finite
from gaugewatch.functions.sql import ident
from gaugewatch.model import Detector
from gaugewatch.operators.clustering import evaluate_layouts
from gaugewatch.operators.messages import json_decode
from gaugewatch.operators.prepare import fill_missing
from gaugewatch.operators.scaling import scaled_names, scaler_transform
from gaugewatch.operators.scoring import VERDICT_COLUMNS, score_readings
from gaugewatch.schema import (
    LIVE_MODEL,
    MESSAGE_POSITION,
    ANOMALY_THRESHOLD,
    TRIGGER_INTERVAL,
)
from gaugewatch.sources.batches import append_batch, read_batches
from gaugewatch.sources.models import load_model, models_to_dataframe
from gaugewatch.sources.snapshots import Snapshots
from gaugewatch.streaming.running import (
    RETAINED_VERSIONS,
    Batch,
    get_checkpoint_path,
    fan_out_stream,
    start_query,
)

# Number of normal messages after which the weight of a centre's old position decays by half. Counting
# messages rather than batches makes the decay rate independent of the trigger interval.
HALF_LIFE = 10_000

_CENTRE_UPDATE_SCHEMA = "batch_id bigint, cluster int, sensor string, old_centre double, centre double, n_normal bigint"
_PREDICTION_SCHEMA = (
    "partition_id bigint, msg_offset bigint, device_id string, cluster int, status string, score double, "
    "cause string, batch_id bigint"
)


@dataclass(frozen=True)
class OnlineScorer:
    """Scores each batch with the current centres, then moves them towards that batch's normal messages.

    Anomalies and messages with a missing sensor value are excluded from updates, so faults cannot skew the
    centres. ``folder`` holds the predictions (``verdicts``), the centre updates (``steps``) and the ``model``,
    which ``load_model`` reads. The model has one version per batch, so replaying a batch is idempotent.
    """

    folder: str
    initial: Detector
    threshold: float = ANOMALY_THRESHOLD
    half_life: float = HALF_LIFE

    def start(
        self, messages: DataFrame, trigger: str = TRIGGER_INTERVAL
    ) -> StreamingQuery:
        model_snapshots = Snapshots(
            messages.sparkSession, f"{self.folder}/model", keep=RETAINED_VERSIONS
        )
        readings = json_decode(messages, self.initial.features).drop("payload")
        writer = fan_out_stream(
            readings, [lambda batch: self._advance(batch, model_snapshots)]
        )
        return start_query(writer, get_checkpoint_path(self.folder), trigger)

    def verdicts(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, f"{self.folder}/verdicts", _PREDICTION_SCHEMA)

    def steps(self, spark: SparkSession) -> DataFrame:
        """Return the old centre, new centre and normal message count per batch, cluster and sensor."""
        return read_batches(spark, f"{self.folder}/steps", _CENTRE_UPDATE_SCHEMA)

    def _advance(self, batch: Batch, model_snapshots: Snapshots) -> None:
        spark = batch.rows.sparkSession
        previous_path = model_snapshots.latest(before=batch.number)
        model = load_model(spark, previous_path) if previous_path else self.initial
        append_batch(self._score(batch, model), f"{self.folder}/verdicts", batch.number)
        updated_model, normal_counts = self._move(batch.rows, model)
        update_rows = (
            (batch.number, cluster, *sensor_update, n_normal)
            for cluster, (old, new, n_normal) in enumerate(
                zip(model.centres, updated_model.centres, normal_counts)
            )
            for sensor_update in zip(model.features, old, new)
        )
        append_batch(
            create_small_df(spark, update_rows, _CENTRE_UPDATE_SCHEMA).coalesce(1),
            f"{self.folder}/steps",
            batch.number,
        )
        model_snapshots.write(
            models_to_dataframe(spark, {LIVE_MODEL: updated_model}),
            version=batch.number,
        )

    def _score(self, batch: Batch, model: Detector) -> DataFrame:
        scored = score_readings(
            fill_missing(batch.rows, columns=model.features), model, self.threshold
        )
        return scored.selectExpr(
            *MESSAGE_POSITION,
            "device_id",
            *VERDICT_COLUMNS,
            f"{batch.number}L AS batch_id",
        )

    def _move(self, readings: DataFrame, model: Detector) -> tuple[Detector, list[int]]:
        """Return the updated model and the number of readings that contributed to each centre."""
        complete_df = readings.filter(
            " AND ".join(is_finite(ident(name)) for name in model.features)
        )
        scaled_df = scaler_transform(complete_df, model.scaler)
        (fit,) = evaluate_layouts(
            scaled_df, scaled_names(model.features), [model.centres], self.threshold
        )
        centres = []
        for cluster in fit.clusters:
            learning_rate = 1 - 0.5 ** (cluster.n_kept / self.half_life)
            centres.append(
                [
                    old + learning_rate * (mean - old)
                    for old, mean in zip(cluster.centre, cluster.mean)
                ]
            )
        return replace(model, centres=centres), [
            cluster.n_kept for cluster in fit.clusters
        ]
