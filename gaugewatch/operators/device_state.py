"""Incrementally maintain the latest reading for each device as batches arrive."""

from pyspark.sql import DataFrame

from gaugewatch.functions.sql import named_columns
from gaugewatch.operators.monitor import drop_missing_device
from gaugewatch.schema import SENSORS

DEVICE_STATE_SCHEMA = (
    "device_id string, reading_id bigint, ts timestamp, co double, humidity double, light boolean, lpg double, "
    "motion boolean, smoke double, temp double, first_ts timestamp, n_readings bigint, merged_up_to bigint"
)


def merge_device_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch into the device state by latest ``ts``, so late-arriving readings never overwrite newer ones.

    Batches must arrive in ``reading_id`` order. The state stores the highest merged id as a high-water mark, and ids
    at or below it are skipped, which makes the merge idempotent.
    """
    reading_columns = ("ts", "reading_id", *SENSORS)
    high_water_mark = state.agg(*named_columns(up_to="max(merged_up_to)")).first().up_to
    new_readings = (
        batch
        if high_water_mark is None
        else batch.filter(f"reading_id > {high_water_mark}L")
    )
    updates = (
        drop_missing_device(new_readings)
        .filter("ts IS NOT NULL")
        .select(
            "device_id",
            *reading_columns,
            *named_columns(first_ts="ts", n_readings="1L", merged_up_to="reading_id"),
        )
    )
    merged = (
        state.unionByName(updates)
        .groupBy("device_id")
        .agg(
            *named_columns(
                newest=f"max(struct({', '.join(reading_columns)}))",
                first_ts="min(first_ts)",
                n_readings="sum(n_readings)",
                merged_up_to="max(merged_up_to)",
            )
        )
    )
    return merged.selectExpr(
        *(
            f"newest.{name}" if name in reading_columns else name
            for name in state.columns
        )
    )
