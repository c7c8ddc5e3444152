"""Resample irregular readings to a fixed time interval."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from gaugewatch.frames import repartition_by_row_count
from gaugewatch.functions.numbers import finite_or_null
from gaugewatch.functions.sql import ident, named_columns
from gaugewatch.functions.times import to_micros, period_index
from gaugewatch.schema import SENSORS

STEP = timedelta(minutes=1)
MAX_FORWARD_FILL_STEPS = 5

# Each block of the time grid covers 2**_BLOCK_BITS periods of one device.
_BLOCK_BITS = 6


def resample(
    readings_df: DataFrame,
    features: Sequence[str] = SENSORS,
    step: timedelta = STEP,
    max_fill_steps: int = MAX_FORWARD_FILL_STEPS,
) -> DataFrame:
    """Compute ``n_readings`` and sensor means per device and ``period_start``, forward-filling up to ``max_fill_steps``.

    Rows without a device or timestamp are ignored, as are non-finite values. A period without a value takes the latest
    mean from the preceding ``max_fill_steps`` periods, or null. Readings are averaged map-side. Each mean is shuffled to
    the time blocks that its fill range overlaps, and only then exploded into periods. Each task therefore holds a
    bounded part of the time grid rather than a device's full history.
    """
    valid_df = readings_df.filter("device_id IS NOT NULL AND ts IS NOT NULL")
    mean_exprs = {
        name: f"avg({finite_or_null(f'double({ident(name)})')})" for name in features
    }
    periods_df = valid_df.groupBy(
        "device_id", *named_columns(period=period_index("ts", step))
    ).agg(*named_columns(n="count(*)", **mean_exprs))
    fill_end = f"period + {int(max_fill_steps)}"
    blocks = f"sequence(shiftright(period, {_BLOCK_BITS}), shiftright({fill_end}, {_BLOCK_BITS}))"
    max_periods = readings_df.count() * (1 + int(max_fill_steps))
    partitioned_df = repartition_by_row_count(
        periods_df.selectExpr("*", f"explode({blocks}) AS block"),
        ["device_id", "block"],
        max_periods,
    )
    block_start = f"shiftleft(block, {_BLOCK_BITS})"
    block_end = f"shiftleft(block + 1, {_BLOCK_BITS}) - 1"
    fill_offsets = f"sequence(greatest(period, {block_start}) - period, least({fill_end}, {block_end}) - period)"
    exploded_df = partitioned_df.selectExpr("*", f"explode({fill_offsets}) AS age")
    forward_fill_exprs = {
        name: f"min_by({ident(name)}, if({ident(name)} IS NULL, NULL, age))"
        for name in features
    }
    period_start = named_columns(
        period_start=f"timestamp_micros((period + age) * {to_micros(step)}L)"
    )
    grouped = exploded_df.groupBy("device_id", "block", *period_start)
    return grouped.agg(
        *named_columns(n_readings="sum(if(age = 0, n, 0))", **forward_fill_exprs)
    ).drop("block")
