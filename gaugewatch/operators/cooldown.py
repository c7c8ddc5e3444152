"""Rate-limit anomaly notifications to one per device per cooldown period.

Whether an anomaly triggers a notification depends on the previous notification, which a window function cannot
express. Each device is therefore scanned sequentially, over time buckets (cells) rather than rows. Cells start one
second wide, and only those in which a cooldown may expire are subdivided. A task's input size thus depends on the
batch's time span, regardless of how many rows a device has.
"""

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugewatch.frames import materialise
from gaugewatch.functions.sql import ident, named_columns, struct, with_columns
from gaugewatch.functions.times import to_micros
from gaugewatch.operators.joins import broadcast_or_salted_join
from gaugewatch.operators.monitor import BY_SEQ, drop_missing_device, filter_anomalies
from gaugewatch.operators.ordering import with_running_max, with_slice

COOLDOWN = timedelta(minutes=10)

WAIT_SCHEMA = "device_id string, timestamp timestamp, n_suppressed bigint"

# Initial cell width in microseconds, and the number of subcells an ambiguous cell is split into.
_FIRST_WIDTH = 1_000_000
_DIVISOR = 100

_CELL = struct(device_id="device_id", start="at - pmod(at, width)", width="width")


def _select_anomalies_with_max_time(
    scored: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Select anomalies with ``at``, the running max timestamp. Only rows that advance it can trigger a notification."""
    sort_keys = [ident(name) for name in order_by]
    anomalies = filter_anomalies(drop_missing_device(scored)).filter(
        "timestamp IS NOT NULL"
    )
    projected = anomalies.select("device_id", *sort_keys, "cause", "timestamp")
    with_max_time = with_running_max(
        with_slice(projected, *sort_keys[:2]),
        ["device_id"],
        ", ".join(sort_keys),
        "unix_micros(timestamp)",
        "at",
    )
    return with_max_time.select(
        "device_id",
        "at",
        *named_columns(
            row=f"struct({', '.join(sort_keys)}, cause)", width=f"{_FIRST_WIDTH}L"
        ),
    )


def _scan_cooldown_cells(cells: DataFrame, cooldown_micros: int) -> DataFrame:
    """Return each device's cells that start with a notification, or its ambiguous (``unsure``) cells if any remain.

    A cell covers ``n`` rows from ``earliest`` to ``latest``. Carried-over cooldown state is a row with a null ``cell``.
    Each device's last row has ``held``, the number of anomalies suppressed since its last notification.
    """

    def scan_device(table: pa.Table) -> pa.Table:
        table = table.sort_by([("is_carried", "descending"), ("earliest", "ascending")])
        earliest, latest, counts = (
            table[name].to_numpy() for name in ("earliest", "latest", "n")
        )
        n_state_rows = int(table["is_carried"][0].as_py())
        starts = earliest[n_state_rows:]
        ends = latest[n_state_rows:]
        # Lower and upper bounds on when the current cooldown expires.
        low = high = earliest[0] + cooldown_micros * n_state_rows
        notified_indices = [0] * n_state_rows
        is_ambiguous = np.zeros(len(table), bool)
        while (first := ends.searchsorted(low)) < len(ends):
            last = min(ends.searchsorted(high), len(ends) - 1)
            if starts[first] < high:
                is_ambiguous[n_state_rows + first : n_state_rows + last + 1] = True
            notified_indices.append(n_state_rows + first)
            low = max(low, starts[first]) + cooldown_micros
            high = (
                starts[last] if starts[last] >= high else max(high, ends[last])
            ) + cooldown_micros
        is_ambiguous &= latest > earliest
        output_indices = (
            np.flatnonzero(is_ambiguous)
            if is_ambiguous.any()
            else np.array(notified_indices)
        )
        suppressed = np.add.reduceat(counts, output_indices) - 1
        decision_columns = {
            "unsure": is_ambiguous[output_indices],
            "n_suppressed_before": np.append(0, suppressed[:-1]),
            "held": pa.array(suppressed, mask=output_indices < output_indices[-1]),
        }
        return pa.table(
            {name: table[name].take(output_indices) for name in table.column_names}
            | decision_columns
        )

    decision_schema = "unsure boolean, n_suppressed_before bigint, held bigint"
    return cells.groupBy("device_id").applyInArrow(
        scan_device, f"{cells.schema.toDDL()}, {decision_schema}"
    )


def time_cells(rows: DataFrame) -> DataFrame:
    """Reduce rows of ``device_id, at, width, row`` to one row per cell using map-side aggregation."""
    aggregates = named_columns(
        earliest="min(at)", latest="max(at)", n="count(*)", first="min(row)"
    )
    return rows.groupBy("device_id", *named_columns(cell=_CELL)).agg(*aggregates)


def decide_notifications(
    scored: DataFrame,
    cooldown_state: DataFrame,
    order_by: Sequence[str] = BY_SEQ,
    cooldown: timedelta = COOLDOWN,
) -> DataFrame:
    """Apply the cooldown to each device's anomalies in order, resuming from its row in ``cooldown_state``.

    Whole-second timestamps take one pass; microsecond timestamps take up to four. Pass the materialised result to
    ``select_notifications`` and ``get_cooldown_state``.
    """
    if to_micros(cooldown) <= 0:
        raise ValueError("the cooldown must be positive")
    notified_at = "unix_micros(timestamp)"
    state_rows = cooldown_state.select(
        "device_id",
        *named_columns(earliest=notified_at, latest=notified_at, n="n_suppressed + 1"),
    )
    rows = _select_anomalies_with_max_time(scored, order_by)
    while True:
        cells = time_cells(rows).unionByName(state_rows, allowMissingColumns=True)
        decisions = materialise(
            _scan_cooldown_cells(
                with_columns(cells, {"is_carried": "cell IS NULL"}), to_micros(cooldown)
            )
        )
        ambiguous_cells = decisions.filter("unsure").select("cell", "unsure")
        if ambiguous_cells.isEmpty():
            return decisions
        flagged = broadcast_or_salted_join(
            with_columns(materialise(rows), {"cell": _CELL}),
            ambiguous_cells,
            "cell",
            "row",
        )
        rows = with_columns(
            flagged, {"width": f"if(unsure, width div {_DIVISOR}, width)"}
        ).select(*rows.columns)


def select_notifications(decisions: DataFrame) -> DataFrame:
    """Return the notifications, each with the number of anomalies suppressed since the device's previous one."""
    *sort_keys, cause = (
        f"first.{ident(name)}" for name in decisions.schema["first"].dataType.names
    )
    return decisions.filter("NOT is_carried").selectExpr(
        "device_id",
        *sort_keys,
        "timestamp_micros(earliest) AS timestamp",
        cause,
        "n_suppressed_before",
    )


def get_cooldown_state(decisions: DataFrame) -> DataFrame:
    """Return each device's last notification time and the count of anomalies suppressed since, as ``WAIT_SCHEMA``."""
    latest = decisions.filter("held IS NOT NULL")
    return latest.selectExpr(
        "device_id", "timestamp_micros(earliest) AS timestamp", "held AS n_suppressed"
    )
