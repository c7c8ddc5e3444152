"""Encode readings as message payloads, decode them, and diagnose invalid payloads."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from gaugewatch.frames import materialise
from gaugewatch.functions import payloads
from gaugewatch.functions.numbers import is_finite
from gaugewatch.functions.sql import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    with_columns_no_pushdown,
    ident,
    named_columns,
    over,
    text,
    with_columns,
)
from gaugewatch.functions.times import (
    to_micros,
    micros_between,
    period_index,
    period_start,
    shift_timestamp,
    utc_date,
)
from gaugewatch.operators.joins import broadcast_or_salted_join
from gaugewatch.operators.ordering import with_running_max, with_slice
from gaugewatch.schema import SENSORS

RESEND_WINDOW = timedelta(seconds=10)
GRACE_PERIOD = timedelta(minutes=1)

_WINDOWS_PER_SLICE = 360


def json_encode(df: DataFrame, features: Sequence[str] = SENSORS) -> DataFrame:
    """Add ``payload``: UTF-8 JSON containing only the device id and the sensors present in the input."""
    input_cols = df.columns
    sensors = [name for name in features if name in input_cols]
    encoded = with_columns(
        df, {"payload": payloads.reading_to_json([*sensors, "device_id"])}
    )
    return with_columns(
        encoded,
        {"payload": f"binary({payloads.unquote_non_finite('payload', sensors)})"},
    )


def json_decode(
    messages: DataFrame, features: Sequence[str] = SENSORS, number_type: str = "float"
) -> DataFrame:
    """Add ``device_id``, the sensors and ``well_formed`` to each message, parsing its payload once.

    No messages are dropped and no values are imputed. If the payload is not a single UTF-8 JSON object, the
    device id and all sensors are null. If a sensor value is not an unquoted number, only that sensor is null.
    Keys are unescaped before matching, and the last value of a duplicate key is used.
    """
    parsed = with_columns(
        messages, {"_json": payloads.parse_payload("payload", features, number_type)}
    )
    fields = {name: f"_json.{ident(name)}" for name in ["device_id", *features]}
    return with_columns_no_pushdown(
        parsed, {**fields, "well_formed": "_json IS NOT NULL"}, drop=["_json"]
    )


def diagnose_messages(
    messages: DataFrame, features: Sequence[str] = SENSORS
) -> DataFrame:
    """Add ``reason`` (null for a valid message), ``bad_sensors`` and ``payload_bytes``.

    The reasons, most severe first, are ``empty``, ``not_object``, ``no_device`` and ``bad_sensor``. They
    flag the messages that the scorer zero-fills or that the monitor filters out.
    """
    bad_sensor_exprs = ", ".join(
        f"if({is_finite(ident(name))}, NULL, {text(name)})" for name in features
    )
    diagnostics = with_columns(
        json_decode(messages, features),
        {
            "bad_sensors": f"if(well_formed, concat_ws(',', {bad_sensor_exprs}), NULL)",
            "payload_bytes": "coalesce(octet_length(payload), 0)",
        },
    )
    reason = """CASE WHEN payload_bytes = 0 THEN 'empty'
                     WHEN NOT well_formed THEN 'not_object'
                     WHEN device_id IS NULL THEN 'no_device'
                     WHEN bad_sensors != '' THEN 'bad_sensor' END"""
    return diagnostics.selectExpr(
        *map(ident, messages.columns),
        f"{reason} AS reason",
        "bad_sensors",
        "payload_bytes",
    )


def compute_topic_lateness(
    messages: DataFrame, grace: timedelta = GRACE_PERIOD
) -> DataFrame:
    """Count skipped offsets and late messages per topic partition.

    A message's delay is how far its timestamp lags the maximum seen so far in its partition. The maximum delay
    indicates how long a history date can still receive late data, and therefore when it can be compacted.
    """
    metadata = with_slice(
        messages.select("partition_id", "msg_offset", "broker_ts"), "msg_offset"
    )
    delay_micros = micros_between("broker_ts", "newest")
    arrivals = with_running_max(
        metadata, ["partition_id"], "msg_offset", "broker_ts", "newest"
    )
    return arrivals.groupBy("partition_id").agg(
        *named_columns(
            n_messages="count(*)",
            n_skipped_offsets="max(msg_offset) - min(msg_offset) + 1 - count(*)",
            n_late=f"count_if({delay_micros} > {to_micros(grace)}L)",
            max_delay_seconds=f"max({delay_micros}) / 1e6",
        )
    )


def with_batch_number(messages: DataFrame, n_batches: int) -> DataFrame:
    """Add ``batch_no`` by splitting each partition's offset range into equal batches, as a subscriber would."""
    offset_ranges = messages.groupBy("partition_id").agg(
        *named_columns(_first="min(msg_offset)", _last="max(msg_offset)")
    )
    relative_offset, offset_span = (
        f"(CAST({offset} AS decimal(20)) - _first)"
        for offset in ("msg_offset", "_last")
    )
    joined = broadcast_or_salted_join(
        messages, offset_ranges, "partition_id", "msg_offset"
    )
    return with_columns(
        joined,
        {"batch_no": f"int({n_batches} * {relative_offset} DIV ({offset_span} + 1))"},
    ).drop("_first", "_last")


def aggregate_payload_bursts(
    messages: DataFrame, window: timedelta = RESEND_WINDOW
) -> DataFrame:
    """Count the copies of each payload per tumbling window of length ``window``.

    Copies within one window always belong to the same resend chain, so ``deduplicate_resends`` needs only these
    aggregates. Bursts from different batches can be unioned. A payload is identified by its
    SHA-256 digest, which is null for a null payload.
    """
    return messages.groupBy(
        *named_columns(
            digest="unhex(sha2(payload, 256))", period=period_index("broker_ts", window)
        )
    ).agg(
        *named_columns(
            first="min(struct(broker_ts, partition_id, msg_offset))",
            last_ts="max(broker_ts)",
            n_copies="count(*)",
        )
    )


def _merge_resend_chains(
    partial_chains: DataFrame, keys: Sequence[str], window: timedelta
) -> DataFrame:
    """Merge each group's consecutive partial chains that are at most ``window`` apart."""
    previous_end = f"max(last_ts) {over(keys, ['first'], PRECEDING_ROWS_FRAME)}"
    is_resend = f"coalesce({micros_between(previous_end, 'first.broker_ts')} <= {to_micros(window)}L, false)"
    chain_start = (
        f"last(if(resent, NULL, first), true) {over(keys, ['first'], CUMULATIVE_FRAME)}"
    )
    chained = with_columns(
        with_columns(partial_chains, {"resent": is_resend}), {"origin": chain_start}
    )
    merged = chained.groupBy(*keys, "origin").agg(
        *named_columns(last_ts="max(last_ts)", n_copies="sum(n_copies)")
    )
    return merged.withColumnRenamed("origin", "first")


def deduplicate_resends(
    bursts: DataFrame, window: timedelta = RESEND_WINDOW
) -> DataFrame:
    """Return the first message of each resend chain, with the number of copies in the chain.

    A resend follows an identical payload within ``window``. Chains are built per payload and time slice to avoid
    skew from continuously repeated payloads. Only the chains at slice boundaries are then merged across slices.
    """
    slice_width = _WINDOWS_PER_SLICE * window
    sliced = with_columns(
        bursts, {"slice_start": period_start("first.broker_ts", slice_width)}
    )
    chains = _merge_resend_chains(sliced, ["digest", "slice_start"], window)
    is_at_boundary = f"first.broker_ts <= {shift_timestamp('slice_start', window)} OR last_ts >= {shift_timestamp('slice_start', slice_width - window)}"
    interior_chains = chains.filter(f"NOT ({is_at_boundary})")
    boundary_chains = _merge_resend_chains(
        chains.filter(is_at_boundary), ["digest"], window
    )
    output_cols = (
        "first.partition_id",
        "first.msg_offset",
        "first.broker_ts",
        "n_copies",
    )
    return interior_chains.select(*output_cols).union(
        boundary_chains.select(*output_cols)
    )


def profile_json_keys(
    messages: DataFrame, features: Sequence[str] = SENSORS
) -> DataFrame:
    """Compute the count and share of messages per UTC day, top-level JSON key and value type.

    Only payloads that are a single well-formed object are counted, and ``share`` is relative to their daily total.
    The last value of a duplicate key is used. ``in_schema`` indicates whether the scorer reads the key; it
    silently ignores all others.
    """
    objects = json_decode(messages.select("broker_ts", "payload"), features=()).filter(
        "well_formed"
    )
    parsed = with_columns_no_pushdown(
        objects.select("broker_ts", "payload"),
        {"keys": payloads.extract_key_types("payload")},
        ["payload"],
    )
    # Append a null sentinel so that every object is counted, even if it has no keys.
    exploded_keys = parsed.selectExpr(
        "broker_ts", f"inline(concat({payloads.deduplicate_keys('keys')}, array(NULL)))"
    )
    aggregates = named_columns(
        n_messages="count(*)", first_seen="min(broker_ts)", last_seen="max(broker_ts)"
    )
    counts = materialise(
        exploded_keys.groupBy(
            *named_columns(day=utc_date("broker_ts")), "key_name", "value_type"
        ).agg(*aggregates)
    )
    daily_totals = counts.filter("value_type IS NULL").selectExpr(
        "day", "n_messages AS n_objects"
    )
    return (
        counts.filter("value_type IS NOT NULL")
        .join(daily_totals, "day")
        .select(
            "day",
            "key_name",
            "value_type",
            "n_messages",
            *named_columns(share="n_messages / n_objects"),
            "first_seen",
            "last_seen",
            *named_columns(
                in_schema=f"key_name IN ({', '.join(map(text, ['device_id', *features]))})"
            ),
        )
    )
