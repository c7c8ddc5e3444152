import json
import math
import random

import numpy as np
import pandas as pd

from gaugewatch.frames import create_small_df
from gaugewatch.jobs import publish
from gaugewatch.operators.messages import json_decode, json_encode, profile_json_keys
from gaugewatch.operators.prepare import select_reading_columns
from gaugewatch.plans import ingestion, steps
from gaugewatch.plans.tables import table
from gaugewatch.schema import MESSAGE_SCHEMA, SENSORS
from gaugewatch.sources.topics import (
    Topic,
    from_kafka_records,
    build_kafka_options,
    to_kafka_records,
)
from tests import by_hand
from tests.compare import assert_rows_equal

# Synthetic edge-case and malformed payloads, as (payload, well_formed, device_id, temp).
PAYLOADS = [
    (b'{"device_id":"a","temp":21}', True, "a", 21.0),
    (b'\t{ "temp" : 2.1e1 , "device_id" : "\\u00e9 " }\r\n', True, "é ", 21.0),
    (b'{"device_id":7,"light":true,"temp":21}', True, "7", 21.0),
    (b'{"device_id":"NaN","temp":"NaN"}', True, "NaN", None),
    (b'{"temp" : "-Infinity"}', True, None, None),
    (b'{"temp":NaN,"board":{"temp":"NaN"}}', True, None, math.nan),
    (b'{"temp":-Infinity}', True, None, -math.inf),
    (b'{"TEMP":1,"board":{"temp":2}}', True, None, None),
    (b'{"note":"}"}', True, None, None),
    (b"{ }", True, None, None),
    (rb'{"t\u0065mp":"Infinity"}', True, None, None),
    (rb'{"\u0074e\u006Dp":1.5,"device_\u0069d":"a"}', True, "a", 1.5),
    (rb'{"temp":"Infinit\u0079"}', True, None, None),
    (b'{"temp":1,"temp":true}', True, None, None),
    (b'{"temp":[],"temp":2,"end":0}', True, None, 2.0),
    (b'{"device_id":"d","temp":5,"__closed__":true} junk }', False, None, None),
    (b'{"device_id":"d","temp":5,"end":0} {}', False, None, None),
    (rb'{"device_id":"\q","temp":5}', False, None, None),
    (b'{"temp":+INF}', False, None, None),
    (b'{"temp":1,}', False, None, None),
    (b'{"temp":1}}', False, None, None),
    (b'{"temp":1} {"temp":2}', False, None, None),
    (b'{"temp":1,"board":{"rev":2}', False, None, None),
    (b'{"temp":1,"note":"}', False, None, None),
    (b'{"temp":01}', False, None, None),
    (b'{"temp":1,"note":"\xc3"}', False, None, None),
    (b'[{"temp":1}]', False, None, None),
    (b"}", False, None, None),
    (b"", False, None, None),
    (None, False, None, None),
]


def test_decode_requires_a_single_complete_json_object(spark):
    messages = create_small_df(spark, ([row[0]] for row in PAYLOADS), "payload binary")
    assert_rows_equal(
        json_decode(messages)
        .select("payload", "well_formed", "device_id", "temp")
        .collect(),
        PAYLOADS,
    )


def test_decode_matches_python_parser(spark, folder):
    decoded = by_hand.to_pandas(json_decode(table(spark, folder, "sensor_messages")))
    expected = pd.DataFrame(map(by_hand.decode, decoded.payload))
    assert decoded.device_id.tolist() == expected.device_id.tolist()
    np.testing.assert_array_equal(
        by_hand.fill_missing_values(decoded), by_hand.fill_missing_values(expected)
    )


def generate_random_json(rng: random.Random, depth: int = 0) -> str:
    """Generate a random JSON value (an object at depth 0) with keys and strings chosen to mislead a decoder."""
    keys = [
        "temp",
        "temp",
        r"t\u0065mp",
        "co",
        "Temp",
        "end",
        "",
        "}",
        r"\",\"temp\":\"",
        "device_id",
    ]
    scalars = [
        "0",
        "-0.5",
        "12e2",
        "1E+39",
        "NaN",
        "-Infinity",
        "null",
        "true",
        '"NaN"',
        '"7"',
        r'"\\"',
        '"é{[,"',
    ]

    def pad(token: str) -> str:
        return (
            rng.choice(["", "", "", " ", "\r\n\t"])
            + token
            + rng.choice([""] * 9 + [" "])
        )

    def generate_member(key: str) -> str:
        value = (
            rng.choice(['"a"', r'"\u00e9\n"', "7", "null"])
            if key == "device_id"
            else generate_random_json(rng, depth + 1)
        )
        return pad(f'"{key}"') + ":" + value

    kind = rng.choice("ssssoa" if depth < 4 else "s") if depth else "o"
    size = rng.randrange(4)
    if kind == "o":
        return pad(
            "{" + ",".join(map(generate_member, rng.choices(keys, k=size))) + "}"
        )
    items = (generate_random_json(rng, depth + 1) for _ in range(size))
    return pad(f"[{','.join(items)}]" if kind == "a" else rng.choice(scalars))


def test_decode_matches_python_parser_on_fuzzed_payloads(spark):
    rng = random.Random(1)
    payloads = []
    fuzz_chars = [*"{}[]\",:\\'01-+.eu/ \t\0\x0c\ufeff", "", ""]
    for _ in range(40_000):
        payload = generate_random_json(rng)
        for _ in range(rng.choice([0, 1, 1, 2])):
            pos = rng.randrange(len(payload) + 1)
            payload = (
                payload[:pos]
                + rng.choice(fuzz_chars)
                + payload[pos + rng.randrange(2) :]
            )
        payloads.append(payload.encode())

    def decode_with_python(payload: bytes) -> tuple:
        try:
            is_object = isinstance(json.loads(payload.decode()), dict)
        except ValueError:
            is_object = False
        fields = by_hand.decode(payload)
        with np.errstate(over="ignore"):
            numbers = (
                None if fields[n] is None else float(np.float32(fields[n]))
                for n in ("temp", "co")
            )
            return payload, is_object, fields["device_id"] is None, *numbers

    decoded = json_decode(create_small_df(spark, zip(payloads), "payload binary"))
    expected = list(map(decode_with_python, payloads))
    assert_rows_equal(
        decoded.selectExpr(
            "payload", "well_formed", "device_id IS NULL", "temp", "co"
        ).collect(),
        expected,
    )
    assert 0.25 < np.mean([row[1] for row in expected]) < 0.75


def test_encoded_readings_round_trip_through_json_parser(spark, awkward):
    rows = (row.asDict() for row in steps.reading_projection(spark, awkward).collect())
    readings = {row.pop("reading_id"): row for row in rows}
    for reading_id, message in steps.json_encode(spark, awkward).collect():
        expected = {
            name: value
            for name, value in readings[reading_id].items()
            if value is not None
        }
        assert json.dumps(json.loads(message), sort_keys=True) == json.dumps(
            expected, sort_keys=True
        )


def test_payload_contains_only_device_id_and_non_null_sensors(spark):
    df = spark.sql(
        "SELECT '007' AS device, ' TRUE ' AS light, 'junk' AS temp, 'fire' AS scenario"
    )
    (payload,) = (
        json_encode(select_reading_columns(df, keep=["scenario"]))
        .select("payload")
        .first()
    )
    assert json.loads(payload) == {"light": 1.0, "device_id": "007"}


def test_every_message_is_either_valid_or_quarantined(spark, awkward, path):
    messages = table(spark, awkward, "sensor_messages")
    publish.quarantine(messages, path)
    valid = publish.read_messages_by_outcome(spark, path, publish.VALID)
    quarantined = publish.read_messages_by_outcome(spark, path, publish.QUARANTINED)
    assert_rows_equal(
        valid.unionByName(quarantined).select(*messages.columns).collect(),
        messages.collect(),
    )
    assert valid.where("reason IS NOT NULL").isEmpty() and not valid.isEmpty()
    assert (
        quarantined.count() == ingestion.quarantine_bad_messages(spark, awkward).count()
    )


def test_kafka_records_map_to_messages_and_back(spark):
    topic = Topic.parse("kafka://one:9092,two:9092/readings?startingOffsets=earliest")
    options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "startingOffsets": "earliest",
    }
    assert topic == Topic("kafka", "readings", options)
    assert {
        "subscribe",
        "minPartitions",
        "maxOffsetsPerTrigger",
        "startingOffsets",
    } < set(build_kafka_options(spark, topic))
    records = spark.sql(
        "SELECT binary(NULL) AS key, binary('{}') AS value, 'readings' AS topic, 3 AS partition, 9L AS offset, "
        "timestamp_seconds(5) AS timestamp, 0 AS timestampType"
    )
    messages = from_kafka_records(records)
    assert messages.dtypes == create_small_df(spark, [], MESSAGE_SCHEMA).dtypes
    assert to_kafka_records(messages).first().asDict() == {"value": b"{}"}


def test_filtering_decoded_messages_parses_json_once(spark, awkward):
    decoded = json_decode(table(spark, awkward, "sensor_messages")).where(
        "device_id IS NOT NULL AND temp > 1"
    )
    assert (
        decoded.select(*SENSORS)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("from_json(")
        == 1
    )


def test_key_profile_uses_type_of_last_value_per_key(spark):
    # Synthetic edge-case payloads.
    payloads = [
        rb'{"t\u0065mp": "1", "temp": NaN, "": null, "a\"b": "x\\", "Temp ": [1], "o": {"co": "\""}, "light": false}',
        b'{"temp": -Infinity, "device_id": 7, "long": "' + b"\\n" * 20_000 + b'"}',
        b"{ }",
        b'{"temp": "true"}',
        b'{"temp": 1} x',
        None,
    ]
    messages = create_small_df(spark, zip(payloads), "payload binary").selectExpr(
        "*", "timestamp_seconds(-1) AS broker_ts"
    )
    actual = profile_json_keys(messages).selectExpr(
        "string(day)", "key_name", "value_type", "share", "in_schema"
    )
    expected = [
        ("temp", "number", 0.5, True),
        ("temp", "string", 0.25, True),
        ("", "null", 0.25, False),
        ('a"b', "string", 0.25, False),
        ("Temp ", "array", 0.25, False),
        ("o", "object", 0.25, False),
        ("light", "boolean", 0.25, True),
        ("device_id", "number", 0.25, True),
        ("long", "string", 0.25, False),
    ]
    assert_rows_equal(actual.collect(), [("1969-12-31", *row) for row in expected])
