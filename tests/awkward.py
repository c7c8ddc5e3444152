"""Generate small edge-case telemetry tables for the tests. All rows, including the corrupted text, are synthetic."""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gaugewatch.schema import CONTINUOUS_SENSORS, SENSORS, SERVING_FIELDS

NOW = datetime(2025, 3, 15, tzinfo=timezone.utc)

SKEWED_DEVICE_ID = "busy"
EDGE_CASE_IDS = [
    "a",
    "A",
    "a ",
    " a",
    "007",
    "7",
    "",
    None,
    "x,y",
    'q"r',
    "é/=%41",
    "#",
    "null",
    "z" * 300,
    ":" * 90,
    "\\N",
]
LINE_UNSAFE_IDS = [
    "l\nf",
    "c\r\n",
    " ",
    "n\0l",
    "x._COPYING_",
    "__HIVE_DEFAULT_PARTITION__",
]

MEAN = [0.0044, 58.0, 0.5, 0.0073, 0.1, 0.019, 23.0]
STD = [0.0011, 12.5, 0.5, 0.0014, 0.3, 0.004, 4.0]
MODELS = [
    {
        "model_name": "live",
        "mean": MEAN,
        "std": STD,
        "centres": [[-0.8] * 7, [0.8] * 7, [40.0] * 7],
    },
    {
        "model_name": "candidate",
        "mean": MEAN,
        "std": [*STD[:4], 0.0, *STD[5:]],
        "centres": [[0.0] * 7],
    },
]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_READING_SCHEMA = pa.schema(
    [("reading_id", pa.int64()), ("ts", _TIMESTAMP_TYPE), ("device", pa.string())]
    + [
        (name, pa.float64() if name in CONTINUOUS_SENSORS else pa.bool_())
        for name in SENSORS
    ]
)
_DRILL_SCHEMA = _READING_SCHEMA.append(pa.field("scenario", pa.string()))
_SERVING_SCHEMA = pa.schema(
    [("seq", pa.int64()), ("device_id", pa.string())]
    + [(name, pa.float32()) for name in SERVING_FIELDS[1:8]]
    + [
        ("cluster", pa.int32()),
        ("status", pa.string()),
        ("score", pa.float64()),
        ("cause", pa.string()),
    ]
    + [("timestamp", _TIMESTAMP_TYPE)]
)
_HISTORY_SCHEMA = pa.schema(
    [("device_id", pa.string()), ("timestamp", _TIMESTAMP_TYPE), ("date", pa.string())]
    + [(name, pa.float32()) for name in ("temp", "humidity", "smoke")]
    + [("cluster", pa.int32()), ("analysis", pa.string())]
)
_MESSAGE_SCHEMA = pa.schema(
    [
        ("msg_offset", pa.int64()),
        ("partition_id", pa.int64()),
        ("broker_ts", _TIMESTAMP_TYPE),
        ("payload", pa.binary()),
    ]
)


class _EdgeCaseGenerator(random.Random):
    def device(self, ids=(*EDGE_CASE_IDS, *LINE_UNSAFE_IDS)):
        return SKEWED_DEVICE_ID if self.random() < 0.5 else self.choice(ids)

    def moment(self, hours: int, step_seconds: int) -> datetime:
        """Return a random timestamp on or just off a step boundary, so ties and boundary values are common."""
        aligned_ts = NOW - timedelta(
            seconds=step_seconds * self.randrange(-2, hours * 3600 // step_seconds)
        )
        return aligned_ts + timedelta(
            microseconds=self.choice([0, 0, 0, 0, 1, -1, 500_000])
        )

    def spoil(
        self,
        value,
        replacements=(None, math.nan, math.inf, -math.inf, 0.0, -999.0),
        chance=0.01,
    ):
        return self.choice(replacements) if self.random() < chance else value

    def sensors(self) -> dict:
        centre = self.choice([-0.8, 0.8])
        values = {
            name: round(m + s * self.gauss(centre, 0.3), 6)
            for name, m, s in zip(SENSORS, MEAN, STD)
        }
        return values | {
            "light": float(centre > 0),
            "motion": float(self.random() < 0.1),
        }

    def readings(self, count: int, faults: bool) -> list[dict]:
        rows = []
        for i in range(count):
            row = self.sensors() | {
                "reading_id": 2**40 + 7 * i,
                "device": self.device(),
            }
            row["ts"] = self.moment(30, 1800)
            if faults:
                row["scenario"] = self.choice(
                    ["none"] * 6 + ["overheat", "humidity", "None", None]
                )
                row |= {"overheat": {"temp": 99.0}, "humidity": {"humidity": 99.5}}.get(
                    row["scenario"], {}
                )
            elif row["device"] == SKEWED_DEVICE_ID:
                row["ts"] = NOW if i % 2 else row["ts"]
                row["lpg"] = 0.006 if i % 101 else 0.007
            row["ts"] = self.spoil(
                row["ts"], [None, datetime(1969, 12, 31, 23, 30, tzinfo=timezone.utc)]
            )
            edge_values = (None, math.nan, math.inf, -math.inf, 0.0)
            row |= {
                name: self.spoil(row[name], edge_values) for name in CONTINUOUS_SENSORS
            }
            rows.append(
                row
                | {
                    name: self.spoil(bool(row[name]), [None])
                    for name in ("light", "motion")
                }
            )
        base_row = self.sensors() | {
            "light": True,
            "motion": False,
            "ts": NOW,
            "scenario": "none",
        }
        constant_rows = [
            base_row | {"reading_id": -i, "device": "constant"} for i in range(1, 13)
        ]
        return [*rows, *constant_rows, base_row | {"reading_id": 0, "device": "lone"}]

    def served(self, count: int) -> list[dict]:
        rows = []
        for i in range(count):
            row = {
                name: self.spoil(value, chance=0.03)
                for name, value in self.sensors().items()
            }
            rows.append(
                row
                | {
                    "seq": i**3,
                    "device_id": self.device(),
                    "temp": self.spoil(
                        row["temp"], [50.0, 50.25, 0.25, -0.04, 1e9], 0.2
                    ),
                    "cluster": self.choice([0, 1, None]),
                    "status": self.choice(
                        ["ANOMALY"] * 18 + ["NORMAL"] * 9 + [None, "anomaly", "ERROR"]
                    ),
                    "score": self.spoil(
                        self.randrange(2000) / 200, [None, math.nan, math.inf], 0.05
                    ),
                    "cause": self.choice([*SENSORS, "RAS", "Temp", None]),
                    "timestamp": self.spoil(
                        self.moment(4, 300).replace(microsecond=0), [None], 0.03
                    ),
                }
            )
        return rows + [row | {"seq": -1 - i} for i, row in enumerate(rows[:40])]

    def history(self, serving_rows: list[dict]) -> list[dict]:
        analyses = [
            "ANOMALY|4.50|temp",
            "NORMAL|1.25|RAS",
            "ANOMALY|inf|co",
            "ANOMALY",
            "ANOMALYX|1|a",
            "ERROR|0|NONE",
        ]
        malformed = [
            None,
            "",
            "|",
            "ANOMALY|n/a|",
            "NORMAL|nan|RAS|retry",
            "anomaly|1e2|co",
            "NORMAL|1d|RAS",
        ]
        malformed += [" ANOMALY|3|co"]
        rows = []
        for row in serving_rows:
            for _ in range(self.choice([0, 1, 1, 2]) if row["timestamp"] else 0):
                ts = row["timestamp"] + timedelta(
                    microseconds=self.choice([0, 0, 999_999, -1])
                )
                date = self.choice(["2025-03-14"] * 5 + ["2025-03-11", "2025-03-12"])
                rows.append(
                    row
                    | {
                        "timestamp": ts,
                        "date": date,
                        "analysis": self.choice(analyses * 3 + malformed),
                    }
                )
        normal_row = rows[0] | {"date": "2025-03-01", "analysis": "NORMAL|1.00|RAS"}
        return [*rows, *rows[:60], normal_row]

    def messages(self, count: int) -> list[dict]:
        malformed = [
            None,
            b"",
            b"{}",
            b" { } ",
            b"[]",
            b"42",
            b'"x"',
            b"reset",
            b"\xff\xfe",
            b'{"device_id":"\xff"}',
        ]
        malformed += [
            b'{"device_id":"a","temp":2',
            b'{"temp":1} x',
            b'{"temp":1}{"co":2}',
            b'[{"temp":1}]',
            b"{'temp':1}",
        ]
        edge_values = [
            None,
            math.nan,
            math.inf,
            True,
            "21.5",
            "NaN",
            "Infinity",
            [1],
            {"temp": 1},
            7,
            1e39,
        ]
        rows = []
        for i in range(count):
            fields = {
                name: self.spoil(value, edge_values, 0.02)
                for name, value in self.sensors().items()
            }
            fields |= {
                "device_id": self.spoil(self.device(), [9000, "NaN"], 0.05),
                "board": {"temp": "NaN"},
            }
            body = json.dumps(fields, ensure_ascii=self.random() < 0.5) + self.choice(
                ["", "", " \n"]
            )
            payload = self.choice(malformed) if self.random() < 0.3 else body.encode()
            broker_ts = self.moment(1, 10) + timedelta(hours=self.choice([0, 0, 0, 12]))
            broker_ts = (
                broker_ts if payload == body.encode() else broker_ts.replace(minute=0)
            )
            position = {"msg_offset": 2**33 + i // 3, "partition_id": i % 3}
            rows.append(position | {"broker_ts": broker_ts, "payload": payload})
        return rows

    def line(self, fields: list) -> str:
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL] * 4 + [csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
        line = buffer.getvalue()
        return self.spoil(
            line,
            ["", line[: self.randrange(len(line) + 1)], f"{line},", line + line],
            0.1,
        )

    def uploads(self) -> list[dict]:
        edge_values = [
            "",
            " ",
            "TRUE",
            " false ",
            "n/a",
            "NaN",
            "21,5",
            " 1.5e1 ",
            "+3",
            ".5",
            "5.",
            "1d",
            "0x10",
            "Infinity",
        ]
        files = [
            None,
            "",
            "device",
            "device\r\n",
            "\n\n",
            "Device,temp\na,1",
            "temp,device,temp,device\n1,a,2,b",
        ]
        for n_rows in [3, 20, 20, 40, 700]:
            columns = self.sample(["device", "note", *SENSORS], 9)[
                : self.choice([9, 9, 6])
            ]
            lines = [
                ",".join(
                    self.choice([name, f" {name} ", f'"{name}"']) for name in columns
                )
            ]
            for _ in range(n_rows):
                row = {
                    name: self.spoil(value, edge_values, 0.05)
                    for name, value in self.sensors().items()
                }
                row |= {
                    "device": self.device(EDGE_CASE_IDS),
                    "note": self.choice([1, -2]),
                }
                lines.append(self.line([row[name] for name in columns]))
            files.append(
                self.choice(["\n", "\r\n"]).join(lines) + self.choice(["", "\n"])
            )
        return [
            {"file_name": f"upload {i}.csv", "content": content}
            for i, content in enumerate(files)
        ]

    def serving_lines(self, serving_rows: list[dict]) -> list[dict]:
        malformed_timestamps = [
            "2025-02-30 00:00:00",
            "2025-3-14 23:30:00",
            "2025-03-14T23:30:00",
            "2025-03-14 23:30:00.5",
            "soon",
        ]
        rows = []
        for row in (
            row for row in serving_rows if row["device_id"] not in LINE_UNSAFE_IDS
        ):
            ts = self.spoil(
                row["timestamp"] and f"{row['timestamp']:%Y-%m-%d %H:%M:%S}",
                malformed_timestamps,
                0.1,
            )
            row = row | {
                "timestamp": ts,
                "cluster": self.spoil(row["cluster"], ["1.0", "#ERR", "9" * 12], 0.1),
            }
            line = self.line([row[name] for name in SERVING_FIELDS])
            rows.append({"seq": row["seq"], "line": self.spoil(line, [None])})
        return rows


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    """Write each edge-case table as a folder of three Parquet files, so that multiple tasks read it."""
    generator = _EdgeCaseGenerator(seed)
    serving_rows = generator.served(900)
    tables = {
        "train_readings": pa.Table.from_pylist(
            generator.readings(1500, faults=False), _READING_SCHEMA
        ),
        "drill_readings": pa.Table.from_pylist(
            generator.readings(1500, faults=True), _DRILL_SCHEMA
        ),
        "replay_files": pa.Table.from_pylist(generator.uploads()),
        "sensor_messages": pa.Table.from_pylist(
            generator.messages(900), _MESSAGE_SCHEMA
        ),
        "stored_models": pa.Table.from_pylist(MODELS),
        "serving_rows": pa.Table.from_pylist(serving_rows, _SERVING_SCHEMA),
        "serving_lines": pa.Table.from_pylist(generator.serving_lines(serving_rows)),
        "history_rows": pa.Table.from_pylist(
            generator.history(serving_rows), _HISTORY_SCHEMA
        ),
    }
    for name, table in tables.items():
        (folder / f"{name}.parquet").mkdir()
        shuffled_indices = generator.sample(range(table.num_rows), table.num_rows)
        for part in range(3):
            rows = table.take(pa.array(shuffled_indices[part::3], pa.int64()))
            pq.write_table(rows, folder / f"{name}.parquet" / f"part-{part}.parquet")
