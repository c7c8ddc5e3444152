"""Column names, table schemas and default settings shared by all jobs."""

from datetime import timedelta

# Sensor order defines the feature vector indices and breaks ties between root causes.
SENSORS = ("co", "humidity", "light", "lpg", "motion", "smoke", "temp")
CONTINUOUS_SENSORS = ("co", "humidity", "lpg", "smoke", "temp")

# Status and cause labels. RAS stands for "nothing to report".
NORMAL = "NORMAL"
ANOMALY = "ANOMALY"
ERROR = "ERROR"
NO_CAUSE = "RAS"
ERROR_CAUSE = "NONE"

# Detector and monitor defaults.
DEFAULT_NUM_CLUSTERS = 2
DEFAULT_SEED = 42
ANOMALY_THRESHOLD = 3.0
FAULT_RATE = 0.15
TRIGGER_INTERVAL = "2 seconds"
LOOKBACK = timedelta(hours=1)
HOT_TEMP_THRESHOLD = 50.0
SERIES_LENGTH = 50
FEED_LENGTH = 10
LIVE_MODEL = "live"

# Serving and history table columns, in storage order.
SERVING_TYPES = {
    "device_id": "string",
    "temp": "float",
    "humidity": "float",
    "smoke": "float",
    "co": "float",
    "lpg": "float",
    "motion": "float",
    "light": "float",
    "cluster": "int",
    "status": "string",
    "score": "double",
    "cause": "string",
    "timestamp": "timestamp",
}
HISTORY_TYPES = {
    "device_id": "string",
    "timestamp": "timestamp",
    "date": "string",
    "temp": "float",
    "humidity": "float",
    "smoke": "float",
    "cluster": "int",
    "analysis": "string",
}
SERVING_FIELDS = tuple(SERVING_TYPES)
HISTORY_FIELDS = tuple(HISTORY_TYPES)

# The monitor's live feed columns, and the numeric columns it displays as 0 when missing.
FEED_FIELDS = (
    "timestamp",
    "device_id",
    "status",
    "temp",
    "humidity",
    "smoke",
    "co",
    "lpg",
    "cause",
)
MONITORED_NUMERIC_FIELDS = ("score", "temp", "humidity", "smoke", "co", "lpg")

# Partition and offset identify a message; serving rows are ordered by batch ID, then partition and offset.
MESSAGE_POSITION = ("partition_id", "msg_offset")
ARRIVAL_ORDER = ("batch_id", *MESSAGE_POSITION)


def to_ddl(column_types: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


READING_SCHEMA = (
    "reading_id bigint, ts timestamp, device string, co double, humidity double, light boolean, "
    "lpg double, motion boolean, smoke double, temp double"
)
UPLOAD_SCHEMA = "file_name string, content string"
MESSAGE_SCHEMA = (
    "partition_id bigint, msg_offset bigint, broker_ts timestamp, payload binary"
)
HISTORY_SCHEMA = to_ddl(HISTORY_TYPES)
