"""Simple, unoptimized NumPy and pandas reference implementations for results that SQL cannot express."""

import csv
import json
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from gaugewatch.schema import SENSORS

_DECIMAL_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def load(folder: str, table_name: str) -> pd.DataFrame:
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pandas()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def fill_missing_values(readings: pd.DataFrame) -> np.ndarray:
    with np.errstate(over="ignore"):
        values = (
            readings[list(SENSORS)]
            .astype(float)
            .to_numpy()
            .astype(np.float32)
            .astype(float)
        )
    return np.where(np.isnan(values), 0.0, values)


def filter_finite_readings(readings: pd.DataFrame) -> pd.DataFrame:
    return readings[np.isfinite(fill_missing_values(readings)).all(axis=1)]


def scaler(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    has_variance = values.min(axis=0) < values.max(axis=0)
    return values.mean(axis=0), (
        values.std(axis=0, ddof=1) * has_variance
        if len(values) > 1
        else np.zeros(values.shape[1])
    )


def standardize(values: np.ndarray, mean, std) -> np.ndarray:
    return np.divide(
        values - mean, std, out=np.zeros_like(values), where=np.asarray(std) != 0
    )


def assign_clusters(points: np.ndarray, centres) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the Euclidean distance to it."""
    squared_distances = ((points[:, None] - np.asarray(centres)) ** 2).sum(axis=2)
    return squared_distances.argmin(axis=1), np.sqrt(squared_distances.min(axis=1))


def stored_model(
    folder: str, model_name: str = "live"
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row = load(folder, "stored_models").set_index("model_name").loc[model_name]
    return row["mean"], row["std"], np.stack(row["centres"])


def score(readings: pd.DataFrame, mean, std, centres) -> tuple[np.ndarray, np.ndarray]:
    return assign_clusters(
        standardize(fill_missing_values(readings), mean, std), centres
    )


def compute_clustering_cost(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def fit_two_centres(points: np.ndarray) -> np.ndarray:
    """Return the lowest-cost centres from Lloyd's algorithm, initialized from per-sensor splits and random pairs."""
    rng = np.random.default_rng(0)
    initializations = [
        (points[:, axis] > 0).astype(int) for axis in range(points.shape[1])
    ]
    initializations += [
        assign_clusters(points, rng.choice(points, 2, replace=False))[0]
        for _ in range(10)
    ]
    results = []
    for labels in (
        initial_labels
        for initial_labels in initializations
        if len(set(initial_labels)) == 2
    ):
        for _ in range(50):
            centres = np.stack(
                [points[labels == label].mean(axis=0) for label in (0, 1)]
            )
            previous_labels, labels = labels, assign_clusters(points, centres)[0]
            if (previous_labels == labels).all():
                break
        results.append((compute_clustering_cost(points, labels), centres.tolist()))
    return np.array(min(results)[1])


def decode(payload: bytes | None) -> dict:
    try:
        fields = json.loads(payload.decode())
    except (AttributeError, ValueError):
        fields = None
    fields = fields if isinstance(fields, dict) else {}
    device_id = fields.get("device_id")
    sensor_values = {
        name: fields[name] if type(fields.get(name)) in (int, float) else None
        for name in SENSORS
    }
    return {"device_id": None if device_id is None else str(device_id), **sensor_values}


def parse_measurement(field: str) -> float | None:
    field = field.strip(" ")
    return (
        float(field)
        if _DECIMAL_PATTERN.fullmatch(field)
        else {"true": 1.0, "false": 0.0}.get(field.lower())
    )


def parse_uploads(uploads: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for file_name, content in zip(uploads.file_name, uploads.content):
        header, *lines = re.split(r"\r?\n", content or "")
        columns = [field.strip(" ") for field in next(csv.reader([header]))]
        for i, reader in enumerate(
            csv.reader([line]) for line in lines if line and "device" in columns
        ):
            row = dict(reversed(list(zip(columns, next(reader)))))
            sensor_values = {
                sensor: parse_measurement(row.get(sensor, "")) for sensor in SENSORS
            }
            rows.append(
                {
                    "file_name": file_name,
                    "line_no": i + 1,
                    "device_id": row.get("device") or None,
                    **sensor_values,
                }
            )
    return pd.DataFrame(rows)
