"""Preprocess readings for detector training and scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugewatch.functions.numbers import INFINITY, parse_measurement
from gaugewatch.functions.sql import ident, named_columns, with_columns
from gaugewatch.schema import SENSORS


class MissingColumnError(ValueError):
    """Raised when the input is missing a required column."""


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    existing_columns = df.columns
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise MissingColumnError(
            f"missing column(s) {', '.join(missing_columns)}; found {', '.join(existing_columns)}"
        )
    return df


def select_available(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the requested columns that exist, in the requested order."""
    existing_columns = df.columns
    return df.selectExpr(*(ident(name) for name in columns if name in existing_columns))


def rename_device_column(df: DataFrame) -> DataFrame:
    """Rename the ``device`` column used in exports to ``device_id``."""
    return df.withColumnRenamed("device", "device_id")


def select_reading_columns(
    df: DataFrame, features: Sequence[str] = SENSORS, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, the device id, and the available sensor columns cast to double."""
    dtypes = dict(require_columns(df, ["device"]).dtypes)
    sensor_exprs = {
        name: (
            parse_measurement(ident(name))
            if dtypes[name] == "string"
            else f"double({ident(name)})"
        )
        for name in features
        if name in dtypes
    }
    return df.select(*keep, *named_columns(device_id="string(device)", **sensor_exprs))


def cast_features(df: DataFrame, features: Sequence[str] = SENSORS) -> DataFrame:
    """Cast sensors to 32-bit floats to match message precision. True becomes 1 and invalid strings become null."""
    require_columns(df, features)
    return with_columns(
        df, {name: f"try_cast({ident(name)} AS float)" for name in features}
    )


def fill_missing(
    df: DataFrame, value: float = 0.0, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace null and NaN in the given numeric columns, by default in all of them."""
    return df.na.fill(
        value, None if columns is None else [ident(name) for name in columns]
    )


def prepare_readings(df: DataFrame, features: Sequence[str] = SENSORS) -> DataFrame:
    """Prepare readings for scoring by casting features to float and filling missing values with 0."""
    return fill_missing(cast_features(df, features), columns=features)


def prepare_finite_readings(
    df: DataFrame, features: Sequence[str] = SENSORS
) -> DataFrame:
    """Prepare readings and drop rows with an infinite sensor value, which would make the mean non-finite."""
    all_finite = " AND ".join(f"abs({ident(name)}) < {INFINITY}" for name in features)
    return prepare_readings(df, features).filter(all_finite)
