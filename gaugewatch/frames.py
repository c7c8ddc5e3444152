"""Small DataFrame helpers used throughout the library."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugewatch.functions.sql import ident, inline, struct, text
from gaugewatch.session import parallelism, get_checkpoint_dir

ROWS_PER_TASK = 400_000


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> None:
    """Run independent actions, one thread each, in the caller's job group. Any error is raised after all finish."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters. Uses Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def fill_missing_groups(
    groups_df: DataFrame, key: str, values: Iterable[object]
) -> DataFrame:
    """Return one row per ``key`` in a small set of ``values``, filling the counts of missing groups with 0."""
    dtypes = dict(groups_df.dtypes)
    keys_df = create_small_df(
        groups_df.sparkSession,
        ([value] for value in values),
        f"{ident(key)} {dtypes[key]}",
    )
    return keys_df.join(groups_df, key, "left").na.fill(
        0, [name for name, dtype in dtypes.items() if dtype == "bigint"]
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by ``keys`` so that a step processing ``n_rows`` rows gets about ``ROWS_PER_TASK`` per task.

    Spark would size partitions by compressed shuffle bytes, a poor estimate for a step that widens or
    explodes rows, and would never exceed the session's shuffle partition count.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, math.ceil(n_rows / ROWS_PER_TASK)), *keys)


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Cap the partition count at the session's parallelism, without a shuffle.

    Each partition builds one sketch per group and a single task merges a group's sketches, so the partition
    count must not grow with the data.
    """
    return df.coalesce(parallelism(df.sparkSession))


def aggregate_sensors(
    df: DataFrame,
    keys: Sequence[str],
    sensors: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, str]],
) -> DataFrame:
    """Return one row per group and sensor, with the aggregates that ``build_aggregates`` defines for a column.

    Sensors are aggregated in wide format and only the result is unpivoted, which avoids multiplying the
    input rows by the number of sensors.
    """
    sensor_structs = (
        struct(sensor=text(name), **build_aggregates(ident(name))) for name in sensors
    )
    return df.groupBy(*keys).agg(expr(inline(sensor_structs)))
