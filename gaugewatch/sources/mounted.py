"""Parquet I/O for heavily partitioned tables on a mounted file system.

Without its native library, Hadoop spawns a ``chmod`` process for every file and directory it creates there, which takes
far longer than writing a small file. Tasks therefore write the same layout with Arrow. The write is not atomic: files
appear one by one, so the caller must hide them from readers until it completes.

Spark's reader collects an entry for every file on the driver and spends milliseconds opening each one. This module
keeps the file listing in a distributed DataFrame instead, and tasks read the files with Arrow too.
"""

import math
import os
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugewatch.frames import materialise, create_small_df
from gaugewatch.functions.sql import ident, named_columns

# Spark and Hive conventions for encoding partition values in directory names.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_ROW_GROUP_ROWS = 500_000
_PARQUET_WRITE_OPTIONS = {
    "compression": "snappy",
    "write_page_checksum": True,
    "store_schema": False,
}

# Up to this many directories, Spark's native scan is cheap and can use filters to skip files and row groups.
_FEW_FOLDERS = 1000
_FILES_PER_TASK = 10_000
_BYTES_PER_TASK = 128 * 2**20
_BATCH_ROWS = 50_000
_LISTING_SCHEMA = (
    "path string, size bigint, keys array<string>, _metadata struct<file_name: string>"
)


def write_partitioned(
    df: DataFrame, partition_cols: Sequence[str], root: str, prefix: str
) -> None:
    """Write one file per run of consecutive rows with equal ``partition_cols``. Sort by those columns first.

    File names start with ``prefix``. Each file is renamed into place once complete. A retried task reuses the same
    names, so it creates no duplicates.
    """
    write_id = uuid.uuid4().hex

    def get_partition_dir(key: bytes) -> str:
        values = key.decode(errors="replace").split("\0")
        escaped = (
            _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
            for value in values
        )
        return os.path.join(
            root,
            *(
                f"{name}={value or _HIVE_DEFAULT_PARTITION}"
                for name, value in zip(partition_cols, escaped, strict=True)
            ),
        )

    def split_by_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, pa.RecordBatch]]:
        for batch in batches:
            key_runs = pc.run_end_encode(batch["_folder"])
            data = batch.drop_columns("_folder")
            ends = key_runs.run_ends.to_pylist()
            for key, start, end in zip(key_runs.values.to_pylist(), [0, *ends], ends):
                yield key, data.slice(start, end - start)

    def write_file(path: str, batches: Iterator[pa.RecordBatch]) -> None:
        buffer = [next(batches)]
        n_buffered = buffer[0].num_rows
        with pa.OSFile(path, "w") as sink, pq.ParquetWriter(
            sink, buffer[0].schema, **_PARQUET_WRITE_OPTIONS
        ) as writer:
            for batch in batches:
                if n_buffered >= _ROW_GROUP_ROWS:
                    writer.write_table(pa.Table.from_batches(buffer))
                    buffer, n_buffered = [], 0
                buffer.append(batch)
                n_buffered += batch.num_rows
            writer.write_table(pa.Table.from_batches(buffer))

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        for file_index, (key, group) in enumerate(
            groupby(split_by_partition(batches), itemgetter(0))
        ):
            directory = get_partition_dir(key)
            name = f"{prefix}-{task.partitionId():05d}-{write_id}-{file_index}.snappy.parquet"
            os.makedirs(directory, exist_ok=True)
            temp_path = f"{directory}/.{name}.{task.taskAttemptId()}"
            write_file(temp_path, map(itemgetter(1), group))
            os.replace(temp_path, f"{directory}/{name}")
        yield from ()

    partition_exprs = ", ".join(
        f"coalesce(string({ident(name)}), '')" for name in partition_cols
    )
    keyed_df = df.select(
        "*", *named_columns(_folder=f"binary(concat_ws(chr(0), {partition_exprs}))")
    ).drop(*partition_cols)
    keyed_df.mapInArrow(write_batches, "nothing int").collect()


def has_many_folders(roots: Sequence[str]) -> bool:
    """Return whether ``roots`` contain enough entries in total to make ``read_partitioned`` worthwhile."""

    def list_entry_names(root: str) -> Iterator[str]:
        with os.scandir(root) as entries:
            yield from (entry.name for entry in entries)

    return any(
        islice(chain.from_iterable(map(list_entry_names, roots)), _FEW_FOLDERS, None)
    )


def _list_files(
    spark: SparkSession, roots: Sequence[str], partition_cols: Sequence[str]
) -> DataFrame:
    """Return one row per file that Spark would read, with the ``partition_cols`` values parsed from its path."""
    n_tasks = spark.sparkContext.defaultParallelism

    def is_data_entry(name: str) -> bool:
        return not (
            name.startswith(".")
            or name.startswith("_")
            and "=" not in name
            or name.endswith("._COPYING_")
        )

    def parse_partition_dir(directory: str) -> dict[str, str | None]:
        key, _, value = os.path.basename(directory).partition("=")
        return {
            key: (
                None
                if value == _HIVE_DEFAULT_PARTITION
                else unquote(value, encoding="latin-1")
            )
        }

    def walk(
        directory: str, parent_values: dict[str, str | None], shard: int | None = None
    ) -> Iterator[tuple]:
        values = parent_values | parse_partition_dir(directory)
        with os.scandir(directory) as entries:
            for entry in entries:
                in_shard = (
                    shard is None
                    or zlib.crc32(os.fsencode(entry.name)) % n_tasks == shard
                )
                if not (in_shard and is_data_entry(entry.name)):
                    continue
                if entry.is_dir():
                    yield from walk(entry.path, values)
                elif size := entry.stat().st_size:
                    yield entry.path, size, [
                        values.get(key) for key in partition_cols
                    ], (entry.name,)

    def list_shard(shard: int) -> Iterator[tuple]:
        for root in roots:
            yield from walk(root, {}, shard)

    # Spark assumes an RDD is large. From a small table of directories it would estimate few rows and broadcast them.
    files_rdd = spark.sparkContext.parallelize(range(n_tasks), n_tasks).flatMap(
        list_shard
    )
    return spark.createDataFrame(files_rdd, _LISTING_SCHEMA, verifySchema=False)


def read_partitioned(
    spark: SparkSession,
    roots: Sequence[str],
    partition_cols: Sequence[str],
    schema: str,
    file_filter: str = "true",
) -> DataFrame:
    """Read the columns in ``schema`` from the files currently under ``roots``.

    ``partition_cols`` are string columns parsed from directory names. ``file_filter`` is a SQL predicate on
    ``_metadata.file_name``; files that do not match are not opened. Columns missing from a file are null, and a file
    deleted between listing and reading raises an error.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    data_cols = [name for name in spark_schema.names if name not in partition_cols]

    def read_chunks(path: str) -> Iterator[tuple[int, pa.Table | None]]:
        with pa.OSFile(path) as source:
            file = pq.ParquetFile(
                source, coerce_int96_timestamp_unit="us", pre_buffer=False
            )
            n_rows = file.metadata.num_rows
            if not data_cols:
                yield from (
                    (min(_BATCH_ROWS, n_rows - start), None)
                    for start in range(0, n_rows, _BATCH_ROWS)
                )
            elif n_rows <= _BATCH_ROWS:
                yield n_rows, file.read(data_cols, use_threads=False)
            else:
                for batch in file.iter_batches(
                    _BATCH_ROWS, columns=data_cols, use_threads=False
                ):
                    yield batch.num_rows, pa.Table.from_batches([batch])

    def concat_chunks(chunks: list[tuple]) -> Iterator[pa.RecordBatch]:
        for _, schema_group in groupby(
            chunks, lambda chunk: chunk[2].schema if data_cols else None
        ):
            partition_values, row_counts, tables = zip(*schema_group)
            chunk_indices = pa.array(np.repeat(np.arange(len(row_counts)), row_counts))
            data = pa.concat_tables(tables) if data_cols else None

            def build_column(field: pa.Field) -> pa.Array:
                if field.name in partition_cols:
                    return pa.array(
                        map(
                            itemgetter(partition_cols.index(field.name)),
                            partition_values,
                        ),
                        field.type,
                    ).take(chunk_indices)
                if field.name in data.column_names:
                    return data[field.name].combine_chunks().cast(field.type)
                return pa.nulls(len(chunk_indices), field.type)

            yield pa.record_batch(
                [build_column(field) for field in arrow_schema], schema=arrow_schema
            )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            for n_rows, data in read_chunks(file["path"]):
                buffer.append((file["keys"], n_rows, data))
                n_buffered += n_rows
                if n_buffered >= _BATCH_ROWS:
                    yield from concat_chunks(buffer)
                    buffer, n_buffered = [], 0
        yield from concat_chunks(buffer)

    files_df = materialise(
        _list_files(spark, roots, partition_cols).where(file_filter).drop("_metadata")
    )
    n_files, n_bytes = files_df.selectExpr("count(*)", "coalesce(sum(size), 0)").first()
    if not n_files:
        return create_small_df(spark, [], schema)
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = max(
        n_cores,
        math.ceil(n_files / _FILES_PER_TASK),
        math.ceil(n_bytes / _BYTES_PER_TASK),
    )
    # Materialise again, or Spark would estimate the output size from this small shuffle and broadcast the result.
    return materialise(files_df.repartition(n_tasks, "path")).mapInArrow(
        read_files, spark_schema
    )
