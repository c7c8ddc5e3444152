"""Append-only Parquet tables for streaming output, with one directory per micro-batch."""

from pyspark.sql import DataFrame, SparkSession

from gaugewatch.frames import create_small_df
from gaugewatch.sources import folders


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch atomically, skipping the write if the batch already exists."""
    folders.write_if_absent(
        df.sparkSession, f"{path}/batch-{batch_id:010d}", df.write.parquet
    )


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all committed batches, or return an empty DataFrame if there are none."""
    if not folders.exists(spark, path):
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
