"""Replay a stored table to a streaming job in batches, in the original arrival order."""

from collections import deque

from pyspark.sql import DataFrame

from gaugewatch.functions.sql import with_columns
from gaugewatch.operators.ordering import SLICE, with_slice
from gaugewatch.sources import folders
from gaugewatch.sources.topics import read_parquet_stream

_UNLIMITED_FILES = 2**31 - 1

# Each batch is written by only a few input tasks. Small row groups let many tasks read it in parallel.
_ROW_GROUP_BYTES = 4 * 2**20


class OrderedReplay:
    """Replay a table as about ``count`` batches (deliveries), ascending by ``order_by``.

    Without a ``count``, each distinct value gets its own batch. A file stream reads files in modification-time
    order, which a parallel write does not control, so batches are staged and moved to the input folder one at a time.
    """

    def __init__(
        self, df: DataFrame, order_by: str, count: int | None, folder: str
    ) -> None:
        self._spark = df.sparkSession
        self._schema = df.schema.toDDL().replace(" NOT NULL", "")
        self._waiting = f"{folder}/waiting"
        self.inbox = f"{folder}/inbox"
        sliced_df = (
            with_slice(df, order_by, count=count)
            if count
            else with_columns(df, {SLICE: f"bigint({order_by})"})
        )
        writer = sliced_df.withColumnRenamed(SLICE, "delivery").write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.partitionBy("delivery").parquet(self._waiting)
        folders.make_dirs(self._spark, self.inbox)
        partition_dirs = (
            name
            for name in folders.list_dir(self._spark, self._waiting)
            if name.startswith("delivery=")
        )
        self.deliveries = sorted(int(name.partition("=")[2]) for name in partition_dirs)
        self._pending = deque(self.deliveries)

    def stream(self) -> DataFrame:
        """Return a stream of past and future deliveries. To preserve ordering, a delivery is never split."""
        return read_parquet_stream(
            self._spark, self.inbox, self._schema, files_per_trigger=_UNLIMITED_FILES
        )

    def deliver(self) -> bool:
        """Move the next staged batch to the input folder. Return False if none remain."""
        if not self._pending:
            return False
        delivery_id = self._pending.popleft()
        folders.move(
            self._spark,
            f"{self._waiting}/delivery={delivery_id}",
            f"{self.inbox}/delivery-{delivery_id}",
        )
        return True
