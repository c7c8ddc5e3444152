"""Pair each document with the next one by id, using a single shuffle and only DataFrame operations.

An unpartitioned window would run in a single task, so the ids are range-partitioned into slices. Each slice gets a
copy of the next slice's first document, and the last slice wraps around to the first.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from gaugewatch.functions.sql import array, ident, over, struct, with_columns
from gaugewatch.llm.expressions import TEXT
from gaugewatch.operators.ordering import SLICE, with_slice


def _slice_by_doc_id(docs: DataFrame) -> DataFrame:
    """Range-partition documents by id into at most 10,000 slices, flagging copied boundary rows with ``is_lent``."""
    sliced_df = with_slice(docs, "doc_id")
    slice_starts = sorted(sliced_df.groupBy(SLICE).agg(F.min("doc_id")).collect())
    if not slice_starts:
        return with_columns(sliced_df, {"is_lent": "false"})
    boundary_structs = (
        struct(doc_id=f"{doc_id}L", borrower=f"{slice_starts[i - 1][0]}L")
        for i, (_, doc_id) in enumerate(slice_starts)
    )
    boundaries_df = docs.sparkSession.range(1, numPartitions=1).selectExpr(
        f"inline({array(boundary_structs)})"
    )
    assignments = f"array(struct({SLICE} AS place, false AS is_lent), struct(borrower AS place, true AS is_lent))"
    assigned_df = sliced_df.join(broadcast(boundaries_df), "doc_id", "left").selectExpr(
        "doc_id", "text", f"inline({assignments})"
    )
    return assigned_df.filter("place IS NOT NULL").withColumnRenamed("place", SLICE)


def with_successors(
    docs: DataFrame,
    lead_columns: Mapping[str, str],
    transform: Callable[[DataFrame], DataFrame] = lambda docs: docs,
) -> DataFrame:
    """Return ``doc_id, text``, the columns added by ``transform``, and selected values from the next document.

    ``lead_columns`` maps each output name to the column to read from the next document. ``transform`` is applied row
    by row after the shuffle, so its columns are computed once and never shuffled. The last document wraps around to
    the first, and a single document is its own successor. Null text is treated as empty. Rows with a null id cannot
    be ordered and are dropped. Rows with the same id are ordered by text within a single task. Other columns are
    ignored, and empty input returns no rows.
    """
    sliced_df = _slice_by_doc_id(
        docs.filter("doc_id IS NOT NULL").selectExpr("doc_id", f"{TEXT} AS text")
    )
    window_spec = over([SLICE], ["is_lent", "doc_id", "text"])
    lead_exprs = {
        name: f"lead({ident(column)}) {window_spec}"
        for name, column in lead_columns.items()
    }
    return (
        with_columns(transform(sliced_df.repartition(SLICE)), lead_exprs)
        .filter("NOT is_lent")
        .drop(SLICE, "is_lent")
    )
