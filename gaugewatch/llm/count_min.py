"""A count-min sketch (Cormode and Muthukrishnan, 2005) for finding candidate duplicate keys in a table.

The table is processed in blocks. Each block builds a partial sketch of its keys, the partial sketches are merged, and
each block gets back those of its cells that are saturated (reached a count of two). A key's estimate is the minimum
over its cells and is never below its true count, so an estimate of one guarantees that the key is unique.

A fixed-size sketch would saturate on a large table and rule nothing out. This one has a fixed number of cells per key,
so it stays distributed: it is partitioned into stripes, each merged by one task, and nothing is broadcast.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gaugewatch.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    array_from_bytes,
    mixed,
    release_memory,
    run_bounds,
)

# These defaults give a false-positive rate of about 0.4% on unique keys.
DEPTH = 2
CELLS_PER_KEY = 16
STRIPE_CELLS = 1 << 24

# One block's cells within one stripe. A block's sketch is sparse, so only delta-encoded cell indices are stored.
SKETCH_STRIPE_SCHEMA = "block bigint, stripe bigint, cells binary"

_MAX_VARINT_BYTES = 5


def _encode_delta_varints(cells: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode each sorted run as varints with seven bits per byte. The high bit marks a varint's first byte."""
    deltas = np.diff(cells, prepend=0)
    deltas[bounds[:-1]] = cells[bounds[:-1]]
    deltas = deltas.astype(np.uint32)
    lengths = sum(
        (deltas >> 7 * byte_index > 0 for byte_index in range(1, _MAX_VARINT_BYTES)),
        np.ones(len(deltas), np.uint8),
    )
    offsets = lengths_to_offsets(lengths)
    data = np.empty(offsets[-1], np.uint8)
    data[offsets[:-1]] = deltas & 127 | 128
    for byte_index in range(1, _MAX_VARINT_BYTES):
        remaining = np.flatnonzero(lengths > byte_index)
        data[offsets[remaining] + byte_index] = (
            deltas[remaining] >> 7 * byte_index & 127
        )
    return array_from_bytes(data, offsets[bounds], pa.binary())


def _decode_delta_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode all runs, returning the concatenated values and the run index of each value."""
    data, byte_bounds = flatten_bytes(encoded)
    offsets = np.flatnonzero(data >= 128)
    lengths = np.diff(offsets, append=len(data))
    deltas = (data[offsets] & 127).astype(np.uint32)
    for byte_index in range(1, _MAX_VARINT_BYTES):
        remaining = np.flatnonzero(lengths > byte_index)
        deltas[remaining] |= (
            data[offsets[remaining] + byte_index].astype(np.uint32) << 7 * byte_index
        )
    prefix_sums = lengths_to_offsets(deltas)
    bounds = np.searchsorted(offsets, byte_bounds)
    run_indices = np.repeat(np.arange(len(encoded), dtype=np.int32), np.diff(bounds))
    return prefix_sums[1:] - prefix_sums[bounds[:-1]][run_indices], run_indices


@dataclass(frozen=True)
class CountMin:
    """Sketch layout: ``depth`` rows of ``width`` counters that saturate at two, flattened and split into stripes.

    Keys are 128-bit digests, passed as an array with two unsigned 64-bit columns.
    """

    width: int
    depth: int = DEPTH
    stripe_cells: int = STRIPE_CELLS

    def __post_init__(self) -> None:
        if min(self.width, self.depth) < 1 or not 0 < self.stripe_cells <= 1 << 32:
            raise ValueError(
                "a sketch needs at least one row and column, and stripes of at most 2**32 cells"
            )

    @classmethod
    def sized_for(
        cls,
        n_keys: int,
        n_tasks: int,
        cells_per_key: float = CELLS_PER_KEY,
        stripe_cells: int = STRIPE_CELLS,
    ) -> "CountMin":
        """Create a sketch sized for about ``n_keys`` keys, with enough stripes for ``n_tasks`` parallel tasks."""
        width = max(1, math.ceil(n_keys * cells_per_key))
        return cls(width, DEPTH, min(stripe_cells, math.ceil(DEPTH * width / n_tasks)))

    def _cells(self, keys: np.ndarray, row: int) -> np.ndarray:
        column = mixed(keys[:, 0] + np.uint64(row) * keys[:, 1]) % np.uint64(self.width)
        return column.view(np.int64) + row * self.width

    def sketch(self, block_id: int, keys: np.ndarray) -> pa.Table:
        """Build one block's partial sketch as ``SKETCH_STRIPE_SCHEMA`` rows. A cell hit twice or more is listed twice."""
        tables = []
        for row in range(self.depth):
            cells = np.sort(self._cells(keys, row))
            capped_cells = np.concatenate(
                [cells[:2], cells[2:][cells[2:] != cells[:-2]]]
            )
            stripes, cell_offsets = np.divmod(capped_cells, self.stripe_cells)
            bounds = run_bounds(stripes)
            block_ids = np.full(len(bounds) - 1, block_id, np.int64)
            tables.append(
                pa.table(
                    {
                        "block": block_ids,
                        "stripe": stripes[bounds[:-1]],
                        "cells": _encode_delta_varints(cell_offsets, bounds),
                    }
                )
            )
        return pa.concat_tables(tables)

    def merge(self, partial_sketches: DataFrame) -> DataFrame:
        """Merge the partial sketches and return each block's saturated cells as ``SKETCH_STRIPE_SCHEMA`` rows.

        A block adds at most two to a cell, so even a hot key covering a third of the table does not skew its stripe.
        """

        def merge_stripe(stripe: pa.Table) -> pa.Table:
            release_memory()
            cells, row_indices = _decode_delta_varints(stripe["cells"].combine_chunks())
            sorted_cells = np.sort(cells)
            is_saturated = np.zeros(self.stripe_cells, bool)
            is_saturated[sorted_cells[1:][sorted_cells[1:] == sorted_cells[:-1]]] = True
            saturated_indices = np.flatnonzero(is_saturated[cells])
            bounds = run_bounds(row_indices[saturated_indices])
            saturated_rows = stripe.select(["block", "stripe"]).take(
                row_indices[saturated_indices][bounds[:-1]]
            )
            return saturated_rows.append_column(
                "cells", _encode_delta_varints(cells[saturated_indices], bounds)
            )

        return partial_sketches.groupBy("stripe").applyInArrow(
            merge_stripe, SKETCH_STRIPE_SCHEMA
        )

    def full_cells(self, merged_rows: pa.Table) -> pa.Array:
        """Decode one block's ``merge`` output into the saturated cell indices that ``may_repeat`` expects."""
        cells, row_indices = _decode_delta_varints(
            merged_rows["cells"].combine_chunks()
        )
        return pa.array(
            merged_rows["stripe"].to_numpy()[row_indices] * self.stripe_cells + cells
        )

    def may_repeat(self, keys: np.ndarray, saturated_cells: pa.Array) -> np.ndarray:
        """Return the indices of a block's keys whose estimated count is above one."""
        candidate_indices = np.arange(len(keys))
        for row in range(self.depth):
            is_saturated = pc.is_in(
                self._cells(keys[candidate_indices], row), saturated_cells
            )
            candidate_indices = candidate_indices[
                is_saturated.to_numpy(zero_copy_only=False)
            ]
        return candidate_indices
