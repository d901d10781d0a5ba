"""Sums of equally long numpy arrays that tasks compute, added up by Spark in blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Schema of what tasks yield.
PARTIAL_SUMS = "block int, sums binary"
_BLOCK = 1 << 10


def partial_sums(values: np.ndarray) -> pa.RecordBatch:
    """One task's array as rows; blocks of zeros are left out."""
    padded = np.zeros(-(-len(values) // _BLOCK) * _BLOCK)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, _BLOCK)
    kept = np.flatnonzero(blocks.any(1))
    return pa.RecordBatch.from_arrays([pa.array(kept, pa.int32()), pa.array([blocks[b].tobytes() for b in kept], pa.binary())], ["block", "sums"])


def total_sums(partial: DataFrame, size: int) -> np.ndarray:
    """The sum of all tasks' arrays, of ``size`` numbers; that is all the driver gets."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, sums in zip(batch.column("block").to_pylist(), batch.column("sums"), strict=True):
                total[block] = total.get(block, 0) + np.frombuffer(sums.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([v.tobytes() for v in total.values()], pa.binary())], ["block", "sums"])

    found = np.zeros(-(-size // _BLOCK) * _BLOCK)
    for row in partial.repartition("block").mapInArrow(add, PARTIAL_SUMS).collect():
        found[row.block * _BLOCK : (row.block + 1) * _BLOCK] = np.frombuffer(row.sums)
    return found[:size]
