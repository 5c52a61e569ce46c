"""Sums of vectors that tasks compute from their rows, added up in two levels."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

LOTS = 64  # partial sums are first added up in this many lots


def summed(df: DataFrame, size: int, of: Callable[[pa.RecordBatch], np.ndarray], lots: bool = True) -> np.ndarray:
    """The sum of a vector of ``size`` numbers that ``of`` computes for every batch of rows.

    ``lots`` can be left out if ``df`` has few partitions, which saves a shuffle.
    """

    def packed(lot: int, total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([lot], pa.int32()), pa.array([total.tobytes()])], ["lot", "total"])

    def add(batches):
        total = np.zeros(size)
        for batch in batches:
            total += of(batch)
        yield packed(TaskContext.get().partitionId() % LOTS, total)

    def add_lot(parts: pa.Table) -> pa.Table:
        return pa.Table.from_batches([packed(parts["lot"][0].as_py(), sum(map(np.frombuffer, parts["total"].to_pylist())))])

    parts = df.mapInArrow(add, "lot int, total binary")
    if lots:
        parts = parts.groupBy("lot").applyInArrow(add_lot, "lot int, total binary")
    return sum((np.frombuffer(row.total) for row in parts.collect()), np.zeros(size))
