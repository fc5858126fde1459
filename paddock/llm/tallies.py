"""Long vectors of counts, summed over all tasks without passing any row through the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paddock.llm.stage import small_batches

_PIECE = 1 << 15


def pack_numbers(values: np.ndarray, size: int = 8) -> bytes:
    """Unsigned numbers as their lowest bytes first, then the next: equal high bytes compress away."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def unpack_numbers(packed: bytes, size: int = 8) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(size, -1)
    full = np.zeros((planes.shape[1], 8), np.uint8)
    full[:, :size] = planes.T
    return full.view("<u8").ravel()


def tally(rows: DataFrame, count: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``count(batch)``, a vector of ``size`` whole numbers from 0, over all batches.

    Each task sums its batches and sends its vector in pieces; each piece is summed in one
    place.  The driver gets ``size`` numbers.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += count(batch)
        for piece, at in enumerate(range(0, size, _PIECE)):
            if total[at : at + _PIECE].any():
                yield pa.record_batch({"piece": pa.array([piece], pa.int32()),
                                       "counts": pa.array([pack_numbers(total[at : at + _PIECE])], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = sum(unpack_numbers(value.as_py()) for value in table.column("counts"))
        return pa.table({"piece": table.column("piece")[:1], "counts": pa.array([pack_numbers(total)], pa.binary())})

    out = np.zeros(size, np.int64)
    schema = "piece int, counts binary"
    with small_batches(rows.sparkSession):
        pieces = rows.mapInArrow(task, schema).groupBy("piece").applyInArrow(add, schema).collect()
    for row in pieces:
        part = unpack_numbers(row["counts"])
        out[row["piece"] * _PIECE : row["piece"] * _PIECE + len(part)] = part
    return out
