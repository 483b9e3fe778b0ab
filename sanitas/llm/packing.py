"""Many small entries packed into few rows, for shuffles of several entries per word.

A row holds the entries of one bucket from one task as bytes, so Spark deals and sorts
rows of some kilobytes instead of single numbers.  Bytes of equal weight lie side by
side, which compresses well as the upper ones are mostly zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def packed(buckets: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket with its entries of every column, in their order."""
    order = np.argsort(buckets, kind="stable")
    found, starts = np.unique(buckets[order], return_index=True)
    cuts = [*starts.tolist(), len(order)]
    rows = {"bucket": pa.array(found.astype(np.int64))}
    for name, values in columns.items():
        parts = values[order].view(np.uint8).reshape(-1, values.itemsize)
        rows[name] = pa.array([parts[start:end].T.tobytes() for start, end in zip(cuts, cuts[1:])], pa.binary())
    return pa.RecordBatch.from_pydict(rows)


def unpacked(rows: pa.Table, column: str, kind: type) -> np.ndarray:
    """All entries of a packed ``column`` of numbers of this ``kind``."""
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(part, np.uint8).reshape(size, -1).T for part in rows.column(column).to_pylist()]
    return np.concatenate(parts).reshape(-1).view(kind) if parts else np.zeros(0, kind)
