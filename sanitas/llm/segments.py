"""Hashes of the words or lines of Arrow text columns, computed on whole byte buffers.

A segment is a longest run of bytes that are not separators.  Separators are
ASCII, so UTF-8 text needs no decoding.  Equal segments get equal 64-bit
hashes in every process and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = bytes([32, *range(9, 14)])
NEWLINE = b"\n"

_PIECE = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1


def mix64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on all input bits."""
    x = values + np.uint64((salt * _BASE + 0x632BE59BD9B4E019) & _WORD)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(count - 1, base, np.uint64)]))


_BYTE_VALUES = mix64(np.arange(256, dtype=np.uint64), 1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_UP = _powers(_BASE, _PIECE)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _PIECE)


class Segments(NamedTuple):
    """Segments of all rows in order; row ``r`` owns ``rows[r]:rows[r + 1]``."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` with at most ``limit`` bytes of text, or one longer row."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)).astype(np.int64)
    groups = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def segments(texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False) -> Segments:
    """Segments of each text; null counts as empty.  ``lower`` folds A-Z before hashing."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    data = whole[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    separates = np.zeros(256, bool)
    separates[list(separators)] = True
    inside = np.concatenate([[False], ~separates[data], [False]])
    row_edge = np.zeros(len(data) + 1, bool)
    row_edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | row_edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | row_edge))
    rows = np.searchsorted(starts, offsets)
    return Segments(_hash_spans(data, starts, ends, lower), rows, starts, ends, data)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    """Polynomial hashes of ``data[start:end]`` from running sums, piece by piece."""
    values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
    cuts = np.stack([starts, ends], axis=1).ravel()
    sums = np.zeros(len(cuts), np.uint64)
    begins = range(0, len(data), _PIECE)
    limits = np.searchsorted(cuts, [*begins, len(data)], side="right")
    total, scale, down = np.uint64(0), 1, 1
    downs = np.empty(len(begins) + 1, np.uint64)
    step_up, step_down = pow(_BASE, _PIECE, 1 << 64), pow(_BASE, -_PIECE, 1 << 64)
    with np.errstate(over="ignore"):
        for k, begin in enumerate(begins):
            piece = data[begin : begin + _PIECE]
            running = np.cumsum(values[piece] * _UP[: len(piece)])
            running *= np.uint64(scale)
            running += total
            here = slice(limits[k], limits[k + 1])
            sums[here] = running[cuts[here] - begin - 1]
            total, downs[k] = running[-1], down
            scale, down = scale * step_up & _WORD, down * step_down & _WORD
        spans = sums[1::2] - sums[0::2]
        return mix64(spans * _DOWN[starts % _PIECE] * downs[starts // _PIECE])
