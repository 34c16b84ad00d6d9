"""Arrow text columns as flat numpy arrays, so that whole batches are worked on at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BATCH_BYTES = 4 << 20
MULTIPLIER = 0x9E3779B97F4A7C15 | 1


def parts(column: pa.Array, most: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """First row and number of rows of parts with at most ``most`` bytes each, or one long row."""
    _, ends = text_bytes(column)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(ends, ends[at] + most, side="right")) - 1
        to = min(max(to, at + 1), len(column))
        yield at, to - at
        at = to


def bounded(batches: Iterable[pa.RecordBatch], column: str = "text",
            most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``most`` bytes of ``column``, or one long row.

    Arrow keeps freed memory for later use, in every worker process; here it goes back after each batch.
    """
    for batch in batches:
        for at, rows in parts(batch.column(column), most):
            yield batch.slice(at, rows)
        pa.default_memory_pool().release_unused()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, and where each row starts (one more entry than rows).

    A null row is as long as an empty one.
    """
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)
    starts = starts[column.offset:column.offset + len(column) + 1].astype(np.int64)
    held = np.empty(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return held[starts[0]:starts[-1]], starts - starts[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A copy with A-Z in lower case and every other byte as it was."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    step = np.full(size, MULTIPLIER, np.uint64)
    back = np.full(size, pow(MULTIPLIER, -1, 1 << 64), np.uint64)
    step[0] = back[0] = 1
    return np.multiply.accumulate(step), np.multiply.accumulate(back)


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``codes[start:end]``; equal spans hash alike wherever they stand."""
    size = 1 << max(20, int(len(codes) + 1).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def words_in(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word: a run without ASCII white space inside one row."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~space
    opens = inside[1:] & ~inside[:-1]
    closes = ~inside[1:] & inside[:-1]
    cuts = starts[(starts > 0) & (starts < len(data))]
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    opens[joined] = closes[joined] = True
    begins, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return begins, ends, np.searchsorted(starts, begins, side="right") - 1


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; by sorting, which large arrays take far less time for."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return values[first]


def text_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's Unicode code points end to end, and where each row starts."""
    data, ends = text_bytes(column)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    leads = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=leads[1:])
    return points, leads[ends]
