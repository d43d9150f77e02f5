"""Words, lines and hashes of whole batches of texts, as numpy arrays.

Texts arrive as Arrow string columns.  A batch is one array of UTF-8 bytes and
the bounds of its texts, so that splitting and hashing are a few vectorised
passes rather than a loop over words.  A null text counts as an empty one.

Hashes are polynomials over 64-bit integers with a final mix, so the hash of
any range of bytes or words comes from two running sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; working arrays take about 40 times as much.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

#: ASCII white space: the separators between words.
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A 64-bit value for each byte.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps)
    return known[:n]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with at most ``limit`` bytes of text, one row at least."""
    if not batch.num_rows:
        return
    total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start, before = 0, 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(total, before + limit, "right")))
        yield batch.slice(start, end - start)
        start, before = end, int(total[end - 1])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the bounds of its texts in them."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(bounds):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values; no run crosses one of the bounds."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = bounds[:-1][bounds[1:] > bounds[:-1]]
    first[filled] = inside[filled]
    ends = bounds[1:][bounds[1:] > bounds[:-1]] - 1
    last[ends] = inside[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_ranges(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the bounds of each text's words among them."""
    start, end = runs(~WHITE[data], bounds)
    return start, end, np.searchsorted(start, bounds)


def _range_sums(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=total[1:])
    return (total[end] - total[start]) * _power(_BASE_INVERSE, len(values) + 1)[start]


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                 values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each range of bytes; equal bytes give equal hashes anywhere."""
    return mixed(_range_sums(values[data], start, end) + (end - start).astype(np.uint64))


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` bytes; there must be one at least."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _power(_BASE, len(data)), out=total[1:])
    sums = total[length:] - total[:-length]
    return mixed(sums * _power(_BASE_INVERSE, len(sums)) + np.uint64(length))


def sequence_hashes(items: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of already hashed items, such as words."""
    return mixed(_range_sums(items, start, end) + (end - start).astype(np.uint64))


def windows(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every run of ``length`` items inside one text, and the text's index."""
    count = np.maximum(np.diff(bounds) - length + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    before = np.cumsum(count) - count
    return np.arange(len(text)) - before[text] + bounds[:-1][text], text


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` items lie in a run of ``length`` items from one of the starts."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, size), -1)
    return np.cumsum(change[:-1]) > 0
