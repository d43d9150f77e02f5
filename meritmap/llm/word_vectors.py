"""Word vectors by random indexing: every word sums up the random vectors of its neighbours.

A word's own random vector follows from its hash, so nothing is stored for it:
``SIGNS`` of its dimensions are 1 or -1, all others 0.  The vector learned for a
word is the sum of its neighbours' random vectors over the whole corpus, kept in
one of ``ROWS`` rows picked by the word's hash, so the table has one size for a
corpus of any size.  Words are runs of letters and digits, or runs of other
characters, upper and lower case apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritmap.llm.textarrays import range_hashes, runs, slices, text_bytes

#: Rows of the table, dimensions of a vector, and those that a random vector sets.
ROWS, DIMENSIONS, SIGNS = 1 << 14, 32, 2
#: Neighbours on each side that count as a word's context.
REACH = 2
#: Bytes of text handled at once; each word takes 128 bytes or more meanwhile.
SLICE_BYTES = 1 << 20

_LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_OTHERS = ~_LETTERS
_OTHERS[[9, 10, 11, 12, 13, 32]] = False


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the bounds of each text's words among them."""
    data, bounds = text_bytes(texts)
    (a, b), (c, d) = runs(_LETTERS[data], bounds), runs(_OTHERS[data], bounds)
    start, end = np.concatenate([a, c]), np.concatenate([b, d])
    order = np.argsort(start, kind="stable")
    start, end = start[order], end[order]
    return range_hashes(data, start, end), np.searchsorted(start, bounds)


def row_of(word: np.ndarray) -> np.ndarray:
    return (word % np.uint64(ROWS)).astype(np.int64)


def context_sums(word: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each row of the table, the summed random vectors of its words' neighbours."""
    row, text = row_of(word) * DIMENSIONS, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    up, down = [], []
    for sign in range(SIGNS):
        bits = word >> np.uint64(20 + 12 * sign)
        place = (bits % np.uint64(DIMENSIONS)).astype(np.int64)
        positive = (bits >> np.uint64(10)) & np.uint64(1) == 1
        for step in range(1, REACH + 1):
            together = text[step:] == text[:-step]
            for own, other in ((slice(None, -step), slice(step, None)), (slice(step, None), slice(None, -step))):
                cell = row[own] + place[other]
                up.append(cell[together & positive[other]])
                down.append(cell[together & ~positive[other]])
    size = ROWS * DIMENSIONS
    total = np.bincount(np.concatenate(up), minlength=size) - np.bincount(np.concatenate(down), minlength=size)
    return total.reshape(ROWS, DIMENSIONS)


def learned(docs: DataFrame) -> np.ndarray:
    """The table of word vectors over all texts, each of length 1 (or 0 if no word fell there).

    Every task sums its own texts first and hands on one row for each row of the table.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((ROWS, DIMENSIONS), np.int64)
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                word, bounds = words(rows.column("text"))
                if len(word) > 1:
                    total += context_sums(word, bounds)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, i]) for i in range(DIMENSIONS))],
                                         names=["row", *(f"d{i}" for i in range(DIMENSIONS))])

    names = [f"d{i}" for i in range(DIMENSIONS)]
    sums = (docs.select("text").mapInArrow(read, ", ".join(f"{n} long" for n in ["row", *names]))
            .groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toPandas())
    table = np.zeros((ROWS, DIMENSIONS), np.float32)
    table[sums["row"].to_numpy(np.int64)] = sums[names].to_numpy(np.float32)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def pooled(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Each text's features: the mean vector of its words and three numbers.

    They are the length of that mean, how alike neighbouring words are on average
    (1 for a word that is repeated), and the logarithm of the number of words.
    """
    word, bounds = words(texts)
    out = np.zeros((len(texts), DIMENSIONS + 3), np.float32)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        count = np.diff(bounds)[filled]
        vector = table[row_of(word)]
        mean = np.add.reduceat(vector, bounds[filled], axis=0) / count[:, None]
        alike = np.zeros(len(word), np.float32)
        alike[:-1] = np.einsum("ij,ij->i", vector[:-1], vector[1:])
        alike[bounds[filled + 1] - 1] = 0  # the last word has no next one
        out[filled, :DIMENSIONS] = mean
        out[filled, DIMENSIONS] = np.linalg.norm(mean, axis=1)
        out[filled, DIMENSIONS + 1] = np.add.reduceat(alike, bounds[filled]) / np.maximum(count - 1, 1)
        out[filled, DIMENSIONS + 2] = np.log1p(count)
    return out
