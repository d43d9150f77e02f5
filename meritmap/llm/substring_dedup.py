"""Removing passages of words that occur more than once in a corpus.

The method is fixed-block anchors.  Every text is cut into non-overlapping
blocks of half a window, which form the index, and every run of as many words
anywhere in the corpus probes it.  A repeated window always holds a whole
block, so only windows made of blocks that were hit can repeat.  Those are
extended word by word: each of their windows is compared exactly, by a hash of
all its words, and the union of the repeated ones is the maximal repeat.

Blocks and probes meet in ``key_exchange``, so a passage held by a third of
all documents costs one entry for each few megabytes of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritmap.llm.key_exchange import key_width, repeated_keys, shortened, total_text_bytes
from meritmap.llm.textarrays import (covered, range_hashes, runs, sequence_hashes, slices,
                                     text_bytes, windows, word_ranges)
from meritmap.session import scratch_path

#: Words of the shortest passage that counts as a repeat.
WINDOW_WORDS = 35


def repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, ranges): words to remove, as flat pairs of first word and end.

    ``docs`` has ``doc_id``, unique and never null, and ``text``; other columns
    are ignored.  Words are separated by ASCII white space and compared as they
    are.  Only documents with something to remove have a row: null, empty and
    shorter texts have none.  Both copies of a repeated text are returned whole.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    block = (window + 1) // 2
    size = total_text_bytes(docs)
    width = key_width(size)

    def index_and_probes(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, bounds = word_hashes(rows.column("text"))
        at, text = windows(bounds, block)
        long_enough = np.diff(bounds)[text] >= window
        at, text = at[long_enough], text[long_enough]
        keys = sequence_hashes(words, at, at + block)
        aligned = (at - bounds[text]) % block == 0
        return keys[aligned], text[aligned], keys[~aligned]

    hits = repeated_keys(docs, "text", index_and_probes, size, 0.2, width)
    hits = hits.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                words, bounds = word_hashes(rows.column("text"))
                found = []
                for i, hit in enumerate(rows.column("keys")):
                    own = words[bounds[i]:bounds[i + 1]]
                    starts = np.arange(0, len(own) - block + 1, block)
                    keys = shortened(sequence_hashes(own, starts, starts + block), width)
                    good = np.isin(keys, hit.values.to_numpy().astype(np.uint64))
                    bad_before = np.concatenate([[0], np.cumsum(~good)])
                    at = np.arange(len(own) - window + 1)
                    first, last = -(-at // block), (at + window) // block
                    at = at[bad_before[last] == bad_before[first]]
                    keys = sequence_hashes(own, at, at + window)
                    found.append((at.astype(np.int32).tobytes(), keys.tobytes()) if len(at) else (None, None))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *(pa.array(x, pa.binary()) for x in zip(*found))], names=["doc_id", "at", "windows"])

    path = scratch_path(spark, "passages")
    (docs.join(hits, "doc_id").select("doc_id", "text", "keys")
     .mapInArrow(extend, "doc_id long, at binary, windows binary")
     .where("at is not null").write.parquet(path))
    candidates = spark.read.parquet(path)

    def each_window(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, bounds = text_bytes(rows.column("windows"))
        keys = data.view(np.uint64) if len(data) else np.zeros(0, np.uint64)
        return keys, np.repeat(np.arange(rows.num_rows), np.diff(bounds) // 8), keys[:0]

    # Most candidates do repeat, so those that do not are the shorter answer.
    single = repeated_keys(candidates, "windows", each_window, total_text_bytes(candidates, "windows"), 0.125, 63, repeated=False)
    single = single.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ranges = []
            for at, keys, alone in zip(*(rows.column(c) for c in ("at", "windows", "keys"))):
                at = np.frombuffer(at.as_py(), np.int32)
                keys = shortened(np.frombuffer(keys.as_py(), np.uint64), 63)
                if alone.is_valid:
                    at = at[~np.isin(keys, alone.values.to_numpy().astype(np.uint64))]
                ranges.append(merged(at, window))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(ranges, pa.list_(pa.int64()))], names=["doc_id", "ranges"])

    return (candidates.join(single, "doc_id", "left").select("doc_id", "at", "windows", "keys")
            .mapInArrow(merge, "doc_id long, ranges array<long>").where(F.size("ranges") > 0))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = text_bytes(texts)
    start, end, words = word_ranges(data, bounds)
    return range_hashes(data, start, end), words


def merged(starts: np.ndarray, length: int) -> np.ndarray:
    """Flat pairs of start and end of the union of runs of ``length`` from each start."""
    if not len(starts):
        return np.zeros(0, np.int64)
    inside = covered(starts, length, int(starts.max()) + length)
    return np.stack(runs(inside, np.array([0, len(inside)])), 1).reshape(-1)


def without_passages(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, text): each text without the given ranges of words.

    Every document has a row.  The words that stay are joined by one space.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            for text, gone in zip(rows.column("text").cast(pa.binary()), rows.column("ranges")):
                words = (text.as_py() or b"").split()
                kept = words
                if gone.is_valid:
                    pairs = gone.values.to_numpy()
                    edges = [0, *pairs, len(words)]
                    kept = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
                out.append((len(words), len(words) - len(kept), b" ".join(kept)))
            n, removed, texts = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(ranges, "doc_id", "left")
            .select("doc_id", "text", "ranges")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string"))
