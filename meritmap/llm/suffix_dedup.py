"""Removing byte passages that an earlier document already holds, by suffix arrays.

A suffix array over a whole corpus would move every suffix.  Instead, every
window of ``LENGTH`` bytes names an anchor: the smallest hash among the shorter
strings inside it.  A segment is a run of windows with one anchor.  Equal
windows name equal anchors, so a window can only repeat in segments of its own
anchor.  Hashes of all segments meet first (``segment_exchange``), which settles
segments that an earlier document holds whole.  What is left are different
segments of one anchor.  Only their texts are sent, and their suffixes sorted:

1. only suffixes smaller than their successor are sorted directly;
2. all others are induced from them by one scan over the buckets of first bytes;
3. neighbours with a common prefix of ``LENGTH`` bytes hold the same window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritmap.llm.key_exchange import total_text_bytes
from meritmap.llm.segment_exchange import COMPARED, CROWDED, HASHED_BYTES, HELD, codes, segment_verdicts, verdict_of
from meritmap.llm.substring_dedup import merged
from meritmap.llm.textarrays import mixed, range_hashes, rolling_hashes, slices, text_bytes, windows
from meritmap.session import scratch_path

#: Bytes of the shortest passage that counts as a repeat.
LENGTH = 50
#: Bytes of the strings among which a window's anchor is chosen.
ANCHOR = 28
#: Bytes of segments whose suffixes one task sorts at once; this takes dozens of times as much memory.
SORTED_BYTES = 2 << 20


def earlier_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, ranges): bytes to remove, as flat pairs of first byte and end.

    A byte goes if a window of ``length`` bytes over it also starts in a
    document with a smaller ``doc_id``.  ``docs`` has ``doc_id``, unique and
    never null, and ``text``, taken as UTF-8.  Only documents with something to
    remove have a row: null and shorter texts have none.  Of equal texts, the
    one with the smallest id stays whole.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = total_text_bytes(docs)

    def segments(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        anchor, start, text, end = anchored(rows.column("text"), length)
        return anchor, range_hashes(text_bytes(rows.column("text"))[0], start, end), text

    # Of equal texts only the first takes part below; the others go whole.
    prints = docs.where(F.octet_length("text") >= length).select(
        "doc_id", F.md5("text").alias("print"), F.octet_length("text").cast("long").alias("size"))
    first = prints.groupBy("print").agg(F.min("doc_id").alias("kept"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copies = prints.join(first, "print").where("doc_id != kept").select("doc_id", "size")
    verdicts = (segment_verdicts(docs, segments, size).join(copies, "doc_id", "left_anti")
                .groupBy("doc_id").agg(F.collect_list("verdict").alias("verdicts")))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row with the bytes that go for certain, and one for each segment to compare."""
        for batch in batches:
            for rows in slices(batch, "text", HASHED_BYTES):
                ids = rows.column("doc_id").to_numpy()
                anchor, start, text, end = anchored(rows.column("text"), length)
                data, bounds = text_bytes(rows.column("text"))
                code = codes(anchor, range_hashes(data, start, end), size)
                verdict = np.zeros(len(code), np.int64)
                of_text = np.searchsorted(text, np.arange(rows.num_rows + 1))
                gone = []
                for i, found in enumerate(rows.column("verdicts")):
                    a, b = of_text[i], of_text[i + 1]
                    verdict[a:b] = verdict_of(code[a:b], found.values.to_numpy())
                    held = a + np.flatnonzero(verdict[a:b] == HELD)
                    gone.append(united(start[held] - bounds[i], end[held] - bounds[i]))
                yield _pieces(ids, gone=gone)
                open_ = np.flatnonzero((verdict == COMPARED) | (verdict == CROWDED))
                held = data.tobytes()
                yield _pieces(ids[text[open_]], at=start[open_] - bounds[text[open_]], anchor=anchor[open_].view(np.int64),
                              crowded=verdict[open_] == CROWDED,
                              segment=[held[a:b] for a, b in zip(start[open_].tolist(), end[open_].tolist())])

    path = scratch_path(spark, "segments")
    (docs.join(verdicts, "doc_id").select("doc_id", "text", "verdicts")
     .mapInArrow(settle, "doc_id long, gone array<long>, at long, anchor long, crowded boolean, segment binary")
     .where("size(gone) > 0 or segment is not null").write.option("compression", "zstd").parquet(path))
    pieces = spark.read.parquet(path)

    def sort_group(rows: pa.Table) -> pa.Table:
        segment = rows.column("segment").combine_chunks()
        data, bounds = text_bytes(segment.chunk(0) if isinstance(segment, pa.ChunkedArray) else segment)
        owner, offset = rows.column("doc_id").to_numpy(), rows.column("at").to_numpy()
        at, text = earlier_windows(data, bounds, owner, length)
        order = np.argsort(text, kind="stable")
        at, text = at[order], text[order]
        first = np.searchsorted(text, np.arange(rows.num_rows + 1))
        some = np.flatnonzero(np.diff(first))
        gone = [merged(at[first[i]:first[i + 1]] - bounds[i], length) + offset[i] for i in some]
        return pa.table({"doc_id": pa.array(owner[some]), "gone": pa.array(gone, pa.list_(pa.int64()))})

    compared = pieces.where("not crowded").select("doc_id", "at", "anchor", "segment")
    parts = 1 + total_text_bytes(compared, "segment") // SORTED_BYTES
    sorted_groups = (compared
                     .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(parts)).alias("part"))
                     .applyInArrow(sort_group, "doc_id long, gone array<long>"))
    # Anchors with too many segments for one task: their windows are grouped one by one.
    crowded = pieces.where("crowded").select("doc_id", "at", F.posexplode(F.expr(
        f"transform(sequence(1, length(segment) - {length - 1}), i -> substring(segment, i, {length}))")).alias("start", "window"))
    smallest = crowded.groupBy("window").agg(F.min("doc_id").alias("first"))
    start = F.col("at") + F.col("start")
    crowded = (crowded.join(smallest, "window").where("first < doc_id")
               .select("doc_id", F.array(start, start + length).alias("gone")))
    found = (pieces.where("size(gone) > 0").select("doc_id", "gone").unionByName(sorted_groups).unionByName(crowded)
             .groupBy("doc_id").agg(F.flatten(F.collect_list("gone")).alias("gone")))

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            pairs = [x.values.to_numpy() for x in rows.column("gone")]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([united(x[::2], x[1::2]) for x in pairs], pa.list_(pa.int64()))], names=["doc_id", "ranges"])

    return found.mapInArrow(unite, "doc_id long, ranges array<long>").unionByName(
        copies.select("doc_id", F.array(F.lit(0).cast("long"), "size").alias("ranges")))


def _pieces(ids: np.ndarray, **values: object) -> pa.RecordBatch:
    kinds = {"gone": pa.list_(pa.int64()), "at": pa.int64(), "anchor": pa.int64(), "crowded": pa.bool_(), "segment": pa.binary()}
    columns = [pa.array(values[k], t) if k in values else pa.nulls(len(ids), t) for k, t in kinds.items()]
    return pa.RecordBatch.from_arrays([pa.array(ids), *columns], names=["doc_id", *kinds])


def united(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Flat pairs of start and end of the union of ranges; ranges that touch become one."""
    if not len(start):
        return np.zeros(0, np.int64)
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
    return np.stack([start[new], end[np.append(new[1:], len(start)) - 1]], 1).reshape(-1)


def anchored(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that name the same anchor: its hash, the first byte, the text, and the end of the last window."""
    data, bounds = text_bytes(texts)
    start, text = windows(bounds, length)
    if not len(start):
        return np.zeros(0, np.uint64), start, text, start
    smallest = rolling_hashes(data, ANCHOR)
    span, done = length - ANCHOR + 1, 1
    while done < span:
        step = min(done, span - done)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        done += step
    smallest = smallest[start]
    new = np.concatenate([[True], (smallest[1:] != smallest[:-1]) | (text[1:] != text[:-1])])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    return mixed(smallest[first]), start[first], text[first], start[last] + length


def earlier_windows(data: np.ndarray, bounds: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that a segment with a smaller owner holds too: their first byte, and their segment."""
    valid, text = windows(bounds, length)
    if not len(valid):
        return valid, text
    # One string with a smallest symbol after each segment.
    joined = np.zeros(len(data) + len(bounds), np.uint16)
    shift = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    joined[np.arange(len(data)) + shift] = data.astype(np.uint16) + 1
    segment = np.full(len(joined), -1)
    segment[valid + text] = text
    order = suffix_array(joined, length)
    order = order[segment[order] >= 0]
    same = common_prefix(packed_prefixes(joined), order[:-1], order[1:], length)
    group = np.flatnonzero(np.concatenate([[True], ~same]))
    holder = owner[segment[order]]
    first = np.repeat(np.minimum.reduceat(holder, group), np.diff(np.append(group, len(order))))
    order = order[holder > first]
    return order - segment[order], segment[order]


def packed_prefixes(symbols: np.ndarray) -> np.ndarray:
    """The eight symbols from each position on, as one integer in their order.

    A symbol takes eight bits: UTF-8 has no bytes above 244.
    """
    out = symbols.astype(np.uint64)
    for step in (1, 2, 4):
        out[:-step] = (out[:-step] << np.uint64(8 * step)) | out[step:]
        out[-step:] <<= np.uint64(8 * step)
    return out


def common_prefix(prefixes: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the suffixes at a and b share their first ``length`` symbols, all of them in the text."""
    same = np.ones(len(a), bool)
    for offset in [*range(0, length - 8, 8), length - 8]:
        left = np.flatnonzero(same)
        same[left] = prefixes[a[left] + offset] == prefixes[b[left] + offset]
    return same


def sorted_directly(prefixes: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of their first ``depth`` symbols: eight at a time, for those still tied."""
    at = at[np.argsort(prefixes[at])]
    group = np.cumsum(np.diff(prefixes[at], prepend=prefixes[at[:1]]) != 0)
    tied = np.arange(len(at))
    for offset in range(8, depth, 8):
        same = group[1:] == group[:-1]
        again = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        tied, group = tied[again], group[again]
        if not len(tied):
            break
        here = at[tied]
        value = prefixes[np.minimum(here + offset, len(prefixes) - 1)]
        order = np.argsort(value)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(np.diff(value[order], prepend=value[order[:1]]) != 0)
        both = (group << 32) | rank
        order = np.argsort(both)
        at[tied] = here[order]
        group = np.cumsum(np.diff(both[order], prepend=both[order[:1]]) != 0)
    return at


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of their suffixes, exact to ``depth`` symbols at least.

    The last symbol must be 0.
    """
    n = len(symbols)
    # A suffix is smaller than its successor if the next different symbol is larger.
    rises = np.zeros(n, np.int8)
    rises[:-1] = np.sign(symbols[1:].astype(np.int32) - symbols[:-1])
    rises[-1] = 1
    settled = np.minimum.accumulate(np.where(rises, np.arange(n), n)[::-1])[::-1]
    smaller = rises[settled] > 0
    direct = np.flatnonzero(smaller)
    direct = sorted_directly(packed_prefixes(symbols), direct, depth)
    first = np.searchsorted(symbols[direct], np.arange(258))
    buckets: list[list[np.ndarray]] = [[] for _ in range(257)]
    out = []

    def induce(positions: np.ndarray, symbol: int) -> np.ndarray:
        """Put the larger predecessors in their buckets, in this order; return those of this very bucket."""
        before = positions[positions > 0] - 1
        before = before[~smaller[before]]
        letter = symbols[before]
        order = np.argsort(letter, kind="stable")
        before, letter = before[order], letter[order]
        edges = np.flatnonzero(np.concatenate([[True], letter[1:] != letter[:-1]])) if len(letter) else []
        for a, b in zip(edges, [*edges[1:], len(letter)]):
            if letter[a] != symbol:
                buckets[letter[a]].append(before[a:b])
        return before[letter == symbol]

    for symbol in range(257):
        found = np.concatenate(buckets[symbol]) if buckets[symbol] else direct[:0]
        while len(found):
            out.append(found)
            found = induce(found, symbol)
        own = direct[first[symbol]:first[symbol + 1]]
        out.append(own)
        if len(own):
            induce(own, symbol)
    return np.concatenate(out)


def without_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each text's bytes without the given ranges.

    Every document has a row.  ``kept`` is binary, as a cut can split a character.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            for text, gone in zip(rows.column("text").cast(pa.binary()), rows.column("ranges")):
                text = text.as_py() or b""
                pairs = gone.values.to_pylist() if gone.is_valid else []
                edges = [0, *pairs, len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if pairs else text
                out.append((len(text), len(text) - len(kept), len(pairs) // 2, kept))
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(x, t) for x, t in zip(columns, [pa.int64()] * 3 + [pa.binary()]))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(ranges, "doc_id", "left")
            .select("doc_id", "text", "ranges")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
