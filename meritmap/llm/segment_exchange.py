"""Which segments of texts an earlier document holds, without sending the texts.

A segment has an anchor, shared by all segments that might overlap it, and a
48-bit hash of its content, compared only among segments of one anchor.  Every
task sorts the segments of a few megabytes of text and sends them packed, one
row for each range of anchors.  The receiver of a range gives each segment a
verdict: ``HELD`` whole by an earlier document, or to be ``COMPARED`` with other
segments of its anchor, or the same for an anchor ``CROWDED`` with more segments
than one task should compare.  Segments whose anchor no other document has get
none.

Equal segments within one task's text are settled before anything is sent, and
an anchor with many segments there is sent once, as crowded.  So an anchor in a
third of all documents costs its receiver a bounded number of entries for each
few megabytes of text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritmap.llm.key_exchange import (FLUSH_BYTES, RANGE_KEYS, key_width, packed, shortened, sorted_in, sorted_out,
                                       unpacked)
from meritmap.llm.textarrays import mixed, slices

HELD, COMPARED, CROWDED = 1, 2, 3
#: Different segments of one anchor that are compared together.
GROUP_SEGMENTS = 5_000
#: Different segments of one anchor in one task's few megabytes, beyond which it counts as crowded.
SENT_SEGMENTS = 64
#: Leaves 48 bits of a content hash: over 100 TB of text, less than one pair of
#: different segments with the same anchor is expected to have equal ones.
CONTENT_SHIFT = np.uint64(16)

#: Bytes of text hashed at once: the working arrays then stay in a core's cache.
HASHED_BYTES = 1 << 18

#: From a batch of rows: each segment's anchor, content hash, and row.
Segments = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _codes(short: np.ndarray, content: np.ndarray) -> np.ndarray:
    return mixed(short ^ mixed(content)) & ~np.uint64(3)


def codes(anchor: np.ndarray, content: np.ndarray, total_bytes: int) -> np.ndarray:
    """What verdicts call a segment; the two lowest bits are free for the verdict."""
    return _codes(shortened(anchor, key_width(total_bytes)), content >> CONTENT_SHIFT)


def verdict_of(code: np.ndarray, verdicts: np.ndarray) -> np.ndarray:
    """The verdict on each segment of one document, 0 where there is none."""
    verdicts = np.sort(verdicts.view(np.uint64))
    known = verdicts & ~np.uint64(3)
    at = np.minimum(np.searchsorted(known, code), len(known) - 1)
    return np.where(known[at] == code, verdicts[at] & np.uint64(3), 0).astype(np.int64)


def _firsts(*columns: np.ndarray) -> np.ndarray:
    """Which rows of sorted columns differ from the row before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _per_group(new: np.ndarray, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
    """Values combined over each group of rows, repeated for all of its rows."""
    if not len(new):
        return values
    return combine.reduceat(values, np.flatnonzero(new))[np.cumsum(new) - 1]


def segment_verdicts(docs: DataFrame, make_segments: Segments, total_bytes: int) -> DataFrame:
    """(doc_id, verdict): a code of :func:`codes` with the verdict in its lowest bits.

    ``docs`` has a long ``doc_id`` and ``text``; null texts have no segments.
    """
    width = key_width(total_bytes)
    split = min(width - 1, max(0, int(total_bytes * 0.1 / RANGE_KEYS)).bit_length())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            for rows in slices(batch, "text", FLUSH_BYTES):
                ids, found, at = rows.column("doc_id").to_numpy(), [], 0
                for piece in slices(rows, "text", HASHED_BYTES):
                    anchor, content, text = make_segments(piece)
                    found.append((shortened(anchor, width), content >> CONTENT_SHIFT, ids[text + at]))
                    at += piece.num_rows
                number += 1
                yield from _messages(*(np.concatenate(x) for x in zip(*found)), width - split, number, SENT_SEGMENTS)

    def receive(rows: pa.Table) -> pa.Table:
        out_docs, out = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        sent, crowded = [], [np.zeros(0, np.uint64)]
        for row in rows.to_pylist():
            ids = np.frombuffer(row["docs"], np.int64)[unpacked(row["owner"]).astype(np.int64)] if row["docs"] else None
            if row["known"] is not None:
                out_docs.append(ids)
                out.append(np.frombuffer(row["known"], np.uint64))
            elif row["keys"] is not None:
                sent.append((sorted_in(row["keys"]), unpacked(row["content"]), ids))
            if row["crowded"] is not None:
                crowded.append(sorted_in(row["crowded"]))
        if sent:
            key, content, doc = (np.concatenate(x) for x in zip(*sent))
            # Most anchors occur once; only the others need a full sort.
            crowded_keys = np.unique(np.concatenate(crowded))
            alone = np.sort(key)
            twice = np.isin(key, np.concatenate([alone[1:][alone[1:] == alone[:-1]], crowded_keys]))
            key, content, doc = key[twice], content[twice], doc[twice]
            order = np.lexsort([doc, content, key])
            key, content, doc = key[order], content[order], doc[order]
            new_key, new = _firsts(key), _firsts(key, content)
            held = doc > _per_group(new, doc, np.minimum)
            several = _per_group(new_key, new.astype(np.int64), np.add)
            shared = _per_group(new_key, doc, np.minimum) != _per_group(new_key, doc, np.maximum)
            hot = np.isin(key, crowded_keys)
            verdict = np.where(held, HELD, np.where(hot | (several > GROUP_SEGMENTS), CROWDED, COMPARED))
            wanted = held | hot | (shared & (several > 1))
            out_docs.append(doc[wanted])
            out.append(_codes(key[wanted], content[wanted]) | verdict[wanted].astype(np.uint64))
        return pa.table({"doc_id": np.concatenate(out_docs), "verdict": np.concatenate(out).view(np.int64)})

    sent = docs.where(F.col("text").isNotNull()).select("doc_id", "text").mapInArrow(
        send, "part long, docs binary, owner binary, keys binary, content binary, known binary, crowded binary")
    return sent.groupBy("part").applyInArrow(receive, "doc_id long, verdict long")


def _messages(key: np.ndarray, content: np.ndarray, doc: np.ndarray, shift: int, number: int,
              most: int) -> Iterator[pa.RecordBatch]:
    """One row for each range of anchors, and one with the verdicts that are already certain."""
    if not len(key):
        return
    order = np.lexsort([doc, content, key])
    key, content, doc = key[order], content[order], doc[order]
    once = _firsts(key, content, doc)
    key, content, doc = key[once], content[once], doc[once]
    new_key, new = _firsts(key), _firsts(key, content)
    hot = _per_group(new_key, new.astype(np.int64), np.add) > most
    known = ~new | hot
    verdicts = _codes(key[known], content[known]) | np.where(new[known], CROWDED, HELD).astype(np.uint64)
    known_docs, crowded = doc[known], np.unique(key[hot])
    key, content, doc = key[~known], content[~known], doc[~known]
    parts = np.unique(np.concatenate([key, crowded]) >> np.uint64(shift))
    columns: dict[str, list] = {x: [] for x in ("part", "docs", "owner", "keys", "content", "known", "crowded")}

    def row(part: int, docs: np.ndarray, **values: bytes) -> None:
        holders, index = np.unique(docs, return_inverse=True)
        values |= {"part": part, "docs": holders.tobytes(), "owner": packed(index)}
        for name, column in columns.items():
            column.append(values.get(name))

    limits = np.append(parts, parts[-1:] + np.uint64(1)) << np.uint64(shift)
    a, b = np.searchsorted(key, limits), np.searchsorted(crowded, limits)
    for i, part in enumerate(parts.tolist()):
        own, marks = slice(a[i], a[i + 1]), crowded[b[i]:b[i + 1]]
        values = {"keys": sorted_out(key[own]), "content": packed(content[own])} if a[i + 1] > a[i] else {}
        row(part, doc[own], **values, **({"crowded": sorted_out(marks)} if len(marks) else {}))
    if len(verdicts):
        row(int(parts[number % len(parts)]), known_docs, known=verdicts.tobytes())
    kinds = [pa.int64()] + [pa.binary()] * 6
    yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns.values(), kinds)], names=list(columns))
