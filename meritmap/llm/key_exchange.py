"""Finding keys that occur more than once in a corpus, without a row for each key.

A corpus has about as many rolling hashes as words.  Sending each as a row of
its own costs several times the text.  Here every task sorts the keys of a few
megabytes of text and sends them as packed differences of a few bytes, one row
for each range of keys.  The receiver of a range marks the keys that came from
more than one row, and returns them with the documents they came from.

A key that repeats within one row's text is settled before anything is sent,
so a key held by a third of all documents arrives once from each such row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritmap.llm.textarrays import slices

#: Bytes of text whose keys are sorted and sent together.
FLUSH_BYTES = 8 << 20
#: Keys that one receiver holds at once.
RANGE_KEYS = 2 << 20

#: From a batch of rows: keys with the index of the row that each belongs to,
#: and keys that count as occurrences without belonging to a row.
Keys = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def packed(values: np.ndarray) -> bytes:
    """Unsigned integers in as few whole bytes each as the largest needs."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    body = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + body.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    width = data[0]
    body = np.frombuffer(data, np.uint8, offset=1).reshape(-1, width)
    wide = np.zeros((len(body), 8), np.uint8)
    wide[:, :width] = body
    return wide.view("<u8").reshape(-1).astype(np.uint64)


def sorted_in(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype=np.uint64)


def sorted_out(values: np.ndarray) -> bytes:
    return packed(np.diff(values, prepend=np.uint64(0)))


def key_width(total_bytes: int) -> int:
    """Bits of a key, so that about one key in a thousand meets another by chance."""
    return min(63, max(32, int(total_bytes).bit_length() + 10))


def shortened(keys: np.ndarray, width: int) -> np.ndarray:
    return keys >> np.uint64(64 - width)


def total_text_bytes(docs: DataFrame, text: str = "text") -> int:
    return docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]


def repeated_keys(docs: DataFrame, body: str, make_keys: Keys, total_bytes: int,
                  keys_per_byte: float, width: int, repeated: bool = True) -> DataFrame:
    """(doc_id, key): each document's keys that occur elsewhere too, or those that do not.

    ``docs`` has a long ``doc_id`` and the column ``body`` that the keys are
    made of; rows where it is null have no keys.  Keys are shortened to
    ``width`` bits; short keys can meet by chance, so the caller then verifies.
    """
    split = min(width - 1, max(0, int(total_bytes * keys_per_byte / RANGE_KEYS)).bit_length())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            for part in slices(batch, body, FLUSH_BYTES):
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                found = []
                at = 0
                for piece in slices(part, body):
                    keys, text, loose = make_keys(piece)
                    found.append((keys, text + at, loose))
                    at += piece.num_rows
                keys, text, loose = (np.concatenate(x) for x in zip(*found))
                number += 1
                yield from _messages(shortened(keys, width), text, shortened(loose, width), ids,
                                     width - split, number, repeated)

    def receive(key: tuple, rows: pa.Table) -> pa.Table:
        docs_of, keys_of, alone = [], [], []
        out_docs, out_keys = [], []
        for row in rows.to_pylist():
            if row["known"] is not None:
                known_docs = np.frombuffer(row["docs"], np.int64)
                out_docs.append(known_docs[unpacked(row["owner"]).astype(np.int64)])
                out_keys.append(unpacked(row["known"]))
                continue
            if row["keys"] is not None:
                keys_of.append(sorted_in(row["keys"]))
                docs_of.append(np.frombuffer(row["docs"], np.int64)[unpacked(row["owner"]).astype(np.int64)])
            if row["loose"] is not None:
                alone.append(sorted_in(row["loose"]))
        if keys_of:
            keys, owner = np.concatenate(keys_of), np.concatenate(docs_of)
            everything = np.sort(np.concatenate([keys, *alone]))
            twice = np.unique(everything[1:][everything[1:] == everything[:-1]])
            hit = _member(keys, twice) == repeated
            out_docs.append(owner[hit])
            out_keys.append(keys[hit])
        return pa.table({"doc_id": np.concatenate(out_docs or [np.zeros(0, np.int64)]),
                         "key": np.concatenate(out_keys or [np.zeros(0, np.uint64)]).astype(np.int64)})

    sent = docs.select(F.col("doc_id").cast("long").alias("doc_id"), body).where(F.col(body).isNotNull()).mapInArrow(
        send, "part long, docs binary, owner binary, keys binary, loose binary, known binary")
    return sent.groupBy("part").applyInArrow(receive, "doc_id long, key long")


def _member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array."""
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def _messages(keys: np.ndarray, text: np.ndarray, loose: np.ndarray, ids: np.ndarray,
              shift: int, number: int, repeated: bool) -> Iterator[pa.RecordBatch]:
    """One row for each range of keys, and one with the keys already known to repeat."""
    everything = np.sort(np.concatenate([keys, loose]) if len(loose) else keys)
    if not len(everything):
        return
    twice = np.unique(everything[1:][everything[1:] == everything[:-1]])
    known = _member(keys, twice)
    single, owner = keys[~known], text[~known]
    order = np.argsort(single)
    single, owner = single[order], owner[order]
    if len(loose):
        everything = everything[np.concatenate([[True], everything[1:] != everything[:-1]])]
        rest = everything[~_member(everything, single)]
    else:
        rest = twice
    parts = np.unique(np.concatenate([single >> np.uint64(shift), rest >> np.uint64(shift)]))
    columns: dict[str, list] = {x: [] for x in ("part", "docs", "owner", "keys", "loose", "known")}

    def row(**values: object) -> None:
        for name, column in columns.items():
            column.append(values.get(name))

    limits = np.append(parts, parts[-1:] + np.uint64(1)) << np.uint64(shift)
    a, b = np.searchsorted(single, limits), np.searchsorted(rest, limits)
    for i, part in enumerate(parts):
        values = {"part": int(part)}
        if a[i + 1] > a[i]:
            holders, index = np.unique(owner[a[i]:a[i + 1]], return_inverse=True)
            values |= {"keys": sorted_out(single[a[i]:a[i + 1]]), "docs": ids[holders].tobytes(), "owner": packed(index)}
        if b[i + 1] > b[i]:
            values["loose"] = sorted_out(rest[b[i]:b[i + 1]])
        row(**values)
    if repeated and known.any():
        holders, index = np.unique(text[known], return_inverse=True)
        row(part=int(parts[number % len(parts)]), docs=ids[holders].tobytes(), owner=packed(index), known=packed(keys[known]))
    kinds = [pa.int64()] + [pa.binary()] * 5
    yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns.values(), kinds)], names=list(columns))

