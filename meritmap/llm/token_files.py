"""Token ids in Arrow stream files of equal-length sequences.

A corpus is encoded in ascending order of ``doc_id``, an end id after each
document, and the ids are cut into sequences of equal length.  A file holds
record batches with two fixed-size-list columns: ``tokens`` and ``mask``, which
is false where the last sequence of a file is filled up.  A reader maps a file
into memory and gets any sequence as a view, without copying or decoding.

Beside the files lies ``index``, a Parquet table of where each document starts.
It alone says which files count: a task that ran twice leaves a file that no
row names.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meritmap.llm.key_exchange import total_text_bytes
from meritmap.llm.textarrays import slices

#: Tokens of a sequence, and sequences of a record batch.
SEQUENCE = 2048
BATCH = 128
#: Bytes of text that go to one file.
FILE_BYTES = 32 << 20
#: Words whose ids an encoder remembers.
KNOWN_WORDS = 600_000

_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word only once.

    Such a tokenizer never joins what stands on both sides of a single space,
    so the ids of a text are those of its words, each with the space before it.
    A text where other white space touches a space is encoded as a whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        size = self.tokenizer.get_vocab_size()
        self.spaced = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self.kind = np.uint16 if size <= 1 << 16 else np.uint32
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, self.kind)
        self.start = np.zeros((1 << 18) + 1, np.int64)
        self.filled = 0

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        """Encode new words together; each starts at a token with a leading space."""
        usual = [w for w in words if w and not w[0].isspace() and not w[-1].isspace()]
        for w in words:
            self.known[w] = -1
        for i in range(0, len(usual), 2000):
            part = usual[i:i + 2000]
            ids = self.whole([" " + " ".join(part)])[0]
            first = np.flatnonzero(self.spaced[ids])
            if len(first) != len(part):
                continue  # these stay unknown, and their texts are encoded whole
            at = self.filled
            end = int(self.start[at]) + len(ids)
            if end > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(max(end, len(self.ids)), self.kind)])
            if at + len(part) >= len(self.start):
                self.start = np.concatenate([self.start, np.zeros(len(self.start), np.int64)])
            self.ids[int(self.start[at]):end] = ids
            self.start[at + 1:at + 1 + len(part)] = self.start[at] + np.append(first[1:], len(ids))
            self.known.update(zip(part, range(at, at + len(part))))
            self.filled = at + len(part)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and how many each has."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        split = [t.split(" ") for t in texts]
        heads = self.whole([s[0] for s in split])
        words = [w for s in split for w in s[1:]]
        if new := [w for w in dict.fromkeys(words) if w not in self.known]:
            self.learn(new)
        index = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        bounds = np.cumsum([0, *(len(s) - 1 for s in split)])
        odd = np.concatenate([[0], np.cumsum(index < 0)])
        odd = odd[bounds[1:]] > odd[bounds[:-1]]
        length = np.where(index < 0, 0, self.start[index + 1] - self.start[index])
        before = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(self.start[index] - before[:-1], length) + np.arange(before[-1])]
        out = []
        for i, (text, s, head) in enumerate(zip(texts, split, heads)):
            if odd[i] or s[0] != s[0].strip() or (not s[0] and text):
                out.append(self.whole([text]))
            else:
                out.append([head, ids[before[bounds[i]]:before[bounds[i + 1]]]])
        return np.concatenate([x for o in out for x in o] or [self.ids[:0]]), np.array([sum(map(len, o)) for o in out], np.int64)


def encoder(definition: str) -> WordEncoder:
    """The encoder for a tokenizer's JSON definition, kept by the worker between tasks."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = SEQUENCE) -> None:
    """Write ``docs`` (``doc_id``, ``text``) as token files and their index into a new folder.

    ``folder`` must be shared by all executors; ``tokenizer`` is the path of a
    byte-level tokenizer's JSON file, read here and sent to them.  A null text counts as empty:
    its document is just the end id.  Documents that share an id stand together,
    in no set order.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = total_text_bytes(docs) // FILE_BYTES + 1
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition)
        name = f"{uuid.uuid4().hex}.arrow"
        part = TaskContext.get().partitionId()
        at, rest = 0, np.zeros(0, words.kind)
        schema = pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(words.kind), length)), ("mask", pa.list_(pa.bool_(), length))])
        store, path = pa.fs.FileSystem.from_uri(f"{folder}/{name}")

        def put(ids: np.ndarray, filled: int) -> None:
            mask = np.arange(len(ids)) < filled
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (ids, mask)]
            file.write_batch(pa.RecordBatch.from_arrays(columns, schema=schema))

        with store.open_output_stream(path) as raw, pa.ipc.new_stream(raw, schema) as file:
            for batch in batches:
                for rows in slices(batch, "text"):
                    ids, count = words.encode([t or "" for t in rows.column("text").to_pylist()])
                    ends = np.cumsum(count)
                    ids = np.insert(ids, ends, end_id)
                    start = at + np.concatenate([[0], np.cumsum(count + 1)])
                    at = int(start[-1])
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id"), pa.array([part] * len(count), pa.int32()), pa.array([name] * len(count)),
                         pa.array(start[:-1]), pa.array(count + 1)], names=["doc_id", "part", "file", "at", "n_tokens"])
                    rest = np.concatenate([rest, ids])
                    while len(rest) >= length * BATCH:
                        put(rest[:length * BATCH], length * BATCH)
                        rest = rest[length * BATCH:]
            if len(rest):
                put(np.pad(rest, (0, -len(rest) % length)), len(rest))

    store, path = pa.fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    (docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, "doc_id long, part int, file string, at long, n_tokens long")
     .write.parquet(f"{folder}/index"))


class TokenFile:
    """One token file; sequences are views of the mapped file."""

    def __init__(self, uri: str):
        store, path = pa.fs.FileSystem.from_uri(uri)
        source = pa.memory_map(path) if isinstance(store, pa.fs.LocalFileSystem) else store.open_input_file(path)
        self.batches = list(pa.ipc.open_stream(source))
        self.bounds = np.cumsum([0, *(b.num_rows for b in self.batches)])

    def __len__(self) -> int:
        return int(self.bounds[-1])

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens and mask of the i-th sequence."""
        k = int(np.searchsorted(self.bounds, i, "right")) - 1
        tokens, mask = (self.batches[k].column(c)[i - self.bounds[k]].values for c in ("tokens", "mask"))
        return tokens.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def batch_tokens(self, k: int) -> np.ndarray:
        """All tokens of the k-th record batch, without those that only fill it up."""
        tokens = self.batches[k].column("tokens").flatten().to_numpy()
        return tokens[self.batches[k].column("mask").flatten().to_numpy(zero_copy_only=False)]


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): each document as read back from its file.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    index = spark.read.parquet(f"{folder}/index")
    # One row for each file, so a running total over all of them is small.
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("size"))
    files = files.select("file", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))

    def read(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        at = rows.column("at").to_numpy()
        size = rows.column("n_tokens").to_numpy()
        file = TokenFile(f"{folder}/{key[0].as_py()}")
        sums, held, k = [], np.zeros(0, np.uint32), 0
        first = 0  # of what is held
        for a, n in zip(at.tolist(), size.tolist()):
            if a + n > first + len(held):
                parts = [held[a - first:]]
                have = first + len(held) - a
                while have < n:
                    parts.append(file.batch_tokens(k).astype("<u4"))
                    have += len(parts[-1])
                    k += 1
                held, first = np.concatenate(parts), a
            sums.append(zlib.crc32(held[a - first:a - first + n].tobytes()))
        return pa.table({"doc_id": rows.column("doc_id"), "file": rows.column("file"), "at": rows.column("at"),
                         "n_tokens": rows.column("n_tokens"), "ids_crc32": pa.array(sums, pa.int64())})

    found = index.groupBy("file").applyInArrow(read, "doc_id long, file string, at long, n_tokens long, ids_crc32 long")
    return found.join(files, "file").select("doc_id", (F.col("at") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
