"""Quality rules, and lines that a host repeats in very many documents.

Menus, notices and other boilerplate stand in a large share of a host's pages.
The lines of every document are hashed in a normalised form, the documents that
hold each are counted for each host, and lines above the limit are taken out.
A document that loses most of its words this way is rejected, as is one that
fails the rules on its own text.

Copies of one text count once, so a text is not boilerplate for being copied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritmap.llm.textarrays import (BYTE_VALUES, WHITE, covered, mixed, range_hashes, runs,
                                     sequence_hashes, slices, text_bytes, windows, word_ranges)
from meritmap.session import scratch_path

#: A line goes if more distinct documents of its host hold it than both limits allow.
MOST_DOCUMENTS = 50
MOST_SHARE = 0.005
#: A document is rejected if more than this share of its words goes.
MOST_REMOVED = 0.5

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
#: Bytes with A-Z counted as a-z and every digit as 0.
NORMAL = BYTE_VALUES.copy()
NORMAL[65:91] = BYTE_VALUES[97:123]
NORMAL[48:58] = BYTE_VALUES[48]


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them are not the first of their kind."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice = later.copy()
    twice[order[:-1]] |= same
    return twice, later


def profile(texts: pa.Array) -> dict[str, object]:
    """Counts of each text, and the hash and number of words of each of its distinct lines."""
    data, bounds = text_bytes(texts)
    start, end, words = word_ranges(data, bounds)
    of_word = np.repeat(np.arange(len(texts)), np.diff(words))
    hashes = range_hashes(data, start, end)
    at, text = windows(words, 3)
    twice, _ = _again(sequence_hashes(hashes, at, at + 3) ^ mixed(text.astype(np.uint64)))
    repeated = covered(at[twice], 3, len(hashes))

    first, last = runs(data != 10, bounds)
    a, b = np.searchsorted(start, first), np.searchsorted(start, last)
    first, last, a, b = (x[b > a] for x in (first, last, a, b))
    of_line = of_word[a]
    _, later = _again(range_hashes(data, first, last) ^ mixed(of_line.astype(np.uint64)))
    normal = range_hashes(data, start, end, NORMAL)
    lines = sequence_hashes(normal, a, b)
    order = np.lexsort([lines, of_line])
    lines, of_line_sorted, size = lines[order], of_line[order], (b - a)[order]
    new = np.flatnonzero(np.concatenate([[True], (lines[1:] != lines[:-1]) | (of_line_sorted[1:] != of_line_sorted[:-1])])) if len(lines) else order
    size = np.add.reduceat(size, new) if len(new) else size
    lines = lines[new]
    limits = np.searchsorted(of_line_sorted[new], np.arange(len(texts) + 1)).astype(np.int32)
    return {
        "n_words": np.diff(words),
        "word_chars": _sums(~WHITE[data] & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": _sums(SYMBOLS[data], bounds),
        "n_dup_lines": np.bincount(of_line[later], minlength=len(texts)),
        "n_repeat_words": _sums(repeated, words),
        "print": sequence_hashes(hashes, words[:-1], words[1:]).view(np.int64),
        "lines": pa.ListArray.from_arrays(pa.array(limits), pa.array(lines.view(np.int64))),
        "line_words": pa.ListArray.from_arrays(pa.array(limits), pa.array(size.astype(np.int64))),
    }


def judged(docs: DataFrame, host: str = "source") -> DataFrame:
    """Counts and verdict for each document, and the lines that its host repeats.

    Returns doc_id, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines equal to an earlier one), n_repeat_words (words in
    three-word windows found twice or more), base_failed (under 50 words, or
    over half of them repeated), n_removed (words in boilerplate lines),
    removed (hashes of those lines, for ``without_lines``) and kept.

    ``docs`` has ``doc_id``, unique and never null, ``text`` and the host's
    column; others are ignored.  Documents without a host count as one host.  A
    null or empty text has zero counts and is rejected.
    """
    spark = docs.sparkSession

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                columns = {"doc_id": rows.column("doc_id"), "host": rows.column("host"), **profile(rows.column("text"))}
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns.values()], names=list(columns))

    path = scratch_path(spark, "profiles")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text")
     .mapInArrow(measure, "doc_id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                 "n_repeat_words long, print long, lines array<long>, line_words array<long>").write.parquet(path))
    profiles = spark.read.parquet(path)
    held = profiles.select("doc_id", "host", "print", F.explode(F.arrays_zip("lines", "line_words")).alias("line")).select(
        "doc_id", "host", "print", "line.lines", "line.line_words")
    # Distinct texts first, then a count that each task adds up before the shuffle.
    common = (held.select("host", "lines", "print").distinct().groupBy("host", "lines").agg(F.count(F.lit(1)).alias("documents"))
              .where(F.col("documents") > MOST_DOCUMENTS))
    sizes = profiles.select("host", "print").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("host_documents"))
    path = scratch_path(spark, "common-lines")
    common.join(sizes, "host").where(F.col("documents") > F.col("host_documents") * MOST_SHARE).select("host", "lines").write.parquet(path)
    removed = (held.join(spark.read.parquet(path), ["host", "lines"]).groupBy("doc_id")
               .agg(F.sum("line_words").alias("n_removed"), F.collect_list("lines").alias("removed")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (profiles.drop("host", "print", "lines", "line_words").join(removed, "doc_id", "left")
            .withColumn("n_removed", F.coalesce("n_removed", F.lit(0)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("n_removed") <= F.col("n_words") * MOST_REMOVED)))


def without_lines(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """(doc_id, text): kept documents, without the lines that their host repeats."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                texts = []
                for text, gone in zip(rows.column("text").to_pylist(), rows.column("removed")):
                    if gone.is_valid:
                        lines = text.split("\n")
                        found = profile_lines(lines)
                        drop = np.isin(found, gone.values.to_numpy())
                        text = "\n".join(x for x, d in zip(lines, drop) if not d)
                    texts.append(text)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .join(verdicts.where("kept").select("doc_id", "removed"), "doc_id")
            .select("doc_id", "text", "removed").mapInArrow(cut, "doc_id long, text string"))


def profile_lines(lines: list[str]) -> np.ndarray:
    """The hash of each line, as in ``profile``."""
    data, bounds = text_bytes(pa.array(lines, pa.string()))
    start, end, words = word_ranges(data, bounds)
    return sequence_hashes(range_hashes(data, start, end, NORMAL), words[:-1], words[1:]).view(np.int64)
