"""Finding documents whose sets of word shingles nearly agree, by parity sketches.

Every shingle of a document is XORed into one cell of a sketch.  A shingle that
only one of two documents holds changes one cell, so the number of cells that
differ never exceeds the size of the symmetric difference.  Two sets that are
similar enough can differ in ``d`` shingles at most, and a sketch of more than
``d`` cells then has a cell that is equal in both.  The join is on such cells,
for each band of set sizes with as many cells as its largest sets need.

Candidates pass a sketch of single bits, whose Hamming distance bounds the
symmetric difference in the same way, and then an exact comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meritmap.llm.key_exchange import key_width, repeated_keys, total_text_bytes
from meritmap.llm.textarrays import (BYTE_VALUES, mixed, range_hashes, sequence_hashes, slices,
                                     text_bytes, word_ranges)
from meritmap.operators.components import connected_components
from meritmap.session import scratch_path

#: Bits of the sketch that candidates are compared by, in 64-bit parts.
SKETCH_PARTS = 16
#: Bytes of text whose shingles are worked out at once.
SHINGLED_BYTES = 1 << 19

#: Bytes with A-Z counted as a-z.
LOWERED = BYTE_VALUES.copy()
LOWERED[65:91] = BYTE_VALUES[97:123]


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a shorter text is one shingle."""
    data, bounds = text_bytes(texts)
    start, end, of_text = word_ranges(data, bounds)
    words = range_hashes(data, start, end, LOWERED)
    first = np.arange(len(words))
    stop = np.minimum(first + length, np.repeat(of_text[1:], np.diff(of_text)))
    hashes = sequence_hashes(words, first, stop)
    # The last places have no full shingle, but a text always keeps its first one.
    last = np.maximum(of_text[1:] - length + 1, np.minimum(of_text[:-1] + 1, of_text[1:]))
    return [np.unique(hashes[a:b]) for a, b in zip(of_text[:-1], last)]


class Bands:
    """Bands of set sizes; similar sets always have a band in common."""

    def __init__(self, percent: int):
        self.percent = percent
        self.limits = [1]
        while self.limits[-1] < 1 << 40:
            last = self.limits[-1]
            self.limits.append(max(last + 1, last * 6 // 5 if last < 100 else last * 3 // 2))

    def differing(self, sizes: int) -> int:
        """The largest symmetric difference of similar sets with this sum of sizes."""
        return (100 - self.percent) * sizes // (100 + self.percent)

    def of(self, size: int) -> list[tuple[int, int, int]]:
        """(band, most shingles that differ, cells) of each band that a set belongs to."""
        band = int(np.searchsorted(self.limits, size, "right")) - 1
        out = []
        # Also every lower band whose largest sets may still be similar to this one.
        while band >= 0 and size <= (reach := (largest := self.limits[band + 1] - 1) * 100 // self.percent):
            d = self.differing(largest + reach)
            # Spare cells make up for empty and very common ones.
            out.append((band, d, d + 2 + d // 6 if d else 1))
            band -= 1
        return out


def cell_keys(shingles: np.ndarray, band: int, cells: int, deal: int) -> np.ndarray:
    """A key for each cell of the sketch that holds a shingle, from its place and content.

    ``deal`` picks one of many ways of dealing shingles to cells.
    """
    place = ((mixed(shingles + np.uint64(deal)) >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32)
    order = np.argsort(place)
    place = place[order]
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    content = np.bitwise_xor.reduceat(shingles[order], first)
    return mixed(content ^ mixed(place[first] + np.uint64((band + 1 << 40) + (deal << 50))))


def all_keys(shingles: np.ndarray, bands: Bands) -> tuple[np.ndarray, int]:
    """A set's keys in all its bands, and how many of them it can do without.

    More than ``d`` cells must hold something, else two similar sets might
    agree on empty cells only.  A set that falls short is dealt again, and keeps
    the keys of each deal, until one suffices.  Of two similar sets, the one that
    needs fewer deals then has a filled cell in common with the other.
    """
    out, spare = [], 1 << 30
    for band, d, cells in bands.of(len(shingles)):
        deal = 0
        while len(keys := cell_keys(shingles, band, cells, deal)) <= d:
            out.append(keys)
            deal += 1
        out.append(keys)
        spare = min(spare, -1 if deal else len(keys) - d - 1)
    return np.concatenate(out), spare


def near_duplicates(docs: DataFrame, percent: int = 85, length: int = 4) -> DataFrame:
    """(doc_id, n_shingles, component_id): each document's set size and its group of near copies.

    Documents link when ``percent`` of the union of their sets of ``length``-word
    shingles, or more, is shared; words are lower-cased (A-Z) and separated by
    ASCII white space.  ``component_id`` is the smallest ``doc_id`` reachable by
    links.  A shorter text is one shingle; a null text, or one without words, has
    none and stands alone.  ``doc_id`` is unique and never null; other columns
    are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bands = Bands(percent)
    size = total_text_bytes(docs)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SHINGLED_BYTES):
                out = []
                for s in shingle_sets(rows.column("text"), length):
                    bits = np.bincount((s & np.uint64(64 * SKETCH_PARTS - 1)).astype(np.int64), minlength=64 * SKETCH_PARTS) & 1
                    out.append((len(s), int(np.bitwise_xor.reduce(s).view(np.int64)) if len(s) else 0,
                                int(np.sum(mixed(s), dtype=np.uint64).view(np.int64)),
                                np.packbits(bits.astype(bool)).view(np.int64), all_keys(s, bands)[1] if len(s) else 0))
                n, x, y, sketch, spare = zip(*out)
                kinds = [pa.int64()] * 3 + [pa.list_(pa.int64()), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *(pa.array(v, t) for v, t in zip((n, x, y, sketch, spare), kinds))],
                    names=["doc_id", "n_shingles", "x", "y", "sketch", "spare"])

    path = scratch_path(spark, "sketches")
    docs.mapInArrow(summarize, "doc_id long, n_shingles long, x long, y long, sketch array<long>, spare long").write.parquet(path)
    sketches = spark.read.parquet(path)
    # Equal sets are one class, which its smallest document stands for.
    classes = sketches.where("n_shingles > 0").groupBy("n_shingles", "x", "y").agg(F.min("doc_id").alias("class_id"))
    classes = sketches.join(classes, ["n_shingles", "x", "y"], "left").select(
        "doc_id", "n_shingles", "sketch", "spare", F.coalesce("class_id", "doc_id").alias("class_id"))
    path = scratch_path(spark, "classes")
    classes.write.parquet(path)
    classes = spark.read.parquet(path)
    stands = classes.where("doc_id = class_id and n_shingles > 0").select("doc_id", "n_shingles", "sketch", "spare")

    def cells(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = [all_keys(s, bands)[0] if len(s) else s
                 for part in slices(rows, "text", SHINGLED_BYTES) for s in shingle_sets(part.column("text"), length)]
        keys = np.concatenate(found)
        return keys, np.repeat(np.arange(len(found)), [len(x) for x in found]), keys[:0]

    shared = repeated_keys(docs, "text", cells, size, 0.07, key_width(size))
    path = scratch_path(spark, "shared-cells")
    (shared.join(stands.select("doc_id", "spare"), "doc_id")
     .select("doc_id", "spare", "key").distinct().write.parquet(path))
    shared = spark.read.parquet(path)
    holders = shared.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Similar sets agree on more cells than either can do without.  If each leaves
    # out that many, the most widely held first, both still keep the rarest of them.
    common_first = Window.partitionBy("doc_id").orderBy(F.desc("n"), "key")
    path = scratch_path(spark, "cells")
    (shared.join(holders, "key").withColumn("order", F.row_number().over(common_first))
     .withColumn("central", F.sum("n").over(Window.partitionBy("doc_id")))
     .where(F.col("order") > F.col("spare")).select("doc_id", "key", "central").write.parquet(path))
    shared = spark.read.parquet(path)
    bits = [F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH_PARTS)]
    shared = (shared.join(_one_of_each(shared), "key")
              .join(stands.select("doc_id", F.col("n_shingles").alias("size"), *bits), "doc_id"))
    path = scratch_path(spark, "holders")
    shared.write.parquet(path)
    shared = spark.read.parquet(path)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SHINGLED_BYTES):
                found = [x.view(np.int64) for x in shingle_sets(rows.column("text"), length)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "items"])

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs whose sets are similar."""
        path = scratch_path(spark, "candidates")
        pairs.write.parquet(path)
        pairs = spark.read.parquet(path)
        wanted, path = scratch_path(spark, "compared"), scratch_path(spark, "sets")
        pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().write.parquet(wanted)
        (docs.join(spark.read.parquet(wanted), "doc_id").select("doc_id", "text")
         .mapInArrow(sets, "doc_id long, items array<long>").write.parquet(path))
        return _linked(spark.read.parquet(path), pairs, bands)

    # Every holder of a cell is compared with the one that shares most cells with others, so
    # the work grows with the holders.  This connects nearly all copies of one text.
    centres = shared.groupBy("key").agg(F.max_by("doc_id", F.struct("central", -F.col("doc_id"))).alias("doc_id"))
    links = linked(_met(shared.join(centres, ["key", "doc_id"], "left_semi"), shared, bands))
    # Any link still missing has an end outside the cell's largest component, so only those
    # stragglers are compared with the cell's other components.
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    path = scratch_path(spark, "components")
    shared.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")).write.parquet(path)
    shared = spark.read.parquet(path)
    largest = (shared.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("largest")))
    stragglers = shared.join(largest, "key").where("component != largest").drop("largest")
    links = links.unionByName(linked(_met(stragglers, shared, bands, unlike=True)))
    groups = connected_components(links)
    return (classes.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id")))


def _one_of_each(shared: DataFrame) -> DataFrame:
    """The keys with several holders, and of those with the same holders only one.

    Near copies agree on very many cells, and would meet in each of them.
    """
    holders = [F.bit_xor(F.xxhash64("doc_id", F.lit(i))).alias(f"h{i}") for i in range(2)]
    return (shared.groupBy("key").agg(F.count(F.lit(1)).alias("n"), *holders).where("n > 1")
            .groupBy("n", "h0", "h1").agg(F.min("key").alias("key")).select("key"))


def _possible(bands: Bands, a: Column, b: Column, distance: Column) -> Column:
    """Whether sets of sizes a and b can be similar if at least ``distance`` shingles differ."""
    p = bands.percent
    return (100 * F.least(a, b) >= p * F.greatest(a, b)) & (distance * (100 + p) <= (a + b) * (100 - p))


def _met(left: DataFrame, right: DataFrame, bands: Bands, unlike: bool = False) -> DataFrame:
    """Pairs (a, b), a smaller, of holders of one cell that may be similar.

    With ``unlike``, only those of different components.
    """
    names = [c for c in right.columns if c != "key"]
    right = right.select("key", *[F.col(c).alias(f"other_{c}") for c in names])
    distance = reduce(Column.__add__, [F.bit_count(F.col(f"s{i}").bitwiseXOR(F.col(f"other_s{i}"))) for i in range(SKETCH_PARTS)])
    possible = _possible(bands, F.col("size"), F.col("other_size"), distance) & (F.col("doc_id") != F.col("other_doc_id"))
    if unlike:
        possible &= F.col("component") != F.col("other_component")
    return left.join(right, "key").where(possible).select(
        F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")).distinct()


def _linked(items: DataFrame, pairs: DataFrame, bands: Bands) -> DataFrame:
    """The pairs whose sets are similar, written down."""
    both = (pairs.join(items.select(F.col("doc_id").alias("a"), F.col("items").alias("ia")), "a")
            .join(items.select(F.col("doc_id").alias("b"), F.col("items").alias("ib")), "b")
            .select("a", "b", F.size(F.array_intersect("ia", "ib")).cast("long").alias("common"),
                    (F.size("ia") + F.size("ib")).cast("long").alias("total")))
    path = scratch_path(items.sparkSession, "links")
    both.where(f"100 * common >= {bands.percent} * (total - common)").select("a", "b").write.parquet(path)
    return items.sparkSession.read.parquet(path)
