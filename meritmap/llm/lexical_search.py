"""The best documents for each of many queries, by reading lists of impacts from the top.

A word's impact on a document grows with its occurrences there and falls with
the document's length and with the number of documents that hold the word.  Each
task sorts the documents it holds into one list for each word, highest impact
first, and reads a query's lists from the top only (No Random Access).  What
it has read of a document is the lower bound of its score; the highest impacts not
yet read give the upper bound.  Reading goes on until no other document can
reach the best ones, and those have their final scores.  The best of all tasks
are then ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meritmap.llm.jaccard_join import LOWERED
from meritmap.llm.textarrays import range_hashes, runs, slices, text_bytes
from meritmap.session import scratch_path

#: Queries answered in one pass over the documents.
BLOCK_ITEMS = 20_000
#: Words of documents whose lists a task holds at once.
SHARD_POSTINGS = 2_000_000
#: How much of a word's impact depends on the document's length, in percent, and how soon occurrences stop adding.
LENGTH_PERCENT, SATURATION = 75, 8
#: How far the least impact to read falls from one round to the next.
ROUND = 4

#: Bytes of words: ASCII letters and digits, and all of other scripts.
_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, A-Z lower-cased, and the bounds of each text's words among them."""
    data, bounds = text_bytes(texts)
    start, end = runs(_WORD[data], bounds)
    return range_hashes(data, start, end, LOWERED), np.searchsorted(start, bounds)


class Shard:
    """Lists of impacts of some documents, one for each word, highest first."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, docs: int, terms: int):
        order = np.lexsort((doc, -impact, term))
        self.doc, self.fall, self.docs = doc[order], -impact[order], docs
        self.bounds = np.searchsorted(term[order], np.arange(terms + 1))

    def best(self, terms: np.ndarray, times: np.ndarray, k: int, least: int) -> list[tuple[int, int]]:
        """(score, document) of the ``k`` best documents, of all that tie with them, and maybe of further ones.

        ``times`` says how often the query holds each of its ``terms``.  Only scores of ``least`` or more, and
        above 0, are of interest.
        """
        at, end = self.bounds[terms], self.bounds[terms + 1]
        lower, met = np.zeros(self.docs, np.int64), np.zeros(self.docs, np.int64)
        able = np.ones(self.docs, bool)
        while (unread := np.array([-self.fall[a] * n if a < b else 0 for a, b, n in zip(at, end, times)], np.int64)).any():
            # What a document may still gain: for each word not yet met, no more than is left to read.
            upper = lower + np.minimum((len(terms) - met) * unread.max(), unread.sum())
            bar = max(least, int(np.partition(lower, -k)[-k]) if self.docs > k else 0, 1)
            able &= upper >= bar
            if not (upper > lower)[able].any():
                break
            limit = int(unread.max()) // ROUND
            for i in np.flatnonzero(unread > limit):
                stop = at[i] + int(np.searchsorted(self.fall[at[i]:end[i]], -(limit // times[i])))
                # A document stands once in each list.
                docs = self.doc[at[i]:stop]
                use = able[docs]
                docs = docs[use]
                lower[docs] -= self.fall[at[i]:stop][use] * times[i]
                met[docs] += 1
                at[i] = stop
        return [(int(lower[d]), int(d)) for d in np.flatnonzero(able & (lower >= max(least, 1)))]


def indexed(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts): each document's number of words, and those in the sorted ``vocabulary``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                word, bounds = word_hashes(rows.column("text"))
                term = np.minimum(np.searchsorted(vocabulary, word), len(vocabulary) - 1)
                known = vocabulary[term] == word
                doc = np.repeat(np.arange(rows.num_rows), np.diff(bounds))[known]
                pairs, count = np.unique(doc * len(vocabulary) + term[known], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(rows.num_rows + 1) * len(vocabulary)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (pairs % len(vocabulary), count)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(bounds)), *lists], names=["doc_id", "n", "terms", "counts"])

    path = scratch_path(docs.sparkSession, "words")
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs.mapInArrow(read, f"doc_id {kind}, n long, terms array<int>, counts array<int>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _block(docs: DataFrame, items: list, k: int) -> DataFrame:
    """The best documents of each task for a bounded block of queries."""
    word, bounds = word_hashes(pa.array([r.text for r in items], pa.string()))
    vocabulary = np.unique(word)
    if not len(vocabulary):
        vocabulary = np.zeros(1, np.uint64)
    queries = [(r.item_id, *np.unique(np.searchsorted(vocabulary, word[a:b]), return_counts=True))
               for r, a, b in zip(items, bounds[:-1], bounds[1:]) if b > a]
    index = indexed(docs, vocabulary)
    filled = index.where("n > 0").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("words")).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[r["term"]] = r["count"]
    total, length = filled.docs, filled.words or 1
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * int(h) + 1))) for h in holders], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list] = [[] for _ in queries]

        def answer(rows: pa.Table) -> None:
            terms, counts = rows["terms"].combine_chunks(), rows["counts"].combine_chunks()
            doc = np.repeat(np.arange(rows.num_rows), np.diff(terms.offsets.to_numpy()))
            term, count = terms.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy().astype(np.int64)
            size = 100 - LENGTH_PERCENT + LENGTH_PERCENT * rows["n"].to_numpy() * total // length
            impact = weight[term] * (1_000_000_000 * count // (1000 * count + SATURATION * size[doc]))
            shard, ids = Shard(term, doc, impact, rows.num_rows, len(vocabulary)), rows["doc_id"].to_pylist()
            for found, (_, wanted, times) in zip(best, queries):
                found += [(-score, ids[d]) for score, d in shard.best(wanted, times, k, -found[k - 1][0] if len(found) >= k else 0)]
                found.sort()
                del found[k:]

        held, postings = [], 0
        for batch in batches:
            held.append(batch)
            postings += len(batch.column("terms").flatten())
            if postings >= SHARD_POSTINGS:
                answer(pa.Table.from_batches(held))
                held, postings = [], 0
        if held:
            answer(pa.Table.from_batches(held))
        rows = [(n, item_id, d, -score) for n, (found, (item_id, _, _)) in enumerate(zip(best, queries)) for score, d in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["query", "item_id", "doc_id", "score"])

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    return index.mapInArrow(search, "query long, item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that score highest for each item.

    ``docs`` has doc_id and text, ``items`` item_id and text, with whole numbers as
    ids.  Only scores above 0 count, and equal scores rank by doc_id.  Texts that are
    null or without words match nothing.  Rows without an id are ignored.  Repeated
    documents rank one after the other, and repeated items count once; items that
    share an id but not a text are ranked each by itself.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    blocks = items.count() // BLOCK_ITEMS + 1
    found = []
    for block in range(blocks):
        # One bounded block of the items, never the documents, comes to the driver.
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found.append(_block(docs, rows, k).withColumn("block", F.lit(block)))
    ranked = Window.partitionBy("block", "query").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))
