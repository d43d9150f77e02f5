"""Language identification that weighs several kinds of evidence.

Four kinds of evidence are multiplied, as in a naive Bayes classifier:

* the text, by the likelihood of its byte trigrams in each language;
* the language that the markup declares, by how often documents whose text is
  in a given language declare it, counted over the corpus;
* the host, by the languages of its documents, smoothed towards those of
  its address suffix, which are smoothed towards those of the whole corpus.

Counts over the corpus are grouped aggregates of each document's own text
evidence.  One further class, ``und``, stands for text in no known language; it
scores bytes one by one, which suits only text without a language's patterns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritmap.llm.textarrays import slices, text_bytes
from meritmap.session import scratch_path

LANGUAGES = ("de", "en", "es", "fr")
#: Labelled documents per language that the trigram model is fitted on.
SAMPLE_DOCUMENTS = 500
#: Neighbouring trigrams repeat each other's evidence, so each counts for less.
TEXT_WEIGHT = 0.3
#: Documents that a host's, and an address suffix's, own share is worth.
HOST_SMOOTHING, SUFFIX_SMOOTHING = 20.0, 100.0
#: Share of documents expected in no known language.
UNKNOWN_SHARE = 0.01
#: Documents below this probability are rejected.
LEAST_CONFIDENCE = 0.5

TABLE_BITS = 16


def _folded() -> np.ndarray:
    """Bytes as the model sees them: letters in lower case, all else a space."""
    out = np.full(256, 32, np.uint32)
    out[97:123] = out[65:91] = np.arange(97, 123)
    out[128:] = np.arange(128, 256)
    out[128:159] = np.arange(160, 191)  # second bytes of accented capitals
    return out


FOLDED = _folded()


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram codes, the byte each ends with, and the bounds of each text among them.

    Trigrams of spaces only are left out.
    """
    data, bounds = text_bytes(texts)
    letters = FOLDED[data]
    if len(letters) < 3:
        return letters[:0], letters[:0], np.zeros(len(bounds), np.int64)
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    code = ((a << np.uint32(16) | b << np.uint32(8) | c) * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS)
    use = (b != 32) | (a != 32) & (c != 32)
    filled = bounds[:-1][bounds[1:] > bounds[:-1]]
    for back in (1, 2):  # none may begin in the text before
        at = filled - back
        use[at[(at >= 0) & (at < len(use))]] = False
    place = np.flatnonzero(use)
    return code[place], c[place], np.searchsorted(place, bounds)


class Model:
    """Log-likelihoods of trigrams in each language, and of single bytes."""

    def __init__(self, counts: np.ndarray, singles: np.ndarray):
        smooth = counts + 0.01
        self.tables = np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)
        singles = singles + 1.0
        # A trigram of independent bytes, relative to the size of the table.
        chance = np.log(singles / singles.sum())
        self.single = (chance * 3).astype(np.float32)

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the log-likelihood in each language and by chance; and its number of trigrams."""
        code, byte, bounds = trigrams(texts)
        out = []
        for table, key in [*((t, code) for t in self.tables), (self.single, byte)]:
            total = np.concatenate([[0.0], np.cumsum(table[key], dtype=np.float64)])
            out.append(total[bounds[1:]] - total[bounds[:-1]])
        return np.stack(out, 1), np.diff(bounds)


def sampled(labelled: DataFrame) -> DataFrame:
    """(doc_id, declared): of each declared language, the ``SAMPLE_DOCUMENTS`` documents whose ids hash lowest.

    A limit on the hash, which about twice as many documents pass, goes first:
    so few rows reach the ranking of a language, however many documents it has.
    """
    sizes = labelled.groupBy("declared").agg(F.count(F.lit(1)).alias("n"))
    limit = -2.0 ** 63 + F.least(2 * SAMPLE_DOCUMENTS / F.col("n"), F.lit(1.0)) * 2.0 ** 64
    # One row for each known language.
    return (labelled.join(F.broadcast(sizes), "declared").withColumn("hash", F.xxhash64("doc_id")).where(F.col("hash") <= limit)
            .selectExpr("doc_id", "declared", "row_number() over (partition by declared order by hash, doc_id) as n")
            .where(F.col("n") <= SAMPLE_DOCUMENTS).select("doc_id", "declared"))


def fitted(docs: DataFrame, languages: tuple[str, ...]) -> Model:
    """A model of up to ``SAMPLE_DOCUMENTS`` whole texts that declare each language."""
    chosen = sampled(docs.where(F.col("declared").isin(*languages)).select("doc_id", "declared"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                code, byte, bounds = trigrams(rows.column("text"))
                names = np.repeat(np.array(rows.column("declared").to_pylist()), np.diff(bounds))
                for name in np.unique(names):
                    for kind, values in enumerate((code, byte)):
                        key, n = np.unique(values[names == name], return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array([str(name)] * len(key)), pa.array([kind] * len(key), pa.int32()), pa.array(key.astype(np.int32)), pa.array(n)],
                                                         names=["language", "kind", "key", "n"])

    # The sample is bounded, and so are its keys: they may go to every task and to the driver.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("declared", "text")
    rows = (sample.mapInArrow(count, "language string, kind int, key int, n long")
            .groupBy("language", "kind", "key").agg(F.sum("n").alias("n")).toPandas())
    counts, singles = np.zeros((len(languages), 1 << TABLE_BITS)), np.zeros(256)
    for i, name in enumerate(languages):
        own = rows[(rows.language == name) & (rows.kind == 0)]
        counts[i, own.key.to_numpy()] = own.n.to_numpy()
    own = rows[rows.kind == 1].groupby("key").n.sum()
    singles[own.index.to_numpy()] = own.to_numpy()
    return Model(counts, singles)


def identified(docs: DataFrame, languages: tuple[str, ...] = LANGUAGES) -> DataFrame:
    """(doc_id, language, confidence, declared, kept): the language of each document.

    ``docs`` has doc_id, text, and the evidence columns declared (a language
    tag such as ``en-GB``), host and suffix, each of which may be null, which is
    no evidence.  ``language`` is ``und``, and ``kept`` false, for text without
    letters, null and empty text included, and for text in no known language.
    Rows that repeat are judged alike, one result for each.
    """
    spark = docs.sparkSession
    tag = F.lower(F.substring_index(F.substring_index(F.trim("declared"), "-", 1), "_", 1))
    docs = docs.select("doc_id", "text", F.when(tag.isin(*languages), tag).when(tag != "", F.lit("other")).alias("declared"),
                       F.coalesce("host", F.lit("")).alias("host"), F.coalesce("suffix", F.lit("")).alias("suffix"))
    model = fitted(docs, languages)
    size = len(languages)

    def read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                scores, n = model.scores(rows.column("text"))
                scores = scores * TEXT_WEIGHT
                scores -= scores.max(axis=1, keepdims=True)
                scores[:, size] += np.log(UNKNOWN_SHARE)
                share = np.exp(scores)
                share /= share.sum(axis=1, keepdims=True)
                lists = [pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, size + 1, dtype=np.int32)), pa.array(x.reshape(-1)))
                         for x in (scores, share)]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("doc_id", "declared", "host", "suffix")), pa.array(n), *lists],
                                                 names=["doc_id", "declared", "host", "suffix", "n", "scores", "share"])

    path = scratch_path(spark, "text-evidence")
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs.select("doc_id", "text", "declared", "host", "suffix").mapInArrow(
        read_texts, f"doc_id {kind}, declared string, host string, suffix string, n long, scores array<double>, share array<double>").write.parquet(path)
    read = spark.read.parquet(path)

    shares = [F.sum(F.when(F.col("n") > 0, F.col("share")[i]).otherwise(0.0)).alias(f"s{i}") for i in range(size)]
    # At most a row for each language and two more.
    declared = {r.declared: [r[f"s{i}"] for i in range(size)] for r in read.groupBy("declared").agg(*shares).collect()}
    total = np.sum(list(declared.values()) or [[0.0] * size], axis=0)
    overall = (total + 1) / (total + 1).sum()
    told = {k: (np.array(v) + 0.5) / (total + 0.5 * (size + 1)) for k, v in declared.items() if k}

    def smoothed(own: str, above: list[Column], weight: float) -> list[Column]:
        count = reduce(Column.__add__, [F.coalesce(F.col(f"{own}{i}"), F.lit(0.0)) for i in range(size)])
        return [(F.coalesce(F.col(f"{own}{i}"), F.lit(0.0)) + above[i] * weight) / (count + weight) for i in range(size)]

    hosts = read.groupBy("host", "suffix").agg(*shares)
    suffixes = hosts.groupBy("suffix").agg(*[F.sum(f"s{i}").alias(f"t{i}") for i in range(size)])
    prior = smoothed("s", smoothed("t", [F.lit(float(x)) for x in overall], SUFFIX_SMOOTHING), HOST_SMOOTHING)
    path = scratch_path(spark, "host-priors")
    hosts.join(suffixes, "suffix").select("host", "suffix", F.array(*prior).alias("prior")).write.parquet(path)

    evidence = []
    for i in range(size):
        said = reduce(lambda c, k: c.when(F.col("declared") == k, F.lit(float(np.log(told[k][i])))), told, F.when(F.lit(False), F.lit(0.0)))
        evidence.append(F.col("scores")[i] + F.log(F.col("prior")[i]) + said.otherwise(0.0))
    # Nothing but its text speaks for the unknown language: other evidence counts as average.
    unknown = F.col("scores")[size] + reduce(Column.__add__, [F.log(F.col("prior")[i]) for i in range(size)]) / size
    joined = read.join(spark.read.parquet(path), ["host", "suffix"]).select(
        "doc_id", "declared", "n", F.array(*evidence, unknown).alias("e"))
    best = F.array_max("e")
    names = F.array(*[F.lit(x) for x in (*languages, "und")])
    judged = joined.select(
        "doc_id", "declared", "n", F.element_at(names, F.array_position("e", best).cast("int")).alias("language"),
        (1 / F.aggregate("e", F.lit(0.0), lambda total, x: total + F.exp(x - best))).alias("confidence"))
    known = F.col("n") > 0
    return judged.select(
        "doc_id", F.when(known, F.col("language")).otherwise("und").alias("language"),
        F.when(known, F.col("confidence")).otherwise(0.0).alias("confidence"), "declared",
        (known & (F.col("language") != "und") & (F.col("confidence") >= LEAST_CONFIDENCE)).alias("kept"))


def document_evidence(documents: DataFrame) -> DataFrame:
    """Documents with a language label and a source, as evidence for ``identified``."""
    return documents.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host"),
                            F.lit(None).cast("string").alias("suffix"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Web pages as evidence for ``identified``: text, declared language, host and address suffix."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b[^>]*+>.*?</\1>|<!--.*?-->|<[^>]*+>", " ")
    return pages.select(F.col("page_id").alias("doc_id"), text.alias("text"),
                        F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z0-9_-]+)", 1).alias("declared"),
                        host.alias("host"), F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"))
