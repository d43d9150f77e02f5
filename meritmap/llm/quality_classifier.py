"""A quality score for every document, learned from labelled ones.

A document is the mean of its words' vectors (see ``word_vectors``), which are
learned from all texts.  A network of two layers turns it into a probability.
A part of the labelled documents is kept out of the training; the temperature that
divides the network's output is the one that suits this part best, so that a
score of 0.9 is right in about nine of ten cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritmap.llm.textarrays import slices
from meritmap.llm.word_vectors import SLICE_BYTES, learned, pooled

#: Labelled documents that the network is trained on, at most; picked by hash.
MOST_LABELLED = 20_000
#: Units of the first layer, passes over the training documents, and documents in a step.
HIDDEN, PASSES, STEP = 32, 60, 64
#: One in so many labelled documents sets the temperature, and is not trained on.
KEPT_OUT = 5


class Network:
    """Two layers: ``HIDDEN`` units with tanh, then one with the logistic function."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.mean, self.spread = rows.mean(axis=0), rows.std(axis=0) + 1e-6
        size = rows.shape[1]
        self.parts = [draw.normal(0, size ** -0.5, (size, HIDDEN)), np.zeros(HIDDEN),
                      draw.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        calibrating = np.arange(len(rows)) % KEPT_OUT == 0
        if calibrating.all():
            calibrating[:] = False
        self._train(rows[~calibrating], labels[~calibrating], draw)
        if calibrating.any():
            self._calibrate(rows[calibrating], labels[calibrating])

    def outputs(self, rows: np.ndarray) -> np.ndarray:
        first, shift, second, last = self.parts
        return np.tanh((rows - self.mean) / self.spread @ first + shift) @ second + last

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.outputs(rows) / self.temperature, -60, 60)))

    def _train(self, rows: np.ndarray, labels: np.ndarray, draw: np.random.Generator) -> None:
        """Adam on the logistic loss, with steps that shrink to nothing."""
        rows = (rows - self.mean) / self.spread
        slow, squares = [np.zeros_like(p) for p in self.parts], [np.zeros_like(p) for p in self.parts]
        steps, done = PASSES * -(-len(rows) // STEP), 0
        for _ in range(PASSES):
            order = draw.permutation(len(rows))
            for at in range(0, len(rows), STEP):
                x, y = rows[order[at:at + STEP]], labels[order[at:at + STEP]]
                first, shift, second, last = self.parts
                inner = np.tanh(x @ first + shift)
                error = (1 / (1 + np.exp(-np.clip(inner @ second + last, -60, 60))) - y) / len(x)
                back = np.outer(error, second) * (1 - inner ** 2)
                slopes = [x.T @ back + 1e-4 * first, back.sum(axis=0), inner.T @ error + 1e-4 * second, error.sum(keepdims=True)]
                done += 1
                rate = 0.01 * (1 - done / (steps + 1))
                for part, slope, m, v in zip(self.parts, slopes, slow, squares):
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope ** 2 - v)
                    part -= rate * (m / (1 - 0.9 ** done)) / (np.sqrt(v / (1 - 0.999 ** done)) + 1e-8)

    def _calibrate(self, rows: np.ndarray, labels: np.ndarray) -> None:
        """The temperature with the least logistic loss on documents not trained on.

        As if there were one more document of each label on the wrong side, so that few documents
        never make the network certain.
        """
        out, good = self.outputs(rows), labels == 1
        wanted = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
        tried = np.geomspace(0.25, 64, 121)
        loss = [(wanted * np.logaddexp(0, -out / t) + (1 - wanted) * np.logaddexp(0, out / t)).mean() for t in tried]
        self.temperature = float(tried[np.argmin(loss)])


def scored(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, score): how likely each document has label 1, from 0 to 1.

    ``docs`` has doc_id and text.  ``labelled`` has doc_id and label (0 or 1) of the
    documents to learn from; rows with a null in either, and labels of no document,
    are ignored, and of more than ``MOST_LABELLED`` documents that many are used.
    Without any, every score is 0.5.  Null and empty texts are scored like
    others, as documents without words.  Repeated rows have the same score.
    """
    table = learned(docs)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                found = pooled(rows.column("text"), table).astype(float)
                yield pa.RecordBatch.from_arrays([*(rows.column(n) for n in ("mark", "label")), pa.array(list(found), pa.list_(pa.float64()))],
                                                 names=["mark", "label", "features"])

    marked = labelled.where("doc_id is not null and label is not null").select(
        "doc_id", F.xxhash64("doc_id").alias("mark"), F.col("label").cast("double").alias("label")).distinct()
    chosen = marked.orderBy("mark", "label").limit(MOST_LABELLED)
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .mapInArrow(features, "mark long, label double, features array<double>"))
    # At most MOST_LABELLED rows, unless documents repeat.
    known = sorted((r.mark, r.label, r.features) for r in sample.distinct().limit(MOST_LABELLED).collect())
    network = Network(np.array([r[2] for r in known]), np.array([r[1] for r in known])) if known else None

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                score = network.probabilities(pooled(rows.column("text"), table)) if network else np.full(rows.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(score, pa.float64())], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, score double")
