"""The quality classifier's accuracy on documents it did not learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from meritmap.llm import quality_classifier, word_vectors
from meritmap.llm.queries import document_quality, shipped
from tests.conftest import sample


def test_held_out_labels_are_met(spark):
    found = document_quality(spark, sample("sf0.01"))
    labels = spark.read.parquet(f"{sample('sf0.01')}/labels.parquet").where("quality is not null")
    rows = found.where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.95
    # Scores are probabilities: on average they agree with the labels.
    assert abs(np.mean([r.score - r.quality for r in rows])) < 0.05


def test_odd_rows_have_a_score(spark):
    # Made-up texts; the bad ones repeat a word.
    texts = [" ".join(f"w{(i * j) % 50}" for j in range(1, 30)) if i % 2 else f"w{i % 50} " * 30 for i in range(120)]
    texts += [None, "", " ", "one", "x " * 200_000, texts[0]]
    docs = shipped(spark).createDataFrame([(i, t, 1.0, "clash") for i, t in enumerate(texts)] + [(None, "a b", 1.0, "")],
                                          "doc_id long, text string, score double, features string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(None, 1), (5, None), (9999, 0)], "doc_id long, label int")
    got = quality_classifier.scored(docs, labels)
    assert got.columns == ["doc_id", "score"] and got.count() == len(texts) + 1
    assert got.where("score is null or score < 0 or score > 1").count() == 0
    wrong = got.where("doc_id between 100 and 119").where((F.col("score") >= 0.5) != (F.col("doc_id") % 2 == 1))
    assert wrong.count() == 0
    assert quality_classifier.scored(docs, labels.where("false")).where("score != 0.5").count() == 0
    assert quality_classifier.scored(docs.where("false"), labels).count() == 0


def test_context_sums_are_those_of_neighbours():
    import pyarrow as pa

    word, bounds = word_vectors.words(pa.array(["a b, c", None, "d", "c a"]))
    assert np.diff(bounds).tolist() == [4, 0, 1, 2]
    single = [word_vectors.context_sums(np.array([w, x]), np.array([0, 2])) for w, x in zip(word[:3], word[1:])]
    single += [word_vectors.context_sums(np.array([w, x]), np.array([0, 2])) for w, x in zip(word[:2], word[2:4])]
    single += [word_vectors.context_sums(word[5:], np.array([0, 2]))]
    assert (word_vectors.context_sums(word, bounds) == sum(single)).all()
