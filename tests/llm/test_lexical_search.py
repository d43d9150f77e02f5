"""Ranked search against scoring every document, on texts made up here."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from meritmap.llm import lexical_search
from meritmap.llm.queries import shipped

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: str | None) -> list[str]:
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_texts() -> tuple[list, list]:
    """Documents and queries with common and rare words, ties, copies, nulls, and one very long text."""
    draw = np.random.default_rng(3)
    known = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(300)]
    some = lambda n: " ".join(known[int(i)] for i in np.minimum(draw.zipf(1.3, n) - 1, 299))
    docs = [some(int(n)) for n in draw.integers(1, 80, 300)]
    docs += [docs[0]] * 30 + ["rare"] * 15 + [None, "", " .,! ", "rare " * 20_000, "W1-w1_W1"]
    items = [some(int(n)) for n in draw.integers(1, 40, 20)] + ["Rare", "RARE rare w3", "unheard", None, "", "?", docs[0]]
    return list(enumerate(docs)), list(enumerate(items))


@pytest.mark.parametrize("postings, block", [(2_000_000, 20_000), (500, 20_000), (500, 9)])
def test_best_documents(spark, monkeypatch, postings, block):
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", postings)
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block)
    docs, items = made_texts()
    counts = {i: Counter(words(t)) for i, t in docs}
    total, length = sum(1 for c in counts.values() if c), sum(sum(c.values()) for c in counts.values())
    holders = Counter(w for c in counts.values() for w in c)
    weight = {w: math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for w, n in holders.items()}
    want = []
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            size = 25 + 75 * sum(c.values()) * total // length
            score = sum(weight[w] * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * size)) for w in words(text) if w in c)
            if score:
                scores.append((-score, doc))
        want += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10])]
    shipped(spark)
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in docs], "doc_id long, text string, rank string, score int").repartition(4)
    got = lexical_search.best_documents(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_nothing_to_search(spark):
    docs = shipped(spark).createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "item_id long, text string")
    assert lexical_search.best_documents(docs.where("false"), items).count() == 0
    assert lexical_search.best_documents(docs, items.where("false")).count() == 0
    assert [(r.item_id, r["rank"], r.doc_id) for r in lexical_search.best_documents(docs, items).collect()] == [(1, 1, 1)]
