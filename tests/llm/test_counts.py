"""Counts, places and ids of whole sample documents against row-by-row statements of the rules."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from meritmap.llm import license_scan, mixing, pii, queries
from tests.conftest import sample

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return sample(request.param)


def texts(spark, folder):
    return {r.doc_id: r.text for r in queries.table(spark, folder, "documents").select("doc_id", "text").collect()}


def test_license_phrases(spark, folder):
    want = {}
    for i, text in texts(spark, folder).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        places = sorted((n, label) for phrase, label in PHRASES.items() for n in range(len(words))
                        if words[n:n + len(phrase.split())] == phrase.split())
        want[i] = (len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
                   ",".join(sorted({label for _, label in places})))
    got = queries.licenses(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got} == want
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in got)


def luhn(number):
    doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(number))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def test_personal_data_spans(spark, folder):
    digits = lambda t: re.sub("[^0-9]", "", t)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) < 256 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 16 <= len(digits(t)) <= 19 and luhn(digits(t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= len(digits(t)) <= 15)}
    want = {}
    for i, text in texts(spark, folder).items():
        spans = {k: [m.span() for m in re.finditer(pattern, text or "") if valid(m[0])] for k, (pattern, valid) in kinds.items()}
        listed = ",".join(f"{k}:{a}:{b}" for k, found in spans.items() for a, b in found)
        want[i] = (*map(len, spans.values()), sha256(listed.encode()).hexdigest())
    got = queries.personal_data(spark, folder).collect()
    assert {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in got} == want


def test_quality_counts(spark, folder):
    want = {}
    for i, text in texts(spark, folder).items():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen, again = set(), 0
        for line in text.split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                again += line in seen
                seen.add(line)
        windows = [tuple(words[n:n + 3]) for n in range(len(words) - 2)]
        count = Counter(windows)
        repeated = {n + k for n, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated), failed)
    got = queries.quality_verdicts(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got} == want
    assert not any(r.kept and r.base_failed for r in got)


def test_token_ids(spark, folder):
    from tokenizers import Tokenizer

    whole, start, want = Tokenizer.from_file(queries.tokenizer_path()), 0, []
    for i, text in sorted(texts(spark, folder).items()):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, queries.END_ID]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = queries.tokenized(spark, folder).orderBy("doc_id").collect()
    assert [(r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in got] == want


def test_repeated_rows_count_once(spark):
    # Made-up texts.
    rows = [(1, "The MIT license, or the MIT license: mail a@b.example, c@d.example")] * 3 + [(1, "a@b.example")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = license_scan.document_licenses(docs).where("n_base > 0").collect()
    assert [(r.n_base, r.first_word, r.last_word) for r in found] == [(2, 1, 5)]
    spans = pii.personal_spans(docs).where("kind is not null").collect()
    assert sorted((r.start, r.end) for r in spans) == [(0, 11), (42, 53), (55, 66)]


def test_mixing_keeps_columns_with_any_name(spark):
    docs = spark.createDataFrame([(i, "w " * 10, 1, 2, 3, 4) for i in range(20)],
                                 "doc_id long, text string, passes int, last int, epoch int, slot int")
    used = mixing.mixed(docs, {"source": F.lit("s")}, {})
    assert used.columns == ["doc_id", "text", "passes", "last", "slot", "mixing_source", "epoch", "epoch_order"]
    assert sorted(tuple(r)[2:5] + (r.epoch,) for r in used.collect()) == [(1, 2, 4, 0)] * 20
