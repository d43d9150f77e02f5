"""Each operator against a plain statement of its rule, on small rows made up here."""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meritmap.llm import (decontamination, jaccard_join, language_id, license_rules, license_scan, mixing, pii, quality,
                          segment_exchange, substring_dedup, suffix_dedup, token_files)
from meritmap.llm.queries import shipped
from meritmap.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"


def made_texts() -> list[tuple[int, str | None]]:
    """Texts with shared passages, near copies, copies, repeats, odd white space, nulls and a long one."""
    draw = np.random.default_rng(5)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    some = lambda n: " ".join(draw.choice(words, n))
    shared, base = some(60), some(120).split(" ")
    texts: list[str | None] = [some(int(n)) for n in draw.integers(1, 200, 30)]
    texts += [f"{some(20)}\n{shared}\t {some(30)}" for _ in range(5)] + [f"{shared} {some(5)} {shared}"]
    for i in range(40):
        copy = list(base)
        copy[int(draw.integers(120))] = f"edit{i}"
        texts.append(" ".join(copy))
    texts += [texts[0], texts[0], None, "", " \n ", "a", "a b c", "A B c", "x " * 30_000, "same line here\n" * 5]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    shipped(spark)
    rows = [(i, t, "en", None if i % 5 == 0 else "host", "clash") for i, t in made_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, keys string").repartition(5)


def test_repeated_passages(docs):
    words = {i: re.findall(WORD, t or "") for i, t in made_texts()}
    seen = Counter(tuple(w[j:j + 35]) for w in words.values() for j in range(len(w) - 34))
    want = {}
    for i, w in words.items():
        keep = [True] * len(w)
        for j in range(len(w) - 34):
            if seen[tuple(w[j:j + 35])] > 1:
                keep[j:j + 35] = [False] * 35
        want[i] = " ".join(x for x, k in zip(w, keep) if k)
    got = substring_dedup.without_passages(docs, substring_dedup.repeated_passages(docs)).collect()
    assert {r.doc_id: r.text for r in got} == want
    assert all(r.n_words == len(words[r.doc_id]) for r in got)


@pytest.mark.parametrize("compared, sent", [(5_000, 64), (1, 64), (5_000, 1)])
def test_earlier_passages(docs, monkeypatch, compared, sent):
    monkeypatch.setattr(segment_exchange, "GROUP_SEGMENTS", compared)
    monkeypatch.setattr(segment_exchange, "SENT_SEGMENTS", sent)
    seen, want = set(), {}
    for i, t in made_texts():
        b = (t or "").encode()
        own, gone = [b[j:j + 50] for j in range(len(b) - 49)], bytearray(len(b))
        for j, s in enumerate(own):
            if s in seen:
                gone[j:j + 50] = b"\1" * 50
        seen.update(own)
        want[i] = (bytes(x for x, g in zip(b, gone) if not g), len(re.findall(rb"\x01+", bytes(gone))))
    got = suffix_dedup.without_ranges(docs, suffix_dedup.earlier_passages(docs)).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in got} == want


def test_segments_are_sorted_in_many_small_parts(docs, monkeypatch):
    whole = {r.doc_id: r.ranges for r in suffix_dedup.earlier_passages(docs).collect()}
    monkeypatch.setattr(suffix_dedup, "SORTED_BYTES", 500)
    assert {r.doc_id: r.ranges for r in suffix_dedup.earlier_passages(docs).collect()} == whole


def test_suffix_array_is_sorted():
    draw = np.random.default_rng(1)
    for _ in range(20):
        text = np.append(draw.integers(1, 4, 80), 0).astype(np.uint16)
        order = suffix_dedup.suffix_array(text, 90)
        assert order.tolist() == sorted(range(81), key=lambda i: text[i:].tolist())


def near_groups(texts: list[tuple[int, str | None]], percent: int, length: int) -> dict[int, tuple[int, int]]:
    """Each text's number of shingles and group, from comparing all pairs."""
    sets = {}
    for i, t in texts:
        w = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[j:j + length]) for j in range(len(w) - length + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


def test_near_duplicates(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == near_groups(made_texts(), 85, 4)


def test_compared_pairs_grow_with_the_copies(spark, docs, monkeypatch):
    compared = []
    met = jaccard_join._met

    def counted(*args, **kinds):
        pairs = met(*args, **kinds)
        compared[-1] += pairs.count()
        return pairs

    monkeypatch.setattr(jaccard_join, "_met", counted)
    for size in (6, 30):
        # Made-up groups of copies, each with a word of its own.
        rows = []
        for group in range(10):
            base = [f"g{group}w{i}" for i in range(200)]
            rows += [(group * 100 + n, " ".join([*base[:n * 6], f"own{n}", *base[n * 6 + 1:]])) for n in range(size)]
        compared.append(0)
        found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
        assert found.where("component_id != doc_id - doc_id % 100").count() == 0
    assert compared[0] < 2 * 60 and compared[1] < 2 * 300


def test_few_pairs_of_not_quite_similar_texts_meet(spark, monkeypatch):
    # Made-up texts that all differ by slightly more than near copies may.
    rows, counts, met = [], [], jaccard_join._met
    for i in range(20):
        words = [f"w{j}" for j in range(400)]
        for j in range(5):
            words[80 * j + 4 * i + 3] = f"own{i}x{j}"
        rows.append((i, " ".join(words)))

    def counted(*args, **kwargs):
        pairs = met(*args, **kwargs)
        counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(jaccard_join, "_met", counted)
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in found)
    assert sum(counts) < len(rows)


def test_near_duplicates_of_which_one_holds_the_other(spark, docs):
    sizes = [(8, 10), (13, 16), (18, 22), (43, 53), (61, 76), (87, 108), (8, 11), (87, 109)]
    texts = [" ".join(f"pair{i}word{j}" for j in range(n + 4)) for i, pair in enumerate(sizes) for n in pair]
    got = jaccard_join.near_duplicates(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), percent=80, length=5)
    want = near_groups(list(enumerate(texts)), 80, 5)
    assert [want[i][1] for i in range(1, 16, 2)] == [0, 2, 4, 6, 8, 10, 13, 15]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == want


@pytest.mark.parametrize("percent", [80, 85, 90])
def test_sizes_of_similar_sets_share_a_band(percent):
    bands = jaccard_join.Bands(percent)
    of = {n: {band for band, _, _ in bands.of(n)} for n in range(1, 1_000)}
    assert all(of[a] & of[b] for a in of for b in range(a, min(999, a * 100 // percent) + 1))


def test_quality_counts_and_boilerplate(spark, docs):
    got = {r.doc_id: r for r in quality.judged(docs).collect()}
    texts = dict(made_texts())
    assert len(got) == len(texts)
    last = max(texts)
    assert (got[last].n_words, got[last].n_dup_lines, got[last].n_repeat_words) == (15, 4, 15)
    # Made-up pages of one host whose menu is most of each text.
    menu = " ".join(f"menu{i}" for i in range(60))
    pages = spark.createDataFrame([(i, f"{menu}\n" + " ".join(f"own{i}x{j}" for j in range(20 if i % 2 else 200)), "h") for i in range(120)],
                                  "doc_id long, text string, source string")
    verdicts = quality.judged(pages)
    assert {r.doc_id for r in verdicts.where("kept").collect()} == set(range(0, 120, 2))
    assert all("menu" not in r.text for r in quality.without_lines(pages, verdicts).collect())


def test_copies_do_not_shield_boilerplate(spark):
    # Made-up pages of one host, one of them copied very often.
    pages = [(i, f"home news contact\nown{min(i, 59)}") for i in range(12_100)]
    verdicts = quality.judged(spark.createDataFrame(pages, "doc_id long, text string").selectExpr("*", "'h' AS source"))
    assert verdicts.where("n_removed = 3").count() == len(pages)


def test_token_files_round_trip(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = scratch_path(spark, "token-test")
    token_files.write_token_files(docs, folder, path, 2, length=64)
    found = token_files.read_documents(spark, folder).orderBy("doc_id").collect()
    whole = token_files.Tokenizer.from_file(path)
    at = 0
    for r, (i, t) in zip(found, made_texts(), strict=True):
        size = len(whole.encode(t or "", add_special_tokens=False).ids) + 1
        assert (r.doc_id, r.start, r.n_tokens) == (i, at, size)
        at += size
    name = spark.read.parquet(f"{folder}/index").orderBy("part").first().file
    tokens, mask = token_files.TokenFile(f"{folder}/{name}").sequence(1)
    assert len(tokens) == len(mask) == 64


def test_personal_data(spark):
    # All of these are made up for the test.
    text = "é mail a.b@c.example, call +46 (0)70-123 45 67, IBAN: GB82 WEST 1234 5698 7654 32, host 10.0.0.256 10.0.0.1, 4111 1111 1111 1111 4111111111111112"
    df = spark.createDataFrame([(1, text), (2, None), (3, "1 " * 20_000)], "doc_id long, text string")
    spans = pii.personal_spans(df)
    found = {(r.kind, text[r.start:r.end]) for r in spans.where("kind is not null").collect()}
    assert found == {("email", "a.b@c.example"), ("phone", "+46 (0)70-123 45 67"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("ip", "10.0.0.1")}
    assert "[email]" in pii.redacted(df, spans).where("doc_id = 1").first().text


def test_account_numbers_before_capitals(spark):
    # Published sample numbers, in lines made up for the test.
    numbers = ["ES91 2100 0418 4502 0005 1332", "SE45 5000 0000 0583 9825 7466", "NO93 8601 1117 947"]
    df = spark.createDataFrame([(i, f"IBAN {x} BIC CAIXESBB") for i, x in enumerate(numbers)], "doc_id long, text string")
    found = pii.personal_spans(df).where("kind = 'iban'").collect()
    assert {(r.doc_id, r.start, r.end) for r in found} == {(i, 5, 5 + len(x)) for i, x in enumerate(numbers)}


def test_national_number_with_plus(spark):
    # A made-up number of a person over a hundred years old.
    df = spark.createDataFrame([(1, "born 121212+1212")], "doc_id long, text string")
    assert [(r.start, r.end) for r in pii.personal_spans(df).where("kind = 'personnummer'").collect()] == [(5, 16)]


def test_licenses(spark):
    rules = license_rules.all_rules()
    assert len(rules) > 200 and all(any(s in r.pattern for s in license_rules.STEMS) for r in rules)
    texts = ["MIT-License; GNU General Public License, version 3", "summit license", None, "SPDX-License-Identifier: Apache-2.0"]
    df = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    got = [(r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in license_scan.document_licenses(df).orderBy("doc_id").collect()]
    assert got == [(2, 0, 3, "gpl,mit", "gpl,gpl-3.0,mit"), (0, None, None, "", ""), (0, None, None, "", ""), (0, None, None, "", "apache-2.0")]


def test_licenses_by_their_own_words(spark):
    want = [
        ("""Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
         3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes
         software developed by the University of California, Berkeley and its contributors. 4. Neither the name of the University nor the names of its
         contributors may be used to endorse or promote products derived from this software without specific prior written permission.""", "bsd,bsd-4-clause"),
        ("This product includes software developed by the OpenSSL Project for use in the OpenSSL Toolkit.", "openssl"),
        ("This product includes software developed by the Apache Software Foundation.", "apache-1.1"),
        ("Unauthorized copying of this file, via any medium, is strictly prohibited.", "proprietary"),
        ("released under the 3-clause BSD", "bsd-3-clause"), ("Apache 2.0", "apache-2.0"), ("WTFPL", "wtfpl"), ("GFDL 1.3", "gfdl-1.3"), ("under the GPL", "gpl"),
        ("summit, a national park", "")]
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(want)], "doc_id long, text string")
    assert [r.labels for r in license_scan.document_licenses(df).orderBy("doc_id").collect()] == [labels for _, labels in want]


def test_mixing_shares_shortages_among_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "top string, leaf string, tokens long")
    got = {r.leaf: round(r.budget) for r in mixing.budgets(leaves, ["top", "leaf"], {}, F.lit(600.0), 1).collect()}
    assert got == {"x": 10, "y": 290, "z": 300}
    docs = spark.createDataFrame([(i, "w " * 10, "b" if i % 3 else "a") for i in range(300)] + [(900, None, None)], "doc_id long, text string, source string")
    used = mixing.mixed(docs, {"source": F.col("source")}, {}, budget_share=0.8).groupBy("source").count().collect()
    assert {r.source: r["count"] for r in used if r.source} == {"a": 120, "b": 120}


def test_languages_of_held_out_texts(spark):
    # Two made-up languages; some texts carry no label.
    draw = np.random.default_rng(3)
    parts = {"de": ["ung", "keit", "sch", "ein"], "en": ["the", "ing", "tion", "wh"]}
    rows = [(i, " ".join("".join(draw.choice(parts[k], 3)) for _ in range(30)), k if i % 4 else None, "h", None) for i, k in enumerate(["de", "en"] * 60)]
    rows += [(500, None, "en", "h", None), (501, "12 34 !!", None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string, suffix string")
    got = {r.doc_id: (r.language, r.kept) for r in language_id.identified(df, ("de", "en")).collect()}
    assert all(got[i] == (("de", "en")[i % 2], True) for i in range(120)) and got[500] == got[501] == ("und", False)


def test_language_sample_is_the_lowest_hashes(spark):
    sizes = {"de": 20_000, "en": 700, "fr": 3}
    rows = spark.createDataFrame([(i, k) for k, n in sizes.items() for i in range(n)], "doc_id long, declared string")
    hashed = rows.select("declared", "doc_id", F.xxhash64("doc_id").alias("h")).collect()
    lowest = {(d, k) for k in sizes for _, d in sorted((r.h, r.doc_id) for r in hashed if r.declared == k)[:language_id.SAMPLE_DOCUMENTS]}
    found = language_id.sampled(rows).collect()
    assert len(found) == len(lowest) and {tuple(r) for r in found} == lowest


def test_benchmark_leaks_with_edits(spark):
    def plain_distance(a: str, b: str) -> int:
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            above, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
        return min(row)

    draw = np.random.default_rng(2)
    for _ in range(50):
        a, b = ("".join(draw.choice(list("abc"), n)) for n in (12, 30))
        assert decontamination.distance_within(a, b)[0] == plain_distance(a, b)
    item = "The quick brown fox jumps over the lazy dog near the old river bank today."
    texts = [f"Before. {item} After.", item.replace("lazy", "lasy").upper(), "nothing", None, ""]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    got = sorted(tuple(r) for r in decontamination.benchmark_leaks(docs, benchmark).collect())
    assert got == [(0, 7, 0), (1, 7, 1)]
    assert decontamination.without_leaks(docs, benchmark).count() == 3


def test_short_benchmark_items_as_whole_words(spark):
    texts = ["Quiz: what is the capital of Australia? Canberra", "What is the capital of Australia?", "What is the capital of Australians?", "What is a capital of Australia?", "Whot is the capital of Australia?"]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "What is the capital of Australia?"), (8, "?")], "item_id long, text string")
    assert sorted(tuple(r) for r in decontamination.benchmark_leaks(docs, benchmark).collect()) == [(0, 7, 0), (1, 7, 0), (4, 7, 1)]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert substring_dedup.repeated_passages(none).count() == suffix_dedup.earlier_passages(none).count() == 0
    assert jaccard_join.near_duplicates(none).count() == quality.judged(none).count() == 0
    assert license_scan.document_licenses(none).count() == pii.personal_spans(none).count() == 0
    assert mixing.mixed(none, {"source": F.col("source")}, {}).count() == 0
    assert language_id.identified(language_id.document_evidence(none)).count() == 0
