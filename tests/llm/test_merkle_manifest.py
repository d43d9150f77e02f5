"""The manifest and its proofs against a tree built in one piece, on rows made up here."""

from __future__ import annotations

from hashlib import sha256

import pytest

from meritmap.llm import merkle_manifest
from meritmap.llm.queries import shipped

FIELDS = ["doc_id", "lang", "text"]
COLUMNS = "doc_id long, lang string, text string, received_text string, place string, size string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes: list[str], arity: int) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + arity]) for i in range(0, len(levels[-1]), arity)])
    return levels


def siblings(levels: list[list[str]], place: int, arity: int) -> list[tuple[list[str], list[str]]]:
    out = []
    for nodes in levels[:-1]:
        first = place - place % arity
        out.append((nodes[first:place], nodes[place + 1:first + arity]))
        place //= arity
    return out


def made_rows() -> list[tuple]:
    rows = [(i, lang, f"text é {i}" if i % 5 else None) for lang, n in (("en", 45), ("de", 8), ("", 1), (None, 3), ("é", 2)) for i in range(n)]
    rows += [(7, "en", "text é 7")] * 3 + [(None, "de", ""), (99, "de", "x" * 100_000)]
    return [(*r, "changed" if i % 4 == 0 else r[2], "clash", "clash") for i, r in enumerate(rows)]


@pytest.mark.parametrize("arity, nodes", [(2, 4096), (2, 4), (3, 9)])
def test_rows_are_verified_against_the_tree(spark, monkeypatch, arity, nodes):
    monkeypatch.setattr(merkle_manifest, "BLOCK_NODES", nodes)
    groups: dict = {}
    for row in made_rows():
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in names:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:3])))
        trees[g] = tree([leaf(*r[:3]) for r in groups[g]], arity)
    top = tree([trees[g][-1][0] for g in names], arity)
    want = []
    for k, g in enumerate(names):
        for i, r in enumerate(groups[g]):
            way = siblings(trees[g], i, arity) + siblings(top, k, arity)
            node = leaf(r[0], r[1], r[3])
            for left, right in way:
                node = digest(*left, node, *right)
            proof = digest(*[s for left, right in way for s in left + right])
            want.append((r[0], leaf(*r[:3]), trees[g][-1][0], top[-1][0], proof, node, r[2] == r[3]))
    docs = shipped(spark).createDataFrame(made_rows(), COLUMNS).repartition(3)
    got = merkle_manifest.verified(docs, FIELDS, {"text": "received_text"}, arity=arity).collect()
    # Repeated rows stand next to each other, so a change of one may appear at any of their places.
    plain = lambda rows: sorted((tuple(r) for r in rows if r[0] != 7), key=str)
    assert plain(got) == plain(want)
    assert sorted(r.verified for r in got if r.doc_id == 7) == sorted(r[-1] for r in want if r[0] == 7)


def test_one_row_and_none(spark):
    docs = shipped(spark).createDataFrame([(1, "en", "a", "a", "", "")], COLUMNS)
    row = merkle_manifest.verified(docs, FIELDS).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf(1, "en", "a")
    assert row.proof_sha256 == digest() and row.verified
    assert merkle_manifest.verified(docs.where("false"), FIELDS).count() == 0
