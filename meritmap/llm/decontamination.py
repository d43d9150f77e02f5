"""Finding benchmark items that leaked into documents, with small edits.

An item with at most ``k`` edits in a text leaves one of its ``k + 1`` pieces
unchanged.  All pieces of all items are found in one pass over each text, and
around each hit the item is compared by Myers' bit-parallel edit distance, which
advances all rows of the alignment matrix at once in one wide integer.

Every task holds the pieces of one block of items.  A benchmark of more than
``BLOCK_ITEMS`` items is searched in several blocks, one pass over the
documents each, so memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edits allowed, in percent of an item's length.
EDIT_PERCENT = 5
#: Items searched in one pass.
BLOCK_ITEMS = 20_000
#: Shorter items, in letters and digits, are no match where they end within a word.
SHORTEST = 40

#: Bytes that are no letter or digit count as a space.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain(text: str) -> str:
    """Lower-cased words of ASCII letters, digits and all other scripts, joined by one space."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_PLAIN).split()).decode("utf-8", "replace")


def distance_within(pattern: str, text: str) -> tuple[int, int]:
    """The least edit distance between the pattern and any part of the text, and where that part ends."""
    n = len(pattern)
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << n) - 1, 1 << n - 1
    plus, minus, score = full, 0, n
    best, end = n, 0
    for i, c in enumerate(text):
        match = masks.get(c, 0)
        vertical = match | minus
        cross = (((match & plus) + plus) ^ plus) | match
        rise = minus | ~(cross | plus) & full
        fall = plus & cross
        if rise & top:
            score += 1
        elif fall & top:
            score -= 1
        rise, fall = rise << 1, fall << 1
        plus = (fall | ~(vertical | rise)) & full
        minus = rise & vertical & full
        if score < best:
            best, end = score, i + 1
    return best, end


class ItemSearch:
    """Finds a block of items in texts."""

    def __init__(self, items: list[tuple[int, str]], percent: int):
        self.items = [(i, t, len(t) * percent // 100) for i, t in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, edits) in enumerate(self.items):
            cuts = [len(text) * j // (edits + 1) for j in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((n, a))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        if pieces:
            self.pieces.make_automaton()

    def leaks(self, text: str) -> dict[int, int]:
        """The items in the text, with the edits of their closest occurrence."""
        text = plain(text)
        found: dict[int, int] = {}
        if not self.items or not text:
            return found
        tried = set()
        for last, (size, places) in self.pieces.iter(text):
            for n, offset in places:
                item_id, item, edits = self.items[n]
                start = last + 1 - size - offset
                if found.get(item_id) == 0 or (n, start) in tried:
                    continue
                tried.add((n, start))
                if start >= 0 and text.startswith(item, start):
                    end = start + len(item)
                    if len(item) >= SHORTEST or text[max(0, start - 1):start].strip() == text[end:end + 1].strip() == "":
                        found[item_id] = 0
                elif edits:
                    best, _ = distance_within(item, text[max(0, start - edits):start + len(item) + edits])
                    if best <= edits and best < found.get(item_id, edits + 1):
                        found[item_id] = best
        return found


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = EDIT_PERCENT) -> DataFrame:
    """(doc_id, item_id, edits): each benchmark item found in a document.

    Texts are compared lower-cased, as words joined by one space.  ``docs`` has
    ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored.  Null and empty texts hold nothing, and items that are
    null or without words are not searched for.  Every item may differ by ``percent``
    of its length, which is no edit at all for the shortest.  Items shorter than
    ``SHORTEST`` must not end within a word.  Repeated rows give repeated results.
    """
    docs = docs.select("doc_id", "text").where("text is not null")
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    blocks = items.count() // BLOCK_ITEMS + 1
    found = []
    for block in range(blocks):
        # One bounded block of the items, never the documents, comes to the driver.
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        wanted = [(r.item_id, t) for r in rows if (t := plain(r.text))]

        def search(batches: Iterator[pa.RecordBatch], wanted: list = wanted) -> Iterator[pa.RecordBatch]:
            look = ItemSearch(wanted, percent)
            for rows in batches:
                out = [(d, i, e) for d, t in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist())
                       for i, e in look.leaks(t).items()]
                d, i, e = zip(*out) if out else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(d, rows.schema.field("doc_id").type), pa.array(i, pa.int64()), pa.array(e, pa.int32())],
                                                 names=["doc_id", "item_id", "edits"])

        found.append(docs.mapInArrow(search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id long, edits int"))
    return reduce(DataFrame.unionByName, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = EDIT_PERCENT) -> DataFrame:
    """The documents, all columns kept, that hold no benchmark item."""
    leaked = benchmark_leaks(docs, benchmark, percent).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti")
