"""Character reference decoding and markup removal against the standard library."""

from __future__ import annotations

import html
import random

from pyspark.sql import functions as F

from meritmap.functions.text import decode_references, page_text

CASES = ["&aring;", "&#246;", "&nbsp;x", "&amp;&lt;&gt;&quot;", "&copy 2024", "&middot;",
         "a & b", "&", "&&", "&#", "&#x", "&#xZZ;", "&#0;", "&#13;", "&#128;", "&#129;",
         "&#x110000;", "&#xD800;", "&#55296;", "&#1;", "&#11;", "&#x1FFFF;", "&#65;&#x41;",
         "&notit;", "&notin;", "&ampx", "&AMP;", "&Aring", "&auml;&ouml;", "&unknown;",
         "&#00000065;", "&#99999999999999999999;", "&x" + "y" * 40 + ";", "&lt&gt", "&#x41",
         "Gata 1 &amp; 2", "&nbsp&nbsp;", "&;", "& ;", "&#;", "&SuchThat;", "&frac12;"]


def generated(n=3000, seed=11):
    rnd = random.Random(seed)
    names = ["amp", "lt", "gt", "aring", "ouml", "nbsp", "copy", "middot", "not", "notin",
             "frac12", "Auml", "quot", "zz", "AMP"]
    atoms = ["&", "#", "x", ";", " ", "a", "1", "9", "F", "\n", "ö"] + names
    out = []
    for _ in range(n):
        out.append("".join(rnd.choice(atoms) for _ in range(rnd.randint(1, 12))))
    for _ in range(n // 3):
        out.append(f"&#{rnd.choice(['', 'x'])}{rnd.randint(0, 0x11FFFF):x}"
                   f"{rnd.choice([';', '', ' '])}")
    return out


def test_decoding_equals_html_unescape(spark):
    texts = CASES + generated()
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(decode_references(F.col("t")).alias("d")).collect()]
    bad = [(t, g, html.unescape(t)) for t, g in zip(texts, got) if g != html.unescape(t)]
    assert not bad, bad[:10]
