"""Finding licences that texts name, grant or quote, with Spark's own functions only.

A few words of the rules' literals tell which texts can hold a licence at all.  Those are reduced
to lower-case words, each rule's literal is looked for, and only then its
pattern.  Where detections overlap, one that lies inside another of the same or
a higher priority is suppressed, so ``gnu general public license version 3``
is not also reported as a licence of unknown version.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meritmap.llm.license_rules import BASE, STEMS, Rule, all_rules
from meritmap.llm.spans import matches, with_starts

#: Characters of words, before letters are lower-cased; all others separate them.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def license_detections(docs: DataFrame) -> DataFrame:
    """(doc_id, print, n_words, label, start, end, priority, score, base, kept): every detection.

    ``start`` and ``end`` count words from 0, ``end`` exclusive.  Base phrases
    have priority 0 and are always kept.  ``docs`` has ``doc_id`` and ``text``;
    other columns are ignored.  A document without a detection has one row with
    a null label, as has a null or empty text.  ``print`` is a hash of the text:
    rows equal in ``doc_id`` and text are one document.
    """
    listed = [F.struct(F.lit(i).alias("rule"), F.lit(r.label).alias("label"), F.lit(r.needle).alias("needle"),
                       F.lit(f"(?<![^ ])(?:{r.pattern})(?![^ ])").alias("pattern"), F.lit(r.priority).alias("priority"), F.lit(r.score).alias("score"))
              for i, r in enumerate([*_base_rules(), *all_rules()])]
    lower = F.lower("text")
    possible = reduce(Column.__or__, [F.contains(lower, F.lit(stem)) for stem in STEMS])
    words = F.trim(F.regexp_replace(F.translate("text", ascii_uppercase, ascii_lowercase), SEPARATOR, " "))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.xxhash64("text").alias("print"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
        F.when(possible, words).alias("words"))
    ruled = texts.select("*", F.explode_outer(F.when(F.col("words").isNotNull(), F.filter(
        F.array(*listed), lambda r: F.contains(F.col("words"), r["needle"])))).alias("r"))
    found = ruled.select("doc_id", "print", "n_words", "r.rule", "r.label", "r.priority", "r.score", F.posexplode_outer(F.filter(
        matches(F.col("words"), F.col("r.pattern")), lambda x: x["match"].isNotNull())).alias("place", "m"))
    found = found.select("doc_id", "print", "n_words", "rule", F.when(F.col("m").isNotNull(), F.col("label")).alias("label"), "priority", "score", "place",
                         _spaces(F.col("m.gap")).alias("gap_size"), _spaces(F.col("m.match")).alias("size"))
    found = with_starts(found, ["doc_id", "print", "rule"]).withColumn("end", F.col("start") + F.col("size") + 1)
    earlier = (Window.partitionBy("doc_id", "print").orderBy("start", F.desc("end"), "priority", "rule")
               .rowsBetween(Window.unboundedPreceding, -1))
    around = F.lit(None)
    for priority in (3, 2, 1):
        reach = F.max(F.when(F.col("priority").between(1, priority), F.col("end"))).over(earlier)
        around = F.when(F.col("priority") == priority, reach).otherwise(around)
    base = F.col("priority") == 0
    return found.select("doc_id", "print", "n_words", "label", "start", "end", "priority", "score", base.alias("base"),
                        (base | around.isNull() | (around < F.col("end"))).alias("kept"))


def _base_rules() -> list[Rule]:
    return [Rule(label, phrase, phrase, 0, 0.6) for phrase, label in BASE.items()]


def document_licenses(docs: DataFrame) -> DataFrame:
    """One row for each document: its words, base phrases, labels and score.

    Returns doc_id, n_words, n_base, first_word and last_word (the first and last
    start of a base phrase), base_labels, labels and score, that of its surest
    detection or 0.
    """
    def labels(which: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    found = F.col("label").isNotNull()
    base = F.col("base") & found
    return (license_detections(docs).groupBy("doc_id", "print").agg(
        F.first("n_words").alias("n_words"), F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"), F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("kept") & found).alias("labels"),
        F.coalesce(F.max(F.when(F.col("kept") & found, F.col("score"))), F.lit(0.0)).alias("score")).drop("print"))
