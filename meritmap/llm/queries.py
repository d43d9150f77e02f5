"""The operators of this package, applied to the tables of a data folder.

Each function takes a session and a folder that holds ``documents.parquet``
and, where it says so, ``benchmark.parquet`` or ``pages.parquet``.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import meritmap
from meritmap.llm import (decontamination, jaccard_join, language_id, lexical_search, license_scan, mixing, pii, quality,
                          quality_classifier, substring_dedup, suffix_dedup, token_files)
from meritmap.session import scratch_path

#: Id that ends each document in token files.
END_ID = 2

#: Documents with a lower score do not count as good.
GOOD_QUALITY = 0.7

#: Target weights of the corpus.  Documents carry no subject, so the tree's top
#: level is their form; sources of one language weigh the same.
MIX = {"domain": {"note": 0.1, "article": 0.5, "long": 0.4},
       "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}}


def shipped(spark: SparkSession) -> SparkSession:
    """Send this library to the executors, unless this was done for the session before."""
    sc = spark.sparkContext
    if getattr(sc, "_meritmap_shipped", False):
        return spark
    root = Path(meritmap.__file__).parent
    target = os.path.join(tempfile.mkdtemp(prefix="meritmap-library-"), "meritmap-library.zip")
    with zipfile.ZipFile(target, "w") as archive:
        for path in sorted(root.rglob("*.py")):
            archive.write(path, path.relative_to(root.parent))
    sc.addPyFile(target)
    sc._meritmap_shipped = True
    return spark


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return shipped(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names, grants or quotes."""
    return license_scan.document_licenses(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality counts, and whether it is kept without its host's boilerplate."""
    return quality.judged(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_removed")


def mix_levels() -> dict[str, Column]:
    size = F.length("text")
    form = F.when(size < 1_000, "note").when(size < 5_000, "article").otherwise("long")
    return {"domain": F.when(F.col("text").isNull(), "note").otherwise(form), "lang": F.col("lang"), "source": F.col("source")}


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents chosen to meet the target weights: a row for each epoch that uses one."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return mixing.mixed(docs, mix_levels(), MIX).select(
        "doc_id", F.col("mixing_domain").alias("domain"), F.col("mixing_lang").alias("lang"), F.col("mixing_source").alias("source"), "epoch", "epoch_order")


def tokenized(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in freshly written token files, as read back from them."""
    return tokens_of(table(spark, folder, "documents"))


def tokens_of(docs: DataFrame) -> DataFrame:
    target = scratch_path(docs.sparkSession, "token-files")
    token_files.write_token_files(docs, target, tokenizer_path(), END_ID)
    return token_files.read_documents(docs.sparkSession, target)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to repeated passages, and a digest of the rest."""
    docs = table(spark, folder, "documents")
    return substring_dedup.without_passages(docs, substring_dedup.repeated_passages(docs)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of each document's personal data."""
    kinds = [k.name for k in (*pii.BASE, *pii.FURTHER)]
    rank = F.array_position(F.array(*[F.lit(k) for k in kinds]), F.col("kind"))
    written = F.concat_ws(":", "kind", F.col("start").cast("string"), F.col("end").cast("string"))

    def joined(which: Column) -> Column:
        listed = F.array_sort(F.collect_list(F.when(which, F.struct(rank.alias("rank"), "start", written.alias("span")))))
        return F.array_join(F.transform(listed, lambda x: x["span"]), ",")

    found = F.col("kind").isNotNull()
    return (pii.personal_spans(table(spark, folder, "documents")).groupBy("doc_id", "print").agg(
        *[F.count(F.when(F.col("kind") == k.name, 1)).alias(f"n_{k.name}") for k in pii.BASE],
        F.sha2(joined(found & F.col("base")), 256).alias("base_sha256"), joined(found).alias("spans")).drop("print"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, from its text, its label and its source."""
    return language_id.identified(language_id.document_evidence(table(spark, folder, "documents")))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each web page, from its text, markup, host and address suffix."""
    return language_id.identified(language_id.page_evidence(table(spark, folder, "pages"))).withColumnRenamed("doc_id", "page_id")


def without_earlier_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes each document loses to passages of earlier ones, and a digest of the rest."""
    docs = table(spark, folder, "documents")
    return suffix_dedup.without_ranges(docs, suffix_dedup.earlier_passages(docs)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies."""
    return jaccard_join.near_duplicates(table(spark, folder, "documents"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from three quarters of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return quality_classifier.scored(table(spark, folder, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by their rarer words."""
    return lexical_search.best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
