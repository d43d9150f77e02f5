"""A training corpus from raw documents, in stages.

Each stage takes all that the one before kept, and its decisions take effect.
``run`` writes every stage's result as Parquet below the session's shared
checkpoint folder and reads it back for the next, so a lost executor costs a
stage's own tasks and nothing before it.

    import corpus_pipeline
    corpus_pipeline.run(spark, "/data/tables")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritmap.llm import decontamination, jaccard_join, language_id, mixing
from meritmap.llm.queries import MIX, mix_levels, shipped, table, tokens_of
from meritmap.session import scratch_path


def in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is identified, with that language as ``lang``."""
    name = f"found_{max(docs.columns, key=len)}"  # longer than any name in docs
    found = language_id.identified(language_id.document_evidence(docs)).where("kept").select("doc_id", F.col("language").alias(name))
    columns = [F.col(name).alias("lang") if c == "lang" else F.col(c) for c in docs.columns]
    return docs.join(found, "doc_id").select(*columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies: five-word shingles, four fifths shared."""
    groups = jaccard_join.near_duplicates(docs, percent=80, length=5)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.without_leaks(docs, table(spark, sf_dir, "benchmark")).select(*docs.columns)


def at_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents chosen to meet the target weights; one used in several epochs has as many rows."""
    return mixing.mixed(docs, mix_levels(), MIX).select(*docs.columns)


def as_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents, and each document's place in them."""
    return tokens_of(docs)


STAGES = [
    ("language identification", in_known_languages),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("source mixing", at_target_weights),
    ("token files", as_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the last one's result."""
    docs = table(shipped(spark), sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
