"""Continuous gazetteer updates from the stream of stored geocoder answers.

Each batch appends, per query, its latest hit (requested_at, then
response_id) and its hit count; the table keeps per query the latest of the
committed hits and the sum of the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritmap.plans.incremental import IncrementStore, response_hits
from meritmap.streaming.common import batch_writer, run_available, stream_table

UPDATE_SCHEMA = ("query string, latitude double, longitude double, "
                 "requested_at timestamp_ntz, response_id bigint, hits bigint")


def _updates(batch: DataFrame) -> dict[str, DataFrame]:
    hits = response_hits(batch).where(F.col("hit"))
    best = hits.groupBy("query").agg(
        F.max_by(F.struct("latitude", "longitude", "requested_at", "response_id"),
                 F.struct("requested_at", "response_id")).alias("b"),
        F.count(F.lit(1)).alias("hits"))
    return {"updates": best.select("query", "b.latitude", "b.longitude", "b.requested_at",
                                   "b.response_id", "hits")}


def run(spark: SparkSession, responses_path: str, out_dir: str, checkpoint_dir: str,
        max_files_per_trigger: int = 16) -> None:
    stream = stream_table(spark, responses_path, max_files_per_trigger)
    run_available(stream, batch_writer(spark, out_dir, _updates), checkpoint_dir,
                  "gazetteer_updates")


def updates_table(spark: SparkSession, out_dir: str) -> DataFrame:
    ups = IncrementStore(spark, out_dir).read("updates", UPDATE_SCHEMA)
    best = ups.groupBy("query").agg(
        F.max_by(F.struct("latitude", "longitude", "requested_at"),
                 F.struct("requested_at", "response_id")).alias("b"),
        F.sum("hits").cast("bigint").alias("hits"))
    return best.select("query", "b.latitude", "b.longitude", "b.requested_at", "hits")


def upserted_gazetteer(gazetteer: DataFrame, updates: DataFrame) -> DataFrame:
    """The gazetteer with every updated query's latest coordinates."""
    keep = gazetteer.select("query", "latitude", "longitude").join(
        updates.select("query"), "query", "left_anti")
    return keep.unionByName(updates.select("query", "latitude", "longitude"))
