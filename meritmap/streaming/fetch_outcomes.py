"""Continuous counts of page fetch outcomes per hour of fetch time.

Each batch appends its own counts per (hour, outcome); the table is the sum
of all committed batch counts, so a fetch arriving any amount late is still
counted in its hour and no per-window state has to be kept or expired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meritmap.plans.incremental import IncrementStore
from meritmap.streaming.common import batch_writer, run_available, stream_table

COUNT_SCHEMA = "window_start timestamp_ntz, outcome string, fetches bigint"


def outcome(status: Column) -> Column:
    return (F.when(status.isNull(), F.lit("transport_error"))
            .when(status == 200, F.lit("ok"))
            .when(status.between(300, 399), F.lit("redirect"))
            .when(status.between(400, 499), F.lit("client_error"))
            .when(status.between(500, 599), F.lit("server_error"))
            .otherwise(F.lit("other")))


def hourly_counts(pages: DataFrame) -> DataFrame:
    hour = F.window(F.col("fetched_at"), "1 hour").getField("start")
    return (pages.select(hour.alias("window_start"), outcome(F.col("status")).alias("outcome"))
            .groupBy("window_start", "outcome").agg(F.count(F.lit(1)).alias("fetches")))


def run(spark: SparkSession, pages_path: str, out_dir: str, checkpoint_dir: str,
        max_files_per_trigger: int = 16) -> None:
    stream = stream_table(spark, pages_path, max_files_per_trigger).select("fetched_at", "status")
    run_available(stream, batch_writer(spark, out_dir, lambda b: {"counts": hourly_counts(b)}),
                  checkpoint_dir, "fetch_outcomes_hourly")


def counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = IncrementStore(spark, out_dir).read("counts", COUNT_SCHEMA)
    return counts.groupBy("window_start", "outcome").agg(
        F.sum("fetches").cast("bigint").alias("fetches"))


# Reference SQL (DuckDB): the counts once every fetch has streamed in.
FETCH_OUTCOMES_HOURLY_SQL = """
SELECT date_trunc('hour', fetched_at) AS window_start,
       CASE WHEN status IS NULL THEN 'transport_error' WHEN status = 200 THEN 'ok'
            WHEN status BETWEEN 300 AND 399 THEN 'redirect'
            WHEN status BETWEEN 400 AND 499 THEN 'client_error'
            WHEN status BETWEEN 500 AND 599 THEN 'server_error' ELSE 'other' END AS outcome,
       count(*) AS fetches
FROM school_pages GROUP BY ALL"""
