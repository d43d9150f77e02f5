"""Streams: restarts apply every row once and results do not depend on arrival order."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from meritmap import jobs
from meritmap.plans.incremental import latest_hits
from meritmap.session import scratch_path
from meritmap.streaming import clean_results, fetch_outcomes, gazetteer_updates
from meritmap.streaming import resolve_addresses as stream_addresses
from meritmap.operators import lookups as L
from tests.compare import normalized
from tests.conftest import sample


def write_in_parts(df, folder, order_col, parts, reverse=False):
    """Write a table as several files, each a range of ``order_col``, oldest first."""
    # A window over the whole small test table is fine here.
    ranked = df.withColumn("_part", F.ntile(parts).over(
        Window.orderBy(F.desc(order_col) if reverse else F.asc(order_col))))
    paths = []
    for p in range(1, parts + 1):
        path = f"{folder}/part{p}"
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_clean_results_restart_applies_each_row_once(spark):
    src = spark.read.parquet(os.path.join(sample("odd"), "result_rows.parquet"))
    staging = scratch_path(spark, "stream-staging")
    parts = write_in_parts(src, staging, "loaded_at", 4)
    feed = scratch_path(spark, "stream-feed")
    out, ckpt = scratch_path(spark, "stream-out"), scratch_path(spark, "stream-ckpt")

    def arrive(paths):
        for p in paths:
            df = spark.read.parquet(p)
            df.write.mode("append").parquet(feed)

    arrive(parts[:2])
    clean_results.run(spark, feed, out, ckpt, max_files_per_trigger=1)
    # A restart with nothing new adds nothing; then the rest arrives.
    clean_results.run(spark, feed, out, ckpt, max_files_per_trigger=1)
    arrive(parts[2:])
    clean_results.run(spark, feed, out, ckpt, max_files_per_trigger=1)
    got = clean_results.scored_table(spark, out).collect()
    want = jobs.ingest_results_export(spark, sample("odd")).collect()
    assert normalized(got) == normalized(want)
    q = clean_results.quarantine_table(spark, out).collect()
    assert normalized(q) == normalized(jobs.quarantine_bad_rows(spark, sample("odd")).collect())


def test_stream_address_growth_independent_of_arrival_order(spark):
    pages = spark.read.parquet(os.path.join(sample("odd"), "school_pages.parquet"))
    lookup = spark.read.parquet(os.path.join(sample("odd"), "address_lookup.parquet"))
    staging = scratch_path(spark, "pages-staging")
    # Latest fetches arrive first, earliest last.
    paths = write_in_parts(pages, staging, "fetched_at", 3, reverse=True)
    feed = scratch_path(spark, "pages-feed")
    out, ckpt = scratch_path(spark, "pages-out"), scratch_path(spark, "pages-ckpt")
    for p in paths:
        spark.read.parquet(p).write.mode("append").parquet(feed)
        stream_addresses.run(spark, feed, lookup, out, ckpt, max_files_per_trigger=1)
    got = stream_addresses.lookup_table(spark, out, lookup).collect()
    first = (pages.groupBy("school_unit_code")
             .agg(F.min_by(F.struct("fetch_id", "fetched_at", "status", "html"),
                           F.struct("fetched_at", "fetch_id")).alias("f"))
             .select("school_unit_code", "f.*"))
    answers = L.with_page_address(first).join(lookup.select("school_unit_code"),
                                              "school_unit_code", "left_anti")
    want = (lookup.select("school_unit_code", "address", F.lit("cache").alias("origin"))
            .unionByName(answers.select("school_unit_code", "address",
                                        F.lit("page").alias("origin"))))
    assert normalized(got) == normalized(want.collect())


def test_fetch_outcomes_and_gazetteer_updates_streams(spark):
    path = sample("odd")
    got = jobs.stream_fetch_outcomes_hourly(spark, path).collect()
    pages = spark.read.parquet(os.path.join(path, "school_pages.parquet"))
    assert sum(r.fetches for r in got) == pages.count()
    want = normalized(fetch_outcomes.hourly_counts(pages).collect())
    assert normalized(got) == want
    responses = spark.read.parquet(os.path.join(path, "geocoder_responses.parquet"))
    staging = scratch_path(spark, "responses-staging")
    feed = scratch_path(spark, "responses-feed")
    out, ckpt = scratch_path(spark, "responses-out"), scratch_path(spark, "responses-ckpt")
    for p in write_in_parts(responses, staging, "requested_at", 3, reverse=True):
        spark.read.parquet(p).write.mode("append").parquet(feed)
        gazetteer_updates.run(spark, feed, out, ckpt, max_files_per_trigger=1)
    got = gazetteer_updates.updates_table(spark, out).collect()
    assert normalized(got) == normalized(latest_hits(responses).collect())
