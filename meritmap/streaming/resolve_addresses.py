"""Continuous growth of the address lookup from the stream of page fetches.

Each batch keeps, per unit not in the lookup, its earliest fetch of the batch
(fetched_at, then fetch_id) and the address that page gives.  The lookup is
the base table (origin 'cache', never overwritten) plus, for every other unit,
the earliest committed answer (origin 'page'), so a late-arriving earlier
fetch wins over a later one whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritmap.operators.lookups import with_page_address
from meritmap.plans.incremental import IncrementStore
from meritmap.streaming.common import batch_writer, run_available, stream_table

ANSWER_SCHEMA = ("school_unit_code string, fetched_at timestamp_ntz, fetch_id bigint, "
                 "address string")


def _answers(address_lookup: DataFrame):
    known = address_lookup.select("school_unit_code")

    def frames(batch: DataFrame) -> dict[str, DataFrame]:
        pages = batch.join(known, "school_unit_code", "left_anti")
        first = pages.groupBy("school_unit_code").agg(
            F.min_by(F.struct("fetch_id", "fetched_at", "status", "html"),
                     F.struct("fetched_at", "fetch_id")).alias("f"))
        first = first.select("school_unit_code", "f.fetch_id", "f.fetched_at", "f.status",
                             "f.html")
        return {"answers": with_page_address(first).select(
            "school_unit_code", "fetched_at", "fetch_id", "address")}

    return frames


def run(spark: SparkSession, pages_path: str, address_lookup: DataFrame, out_dir: str,
        checkpoint_dir: str, max_files_per_trigger: int = 16) -> None:
    stream = stream_table(spark, pages_path, max_files_per_trigger)
    run_available(stream, batch_writer(spark, out_dir, _answers(address_lookup)),
                  checkpoint_dir, "resolve_addresses")


def lookup_table(spark: SparkSession, out_dir: str, address_lookup: DataFrame) -> DataFrame:
    answers = IncrementStore(spark, out_dir).read("answers", ANSWER_SCHEMA)
    earliest = answers.groupBy("school_unit_code").agg(
        F.min_by(F.col("address"), F.struct("fetched_at", "fetch_id")).alias("address"))
    cached = address_lookup.select("school_unit_code", "address", F.lit("cache").alias("origin"))
    fresh = (earliest.join(cached.select("school_unit_code"), "school_unit_code", "left_anti")
             .withColumn("origin", F.lit("page")))
    return cached.unionByName(fresh)
