"""Continuous ingestion of results rows into scored rows and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritmap.operators.ingest import SCORED_COLUMNS, select_canonical
from meritmap.plans.incremental import IncrementStore
from meritmap.streaming.common import batch_writer, run_available, stream_table

SCORED_SCHEMA = ("school_id string, school_name string, municipality string, "
                 "school_type string, merit_value double, school_year int, "
                 "source_file string, row_no bigint")
QUARANTINE_SCHEMA = ("source_file string, row_no bigint, school_unit_code string, "
                     "merit_raw string, school_year int, reason string")


def _split(batch: DataFrame) -> dict[str, DataFrame]:
    typed = select_canonical(batch)
    reason = (F.when(F.col("school_id").isNull(), F.lit("missing_id"))
              .when(F.col("merit_value").isNull(), F.lit("bad_score")))
    typed = typed.withColumn("reason", reason)
    return {
        "scored": typed.where(F.col("reason").isNull()).select(*SCORED_COLUMNS),
        "quarantine": typed.where(F.col("reason").isNotNull()).select(
            "source_file", "row_no", "school_unit_code", "merit_raw", "school_year", "reason"),
    }


def run(spark: SparkSession, source_path: str, out_dir: str, checkpoint_dir: str,
        max_files_per_trigger: int = 16) -> None:
    stream = stream_table(spark, source_path, max_files_per_trigger)
    run_available(stream, batch_writer(spark, out_dir, _split), checkpoint_dir,
                  "clean_results")


def scored_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return IncrementStore(spark, out_dir).read("scored", SCORED_SCHEMA)


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return IncrementStore(spark, out_dir).read("quarantine", QUARANTINE_SCHEMA)
