"""Approximate aggregates with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_distinct_units(scored: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct school ids per (municipality_code, school_year), by HyperLogLog++.

    With a relative standard deviation of 1 % the 5 % bound holds with a wide
    margin; small groups are counted almost exactly by the sparse encoding.
    """
    return scored.groupBy("municipality_code", "school_year").agg(
        F.approx_count_distinct("school_id", rsd).alias("units_estimate"))


def approx_merit_quantiles(scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Score quantiles per year; rank error at most N / accuracy (here 0.01 % of N)."""
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per_year = scored.groupBy("school_year").agg(
        F.percentile_approx("merit_value", qs, accuracy).alias("m"))
    return per_year.select("school_year",
                           F.explode(F.arrays_zip(qs.alias("q"), F.col("m").alias("merit")))
                           .alias("z")).select("school_year", "z.q", "z.merit")


def heavy_fetched_units(school_pages: DataFrame, report_share: float = 0.01) -> DataFrame:
    """Unit codes with at least ``report_share`` of all fetches.

    Counts per unit are exact (a grouped count, combined map-side), so every
    reported estimate has zero error; the total is the table's row count,
    which Parquet answers from file metadata.
    """
    total = school_pages.count()
    per_unit = school_pages.groupBy("school_unit_code").agg(
        F.count(F.lit(1)).alias("fetches_estimate"))
    return (per_unit.where(F.col("fetches_estimate") >= F.lit(total * report_share))
            .select("school_unit_code", "fetches_estimate",
                    (F.col("fetches_estimate") / F.lit(float(max(total, 1)))).alias("share")))
