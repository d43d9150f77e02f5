"""Score extents, colour bins, bands and legends per school year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritmap.functions.style import (BINS, bucket_color, legend_label, normalize_score,
                                      score_bucket, threshold_band)


def attach_extent(df: DataFrame, group_cols: list[str], value: str = "merit_value") -> DataFrame:
    """Attach the group's minimum and maximum as ``lo`` and ``hi``.

    The extent table has one row per group; groups here are school years, a
    calendar quantity that does not grow with the data, so it is broadcast.
    """
    extent = df.groupBy(*group_cols).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    return df.join(F.broadcast(extent), group_cols, "inner")


def add_buckets(df: DataFrame, lo: str = "lo", hi: str = "hi",
                value: str = "merit_value") -> DataFrame:
    b = score_bucket(F.col(value), F.col(lo), F.col(hi))
    return (df.withColumn("normalized", normalize_score(F.col(value), F.col(lo), F.col(hi)))
            .withColumn("bucket", b)
            .withColumn("color", bucket_color(F.col("bucket"))))


def bucket_rows(located: DataFrame) -> DataFrame:
    """Located rows with per-year ``normalized``, ``bucket`` and ``color``."""
    return add_buckets(attach_extent(located, ["school_year"]))


def bin_numbers(df: DataFrame) -> DataFrame:
    """Ten rows per input row, ``bin`` 0..9."""
    return df.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(BINS - 1))))


def legend_bins(located: DataFrame) -> DataFrame:
    """Ten legend rows per year with located rows: range, label and colour."""
    extent = located.groupBy("school_year").agg(F.min("merit_value").alias("lo"),
                                                F.max("merit_value").alias("hi"))
    bins = bin_numbers(extent)
    span = F.col("hi") - F.col("lo")
    start = F.col("lo") + span * (F.col("bin") / F.lit(BINS))
    end = F.col("lo") + span * ((F.col("bin") + 1) / F.lit(BINS))
    out = bins.select("school_year", F.col("bin").cast("int").alias("bin"),
                      start.alias("range_start"), end.alias("range_end"))
    return out.select("*", legend_label(F.col("range_start"), F.col("range_end")).alias("label"),
                      bucket_color(F.col("bin")).alias("color"))


def bucket_histogram(bucketed: DataFrame) -> DataFrame:
    """Rows per (year, bucket), all ten buckets present, zero when empty."""
    counts = bucketed.groupBy("school_year", "bucket").agg(F.count(F.lit(1)).alias("rows"))
    grid = bin_numbers(bucketed.select("school_year").distinct()).select(
        "school_year", F.col("bin").cast("int").alias("bucket"))
    return (grid.join(counts, ["school_year", "bucket"], "left")
            .select("school_year", "bucket", bucket_color(F.col("bucket")).alias("color"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


BANDS = ("red", "orange", "green")


def band_counts(scored: DataFrame) -> DataFrame:
    """Scored rows per (year, band), all three bands present."""
    counts = (scored.withColumn("band", threshold_band(F.col("merit_value")))
              .groupBy("school_year", "band").agg(F.count(F.lit(1)).alias("rows")))
    grid = scored.select("school_year").distinct().withColumn(
        "band", F.explode(F.array(*[F.lit(b) for b in BANDS])))
    return (grid.join(counts, ["school_year", "band"], "left")
            .select("school_year", "band",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))
