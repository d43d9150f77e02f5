"""Yearly results of municipalities, kept current load by load, with every earlier state.

A run reads the results rows loaded since the last one, reduces them to one
row for each unit, school year and day (the version that counts at the end of that
day), and commits these with the new mark.  A replaced version is taken back from
its municipality's figures on the day its successor is loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meritmap.operators.ingest import SCORED_PREFIX, scored_rows
from meritmap.plans.incremental import IncrementStore

VERSION = "loaded_at timestamp_ntz, source_file string, row_no bigint, municipality_code string, merit_value double"
SCHEMA = f"school_id string, school_year int, day date, version struct<{VERSION}>"


def load_versions(spark: SparkSession, result_rows: DataFrame, state_dir: str, until: str | None = None) -> None:
    """One run: commit the versions loaded after the last mark, up to ``until``.

    A rerun of a committed load finds no rows and adds nothing.
    """
    store = IncrementStore(spark, state_dir)
    runs = store.committed()
    rows = result_rows
    if runs:
        rows = rows.where(F.col("loaded_at") > F.to_timestamp_ntz(F.lit(runs[-1]["mark"])))
    if until is not None:
        rows = rows.where(F.col("loaded_at") <= F.to_timestamp_ntz(F.lit(until)))
    newest = rows.agg(F.max("loaded_at").cast("string")).first()[0]
    if newest is None:
        return
    version = F.struct("loaded_at", "source_file", "row_no", "municipality_code", "merit_value")
    versions = scored_rows(rows).groupBy("school_id", "school_year", F.to_date("loaded_at").alias("day")).agg(F.max(version).alias("version"))
    store.commit(f"load-{len(runs):06d}", {"versions": versions}, {"mark": newest})


def municipality_revisions(spark: SparkSession, state_dir: str) -> DataFrame:
    """(municipality_code, school_year, day, schools, mean_merit): each state that a day's loads changed.

    The state of a day holds, for each unit, its latest version loaded by the end of
    it.  Sums are kept as decimals, so that taking back a score leaves no rounding error;
    a score of 10^18 or more, which no school can have, is left out of them.
    """
    versions = IncrementStore(spark, state_dir).read("versions", SCHEMA)
    # A day may have been loaded in several runs.
    days = versions.groupBy("school_id", "school_year", "day").agg(F.max("version").alias("version"))
    before = F.lag("version").over(Window.partitionBy("school_id", "school_year").orderBy("day"))
    changes = days.withColumn("old", before).select("school_year", "day", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("version").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("v")))).alias("c"))
    merit = F.col("c.v.merit_value").try_cast("decimal(28,10)") * F.col("c.sign")
    by_day = changes.where("c.v IS NOT NULL").groupBy(F.col("c.v.municipality_code").alias("municipality_code"), "school_year", "day").agg(
        F.sum(F.col("c.sign").cast("bigint")).alias("schools"), F.sum(merit).alias("merit"))
    so_far = Window.partitionBy("municipality_code", "school_year").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    schools = F.sum("schools").over(so_far)
    mean = F.sum("merit").over(so_far).cast("double") / F.nullif(schools, F.lit(0))
    return by_day.select("municipality_code", "school_year", "day", schools.alias("schools"), mean.alias("mean_merit"))


MUNICIPALITY_REVISIONS_SQL = SCORED_PREFIX + """, versions AS (
  SELECT school_id, school_year, CAST(loaded_at AS DATE) AS day, municipality_code, merit_value,
         source_file, row_no
  FROM scored
  QUALIFY row_number() OVER (PARTITION BY school_id, school_year, CAST(loaded_at AS DATE)
                             ORDER BY loaded_at DESC, source_file DESC, row_no DESC) = 1
), held AS (
  SELECT *, lead(day) OVER (PARTITION BY school_id, school_year ORDER BY day) AS until FROM versions
), days AS (
  SELECT municipality_code, school_year, day FROM held
  UNION SELECT municipality_code, school_year, until FROM held WHERE until IS NOT NULL
)
SELECT d.municipality_code, d.school_year, d.day, count(h.school_id) AS schools,
       avg(h.merit_value) AS mean_merit
FROM days d LEFT JOIN held h
  ON h.municipality_code IS NOT DISTINCT FROM d.municipality_code AND h.school_year = d.school_year
  AND h.day <= d.day AND (h.until IS NULL OR h.until > d.day)
GROUP BY d.municipality_code, d.school_year, d.day"""
