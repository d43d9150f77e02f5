"""Yearly results of each municipality, over the latest result of every school."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritmap.functions.keys import lookup_key
from meritmap.functions.scores import parse_decimal_comma, strip_white
from meritmap.functions.text import computed_once
from meritmap.operators.combine import attach_one_row
from meritmap.operators.ingest import TYPED_RESULTS_CTE, latest_result_per_school, latest_row_per_school
from meritmap.operators.neighbours import great_circle_km


def pupil_count(raw):
    """A plain count of digits, white space around it aside; anything else is unknown."""
    digits = strip_white(raw)
    return F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("bigint"))


def municipality_results(result_rows: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Schools, pupils and mean results per municipality code and school year.

    Weighted means count each school by its pupils and leave out schools whose
    value or number of pupils is unknown; without any pupils they are null.
    """
    latest = latest_result_per_school(result_rows, "pupils_raw", "pass_share_raw",
                                      "math_points_raw")
    rows = latest.select("municipality_code", "school_year", "merit_value",
                         pupil_count(F.col("pupils_raw")).alias("pupils"),
                         parse_decimal_comma(F.col("pass_share_raw")).alias("pass_share"),
                         parse_decimal_comma(F.col("math_points_raw")).alias("math_points"))

    def weighted(value: str):
        pupils = F.when(F.col(value).isNotNull(), F.col("pupils"))
        return F.try_divide(F.sum(F.col(value) * pupils), F.sum(pupils))

    by_code = rows.groupBy("municipality_code", "school_year").agg(
        F.count(F.lit(1)).alias("schools"), F.sum("pupils").alias("pupils"),
        F.avg("merit_value").alias("mean_merit"),
        weighted("merit_value").alias("weighted_merit"),
        weighted("pass_share").alias("weighted_pass_share"),
        weighted("math_points").alias("weighted_math_points"))
    names = municipalities.select("municipality_code", "municipality", "county")
    return by_code.join(names, "municipality_code", "left").select(
        "municipality_code", "school_year", "municipality", "county", "schools", "pupils",
        "mean_merit", "weighted_merit", "weighted_pass_share", "weighted_math_points")


def misplaced_schools(scored: DataFrame, addresses: DataFrame, coords: DataFrame,
                      municipalities: DataFrame) -> DataFrame:
    """Schools placed closer to the centre of another municipality than to that of their own.

    ``addresses`` gives each school's address and ``coords`` the position of each lookup key.
    The centres of all municipalities, a few hundred, go to every task as one row.
    """
    centre = F.struct("municipality_code", "latitude", "longitude")
    centres = municipalities.agg(F.collect_list(centre).alias("centres"))
    own = municipalities.select("municipality_code", F.col("latitude").alias("own_latitude"),
                                F.col("longitude").alias("own_longitude"))
    schools = (latest_row_per_school(scored, "school_name", "municipality", "municipality_code").join(own, "municipality_code")
               .join(addresses.select("school_id", "address"), "school_id")
               .withColumn("lookup_key", lookup_key(F.col("address"), F.col("municipality")))
               .join(coords, "lookup_key").where("latitude IS NOT NULL AND longitude IS NOT NULL"))
    here = F.col("latitude"), F.col("longitude")
    nearest = F.array_min(F.transform("centres", lambda c: F.struct(
        great_circle_km(*here, c["latitude"], c["longitude"]).alias("km"), c["municipality_code"].alias("code"))))
    measured = computed_once(attach_one_row(schools, centres), "_nearest", nearest)
    return measured.select(
        "school_id", "school_name", "municipality_code", "lookup_key", "source", "latitude", "longitude",
        great_circle_km(*here, F.col("own_latitude"), F.col("own_longitude")).alias("distance_km"),
        F.col("_nearest.code").alias("nearest_code"), F.col("_nearest.km").alias("nearest_km")).where("nearest_km < distance_km")


def _sql_number(column: str) -> str:
    number = rf"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return (f"CASE WHEN regexp_full_match(replace({column}, ',', '.'), '{number}') "
            f"THEN TRY_CAST(replace({column}, ',', '.') AS DOUBLE) END")


MUNICIPALITY_RESULTS_SQL = f"""WITH {TYPED_RESULTS_CTE}, latest AS (
  SELECT *, CASE WHEN regexp_full_match(trim(pupils_raw), '[0-9]+')
                 THEN CAST(trim(pupils_raw) AS BIGINT) END AS p,
         {_sql_number('pass_share_raw')} AS pass_share,
         {_sql_number('math_points_raw')} AS math_points
  FROM (SELECT *, row_number() OVER (PARTITION BY school_id, school_year
               ORDER BY loaded_at DESC, source_file DESC, row_no DESC) AS rn
        FROM typed WHERE school_id IS NOT NULL AND merit_value IS NOT NULL)
  WHERE rn = 1
), grouped AS (
  SELECT municipality_code AS code, school_year, count(*) AS schools,
         CAST(sum(p) AS BIGINT) AS pupils, avg(merit_value) AS mean_merit,
         sum(merit_value * p) / nullif(sum(p), 0) AS weighted_merit,
         sum(pass_share * p) / nullif(sum(p) FILTER (WHERE pass_share IS NOT NULL), 0)
           AS weighted_pass_share,
         sum(math_points * p) / nullif(sum(p) FILTER (WHERE math_points IS NOT NULL), 0)
           AS weighted_math_points
  FROM latest GROUP BY ALL
)
SELECT g.code AS municipality_code, g.school_year, m.municipality, m.county, g.schools,
       g.pupils, g.mean_merit, g.weighted_merit, g.weighted_pass_share, g.weighted_math_points
FROM grouped g LEFT JOIN municipalities m ON m.municipality_code = g.code"""
