"""Ingestion of raw results rows into typed scored rows and a quarantine.

A results row is *scored* when it has a usable school id and a finite score.
Every other row goes to the quarantine with its reason, so scored plus
quarantined rows always equal the input.  Repeated rows (a file loaded twice)
are kept: they are facts about the loads, and every report counts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meritmap.functions.scores import canonical_code, ingest_school_id, parse_decimal_comma

SCORED_COLUMNS = ("school_id", "school_name", "municipality", "school_type", "merit_value",
                  "school_year", "source_file", "row_no")


def select_canonical(result_rows: DataFrame, *extra: str) -> DataFrame:
    """Every results row under canonical names, with its school id as repaired text and
    its parsed score (either may be null), and the ``extra`` input columns as they are.
    The ownership is 'Unknown' only when the input has no such column at all."""
    owner = F.col("owner_type") if "owner_type" in result_rows.columns else F.lit("Unknown")
    return result_rows.select(
        ingest_school_id(F.col("school_unit_code")).alias("school_id"),
        "school_name", "municipality", "municipality_code",
        owner.alias("school_type"),
        parse_decimal_comma(F.col("merit_raw")).alias("merit_value"),
        "school_year", "source_file", "row_no", "loaded_at",
        "school_unit_code", "merit_raw", *extra)


def drop_missing_id(rows: DataFrame) -> DataFrame:
    """Rows that have a school id (repeated rows are kept)."""
    return rows.where(F.col("school_id").isNotNull())


def keep_scored(rows: DataFrame) -> DataFrame:
    """Rows whose score parsed."""
    return rows.where(F.col("merit_value").isNotNull())


def scored_rows(result_rows: DataFrame, *extra: str) -> DataFrame:
    """Rows with both a school id and a score: the input of every later step.

    Carries ``municipality_code`` and ``loaded_at`` as well; scans read only
    the columns a job finally uses.
    """
    clean = keep_scored(drop_missing_id(select_canonical(result_rows, *extra)))
    return clean.select(*SCORED_COLUMNS, "municipality_code", "loaded_at", *extra)


def ingest_results_export(result_rows: DataFrame) -> DataFrame:
    return scored_rows(result_rows).select(*SCORED_COLUMNS)


def quarantine_bad_rows(result_rows: DataFrame) -> DataFrame:
    """Rejected rows with the reason: 'missing_id' first, else 'bad_score'."""
    typed = select_canonical(result_rows)
    reason = (F.when(F.col("school_id").isNull(), F.lit("missing_id"))
              .when(F.col("merit_value").isNull(), F.lit("bad_score")))
    return (typed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("source_file", "row_no", "school_unit_code", "merit_raw", "school_year",
                    "reason"))


def parse_scores(result_rows: DataFrame) -> DataFrame:
    return result_rows.select("source_file", "row_no", "merit_raw",
                              parse_decimal_comma(F.col("merit_raw")).alias("merit_value"))


def ingest_counts(result_rows: DataFrame, k: int = 100) -> DataFrame:
    """Per school year: rows loaded, rows with an id, scored rows and min(scored, k)."""
    typed = select_canonical(result_rows)
    has_id = F.col("school_id").isNotNull()
    scored = has_id & F.col("merit_value").isNotNull()
    counts = typed.groupBy("school_year").agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(has_id).alias("with_id"),
        F.count_if(scored).alias("scored"))
    return counts.withColumn("selected", F.least(F.col("scored"), F.lit(k).cast("bigint")))


def latest_result_per_school(result_rows: DataFrame, *extra: str) -> DataFrame:
    """One row per (school_id, school_year): the most recently loaded scored version,
    with that version's ``extra`` input columns.

    A grouped max_by rather than a window, so a school with very many versions
    is reduced map-side before the shuffle.
    """
    scored = scored_rows(result_rows, *extra)
    order = F.struct("loaded_at", "source_file", "row_no")
    keep = F.struct("school_name", "municipality", "municipality_code", "merit_value",
                    "source_file", "row_no", "loaded_at", *extra)
    latest = scored.groupBy("school_id", "school_year").agg(
        F.max_by(keep, order).alias("v"), F.count(F.lit(1)).alias("versions"))
    return latest.select("school_id", "school_year", "v.school_name", "v.municipality",
                         "v.municipality_code", "v.merit_value", "v.source_file",
                         "v.row_no", "v.loaded_at", "versions",
                         *[f"v.{name}" for name in extra])


def latest_row_per_school(scored: DataFrame, *columns: str) -> DataFrame:
    """(school_id, *columns): the given columns of each school's latest scored row of any year."""
    latest = scored.groupBy("school_id").agg(
        F.max_by(F.struct(*columns), F.struct("loaded_at", "source_file", "row_no")).alias("v"))
    return latest.select("school_id", *[f"v.{name}" for name in columns])


def normalize_school_ids(result_rows: DataFrame, address_lookup: DataFrame,
                         dump_codes: DataFrame) -> DataFrame:
    """Raw unit codes whose written form is not canonical, per source table.

    ``dump_codes`` holds one ``raw_code`` per member of the address cache dumps.
    """
    raw = (result_rows.select(F.lit("result_rows").alias("source_table"),
                              F.col("school_unit_code").alias("raw_code"))
           .unionByName(address_lookup.select(F.lit("address_lookup").alias("source_table"),
                                              F.col("school_unit_code").alias("raw_code")))
           .unionByName(dump_codes.select(F.lit("cache_dumps").alias("source_table"),
                                          "raw_code"))
           .where(F.col("raw_code").isNotNull()))
    counted = raw.groupBy("source_table", "raw_code").agg(F.count(F.lit(1)).alias("occurrences"))
    return (counted.withColumn("canonical", canonical_code(F.col("raw_code")))
            .where(~F.col("canonical").eqNullSafe(F.col("raw_code")))
            .select("source_table", "raw_code", "canonical", "occurrences"))


def top_k_rows(df: DataFrame, group_cols: list[str], order: list, k: int,
               position_col: str = "position") -> DataFrame:
    """The first k rows of each group in the given order, numbered from 1.

    Written as row_number() <= k so that Spark plans a partial group limit
    before the shuffle: each task forwards at most k rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(position_col, F.row_number().over(w))
            .where(F.col(position_col) <= k))


def score_order() -> list:
    """Processing order of scored rows: score descending, then id, file, line."""
    return [F.desc("merit_value"), F.asc("school_id"), F.asc("source_file"), F.asc("row_no")]


def sort_by_score(rows: DataFrame) -> DataFrame:
    """Rows by descending score, ties by school id: the order of written outputs."""
    return rows.orderBy(F.desc("merit_value"), F.asc("school_id"))


def top_k_by_score(result_rows: DataFrame, k: int = 100) -> DataFrame:
    top = top_k_rows(scored_rows(result_rows), ["school_year"], score_order(), k)
    return top.select("school_year", "position", "school_id", "school_name", "municipality",
                      "merit_value", "source_file", "row_no")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables) stating what the
# ingest queries return.  Tests compare the jobs above with it.

# White space as Python's str.strip() sees it, as an RE2 character class.
SQL_WHITE = (r"[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
             r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
SQL_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

TYPED_RESULTS_CTE = rf"""typed AS (
  SELECT t.*,
    CASE WHEN s <> '' THEN
      CASE WHEN regexp_full_match(s, '[0-9]+\.0')
           THEN CASE WHEN length(s) < 10 THEN lpad(left(s, length(s) - 2), 8, '0')
                     ELSE left(s, length(s) - 2) END
           ELSE s END
    END AS school_id,
    CASE WHEN regexp_full_match(replace(merit_raw, ',', '.'), '{SQL_NUMBER}')
          AND isfinite(TRY_CAST(replace(merit_raw, ',', '.') AS DOUBLE))
         THEN TRY_CAST(replace(merit_raw, ',', '.') AS DOUBLE) END AS merit_value
  FROM (SELECT *, regexp_replace(school_unit_code, '^{SQL_WHITE}+|{SQL_WHITE}+$', '', 'g') AS s
        FROM result_rows) t
)"""

SCORED_CTE = """scored AS (
  SELECT school_id, school_name, municipality, owner_type AS school_type, merit_value,
         school_year, source_file, row_no, municipality_code, loaded_at
  FROM typed WHERE school_id IS NOT NULL AND merit_value IS NOT NULL
)"""

SCORED_PREFIX = f"WITH {TYPED_RESULTS_CTE},\n{SCORED_CTE}"

INGEST_RESULTS_EXPORT_SQL = SCORED_PREFIX + """
SELECT school_id, school_name, municipality, school_type, merit_value, school_year,
       source_file, row_no FROM scored"""

QUARANTINE_BAD_ROWS_SQL = f"WITH {TYPED_RESULTS_CTE}" + """
SELECT source_file, row_no, school_unit_code, merit_raw, school_year,
       CASE WHEN school_id IS NULL THEN 'missing_id' ELSE 'bad_score' END AS reason
FROM typed WHERE school_id IS NULL OR merit_value IS NULL"""

PARSE_DECIMAL_COMMA_SQL = f"WITH {TYPED_RESULTS_CTE}" + """
SELECT source_file, row_no, merit_raw, merit_value FROM typed"""

INGEST_COUNTS_SQL = f"WITH {TYPED_RESULTS_CTE}" + """
SELECT school_year, loaded, with_id, scored, least(scored, 100) AS selected FROM (
  SELECT school_year, count(*) AS loaded, count(school_id) AS with_id,
         count(*) FILTER (WHERE school_id IS NOT NULL AND merit_value IS NOT NULL) AS scored
  FROM typed GROUP BY school_year)"""

LATEST_RESULT_PER_SCHOOL_SQL = SCORED_PREFIX + """
SELECT school_id, school_year, school_name, municipality, merit_value, source_file,
       loaded_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY school_id, school_year
                               ORDER BY loaded_at DESC, source_file DESC, row_no DESC) AS rn,
         count(*) OVER (PARTITION BY school_id, school_year) AS versions
  FROM scored) WHERE rn = 1"""

# The latest loaded version of each unit's result per school year, over ``scored``.
LATEST_CTE = """latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY school_id, school_year
                                 ORDER BY loaded_at DESC, source_file DESC, row_no DESC) AS rn
    FROM scored) WHERE rn = 1)"""

RANK_WITHIN_MUNICIPALITY_SQL = SCORED_PREFIX + ",\n" + LATEST_CTE + """
SELECT municipality_code, school_year,
       row_number() OVER (PARTITION BY municipality_code, school_year
                          ORDER BY merit_value DESC, school_id) AS rank,
       school_id, merit_value,
       count(*) OVER (PARTITION BY municipality_code, school_year) AS group_size
FROM latest"""

NORMALIZE_SCHOOL_IDS_SQL = rf"""
WITH raw AS (
  SELECT 'result_rows' AS source_table, school_unit_code AS raw_code FROM result_rows
  UNION ALL SELECT 'address_lookup', school_unit_code FROM address_lookup
  UNION ALL SELECT 'cache_dumps', unnest(map_keys(json_transform(body, '"MAP(VARCHAR, VARCHAR)"')))
  FROM cache_dumps WHERE kind = 'address' AND json_valid(body)
), counted AS (
  SELECT source_table, raw_code, count(*) AS occurrences FROM raw
  WHERE raw_code IS NOT NULL GROUP BY source_table, raw_code
), digits AS (
  SELECT *, regexp_replace(regexp_replace(raw_code, '^{SQL_WHITE}+|{SQL_WHITE}+$', '', 'g'),
                           '\.0$', '') AS d FROM counted
), canon AS (
  SELECT source_table, raw_code, occurrences,
         CASE WHEN regexp_full_match(d, '[0-9]+')
              THEN CASE WHEN length(d) < 8 THEN lpad(d, 8, '0') ELSE d END END AS canonical
  FROM digits)
SELECT source_table, raw_code, canonical, occurrences FROM canon
WHERE canonical IS DISTINCT FROM raw_code"""

TOP_K_BY_SCORE_SQL = SCORED_PREFIX + """
SELECT school_year, CAST(position AS INTEGER) AS position, school_id, school_name,
       municipality, merit_value, source_file, row_no FROM (
  SELECT *, row_number() OVER (PARTITION BY school_year
                               ORDER BY merit_value DESC, school_id, source_file, row_no)
         AS position FROM scored) WHERE position <= 100"""

BAND_SQL = """CASE WHEN merit_value >= 250 THEN 'green' WHEN merit_value >= 200 THEN 'orange'
                   ELSE 'red' END"""

THRESHOLD_BAND_SQL = SCORED_PREFIX + f"""
SELECT school_id, source_file, row_no, merit_value, {BAND_SQL} AS band FROM scored"""

BAND_COUNTS_SQL = SCORED_PREFIX + f""",
years AS (SELECT DISTINCT school_year FROM scored),
grid AS (SELECT school_year, band FROM years, (VALUES ('red'), ('orange'), ('green')) b(band)),
counts AS (SELECT school_year, {BAND_SQL} AS band, count(*) AS n FROM scored GROUP BY ALL)
SELECT g.school_year, g.band, coalesce(c.n, 0) AS rows
FROM grid g LEFT JOIN counts c ON g.school_year = c.school_year AND g.band = c.band"""

OWNERSHIP_STYLE_SQL = SCORED_PREFIX + """
SELECT school_type,
       CASE WHEN school_type = 'Enskild' THEN 'diamond' ELSE 'circle' END AS shape,
       CASE WHEN school_type = 'Enskild' THEN 'Private (Enskild)'
            ELSE 'Municipal (Kommunal)' END AS type_label,
       count(*) AS rows
FROM scored GROUP BY school_type"""


def score_trend(latest: DataFrame) -> DataFrame:
    """Per unit and year, the change in score from the unit's previous year with a result.

    ``latest`` is one row per (school_id, school_year), as
    :func:`latest_result_per_school` gives.  The window is partitioned by
    unit, and a unit has one row per school year, so no partition grows with
    the data.
    """
    w = Window.partitionBy("school_id").orderBy("school_year")
    prev_year = F.lag("school_year").over(w)
    prev_merit = F.lag("merit_value").over(w)
    return latest.select("school_id", "school_year", "merit_value",
                         prev_year.alias("previous_year"), prev_merit.alias("previous_merit"),
                         (F.col("merit_value") - prev_merit).alias("change"))


SCORE_TREND_SQL = LATEST_RESULT_PER_SCHOOL_SQL.replace(
    "SELECT school_id, school_year, school_name, municipality, merit_value, source_file,\n"
    "       loaded_at, versions FROM (", "SELECT school_id, school_year, merit_value,\n"
    "       lag(school_year) OVER w AS previous_year, lag(merit_value) OVER w AS previous_merit,\n"
    "       merit_value - lag(merit_value) OVER w AS change FROM (", 1).replace(
    "WHERE rn = 1", "WHERE rn = 1\nWINDOW w AS (PARTITION BY school_id ORDER BY school_year)")
