"""Enrichment jobs: from scored rows to ranked, coloured, located schools.

* ``enrich_cached``: only what both lookups already know; ranked per year.
* ``enrich_cached_typed``: the same with ownership type and marker shape.
* ``enrich_full``: resolves every scored school through the lookups, the
  latest fetched page and the gazetteer cascade, and grows both lookups.
* ``enrich_top_full`` / ``enrich_top_cached``: each year's k best rows,
  chosen before any lookup, coloured by fixed score bands.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritmap.functions.keys import lookup_key
from meritmap.functions.style import (PALETTE, bucket_color, ownership_label, ownership_shape,
                                      popup, ranked_popup, threshold_band)
from meritmap.operators import lookups as L
from meritmap.operators.classify import add_buckets, bucket_rows
from meritmap.operators.ingest import (LATEST_CTE, SCORED_PREFIX, latest_result_per_school,
                                       score_order, scored_rows, top_k_rows)
from meritmap.operators.lookups import LOCATED_CTE
from meritmap.operators.moves import located_in_their_time
from meritmap.operators.ranking import rank_rows

ENRICHED_COLUMNS = ("school_id", "school_name", "municipality", "address", "merit_value",
                    "latitude", "longitude")
CACHED_COLUMNS = ENRICHED_COLUMNS + ("school_year", "bucket", "color", "rank", "total")
FULL_COLUMNS = ENRICHED_COLUMNS + ("school_year", "bucket", "color")
TOP_COLUMNS = ENRICHED_COLUMNS + ("school_year", "band")


def located_cached(result_rows: DataFrame, address_lookup: DataFrame,
                   coord_lookup: DataFrame) -> DataFrame:
    """Scored rows that the lookups already locate."""
    return L.located_rows(scored_rows(result_rows), address_lookup, coord_lookup)


def rank_located(located: DataFrame) -> DataFrame:
    """Rank, total, extent, bucket and colour per school year in one ranking pass."""
    ranked = rank_rows(located, ["school_year"], score_order(), extent_of="merit_value")
    return add_buckets(ranked, lo="merit_value_min", hi="merit_value_max")


def enrich_cached(result_rows: DataFrame, address_lookup: DataFrame,
                  coord_lookup: DataFrame) -> DataFrame:
    """Every located scored row, ranked and coloured per school year.

    Keeps ``school_type``, ``source_file`` and ``row_no`` beside the listed
    columns so that layers and reports can be derived from it.
    """
    ranked = rank_located(located_cached(result_rows, address_lookup, coord_lookup))
    return ranked.select(*CACHED_COLUMNS, "school_type", "source_file", "row_no",
                         "lookup_key")


def enrich_past_years(result_rows: DataFrame, stays: DataFrame, address_lookup: DataFrame,
                      coord_lookup: DataFrame) -> DataFrame:
    """Latest results of every unit and year, placed where the unit was when they first came.

    Units without a stay are placed by the lookups.  Later stays never change earlier years.
    """
    first = scored_rows(result_rows).groupBy("school_id", "school_year").agg(F.min("loaded_at").alias("first_loaded"))
    results = latest_result_per_school(result_rows).join(first, ["school_id", "school_year"])
    unknown = results.join(stays.select(F.col("school_unit_code").alias("school_id")), "school_id", "left_anti")
    cached = L.located_rows(unknown, address_lookup, coord_lookup).where("longitude IS NOT NULL")
    placed = located_in_their_time(results, stays)
    return rank_located(placed.unionByName(cached.select(*placed.columns))).select(
        "school_id", "school_year", "school_name", "municipality", "address", "merit_value",
        "latitude", "longitude", "bucket", "color", "rank", "total")


def enrich_cached_typed(result_rows: DataFrame, address_lookup: DataFrame,
                        coord_lookup: DataFrame) -> DataFrame:
    base = enrich_cached(result_rows, address_lookup, coord_lookup)
    shape = ownership_shape(F.col("school_type"))
    return base.select(
        *ENRICHED_COLUMNS[:5], "school_type", "latitude", "longitude", "school_year",
        "bucket", "color", "rank", "total", shape.alias("shape"),
        ownership_label(F.col("school_type")).alias("type_label"),
        F.when(shape == "diamond", F.lit(10)).otherwise(F.lit(8)).alias("radius"),
        "source_file", "row_no")


def with_default_school_type(df: DataFrame) -> DataFrame:
    """Keep an ownership column as it is; only a missing column becomes 'Unknown'."""
    if "school_type" in df.columns:
        return df
    return df.withColumn("school_type", F.lit("Unknown"))


def popup_rows(enriched: DataFrame) -> DataFrame:
    popup = ranked_popup(F.col("rank"), F.col("total"), F.col("school_name"),
                         F.col("merit_value"), F.col("municipality"), F.col("address"))
    return enriched.select("school_id", "school_year", "rank", popup.alias("popup"))


def marker_layer(enriched: DataFrame) -> DataFrame:
    """One marker per located school of the ranked map."""
    popup = ranked_popup(F.col("rank"), F.col("total"), F.col("school_name"),
                         F.col("merit_value"), F.col("municipality"), F.col("address"))
    return enriched.select(
        "school_year", "rank", "latitude", "longitude", F.lit(8).alias("radius"),
        F.col("color").alias("stroke_color"), F.col("color").alias("fill_color"),
        F.lit(0.8).alias("fill_opacity"), F.lit(2).alias("weight"), popup.alias("popup"),
        F.col("rank").cast("string").alias("rank_label"))


def style_markers(rows: DataFrame, style: str) -> DataFrame:
    """Marker rows of one map style.

    merit / ranked: circles of radius 6 / 8 outlined in the bin colour.
    typed / typed_ranked: 'Enskild' as diamonds (8 / 10), others as circles
    (6 / 8), outlined in black.  Ranked styles carry the rank as a label.
    plain: circles of radius 8 in the fixed band colour, no opacity or weight.
    ``rows`` must hold the columns of the style: bin colour, rank and total for
    ranked styles, ``school_type`` for typed ones, ``band`` for plain.
    """
    typed = style in ("typed", "typed_ranked")
    ranked = style in ("ranked", "typed_ranked")
    label = ownership_label(F.col("school_type")) if typed else None
    text = popup(style, name=F.col("school_name"), merit=F.col("merit_value"),
                 municipality=F.col("municipality"), address=F.col("address"),
                 rank=F.col("rank") if ranked else None,
                 total=F.col("total") if ranked else None, type_label=label)
    if style == "plain":
        color = F.col("band")
    else:
        color = F.col("color")
    shape = ownership_shape(F.col("school_type")) if typed else F.lit("circle")
    big, small = (10, 8) if style == "typed_ranked" else (8, 6) if style == "typed" else (
        (8, 8) if style in ("ranked", "plain") else (6, 6))
    radius = F.when(shape == "diamond", F.lit(big)).otherwise(F.lit(small))
    stroke = F.lit("black") if typed else color
    styled = style != "plain"
    null_int, null_double = F.lit(None).cast("int"), F.lit(None).cast("double")
    return rows.select(
        F.lit(style).alias("style"), "school_year", "school_id", "source_file", "row_no",
        (F.col("rank") if ranked else F.lit(None).cast("bigint")).alias("rank"),
        "latitude", "longitude", shape.alias("shape"), radius.alias("radius"),
        stroke.alias("stroke_color"), color.alias("fill_color"),
        (F.lit(0.8) if styled else null_double).alias("fill_opacity"),
        (F.lit(2) if styled else null_int).alias("weight"), text.alias("popup"),
        (F.col("rank").cast("string") if ranked else F.lit(None).cast("string"))
        .alias("rank_label"))


def map_layers(enriched_typed: DataFrame, top_banded: DataFrame) -> DataFrame:
    """Markers of every map style: four styles over the ranked located rows
    (with ownership type) and the plain style over the banded top rows."""
    layers = [style_markers(enriched_typed, s) for s in ("merit", "ranked", "typed",
                                                          "typed_ranked")]
    layers.append(style_markers(top_banded, "plain"))
    out = layers[0]
    for layer in layers[1:]:
        out = out.unionByName(layer)
    return out


# --------------------------------------------------------------------- full run

@dataclass
class FullRun:
    """Everything one full enrichment produces."""

    rows: DataFrame            # located rows with bucket and colour
    processed: DataFrame       # every scored row with its address and coordinates
    addresses: DataFrame       # per school id: address, source
    coords: DataFrame          # per lookup key: latitude, longitude, source
    address_lookup: DataFrame  # grown lookup (school_unit_code, address, added)
    coord_lookup: DataFrame    # grown lookup (lookup_key, latitude, longitude, added)


def _as_is(df: DataFrame, name: str) -> DataFrame:
    return df


def resolve_all(scored: DataFrame, address_lookup: DataFrame, school_pages: DataFrame,
                coord_lookup: DataFrame, gazetteer: DataFrame,
                with_street: bool = False, keep=_as_is) -> FullRun:
    """Resolve addresses per id and coordinates per key for the given scored rows.

    ``keep(df, name)`` may materialise the per-id and per-key answers (for
    example by writing them), so that every output derived from them reads
    them instead of resolving again.
    """
    addresses = keep(L.resolve_addresses(scored, address_lookup, school_pages), "addresses")
    pairs = L.address_pairs(scored, addresses)
    coords = keep(L.resolve_coords(pairs, coord_lookup, gazetteer, with_street), "coords")
    processed = (scored.join(addresses.select("school_id", "address"), "school_id", "inner")
                 .withColumn("lookup_key", lookup_key(F.col("address"), F.col("municipality")))
                 .join(coords.select("lookup_key", "latitude", "longitude"), "lookup_key",
                       "left"))
    return FullRun(rows=L.keep_located(processed), processed=processed, addresses=addresses, coords=coords,
                   address_lookup=L.grown_address_lookup(address_lookup, addresses),
                   coord_lookup=L.grown_coord_lookup(coord_lookup, coords))


def enrich_full(result_rows: DataFrame, address_lookup: DataFrame, school_pages: DataFrame,
                coord_lookup: DataFrame, gazetteer: DataFrame, keep=_as_is) -> FullRun:
    run = resolve_all(scored_rows(result_rows), address_lookup, school_pages, coord_lookup,
                      gazetteer, keep=keep)
    run.rows = bucket_rows(run.rows).select(*FULL_COLUMNS, "school_type", "source_file",
                                            "row_no")
    return run


def top_scored(result_rows: DataFrame, k: int) -> DataFrame:
    """Each year's k best scored rows, chosen before any lookup."""
    return top_k_rows(scored_rows(result_rows), ["school_year"], score_order(), k).drop("position")


def enrich_top_full(top: DataFrame, address_lookup: DataFrame, school_pages: DataFrame,
                    coord_lookup: DataFrame, gazetteer: DataFrame, keep=_as_is) -> FullRun:
    """``top`` holds the rows of :func:`top_scored`."""
    run = resolve_all(top, address_lookup, school_pages, coord_lookup, gazetteer,
                      with_street=True, keep=keep)
    run.rows = run.rows.withColumn("band", threshold_band(F.col("merit_value"))).select(
        *TOP_COLUMNS, "source_file", "row_no")
    return run


def enrich_top_cached(result_rows: DataFrame, address_lookup: DataFrame,
                      coord_lookup: DataFrame, k: int = 100) -> DataFrame:
    top = top_scored(result_rows, k)
    located = L.located_rows(top, address_lookup, coord_lookup)
    return located.withColumn("band", threshold_band(F.col("merit_value"))).select(
        *TOP_COLUMNS, "source_file", "row_no")


UNIT_HISTORY_COLUMNS = ("school_id", "school_year", "school_name", "municipality",
                        "municipality_code", "merit_value", "rank", "group_size",
                        "bucket", "color")


def unit_history(result_rows: DataFrame, address_lookup: DataFrame,
                 coord_lookup: DataFrame) -> DataFrame:
    """One row per unit and school year for a school's own page.

    Each row is the latest loaded version of the unit's result that year, its
    rank among the latest versions of every unit of the same municipality and
    year (best score first, ties by unit id) with the size of that group, and
    the bucket and colour the map draws that same version in.  Bucket and
    colour are null when the lookups do not locate the version.

    The municipal rank runs through the skew-safe ranking, so one large
    municipality is still spread over many tasks.  Copies of a whole row share
    their bucket and colour, so the located side is reduced to one row per
    version map-side before the join, which is hash-partitioned on the same
    keys as that reduction.
    """
    latest = latest_result_per_school(result_rows)
    ranked = rank_rows(latest, ["municipality_code", "school_year"],
                       [F.desc("merit_value"), F.asc("school_id")], total_col="group_size")
    version = ["school_id", "school_year", "source_file", "row_no"]
    # An integer max keeps the reduction a hash aggregate; the colour follows the bucket.
    buckets = (bucket_rows(located_cached(result_rows, address_lookup, coord_lookup))
               .groupBy(*version).agg(F.max("bucket").alias("bucket")))
    joined = ranked.join(buckets, on=version, how="left")
    return joined.withColumn("color", bucket_color(F.col("bucket"))).select(
        *UNIT_HISTORY_COLUMNS)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the cached enrichment queries.

SQL_PALETTE = "[" + ", ".join(f"'{c}'" for c in PALETTE) + "]"

RANKED_CTE = f"""ranked AS (
  SELECT *, CAST(least(floor(
           CASE WHEN hi = lo THEN 0.0 ELSE (merit_value - lo) / (hi - lo) END * 10), 9)
           AS INTEGER) AS bucket,
         CASE WHEN hi = lo THEN 0.0 ELSE (merit_value - lo) / (hi - lo) END AS normalized
  FROM (
    SELECT *, row_number() OVER (PARTITION BY school_year
                                 ORDER BY merit_value DESC, school_id, source_file, row_no)
                AS rank,
           count(*) OVER (PARTITION BY school_year) AS total,
           min(merit_value) OVER (PARTITION BY school_year) AS lo,
           max(merit_value) OVER (PARTITION BY school_year) AS hi
    FROM located)
), colored AS (SELECT *, {SQL_PALETTE}[bucket + 1] AS color FROM ranked)"""

ENRICHED_PREFIX = SCORED_PREFIX + ",\n" + LOCATED_CTE + ",\n" + RANKED_CTE

ENRICH_CACHED_SQL = ENRICHED_PREFIX + """
SELECT school_id, school_name, municipality, address, merit_value, latitude, longitude,
       school_year, bucket, color, rank, total FROM colored"""

ENRICH_CACHED_TYPED_SQL = ENRICHED_PREFIX + """
SELECT school_id, school_name, municipality, address, merit_value, school_type, latitude,
       longitude, school_year, bucket, color, rank, total,
       CASE WHEN school_type = 'Enskild' THEN 'diamond' ELSE 'circle' END AS shape,
       CASE WHEN school_type = 'Enskild' THEN 'Private (Enskild)'
            ELSE 'Municipal (Kommunal)' END AS type_label,
       CASE WHEN school_type = 'Enskild' THEN 10 ELSE 8 END AS radius
FROM colored"""

RANK_BY_SCORE_SQL = ENRICHED_PREFIX + """
SELECT school_year, rank, total, school_id, merit_value, source_file, row_no FROM colored"""

SCORE_BUCKET_SQL = ENRICHED_PREFIX + """
SELECT school_id, source_file, row_no, school_year, normalized, bucket FROM colored"""

BUCKET_COLOR_SQL = ENRICHED_PREFIX + """
SELECT school_id, source_file, row_no, school_year, bucket, color FROM colored"""

BUCKET_HISTOGRAM_SQL = ENRICHED_PREFIX + f""",
grid AS (SELECT school_year, CAST(b AS INTEGER) AS bucket
         FROM (SELECT DISTINCT school_year FROM colored), range(10) r(b)),
counts AS (SELECT school_year, bucket, count(*) AS n FROM colored GROUP BY ALL)
SELECT g.school_year, g.bucket, {SQL_PALETTE}[g.bucket + 1] AS color, coalesce(c.n, 0) AS rows
FROM grid g LEFT JOIN counts c ON g.school_year = c.school_year AND g.bucket = c.bucket"""

LEGEND_BINS_SQL = SCORED_PREFIX + ",\n" + LOCATED_CTE + f""",
extent AS (SELECT school_year, min(merit_value) AS lo, max(merit_value) AS hi
           FROM located GROUP BY school_year),
bins AS (SELECT school_year, CAST(b AS INTEGER) AS bin,
                lo + (hi - lo) * (b / 10) AS range_start,
                lo + (hi - lo) * ((b + 1) / 10) AS range_end
         FROM extent, range(10) r(b))
SELECT school_year, bin, range_start, range_end,
       printf('%.0f', range_start) || ' - ' || printf('%.0f', range_end) AS label,
       {SQL_PALETTE}[bin + 1] AS color
FROM bins"""

SCORE_EXTENT_SQL = SCORED_PREFIX + ",\n" + LOCATED_CTE + """
SELECT s.school_year, s.scored_min, s.scored_max, l.located_min, l.located_max
FROM (SELECT school_year, min(merit_value) AS scored_min, max(merit_value) AS scored_max
      FROM scored GROUP BY school_year) s
LEFT JOIN (SELECT school_year, min(merit_value) AS located_min, max(merit_value) AS located_max
           FROM located GROUP BY school_year) l ON s.school_year = l.school_year"""

MEAN_SCORE_SQL = SCORED_PREFIX + ",\n" + LOCATED_CTE + """
SELECT school_year, count(*) AS located, avg(merit_value) AS mean_merit
FROM located GROUP BY school_year"""

OWNERSHIP_COUNTS_SQL = SCORED_PREFIX + ",\n" + LOCATED_CTE + """
SELECT school_year,
       count(*) FILTER (WHERE school_type = 'Enskild') AS enskild,
       count(*) FILTER (WHERE school_type = 'Kommunal') AS kommunal,
       count(*) FILTER (WHERE school_type IS DISTINCT FROM 'Enskild'
                          AND school_type IS DISTINCT FROM 'Kommunal') AS other
FROM located GROUP BY school_year"""

SQL_ESCAPED = ("replace(replace(replace(coalesce({c}, 'nan'), '&', '&amp;'), '<', '&lt;'), "
               "'>', '&gt;')")

POPUP_SQL = ("'<b>#' || rank || ' - ' || " + SQL_ESCAPED.format(c="school_name")
             + " || '</b><br>Merit: ' || printf('%.1f', merit_value) || '/340<br>Rank: ' || rank"
             + " || ' of ' || total || ' in Sweden<br>Municipality: ' || "
             + SQL_ESCAPED.format(c="municipality") + " || '<br>Address: ' || "
             + SQL_ESCAPED.format(c="address"))

POPUP_TEXT_SQL = ENRICHED_PREFIX + f"""
SELECT school_id, school_year, rank, {POPUP_SQL} AS popup FROM colored"""

MARKER_LAYER_SQL = ENRICHED_PREFIX + f"""
SELECT school_year, rank, latitude, longitude, 8 AS radius, color AS stroke_color,
       color AS fill_color, CAST(0.8 AS DOUBLE) AS fill_opacity, 2 AS weight, {POPUP_SQL} AS popup,
       CAST(rank AS VARCHAR) AS rank_label
FROM colored"""

COLOCATED_SCHOOLS_SQL = SCORED_PREFIX + ",\n" + LOCATED_CTE + """
SELECT latitude, longitude, count(DISTINCT school_id) AS units,
       list_sort(list(DISTINCT school_id)) AS school_ids
FROM located GROUP BY latitude, longitude HAVING count(DISTINCT school_id) >= 2"""

MUNICIPALITY_COVERAGE_SQL = SCORED_PREFIX + ",\n" + LOCATED_CTE + """,
with_address AS (
  SELECT s.municipality FROM scored s JOIN address_lookup a ON s.school_id = a.school_unit_code
  WHERE a.address IS NOT NULL AND a.address <> ''),
base AS (SELECT municipality, count(*) AS scored_rows, count(DISTINCT school_id) AS units
         FROM scored GROUP BY municipality),
wa AS (SELECT municipality, count(*) AS n FROM with_address GROUP BY municipality),
lo AS (SELECT municipality, count(*) AS n FROM located GROUP BY municipality)
SELECT b.municipality, b.scored_rows, b.units, coalesce(wa.n, 0) AS with_address,
       coalesce(lo.n, 0) AS located, coalesce(lo.n, 0) * 100.0 / b.scored_rows AS located_pct
FROM base b
LEFT JOIN wa ON b.municipality IS NOT DISTINCT FROM wa.municipality
LEFT JOIN lo ON b.municipality IS NOT DISTINCT FROM lo.municipality"""

WRITE_ENRICHED_CSV_SQL = SCORED_PREFIX + ",\n" + LOCATED_CTE + """
SELECT school_id, school_name, municipality, address, merit_value, latitude, longitude
FROM located WHERE school_year = (SELECT max(school_year) FROM result_rows)"""

ENRICH_TOP_CACHED_SQL = SCORED_PREFIX + """,
top AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY school_year
                               ORDER BY merit_value DESC, school_id, source_file, row_no) AS pos
  FROM scored) WHERE pos <= 100),
located AS (
  SELECT t.*, a.address, c.latitude, c.longitude FROM top t
  JOIN address_lookup a ON t.school_id = a.school_unit_code
  JOIN coord_lookup c ON c.lookup_key = a.address || '|' || coalesce(t.municipality, 'nan')
  WHERE a.address IS NOT NULL AND a.address <> '' AND c.latitude IS NOT NULL)
SELECT school_id, school_name, municipality, address, merit_value, latitude, longitude,
       school_year, CASE WHEN merit_value >= 250 THEN 'green' WHEN merit_value >= 200
       THEN 'orange' ELSE 'red' END AS band
FROM located"""



def _sql_popup(style: str) -> str:
    esc = {c: SQL_ESCAPED.format(c=c) for c in ("school_name", "municipality", "address")}
    if style == "plain":
        return (f"{esc['school_name']} || '<br>Merit: ' || CAST(merit_value AS VARCHAR) || "
                f"'<br>' || {esc['address']}")
    ranked = style in ("ranked", "typed_ranked")
    head = ("'<b>#' || rank || ' - ' || " if ranked else "'<b>' || ") + esc["school_name"] + \
        " || '</b>'"
    parts = [head]
    if style in ("typed", "typed_ranked"):
        parts.append("'<br>Type: ' || CASE WHEN school_type = 'Enskild' THEN 'Private (Enskild)' "
                     "ELSE 'Municipal (Kommunal)' END")
    parts.append("'<br>Merit: ' || printf('%.1f', merit_value) || '/340'")
    if ranked:
        parts.append("'<br>Rank: ' || rank || ' of ' || total || ' in Sweden'")
    parts.append(f"'<br>Municipality: ' || {esc['municipality']} || '<br>Address: ' || "
                 f"{esc['address']}")
    return " || ".join(parts)


def _sql_layer(style: str) -> str:
    typed = style in ("typed", "typed_ranked")
    ranked = style in ("ranked", "typed_ranked")
    big, small = {"merit": (6, 6), "ranked": (8, 8), "typed": (8, 6),
                  "typed_ranked": (10, 8), "plain": (8, 8)}[style]
    shape = "CASE WHEN school_type = 'Enskild' THEN 'diamond' ELSE 'circle' END" if typed \
        else "'circle'"
    color = "band" if style == "plain" else "color"
    source = "top_located" if style == "plain" else "colored"
    return f"""SELECT '{style}' AS style, school_year, school_id, source_file, row_no,
       {'rank' if ranked else 'CAST(NULL AS BIGINT)'} AS rank, latitude, longitude,
       {shape} AS shape, CASE WHEN {shape} = 'diamond' THEN {big} ELSE {small} END AS radius,
       {"'black'" if typed else color} AS stroke_color, {color} AS fill_color,
       {'CAST(NULL AS DOUBLE)' if style == 'plain' else 'CAST(0.8 AS DOUBLE)'} AS fill_opacity,
       {'CAST(NULL AS INTEGER)' if style == 'plain' else '2'} AS weight,
       {_sql_popup(style)} AS popup,
       {'CAST(rank AS VARCHAR)' if ranked else 'CAST(NULL AS VARCHAR)'} AS rank_label
FROM {source}"""


MAP_LAYERS_SQL = ENRICHED_PREFIX + """,
top AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY school_year
                               ORDER BY merit_value DESC, school_id, source_file, row_no) AS pos
  FROM scored) WHERE pos <= 100),
top_located AS (
  SELECT t.*, a.address, c.latitude, c.longitude,
         CASE WHEN t.merit_value >= 250 THEN 'green' WHEN t.merit_value >= 200 THEN 'orange'
              ELSE 'red' END AS band
  FROM top t
  JOIN address_lookup a ON t.school_id = a.school_unit_code
  JOIN coord_lookup c ON c.lookup_key = a.address || '|' || coalesce(t.municipality, 'nan')
  WHERE a.address IS NOT NULL AND a.address <> '' AND c.latitude IS NOT NULL)
""" + "\nUNION ALL\n".join(_sql_layer(s) for s in ("merit", "ranked", "typed", "typed_ranked",
                                                   "plain"))

UNIT_HISTORY_SQL = ENRICHED_PREFIX + ",\n" + LATEST_CTE + """,
versions AS (SELECT DISTINCT school_id, school_year, source_file, row_no, bucket, color
             FROM colored)
SELECT l.school_id, l.school_year, l.school_name, l.municipality, l.municipality_code,
       l.merit_value,
       row_number() OVER (PARTITION BY l.municipality_code, l.school_year
                          ORDER BY l.merit_value DESC, l.school_id) AS rank,
       count(*) OVER (PARTITION BY l.municipality_code, l.school_year) AS group_size,
       v.bucket, v.color
FROM latest l LEFT JOIN versions v
  ON l.school_id = v.school_id AND l.school_year = v.school_year
 AND l.source_file = v.source_file AND l.row_no = v.row_no"""
