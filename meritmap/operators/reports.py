"""Counts and coverage reports over scored, located and resolved rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritmap.functions.keys import lookup_key
from meritmap.operators.ingest import SCORED_PREFIX
from meritmap.functions.style import MUNICIPAL_TYPE, PRIVATE_TYPE, ownership_label, ownership_shape


def lookup_coverage(address_lookup: DataFrame, coord_lookup: DataFrame) -> DataFrame:
    """Exactly one row: address entries with failures, coordinate entries without.

    Both lookups are tagged and counted in one aggregate over their union.
    """
    tagged = (address_lookup.select(F.lit("a").alias("_t"), F.col("address").isNull().alias("_f"))
              .unionByName(coord_lookup.select(F.lit("c").alias("_t"),
                                               F.col("latitude").isNull().alias("_f"))))
    a, c = F.col("_t") == "a", F.col("_t") == "c"
    return tagged.agg(F.count_if(a).alias("address_entries"),
                      F.count_if(a & F.col("_f")).alias("address_failures"),
                      F.count_if(c & ~F.col("_f")).alias("coord_entries"),
                      F.count_if(c & F.col("_f")).alias("coord_failures"))


def score_extent(scored: DataFrame, located: DataFrame) -> DataFrame:
    s = scored.groupBy("school_year").agg(F.min("merit_value").alias("scored_min"),
                                          F.max("merit_value").alias("scored_max"))
    loc = located.groupBy("school_year").agg(F.min("merit_value").alias("located_min"),
                                             F.max("merit_value").alias("located_max"))
    return s.join(loc, "school_year", "left")


def mean_score(located: DataFrame) -> DataFrame:
    return located.groupBy("school_year").agg(F.count(F.lit(1)).alias("located"),
                                              F.avg("merit_value").alias("mean_merit"))


def ownership_counts(typed_located: DataFrame) -> DataFrame:
    t = F.col("school_type")
    counts = typed_located.groupBy("school_year").agg(
        F.count_if(t.eqNullSafe(PRIVATE_TYPE)).alias("enskild"),
        F.count_if(t.eqNullSafe(MUNICIPAL_TYPE)).alias("kommunal"),
        F.count(F.lit(1)).alias("_all"))
    return counts.select("school_year", "enskild", "kommunal",
                         (F.col("_all") - F.col("enskild") - F.col("kommunal")).alias("other"))


def ownership_style(scored: DataFrame) -> DataFrame:
    counts = scored.groupBy("school_type").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("school_type", ownership_shape(F.col("school_type")).alias("shape"),
                         ownership_label(F.col("school_type")).alias("type_label"), "rows")


def flag_cache_hits(scored: DataFrame, address_lookup: DataFrame) -> DataFrame:
    """A row is a hit when its id was cached before the run or met earlier in it.

    The first row of each id in processing order is found with a grouped
    minimum (reduced map-side), not a window, so a repeated id costs nothing
    extra; a row is then a hit unless it is that first row of an uncached id.
    """
    order_key = F.struct((-F.col("merit_value")).alias("m"), F.col("source_file"),
                         F.col("row_no"))
    first = scored.groupBy("school_id").agg(F.min(order_key).alias("_first"))
    cached = address_lookup.select(F.col("school_unit_code").alias("school_id"),
                                   F.lit(True).alias("_cached"))
    # One row of facts for each id, then a single join that Spark can split on a hot id.
    facts = first.join(cached, "school_id", "left")
    rows = scored.withColumn("_key", order_key).join(facts, "school_id", "inner")
    hit = F.coalesce(F.col("_cached"), F.lit(False)) | (F.col("_key") != F.col("_first"))
    later = rows.where(hit).select("school_id", "source_file", "row_no", F.lit(True).alias("hit"))
    # Exact copies of an uncached id's first row: the first copy is the miss,
    # the others were met earlier in the run.  Copies are counted, and listed
    # again in blocks so that no array grows with their number.
    firsts = (rows.where(~hit).groupBy("school_id", "source_file", "row_no")
              .agg(F.count(F.lit(1)).alias("_copies"))
              .withColumn("_from", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(10_000))))
              .withColumn("_i", F.explode(F.sequence(
                  F.col("_from"), F.least(F.col("_from") + 9_999, F.col("_copies") - 1)))))
    return later.unionByName(
        firsts.select("school_id", "source_file", "row_no", (F.col("_i") > 0).alias("hit")))


def enrichment_report(processed_rows: DataFrame, mapped_rows: DataFrame,
                      hits: DataFrame, addresses: DataFrame) -> DataFrame:
    """One summary row of a full run.

    ``processed_rows`` are the scored rows, ``mapped_rows`` the located output,
    ``hits`` the flag_cache_hits rows and ``addresses`` the per-id answers.
    """
    # Each source contributes tagged flags; one aggregate counts them all.
    failed = (processed_rows.select("school_id")
              .join(addresses.select("school_id", "address"), "school_id", "left")
              .select(F.lit("p").alias("_t"),
                      (F.col("address").isNull() | (F.col("address") == "")).alias("_f")))
    tagged = (failed
              .unionByName(mapped_rows.select(F.lit("m").alias("_t"), F.lit(False).alias("_f")))
              .unionByName(hits.select(F.lit("h").alias("_t"), F.col("hit").alias("_f"))))
    t = F.col("_t")
    out = tagged.agg(F.count_if(t == "p").alias("processed"),
                     F.count_if(t == "m").alias("mapped"),
                     F.count_if((t == "h") & F.col("_f")).alias("cache_hits"),
                     F.count_if((t == "p") & F.col("_f")).alias("failed_addresses"))
    pct = F.when(F.col("processed") > 0, F.col("mapped") * 100.0 / F.col("processed"))
    return out.select("processed", "mapped", pct.alias("success_pct"), "cache_hits",
                      "failed_addresses",
                      (F.col("processed") - F.col("mapped")).alias("failed_geocodes"))


def municipality_coverage(scored: DataFrame, with_address: DataFrame,
                          located: DataFrame) -> DataFrame:
    """Per exact municipality text: scored rows, distinct units, addressed and located rows."""
    base = scored.groupBy("municipality").agg(F.count(F.lit(1)).alias("scored_rows"),
                                              F.count_distinct("school_id").alias("units"))
    addr = with_address.groupBy(F.col("municipality").alias("_ma")).agg(
        F.count(F.lit(1)).alias("with_address"))
    loc = located.groupBy(F.col("municipality").alias("_ml")).agg(
        F.count(F.lit(1)).alias("located"))
    # Null is one municipality group, so the joins match keys null-safely.
    out = base.join(addr, base["municipality"].eqNullSafe(addr["_ma"]), "left")
    out = out.join(loc, out["municipality"].eqNullSafe(loc["_ml"]), "left")
    with_addr = F.coalesce(F.col("with_address"), F.lit(0)).cast("bigint")
    located_n = F.coalesce(F.col("located"), F.lit(0)).cast("bigint")
    return out.select("municipality", "scored_rows", "units", with_addr.alias("with_address"),
                      located_n.alias("located"),
                      (located_n * 100.0 / F.col("scored_rows")).alias("located_pct"))


def geocode_level_mix(pairs: DataFrame, matches: DataFrame) -> DataFrame:
    """Geocoded keys per (municipality, level); a null level counts failures."""
    keyed = pairs.select("lookup_key", "municipality").distinct().join(
        matches.select("lookup_key", "level"), "lookup_key", "inner")
    return keyed.groupBy("municipality", "level").agg(F.count(F.lit(1)).alias("keys"))


def lookup_conflicts(address_lookup: DataFrame, dump_addresses: DataFrame) -> DataFrame:
    t = address_lookup.select("school_unit_code", F.col("address").alias("table_address"))
    d = dump_addresses.select("school_unit_code", F.col("address").alias("dump_address"))
    return (t.join(d, "school_unit_code", "inner")
            .where(~F.col("table_address").eqNullSafe(F.col("dump_address"))))


def lookup_key_collisions(scored: DataFrame, address_lookup: DataFrame) -> DataFrame:
    """Lookup keys reached by two or more distinct (address, municipality) pairs.

    Pairs are deduplicated with a null-aware distinct first, so null, '' and
    'None' stay three different pairs.
    """
    pairs = (scored.join(address_lookup.select(F.col("school_unit_code").alias("school_id"),
                                               "address"), "school_id", "inner")
             .select("address", "municipality").distinct())
    keyed = pairs.withColumn("lookup_key", lookup_key(F.col("address"), F.col("municipality")))
    return (keyed.groupBy("lookup_key").agg(F.count(F.lit(1)).alias("pairs"))
            .where(F.col("pairs") >= 2))


def address_drift(address_lookup: DataFrame, latest_ok: DataFrame) -> DataFrame:
    """Cached addresses that differ from the latest successful page's address.

    ``latest_ok`` holds per unit the latest status-200 fetch with its address.
    """
    cached = address_lookup.where(F.col("address").isNotNull() & (F.col("address") != ""))
    joined = cached.select("school_unit_code", F.col("address").alias("cached_address")).join(
        latest_ok.select("school_unit_code", F.col("address").alias("page_address"),
                         "fetched_at"), "school_unit_code", "inner")
    return joined.where(F.col("page_address").isNotNull() & (F.col("page_address") != "")
                        & (F.col("page_address") != F.col("cached_address")))


def geocode_worklist(pairs: DataFrame, coord_lookup: DataFrame,
                     counts: DataFrame) -> DataFrame:
    """Keys that the coordinate lookup does not hold, with their candidate count."""
    pending = pairs.select("lookup_key").distinct().join(
        coord_lookup.select("lookup_key"), "lookup_key", "left_anti")
    return pending.join(counts, "lookup_key", "inner")


def geocode_cost_estimate(worklist: DataFrame, matches: DataFrame,
                          price_per_1000: float = 5.0) -> DataFrame:
    """Requests a geocoding service would take for the pending keys, and the cost."""
    joined = worklist.join(matches.select("lookup_key", "level"), "lookup_key", "left")
    used = F.coalesce(F.col("level"), F.col("candidates"))
    agg = joined.agg(F.count(F.lit(1)).alias("keys"),
                     F.coalesce(F.sum("candidates"), F.lit(0)).cast("bigint").alias("max_requests"),
                     F.coalesce(F.sum(used), F.lit(0)).cast("bigint").alias("requests"))
    return agg.withColumn("cost", F.col("requests") / 1000.0 * F.lit(float(price_per_1000)))


def colocated_schools(located: DataFrame) -> DataFrame:
    """Exact positions held by two or more distinct units, with the sorted ids.

    Distinct (position, id) rows are formed first, so copies and repeated rows
    of a unit are removed by a balanced shuffle before the per-position list.
    """
    units = located.select("latitude", "longitude", "school_id").distinct()
    grouped = units.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("units"), F.array_sort(F.collect_list("school_id"))
        .alias("school_ids"))
    return grouped.where(F.col("units") >= 2)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports.

LOOKUP_COVERAGE_SQL = """
SELECT (SELECT count(*) FROM address_lookup) AS address_entries,
       (SELECT count(*) FROM address_lookup WHERE address IS NULL) AS address_failures,
       (SELECT count(*) FROM coord_lookup WHERE latitude IS NOT NULL) AS coord_entries,
       (SELECT count(*) FROM coord_lookup WHERE latitude IS NULL) AS coord_failures"""

FLAG_CACHE_HITS_SQL = SCORED_PREFIX + """
SELECT s.school_id, s.source_file, s.row_no,
       (s.school_id IN (SELECT school_unit_code FROM address_lookup))
       OR row_number() OVER (PARTITION BY s.school_id
                             ORDER BY s.merit_value DESC, s.source_file, s.row_no) > 1 AS hit
FROM scored s"""

LOOKUP_KEY_COLLISIONS_SQL = SCORED_PREFIX + """
SELECT coalesce(nullif(address, ''), 'None') || '|' || coalesce(municipality, 'nan')
         AS lookup_key, count(*) AS pairs
FROM (SELECT DISTINCT a.address, s.municipality FROM scored s
      JOIN address_lookup a ON s.school_id = a.school_unit_code)
GROUP BY 1 HAVING count(*) >= 2"""


def unlocated_schools(scored: DataFrame, address_lookup: DataFrame,
                      coord_lookup: DataFrame) -> DataFrame:
    """Scored units the cached map misses, per (school_id, municipality), with the reason.

    Reasons, in the order the lookups are consulted: 'no_address_entry' (the
    id is not in the address lookup), 'address_failure' (a remembered null or
    empty address), 'no_coord_entry' (the key is not in the coordinate
    lookup), 'coord_failure' (remembered null coordinates).  ``rows`` counts
    the scored rows concerned, so the gaps that hide most rows come first.
    """
    units = scored.groupBy("school_id", "municipality").agg(F.count(F.lit(1)).alias("rows"))
    cached = address_lookup.select(F.col("school_unit_code").alias("school_id"), "address",
                                   F.lit(True).alias("_known"))
    coords = coord_lookup.select("lookup_key", F.col("latitude").alias("_lat"),
                                 F.lit(True).alias("_has_key"))
    keyed = (units.join(cached, "school_id", "left")
             .withColumn("lookup_key", F.when(
                 F.col("address").isNotNull() & (F.col("address") != ""),
                 lookup_key(F.col("address"), F.col("municipality"))))
             .join(coords, "lookup_key", "left"))
    reason = (F.when(F.col("_known").isNull(), F.lit("no_address_entry"))
              .when(F.col("lookup_key").isNull(), F.lit("address_failure"))
              .when(F.col("_has_key").isNull(), F.lit("no_coord_entry"))
              .when(F.col("_lat").isNull(), F.lit("coord_failure")))
    return (keyed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("school_id", "municipality", "address", "lookup_key", "reason", "rows"))


UNLOCATED_SCHOOLS_SQL = SCORED_PREFIX + """,
units AS (SELECT school_id, municipality, count(*) AS rows FROM scored GROUP BY ALL),
keyed AS (
  SELECT u.*, a.school_unit_code IS NOT NULL AS known, a.address,
         CASE WHEN a.address <> '' THEN a.address || '|' || coalesce(u.municipality, 'nan')
         END AS lookup_key
  FROM units u LEFT JOIN address_lookup a ON u.school_id = a.school_unit_code),
judged AS (
  SELECT k.*, CASE WHEN NOT k.known THEN 'no_address_entry'
                   WHEN k.lookup_key IS NULL THEN 'address_failure'
                   WHEN c.lookup_key IS NULL THEN 'no_coord_entry'
                   WHEN c.latitude IS NULL THEN 'coord_failure' END AS reason
  FROM keyed k LEFT JOIN coord_lookup c ON k.lookup_key = c.lookup_key)
SELECT school_id, municipality, address, lookup_key, reason, rows FROM judged
WHERE reason IS NOT NULL"""
