"""Remembered lookups, read-through resolution and the gazetteer cascade.

A lookup row has three states that a plain left join cannot tell apart:
absent (resolve it), present with a value (reuse it) and present with null
(a remembered failure, never retried).  Every lookup join therefore carries
a ``known`` flag from the lookup side.

Resolution works on distinct keys, never on rows: the distinct school ids of
the scored rows and the distinct (address, municipality) pairs.  The per-key
answers are joined back to the rows afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritmap.functions.keys import geocode_candidates, has_text, lookup_key
from meritmap.functions.text import extract_address, with_page_text
from meritmap.operators.ingest import SCORED_PREFIX, SQL_WHITE
from meritmap.session import checkpoint_root

# Ids of fetches that are sent to every task, at most: 8 bytes each, and as much again for their table.
SENT_FETCHES = 2_000_000


# ---------------------------------------------------------------- address side

def cached_addresses(address_lookup: DataFrame) -> DataFrame:
    """The address lookup keyed by ``school_id``, with ``known`` = true."""
    return address_lookup.select(F.col("school_unit_code").alias("school_id"), "address",
                                 F.lit(True).alias("known"))


def join_cached_address(scored: DataFrame, address_lookup: DataFrame) -> DataFrame:
    """Scored rows whose id has a non-null, non-empty cached address (inner join)."""
    usable = (address_lookup.where(has_text(F.col("address")))
              .select(F.col("school_unit_code").alias("school_id"), "address"))
    return scored.join(usable, "school_id", "inner")


def shown_address(address, municipality):
    """The address to show: the municipality when the address is null or empty."""
    return F.coalesce(F.nullif(address, F.lit("")), municipality)


def keep_located(processed: DataFrame) -> DataFrame:
    """Rows that have coordinates, showing the municipality for a missing address."""
    return (processed.where(F.col("latitude").isNotNull())
            .withColumn("address", shown_address(F.col("address"), F.col("municipality"))))


def display_address(scored: DataFrame, address_lookup: DataFrame) -> DataFrame:
    """Rows whose id is cached, showing the municipality for a missing address."""
    joined = scored.join(cached_addresses(address_lookup), "school_id", "inner")
    return joined.select(
        "school_id", "source_file", "row_no",
        shown_address(F.col("address"), F.col("municipality")).alias("address_shown"))


def key_rows(scored: DataFrame, address_lookup: DataFrame) -> DataFrame:
    """Rows whose id is cached (any value), with their coordinate lookup key."""
    joined = scored.join(cached_addresses(address_lookup), "school_id", "inner")
    return joined.select("school_id", "source_file", "row_no",
                         lookup_key(F.col("address"), F.col("municipality")).alias("lookup_key"))


def join_cached_coords(with_address: DataFrame, coord_lookup: DataFrame) -> DataFrame:
    """Rows whose address|municipality key has remembered, non-null coordinates."""
    coords = coord_lookup.where(F.col("latitude").isNotNull()).select(
        "lookup_key", "latitude", "longitude")
    keyed = with_address.withColumn("lookup_key",
                                    lookup_key(F.col("address"), F.col("municipality")))
    return keyed.join(coords, "lookup_key", "inner")


def located_rows(scored: DataFrame, address_lookup: DataFrame,
                 coord_lookup: DataFrame) -> DataFrame:
    """Scored rows that both lookups already locate (repeats stay)."""
    return join_cached_coords(join_cached_address(scored, address_lookup), coord_lookup)


def lookup_misses(scored: DataFrame, address_lookup: DataFrame) -> DataFrame:
    """Distinct school ids with no address lookup row (a null answer is not a miss)."""
    ids = scored.select("school_id").distinct()
    known = address_lookup.select(F.col("school_unit_code").alias("school_id"))
    return ids.join(known, "school_id", "left_anti")


def merge_lookup(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Old entries unchanged (added false) plus new keys absent from old (added true).

    ``new`` must be unique by key.  Merging the result with the same ``new``
    again adds nothing, so the step is idempotent.
    """
    fresh = new.join(old.select(key), key, "left_anti")
    return (old.withColumn("added", F.lit(False))
            .unionByName(fresh.select(*old.columns).withColumn("added", F.lit(True))))


# ------------------------------------------------------------------- page side

def accept_pages(school_pages: DataFrame) -> DataFrame:
    body = F.when(F.col("status") == 200, F.col("html"))
    return school_pages.select("fetch_id", "school_unit_code", "fetched_at",
                               body.alias("body"), body.isNull().alias("failed"))


def text_pages(school_pages: DataFrame) -> DataFrame:
    """Successful fetches with their visible text."""
    ok = school_pages.where((F.col("status") == 200) & F.col("html").isNotNull())
    return with_page_text(ok.select("fetch_id", "school_unit_code", "html"), "html",
                          "text").drop("html")


def page_addresses(school_pages: DataFrame) -> DataFrame:
    """Every fetch with the address its page gives (null unless status 200), in one pass."""
    pages = school_pages.select("fetch_id", "school_unit_code", "fetched_at", "status", "html")
    return with_page_address(pages).select("fetch_id", "school_unit_code", "fetched_at",
                                           "status", "address")


def latest_fetches(school_pages: DataFrame, units: DataFrame | None = None) -> DataFrame:
    """Which fetch of each unit is the latest (latest fetched_at, then highest fetch_id).

    With ``units`` (school_unit_code), only theirs.  Reads no pages.  A grouped max_by
    reduces the fetches of a unit map-side, so a unit fetched again and again is
    not funnelled through one task.  Adds ``fetches`` (all fetches of the unit).
    """
    checkpoint_root(school_pages.sparkSession)
    fetches = school_pages.select("school_unit_code", "fetch_id", "fetched_at", "status")
    if units is not None:
        fetches = fetches.join(units.select("school_unit_code"), "school_unit_code", "left_semi")
    latest = fetches.groupBy("school_unit_code").agg(
        F.max_by(F.struct("fetch_id", "fetched_at", "status"), F.struct("fetched_at", "fetch_id")).alias("f"),
        F.count(F.lit(1)).alias("fetches"))
    return latest.select("school_unit_code", "f.*", "fetches").checkpoint(eager=True)


def pages_of(school_pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """The pages of the given fetches (fetch_id), whole rows.

    The ids are counted first.  Up to ``SENT_FETCHES`` go to every task, which then
    picks the pages while reading them, so that none is shuffled.
    """
    ids = fetches.select("fetch_id")
    return school_pages.join(F.broadcast(ids) if ids.count() <= SENT_FETCHES else ids, "fetch_id", "left_semi")


def latest_fetch(school_pages: DataFrame, units: DataFrame | None = None) -> DataFrame:
    """Each unit's latest fetch with the address on its page; only these pages' texts are read.

    With ``units`` (school_unit_code), only theirs.  The address is null unless the fetch
    succeeded.  Adds ``fetches`` (all fetches of the unit).
    """
    latest = latest_fetches(school_pages, units)
    pages = pages_of(school_pages, latest.where("status = 200"))
    found = page_addresses(pages).select("fetch_id", "address")
    return latest.join(found, "fetch_id", "left").select(
        "school_unit_code", "fetch_id", "fetched_at", "status", "address", "fetches")


def with_page_address(fetches: DataFrame) -> DataFrame:
    """Add ``address`` extracted from ``html`` for status-200 rows; null otherwise.

    Only the rows passed in are extracted, and only those with a page.
    """
    ok = (F.col("status") == 200) & F.col("html").isNotNull()
    with_text = with_page_text(fetches.withColumn("_html", F.when(ok, F.col("html"))),
                               "_html", "_text")
    return (with_text.withColumn("address", extract_address(F.col("_text")))
            .drop("html", "_html", "_text"))


def latest_page_per_school(school_pages: DataFrame) -> DataFrame:
    latest = latest_fetch(school_pages)
    return latest.select("school_unit_code", "fetch_id", "fetched_at", "status", "fetches",
                         "address")


def page_answers(school_pages: DataFrame, units: DataFrame | None = None) -> DataFrame:
    """One answer per fetched unit from its latest fetch: (school_id, address).

    With ``units`` (school_unit_code), only theirs.
    """
    latest = latest_fetch(school_pages, units)
    return latest.select(F.col("school_unit_code").alias("school_id"), "address")


def resolve_addresses(scored: DataFrame, address_lookup: DataFrame,
                      school_pages: DataFrame) -> DataFrame:
    """An address per distinct scored school id, with where it came from.

    'cache' when the lookup has the id (null included), else 'page' from the
    latest fetch when there is one, else 'unfetched' with a null address.  Only the
    latest pages of ids that the lookup lacks are read.
    """
    ids = scored.select("school_id").distinct()
    cached = cached_addresses(address_lookup)
    todo = ids.join(cached.select("school_id"), "school_id", "left_anti")
    fetched = page_answers(school_pages, todo.withColumnRenamed("school_id", "school_unit_code")).withColumn(
        "fetched", F.lit(True))
    out = (ids.join(cached, "school_id", "left")
           .join(fetched.withColumnRenamed("address", "page_address"), "school_id", "left"))
    source = (F.when(F.col("known"), F.lit("cache"))
              .when(F.col("fetched"), F.lit("page"))
              .otherwise(F.lit("unfetched")))
    address = F.when(F.col("known"), F.col("address")).otherwise(F.col("page_address"))
    return out.select("school_id", address.alias("address"), source.alias("source"))


def grown_address_lookup(address_lookup: DataFrame, resolved: DataFrame) -> DataFrame:
    """The address lookup plus every 'page' answer, failures included."""
    new = resolved.where(F.col("source") == "page").select(
        F.col("school_id").alias("school_unit_code"), "address")
    return merge_lookup(address_lookup.select("school_unit_code", "address"), new,
                        "school_unit_code")


# ------------------------------------------------------------ coordinate side

def address_pairs(scored: DataFrame, addresses: DataFrame) -> DataFrame:
    """Distinct (address, municipality) pairs of the rows, with their lookup key."""
    pairs = (scored.join(addresses.select("school_id", "address"), "school_id", "inner")
             .select("address", "municipality").distinct())
    return pairs.withColumn("lookup_key", lookup_key(F.col("address"), F.col("municipality")))


def candidate_rows(pairs: DataFrame, with_street: bool = False) -> DataFrame:
    """One row per (pair, candidate query), numbered from 1."""
    cands = pairs.select(
        "lookup_key", "address", "municipality",
        F.explode(geocode_candidates(F.col("address"), F.col("municipality"),
                                     with_street)).alias("c"))
    return cands.select("lookup_key", "address", "municipality", "c.priority", "c.query")


def first_match_geocode(pairs: DataFrame, gazetteer: DataFrame,
                        with_street: bool = False) -> DataFrame:
    """Per lookup key, the first candidate present in the gazetteer.

    All candidates (at most four per pair) are joined to the gazetteer at once
    and the lowest matching priority wins, which equals stopping at the first
    hit.  Keys without any match keep one row with null level and coordinates.
    Pairs that share a key (a real address 'None', or '' against null) share
    the best answer among them.
    """
    cands = candidate_rows(pairs, with_street)
    matched = cands.join(gazetteer.select("query", "latitude", "longitude"), "query", "inner")
    best = matched.groupBy("lookup_key").agg(
        F.min(F.struct(F.col("priority").alias("level"), "latitude", "longitude")).alias("m"))
    keys = pairs.select("lookup_key").distinct()
    return (keys.join(best, "lookup_key", "left")
            .select("lookup_key", F.col("m.level").cast("int").alias("level"),
                    F.col("m.latitude").alias("latitude"),
                    F.col("m.longitude").alias("longitude")))


def candidate_counts(pairs: DataFrame, with_street: bool = False) -> DataFrame:
    """Per lookup key, how many candidate queries its pair may take (max over pairs)."""
    counted = pairs.select("lookup_key", F.size(geocode_candidates(
        F.col("address"), F.col("municipality"), with_street)).alias("candidates"))
    return counted.groupBy("lookup_key").agg(F.max("candidates").cast("int").alias("candidates"))


def resolve_coords(pairs: DataFrame, coord_lookup: DataFrame, gazetteer: DataFrame,
                   with_street: bool = False) -> DataFrame:
    """Coordinates per lookup key: the cached answer (null included), else the cascade."""
    keys = pairs.select("lookup_key").distinct()
    cached = coord_lookup.select("lookup_key", "latitude", "longitude",
                                 F.lit(True).alias("known"))
    todo_pairs = pairs.join(cached.select("lookup_key"), "lookup_key", "left_anti")
    found = first_match_geocode(todo_pairs, gazetteer, with_street)
    from_cache = keys.join(cached, "lookup_key", "inner").select(
        "lookup_key", "latitude", "longitude", F.lit("cache").alias("source"))
    from_gazetteer = found.select("lookup_key", "latitude", "longitude",
                                  F.lit("gazetteer").alias("source"))
    return from_cache.unionByName(from_gazetteer)


def grown_coord_lookup(coord_lookup: DataFrame, resolved: DataFrame) -> DataFrame:
    """The coordinate lookup plus every gazetteer answer, failures included."""
    new = resolved.where(F.col("source") == "gazetteer").select(
        "lookup_key", "latitude", "longitude")
    return merge_lookup(coord_lookup.select("lookup_key", "latitude", "longitude"), new,
                        "lookup_key")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the lookup queries.


SQL_KEY = ("coalesce(nullif(address, ''), 'None') || '|' || coalesce(municipality, 'nan')")

JOIN_CACHED_ADDRESS_SQL = SCORED_PREFIX + """
SELECT s.school_id, s.municipality, s.merit_value, s.school_year, s.source_file, s.row_no,
       a.address
FROM scored s JOIN address_lookup a ON s.school_id = a.school_unit_code
WHERE a.address IS NOT NULL AND a.address <> ''"""

LOCATED_CTE = """located AS (
  SELECT s.*, a.address, a.address || '|' || coalesce(s.municipality, 'nan') AS lookup_key,
         c.latitude, c.longitude
  FROM scored s
  JOIN address_lookup a ON s.school_id = a.school_unit_code
  JOIN coord_lookup c ON c.lookup_key = a.address || '|' || coalesce(s.municipality, 'nan')
  WHERE a.address IS NOT NULL AND a.address <> '' AND c.latitude IS NOT NULL
)"""

JOIN_CACHED_COORDS_SQL = SCORED_PREFIX + ",\n" + LOCATED_CTE + """
SELECT school_id, source_file, row_no, lookup_key, latitude, longitude FROM located"""

DISPLAY_ADDRESS_SQL = SCORED_PREFIX + """
SELECT s.school_id, s.source_file, s.row_no,
       coalesce(nullif(a.address, ''), s.municipality) AS address_shown
FROM scored s JOIN address_lookup a ON s.school_id = a.school_unit_code"""

LOOKUP_KEY_SQL = SCORED_PREFIX + f"""
SELECT s.school_id, s.source_file, s.row_no,
       {SQL_KEY.replace('address', 'a.address').replace('municipality', 's.municipality')}
         AS lookup_key
FROM scored s JOIN address_lookup a ON s.school_id = a.school_unit_code"""

LOOKUP_MISSES_SQL = SCORED_PREFIX + """
SELECT DISTINCT school_id FROM scored
WHERE school_id NOT IN (SELECT school_unit_code FROM address_lookup)"""

PAGE_WORKLIST_SQL = SCORED_PREFIX + """
SELECT school_id, 'https://utbildningsguiden.skolverket.se/skolenhet?schoolUnitID=' || school_id
       AS url
FROM (SELECT DISTINCT school_id FROM scored)
WHERE school_id NOT IN (SELECT school_unit_code FROM address_lookup)
  AND school_id NOT IN (SELECT school_unit_code FROM school_pages)"""

ACCEPT_PAGES_SQL = """
SELECT fetch_id, school_unit_code, fetched_at,
       CASE WHEN status = 200 THEN html END AS body,
       CASE WHEN status = 200 THEN html END IS NULL AS failed
FROM school_pages"""

CACHED_PAIRS_CTE = f"""pairs AS (
  SELECT DISTINCT a.address, s.municipality FROM scored s
  JOIN address_lookup a ON s.school_id = a.school_unit_code
), keyed AS (SELECT address, municipality, {SQL_KEY} AS lookup_key FROM pairs)"""


def candidates_cte(with_street: bool) -> str:
    """CTE ``cands(lookup_key, address, municipality, priority, query)`` over ``keyed``."""
    street = ""
    if with_street:
        word = f"regexp_extract(address, '^{SQL_WHITE}*([^{SQL_WHITE[1:-1]}]+)', 1)"
        street = f"""
  UNION ALL SELECT lookup_key, address, municipality, 3,
                   nullif({word}, '') || ', ' || municipality || ', Sweden'
  FROM keyed WHERE address <> ''"""
    return f"""steps AS (
  SELECT lookup_key, address, municipality, 1 AS step,
         address || ', ' || municipality || ', Sweden' AS query FROM keyed WHERE address <> ''
  UNION ALL SELECT lookup_key, address, municipality, 2, address || ', Sweden'
  FROM keyed WHERE address <> ''{street}
  UNION ALL SELECT lookup_key, address, municipality, 4, municipality || ', Sweden' FROM keyed
), cands AS (
  SELECT lookup_key, address, municipality, query,
         CAST(row_number() OVER (PARTITION BY address, municipality ORDER BY step) AS INTEGER)
           AS priority
  FROM steps WHERE query IS NOT NULL
)"""


def first_match_cte(with_street: bool = False) -> str:
    """CTE ``matches(lookup_key, level, latitude, longitude)``, one row per key."""
    return candidates_cte(with_street) + """, best AS (
  SELECT lookup_key, priority AS level, latitude, longitude FROM (
    SELECT c.lookup_key, c.priority, g.latitude, g.longitude,
           row_number() OVER (PARTITION BY c.lookup_key
                              ORDER BY c.priority, g.latitude, g.longitude) AS rn
    FROM cands c JOIN gazetteer g ON c.query = g.query) WHERE rn = 1
), matches AS (
  SELECT k.lookup_key, b.level, b.latitude, b.longitude
  FROM (SELECT DISTINCT lookup_key FROM keyed) k LEFT JOIN best b ON k.lookup_key = b.lookup_key
)"""


GEOCODE_CANDIDATES_SQL = SCORED_PREFIX + ",\n" + CACHED_PAIRS_CTE + ",\n" + candidates_cte(
    False) + "\nSELECT DISTINCT lookup_key, priority, query FROM cands"

GEOCODE_CANDIDATES_STREET_SQL = SCORED_PREFIX + ",\n" + CACHED_PAIRS_CTE + ",\n" + \
    candidates_cte(True) + "\nSELECT DISTINCT lookup_key, priority, query FROM cands"

FIRST_MATCH_GEOCODE_SQL = SCORED_PREFIX + ",\n" + CACHED_PAIRS_CTE + ",\n" + \
    first_match_cte() + "\nSELECT lookup_key, level, latitude, longitude FROM matches"

GEOCODE_LEVEL_MIX_SQL = SCORED_PREFIX + ",\n" + CACHED_PAIRS_CTE + ",\n" + \
    first_match_cte() + """
SELECT k.municipality, m.level, count(*) AS keys
FROM (SELECT DISTINCT lookup_key, municipality FROM keyed) k
JOIN matches m ON k.lookup_key = m.lookup_key
GROUP BY k.municipality, m.level"""
