"""Incremental and restartable jobs over the remembered lookups.

Lookup growth is saved as append-only *increments*: each batch writes its new
entries to a fresh folder and then commits a small marker file (written to a
temporary name and renamed, which is atomic on HDFS-like stores).  A lookup
is the base table plus every committed increment; folders without a marker
are ignored, so a run stopped at any point leaves nothing half-visible, and no
saved entry is ever rewritten.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritmap.functions.keys import lookup_key
from meritmap.functions.responses import first_location
from meritmap.operators import lookups as L
from meritmap.operators.classify import bucket_rows
from meritmap.operators.ingest import scored_rows
from meritmap.plans.enrich import ENRICHED_COLUMNS, FULL_COLUMNS
from meritmap.session import checkpoint_root, list_dir, read_text_file, write_text_file
from meritmap.sources.cache_dumps import import_address_lookup, import_coord_lookup

ADDRESS_COLUMNS = ("school_unit_code", "address")
# Default size of a committed batch of a resumable run, in keys.
KEYS_PER_BATCH = 200_000
COORD_COLUMNS = ("lookup_key", "latitude", "longitude")


class Interrupted(RuntimeError):
    """Raised when a run is asked to stop after a number of committed batches."""


# ------------------------------------------------------------ one-shot merges

def import_legacy_caches(cache_dumps: DataFrame, address_lookup: DataFrame,
                         coord_lookup: DataFrame) -> DataFrame:
    """Both lookups with the dump entries they lack, one row per (kind, key)."""
    dump_addr = import_address_lookup(cache_dumps)
    dump_coord = import_coord_lookup(cache_dumps)
    addr = L.merge_lookup(address_lookup.select(*ADDRESS_COLUMNS), dump_addr, "school_unit_code")
    coord = L.merge_lookup(coord_lookup.select(*COORD_COLUMNS), dump_coord, "lookup_key")
    origin = F.when(F.col("added"), F.lit("dump")).otherwise(F.lit("table"))
    null_d = F.lit(None).cast("double")
    a = addr.select(F.lit("address").alias("kind"), F.col("school_unit_code").alias("lookup_key"),
                    "address", null_d.alias("latitude"), null_d.alias("longitude"),
                    origin.alias("origin"))
    c = coord.select(F.lit("coord").alias("kind"), "lookup_key",
                     F.lit(None).cast("string").alias("address"), "latitude", "longitude",
                     origin.alias("origin"))
    return a.unionByName(c)


def retry_failed_lookups(address_lookup: DataFrame, school_pages: DataFrame) -> DataFrame:
    """Re-resolve remembered failures from each unit's latest fetch."""
    failed = address_lookup.where(F.col("address").isNull()).select("school_unit_code")
    latest = L.latest_fetch(school_pages, failed)
    answers = latest.select(
        "school_unit_code", F.col("address").alias("retried"))
    joined = address_lookup.select(*ADDRESS_COLUMNS).join(answers, "school_unit_code", "left")
    was_failed = F.col("address").isNull()
    ok = F.col("retried").isNotNull()
    return joined.select(
        "school_unit_code",
        F.when(was_failed, F.col("retried")).otherwise(F.col("address")).alias("address"),
        F.when(was_failed, ok).alias("retried_ok"))


def response_hits(geocoder_responses: DataFrame) -> DataFrame:
    loc = first_location(F.col("status"), F.col("body"))
    return geocoder_responses.select("response_id", "query", "requested_at",
                                     loc.alias("loc")).select(
        "response_id", "query", "requested_at", "loc.latitude", "loc.longitude", "loc.hit")


def gazetteer_from_responses(geocoder_responses: DataFrame) -> DataFrame:
    return response_hits(geocoder_responses).select("response_id", "query", "latitude",
                                                    "longitude", "hit")


def latest_hits(geocoder_responses: DataFrame) -> DataFrame:
    """Per query: the latest hit (requested_at, then response_id) and the hit count."""
    hits = response_hits(geocoder_responses).where(F.col("hit"))
    best = hits.groupBy("query").agg(
        F.max_by(F.struct("latitude", "longitude", "requested_at"),
                 F.struct("requested_at", "response_id")).alias("b"),
        F.count(F.lit(1)).alias("hits"))
    return best.select("query", "b.latitude", "b.longitude", "b.requested_at", "hits")


def refresh_gazetteer(gazetteer: DataFrame, geocoder_responses: DataFrame) -> DataFrame:
    hits = latest_hits(geocoder_responses).select(
        "query", F.col("latitude").alias("h_lat"), F.col("longitude").alias("h_lng"),
        F.lit(True).alias("has_hit"))
    joined = gazetteer.select("query", "latitude", "longitude").join(hits, "query", "full")
    use_hit = F.coalesce(F.col("has_hit"), F.lit(False))
    return joined.select(
        "query", F.when(use_hit, F.col("h_lat")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(use_hit, F.col("h_lng")).otherwise(F.col("longitude")).alias("longitude"),
        F.when(use_hit, F.lit("response")).otherwise(F.lit("gazetteer")).alias("origin"))


# ------------------------------------------------------ committed increments

class IncrementStore:
    """Append-only lookup increments with commit markers below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._markers: dict[str, dict] = {}

    def _marker_dir(self) -> str:
        return f"{self.root}/_commits"

    def committed(self) -> list[dict]:
        """Every published marker, in name order (markers never change once written)."""
        for name in list_dir(self.spark, self._marker_dir()):
            if name.endswith(".json") and name[:-5] not in self._markers:
                text = read_text_file(self.spark, f"{self._marker_dir()}/{name}")
                if text:
                    self._markers[name[:-5]] = json.loads(text)
        return [self._markers[k] for k in sorted(self._markers)]

    def is_committed(self, name: str) -> bool:
        return any(m["name"] == name for m in self.committed())

    def commit(self, name: str, frames: dict[str, DataFrame], extra: dict | None = None) -> None:
        """Write each frame to a fresh folder, then publish them with one marker."""
        attempt = uuid.uuid4().hex
        paths = {}
        for kind, df in frames.items():
            path = f"{self.root}/{kind}/{name}-{attempt}"
            df.write.parquet(path)
            paths[kind] = path
        marker = {"name": name, "paths": paths, **(extra or {})}
        write_text_file(self.spark, f"{self._marker_dir()}/{name}.json", json.dumps(marker))

    def read(self, kind: str, schema: str) -> DataFrame:
        paths = [m["paths"][kind] for m in self.committed() if kind in m["paths"]]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


ADDRESS_SCHEMA = "school_unit_code string, address string"
COORD_SCHEMA = "lookup_key string, latitude double, longitude double"
ROWS_SCHEMA = ("school_id string, school_name string, municipality string, address string, "
               "merit_value double, latitude double, longitude double, school_year int, "
               "source_file string, row_no bigint")


def current_lookups(store: IncrementStore, address_lookup: DataFrame,
                    coord_lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Base lookups plus every committed increment."""
    addr = address_lookup.select(*ADDRESS_COLUMNS).unionByName(
        store.read("address", ADDRESS_SCHEMA))
    coord = coord_lookup.select(*COORD_COLUMNS).unionByName(store.read("coord", COORD_SCHEMA))
    return addr, coord


def _slice(col: str, batches: int, b: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(batches)) == b


def _divided(spark: SparkSession, store: IncrementStore, scored: DataFrame, address_lookup: DataFrame,
             school_pages: DataFrame, batches: int, prefix: str) -> tuple[int, DataFrame, DataFrame]:
    """The number of slices, and the pending ids and their latest pages, written once by slice.

    The first run decides; a restart takes what it saved, whatever it asks for,
    because committed slices only mean the same keys under the same division.
    """
    path = f"{store.root}/{prefix}division.json"
    saved = read_text_file(spark, path)
    if saved is None:
        addr, _ = current_lookups(store, address_lookup, spark.createDataFrame([], COORD_SCHEMA))
        where = f"{store.root}/{prefix}pending-{uuid.uuid4().hex}"
        pending = (scored.select("school_id").distinct()
                   .join(addr.select(F.col("school_unit_code").alias("school_id")), "school_id", "left_anti"))
        cut = F.pmod(F.xxhash64("school_id"), F.lit(batches)).alias("slice")
        pending.select("school_id", cut).write.partitionBy("slice").parquet(f"{where}/ids")
        ids = spark.read.schema("school_id string, slice int").parquet(f"{where}/ids")
        latest = L.latest_fetches(school_pages, ids.withColumnRenamed("school_id", "school_unit_code"))
        of_page = F.pmod(F.xxhash64("school_unit_code"), F.lit(batches)).alias("slice")
        L.pages_of(school_pages, latest).select(*school_pages.columns, of_page).write.partitionBy("slice").parquet(f"{where}/pages")
        saved = json.dumps({"batches": batches, "pending": where})
        write_text_file(spark, path, saved)
    division = json.loads(saved)
    ids = spark.read.schema("school_id string, slice int").parquet(f"{division['pending']}/ids")
    pages = spark.read.schema(school_pages.withColumn("slice", F.lit(0)).schema).parquet(f"{division['pending']}/pages")
    return division["batches"], ids, pages


def grow_lookups(spark: SparkSession, store: IncrementStore, scored: DataFrame,
                 address_lookup: DataFrame, school_pages: DataFrame, coord_lookup: DataFrame,
                 gazetteer: DataFrame, batches: int, prefix: str = "",
                 stop_after: int | None = None) -> DataFrame:
    """Resolve every pending id, then every pending key, in committed slices.

    Slices are hash ranges of the key, fixed by the first run, so a restart skips committed
    slices and recomputes the pending keys of the others from the saved
    lookups: nothing is resolved twice and no key is saved twice.  Returns the
    per-id addresses (checkpointed), which the coordinate phase and the final
    rows share.
    """
    done = 0
    batches, ids, pending_pages = _divided(spark, store, scored, address_lookup, school_pages, batches, prefix)
    for b in range(batches):
        name = f"{prefix}address-{b:05d}"
        if store.is_committed(name):
            continue
        addr, _ = current_lookups(store, address_lookup, coord_lookup)
        part = ids.where(F.col("slice") == b)
        pages = pending_pages.where(F.col("slice") == b)
        resolved = L.resolve_addresses(part, addr, pages)
        new = resolved.where(F.col("source") == "page").select(
            F.col("school_id").alias("school_unit_code"), "address")
        store.commit(name, {"address": new})
        done += 1
        if stop_after is not None and done >= stop_after:
            raise Interrupted(name)
    addr, _ = current_lookups(store, address_lookup, coord_lookup)
    checkpoint_root(spark)
    addresses = L.resolve_addresses(scored, addr, school_pages).checkpoint(eager=True)
    pairs = L.address_pairs(scored, addresses).checkpoint(eager=True)
    for b in range(batches):
        name = f"{prefix}coord-{b:05d}"
        if store.is_committed(name):
            continue
        _, coord = current_lookups(store, address_lookup, coord_lookup)
        part = pairs.where(_slice("lookup_key", batches, b))
        resolved = L.resolve_coords(part, coord, gazetteer)
        new = resolved.where(F.col("source") == "gazetteer").select(*COORD_COLUMNS)
        store.commit(name, {"coord": new})
        done += 1
        if stop_after is not None and done >= stop_after:
            raise Interrupted(name)
    return addresses


def located_from_lookups(scored: DataFrame, addresses: DataFrame,
                         coord_lookup: DataFrame) -> DataFrame:
    """Located rows once the lookups hold every answer (display address applied)."""
    processed = (scored.join(addresses.select("school_id", "address"), "school_id", "inner")
                 .withColumn("lookup_key", lookup_key(F.col("address"), F.col("municipality")))
                 .join(coord_lookup.select(*COORD_COLUMNS), "lookup_key", "inner"))
    return L.keep_located(processed)


def enrich_resume(spark: SparkSession, result_rows: DataFrame, address_lookup: DataFrame,
                  school_pages: DataFrame, coord_lookup: DataFrame, gazetteer: DataFrame,
                  state_dir: str, batches: int = 4,
                  stop_after: int | None = None) -> DataFrame:
    """A full enrichment that can be stopped and restarted with the same ``state_dir``.

    Lookup growth is saved slice by slice; a restart resumes from the saved
    lookups.  The final rows equal one uninterrupted full run.
    """
    store = IncrementStore(spark, state_dir)
    scored = scored_rows(result_rows)
    addresses = grow_lookups(spark, store, scored, address_lookup, school_pages, coord_lookup,
                             gazetteer, batches, stop_after=stop_after)
    _, coord = current_lookups(store, address_lookup, coord_lookup)
    located = located_from_lookups(scored, addresses, coord)
    return bucket_rows(located).select(*FULL_COLUMNS, "source_file", "row_no")


# ------------------------------------------------------------- new exports

def enrich_new_exports(spark: SparkSession, result_rows: DataFrame, address_lookup: DataFrame,
                       school_pages: DataFrame, coord_lookup: DataFrame,
                       gazetteer: DataFrame, state_dir: str, until=None) -> None:
    """One run: enrich rows loaded after the committed mark (up to ``until``).

    The rows, their lookup growth and the new mark are published together by
    one commit marker; a rerun of a committed range selects no rows and adds
    nothing.
    """
    store = IncrementStore(spark, state_dir)
    runs = [m for m in store.committed() if m["name"].startswith("run-")]
    mark = runs[-1]["mark"] if runs else None
    rows = result_rows
    if mark is not None:
        rows = rows.where(F.col("loaded_at") > F.to_timestamp_ntz(F.lit(mark)))
    if until is not None:
        rows = rows.where(F.col("loaded_at") <= F.to_timestamp_ntz(F.lit(str(until))))
    newest = rows.agg(F.max("loaded_at").cast("string").alias("m")).collect()[0]["m"]
    if newest is None:
        return
    run_name = f"run-{len(runs):06d}"
    scored = scored_rows(rows)
    addr, coord = current_lookups(store, address_lookup, coord_lookup)
    # This run's answers are materialised once (in a folder no marker names
    # yet); the rows and both lookup increments are derived from them.
    work = f"{state_dir.rstrip('/')}/work/{run_name}-{uuid.uuid4().hex}"
    L.resolve_addresses(scored, addr, school_pages).write.parquet(f"{work}/addresses")
    addresses = spark.read.parquet(f"{work}/addresses")
    new_addr = addresses.where(F.col("source") == "page").select(
        F.col("school_id").alias("school_unit_code"), "address")
    pairs = L.address_pairs(scored, addresses)
    L.resolve_coords(pairs, coord, gazetteer).write.parquet(f"{work}/coords")
    coords = spark.read.parquet(f"{work}/coords")
    new_coord = coords.where(F.col("source") == "gazetteer").select(*COORD_COLUMNS)
    processed = (scored.join(addresses.select("school_id", "address"), "school_id", "inner")
                 .withColumn("lookup_key", lookup_key(F.col("address"), F.col("municipality")))
                 .join(coords.select(*COORD_COLUMNS), "lookup_key", "inner"))
    out = L.keep_located(processed).select(*ENRICHED_COLUMNS, "school_year", "source_file",
                                           "row_no")
    store.commit(run_name, {"address": new_addr, "coord": new_coord, "rows": out},
                 {"mark": newest})


def enriched_output(spark: SparkSession, state_dir: str) -> DataFrame:
    """All appended rows, with bucket and colour recomputed per school year."""
    rows = IncrementStore(spark, state_dir).read("rows", ROWS_SCHEMA)
    return bucket_rows(rows).select(*FULL_COLUMNS, "source_file", "row_no")


def new_exports_lookups(spark: SparkSession, state_dir: str, address_lookup: DataFrame,
                        coord_lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    return current_lookups(IncrementStore(spark, state_dir), address_lookup, coord_lookup)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the geocoder answers and lookup snapshots.

RESPONSE_HITS_CTE = """parsed AS (
  SELECT response_id, query, requested_at, status,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
              THEN TRY_CAST(json_extract_string(body, '$[0].geometry.location.lat') AS DOUBLE)
         END AS lat,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
              THEN TRY_CAST(json_extract_string(body, '$[0].geometry.location.lng') AS DOUBLE)
         END AS lng
  FROM geocoder_responses
), hits AS (
  SELECT *, coalesce(status = 'OK' AND lat IS NOT NULL AND lng IS NOT NULL, false) AS hit
  FROM parsed
), latest AS (
  SELECT query, latitude, longitude, requested_at, hits FROM (
    SELECT query, lat AS latitude, lng AS longitude, requested_at,
           row_number() OVER (PARTITION BY query ORDER BY requested_at DESC, response_id DESC)
             AS rn,
           count(*) OVER (PARTITION BY query) AS hits
    FROM hits WHERE hit) WHERE rn = 1
)"""

GAZETTEER_FROM_RESPONSES_SQL = f"WITH {RESPONSE_HITS_CTE}" + """
SELECT response_id, query, CASE WHEN hit THEN lat END AS latitude,
       CASE WHEN hit THEN lng END AS longitude, hit FROM hits"""

REFRESH_GAZETTEER_SQL = f"WITH {RESPONSE_HITS_CTE}" + """
SELECT coalesce(l.query, g.query) AS query,
       CASE WHEN l.query IS NOT NULL THEN l.latitude ELSE g.latitude END AS latitude,
       CASE WHEN l.query IS NOT NULL THEN l.longitude ELSE g.longitude END AS longitude,
       CASE WHEN l.query IS NOT NULL THEN 'response' ELSE 'gazetteer' END AS origin
FROM gazetteer g FULL JOIN latest l ON g.query = l.query"""

LATEST_HITS_SQL = f"WITH {RESPONSE_HITS_CTE}" + """
SELECT query, latitude, longitude, requested_at, hits FROM latest"""

WRITE_LOOKUP_SQL = "SELECT school_unit_code, address FROM address_lookup"
