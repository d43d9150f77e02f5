"""Runnable jobs: one function per query, each taking ``(spark, folder)``.

``folder`` holds the input tables (see :mod:`meritmap.tables`).  Jobs that
must write (lookup snapshots, CSV files, layers, stream outputs) write below
``out_dir``; when none is given they use a fresh folder under the session's
checkpoint folder.  Large results are written once and read back, so the
returned DataFrame does not run the plan a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meritmap.functions.style import threshold_band as band_of
from meritmap.functions.text import value_after_label, value_by_pattern
from meritmap.operators import approx, classify, ingest, lookups as L, municipal, reports, sites
from meritmap.operators import areas, moves, neighbours, page_review, relocation, spelling, successions, tiles
from meritmap.operators import page_templates as layouts
from meritmap.operators.combine import attach_one_row
from meritmap.operators.ranking import rank_rows
from meritmap.plans import enrich as E
from meritmap.plans import from_files, revisions
from meritmap.plans import incremental as I
from meritmap.session import checkpoint_root, scratch_path
from meritmap.sources import cache_dumps as CD
from meritmap.sources import export_files as X
from meritmap.sources import raw_files
from meritmap.sources import snapshots as S
from meritmap.streaming import clean_results, fetch_outcomes, gazetteer_updates
from meritmap.streaming import resolve_addresses as stream_addresses
from meritmap.tables import Tables

# The school page address is this base followed by the school unit code.
SCHOOL_PAGE_BASE_URL = "https://utbildningsguiden.skolverket.se/skolenhet?schoolUnitID="


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, name)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# ------------------------------------------------------------------ sources

def read_preamble_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Named string columns of well-formed export lines; the rest quarantined."""
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "read_preamble_csv")
    X.malformed_lines(t.export_lines).write.parquet(f"{out}/quarantine")
    return X.read_preamble_csv(t.export_lines)


def default_school_type(spark: SparkSession, folder: str) -> DataFrame:
    return X.default_school_type(Tables(spark, folder).export_lines)


def validate_export_files(spark: SparkSession, folder: str) -> DataFrame:
    return X.validate_export_files(Tables(spark, folder).export_lines)


def import_address_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return CD.import_address_lookup(Tables(spark, folder).cache_dumps)


def import_coord_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return CD.import_coord_lookup(Tables(spark, folder).cache_dumps)


def write_lookup(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Snapshot and JSON-export both lookups; return the address snapshot read back."""
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "write_lookup")
    S.write_json_export(t.address_lookup, f"{out}/address_export", "school_unit_code",
                        S.address_export_value())
    S.write_json_export(t.coord_lookup, f"{out}/coord_export", "lookup_key",
                        S.coord_export_value())
    S.write_snapshot(t.coord_lookup.select(*I.COORD_COLUMNS), f"{out}/coord_lookup")
    return S.write_snapshot(t.address_lookup.select(*I.ADDRESS_COLUMNS),
                            f"{out}/address_lookup")


def write_enriched_csv(spark: SparkSession, folder: str, year: int | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Write one year's located schools as CSV (default: latest year); read it back."""
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "write_enriched_csv")
    if year is None:
        year = ingest.select_canonical(t.result_rows).agg(F.max("school_year")).collect()[0][0]
    located = E.located_cached(t.result_rows, t.address_lookup, t.coord_lookup)
    rows = located.where(F.col("school_year") == year)
    cols = list(E.ENRICHED_COLUMNS)
    S.write_enriched_csv(rows, f"{out}/csv", cols)
    schema = ("school_id string, school_name string, municipality string, address string, "
              "merit_value double, latitude double, longitude double")
    return S.read_enriched_csv(spark, f"{out}/csv", schema)


# ------------------------------------------------------------------ ingest

def ingest_results_export(spark: SparkSession, folder: str,
                          out_dir: str | None = None) -> DataFrame:
    """Write the typed scored table and the quarantine; return the scored rows."""
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "ingest_results_export")
    ingest.quarantine_bad_rows(t.result_rows).write.parquet(f"{out}/quarantine")
    return _materialize(ingest.ingest_results_export(t.result_rows), f"{out}/scored")


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.quarantine_bad_rows(Tables(spark, folder).result_rows)


def parse_decimal_comma(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.parse_scores(Tables(spark, folder).result_rows)


def ingest_counts(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return ingest.ingest_counts(Tables(spark, folder).result_rows, k)


def latest_result_per_school(spark: SparkSession, folder: str) -> DataFrame:
    latest = ingest.latest_result_per_school(Tables(spark, folder).result_rows)
    return latest.select("school_id", "school_year", "school_name", "municipality",
                         "merit_value", "source_file", "loaded_at", "versions")


def score_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each unit's change in score from its previous year with a result."""
    return ingest.score_trend(ingest.latest_result_per_school(Tables(spark, folder).result_rows))


def normalize_school_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ingest.normalize_school_ids(t.result_rows, t.address_lookup,
                                       CD.dump_address_codes(t.cache_dumps))


def top_k_by_score(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return ingest.top_k_by_score(Tables(spark, folder).result_rows, k)


def threshold_band(spark: SparkSession, folder: str) -> DataFrame:
    scored = ingest.scored_rows(Tables(spark, folder).result_rows)
    return scored.select("school_id", "source_file", "row_no", "merit_value",
                         band_of(F.col("merit_value")).alias("band"))


def band_counts(spark: SparkSession, folder: str) -> DataFrame:
    return classify.band_counts(ingest.scored_rows(Tables(spark, folder).result_rows))


def ownership_style(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ownership_style(ingest.scored_rows(Tables(spark, folder).result_rows))


def approx_distinct_schools_by_municipality(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_units(ingest.scored_rows(Tables(spark, folder).result_rows))


def approx_merit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_merit_quantiles(ingest.scored_rows(Tables(spark, folder).result_rows))


def rank_within_municipality(spark: SparkSession, folder: str) -> DataFrame:
    latest = ingest.latest_result_per_school(Tables(spark, folder).result_rows)
    ranked = rank_rows(latest.select("municipality_code", "school_year", "school_id",
                                     "merit_value"),
                       ["municipality_code", "school_year"],
                       [F.desc("merit_value"), F.asc("school_id")], total_col="group_size")
    return ranked.select("municipality_code", "school_year", "rank", "school_id",
                         "merit_value", "group_size")


def municipality_results(spark: SparkSession, folder: str) -> DataFrame:
    """Schools, pupils and mean results of each municipality and school year."""
    t = Tables(spark, folder)
    return municipal.municipality_results(t.result_rows, t.municipalities)


def unit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per unit and school year: score, rank in its municipality and map colour."""
    t = Tables(spark, folder)
    return E.unit_history(t.result_rows, t.address_lookup, t.coord_lookup)


# ------------------------------------------------------------- cached lookups

def lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.lookup_misses(ingest.scored_rows(t.result_rows), t.address_lookup)


def join_cached_address(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    rows = L.join_cached_address(ingest.scored_rows(t.result_rows), t.address_lookup)
    return rows.select("school_id", "municipality", "merit_value", "school_year",
                       "source_file", "row_no", "address")


def join_cached_coords(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    rows = E.located_cached(t.result_rows, t.address_lookup, t.coord_lookup)
    return rows.select("school_id", "source_file", "row_no", "lookup_key", "latitude",
                       "longitude")


def display_address(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.display_address(ingest.scored_rows(t.result_rows), t.address_lookup)


def lookup_key(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.key_rows(ingest.scored_rows(t.result_rows), t.address_lookup)


def unlocated_schools(spark: SparkSession, folder: str) -> DataFrame:
    """Scored units the cached map misses, with the lookup gap that hides them."""
    t = Tables(spark, folder)
    return reports.unlocated_schools(ingest.scored_rows(t.result_rows), t.address_lookup,
                                     t.coord_lookup)


def lookup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.lookup_coverage(t.address_lookup, t.coord_lookup)


def flag_cache_hits(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.flag_cache_hits(ingest.scored_rows(t.result_rows), t.address_lookup)


def lookup_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.lookup_key_collisions(ingest.scored_rows(t.result_rows), t.address_lookup)


def lookup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.lookup_conflicts(t.address_lookup, CD.import_address_lookup(t.cache_dumps))


def municipality_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    scored = ingest.scored_rows(t.result_rows)
    with_addr = L.join_cached_address(scored, t.address_lookup)
    located = L.join_cached_coords(with_addr, t.coord_lookup)
    return reports.municipality_coverage(scored, with_addr, located)


def _cached_pairs(t: Tables) -> DataFrame:
    """(address, municipality) pairs of scored rows whose id is in the address lookup."""
    scored = ingest.scored_rows(t.result_rows)
    return L.address_pairs(scored, L.cached_addresses(t.address_lookup))


def geocode_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return L.candidate_rows(_cached_pairs(Tables(spark, folder))).select(
        "lookup_key", "priority", "query").distinct()


def geocode_candidates_street(spark: SparkSession, folder: str) -> DataFrame:
    return L.candidate_rows(_cached_pairs(Tables(spark, folder)), with_street=True).select(
        "lookup_key", "priority", "query").distinct()


def first_match_geocode(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.first_match_geocode(_cached_pairs(t), t.gazetteer)


def geocode_level_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    pairs = _cached_pairs(t)
    return reports.geocode_level_mix(pairs, L.first_match_geocode(pairs, t.gazetteer))


# ------------------------------------------------------------------- pages

def accept_pages(spark: SparkSession, folder: str) -> DataFrame:
    return L.accept_pages(Tables(spark, folder).school_pages)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    return L.text_pages(Tables(spark, folder).school_pages)


def value_after_label_query(spark: SparkSession, folder: str) -> DataFrame:
    texts = L.text_pages(Tables(spark, folder).school_pages)
    return texts.select("fetch_id", value_after_label(F.col("text")).alias("value"))


def value_by_pattern_query(spark: SparkSession, folder: str) -> DataFrame:
    texts = L.text_pages(Tables(spark, folder).school_pages)
    return texts.select("fetch_id", value_by_pattern(F.col("text")).alias("value"))


def extract_address_query(spark: SparkSession, folder: str) -> DataFrame:
    return L.page_addresses(Tables(spark, folder).school_pages).select(
        "fetch_id", "school_unit_code", "fetched_at", "address")


def latest_page_per_school(spark: SparkSession, folder: str) -> DataFrame:
    return L.latest_page_per_school(Tables(spark, folder).school_pages)


def address_drift(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    latest_ok = L.latest_fetch(t.school_pages.where(F.col("status") == 200), t.address_lookup)
    return reports.address_drift(t.address_lookup, latest_ok).select(
        "school_unit_code", "cached_address", "page_address", "fetched_at")


def relocate_schools(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Schools whose newer page gives another address with a place on the map.

    Writes both lookups anew, corrected for these schools.
    """
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "relocate_schools")
    moved = _materialize(relocation.relocated_schools(
        address_drift(spark, folder), t.address_lookup, ingest.scored_rows(t.result_rows),
        t.coord_lookup, t.gazetteer), f"{out}/relocated")
    relocation.corrected_addresses(t.address_lookup, moved).write.parquet(f"{out}/address_lookup")
    relocation.corrected_coords(t.coord_lookup, moved).write.parquet(f"{out}/coord_lookup")
    return moved.drop("fetched_at")


def unresolved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages without a readable address, with the text around their most address-like line."""
    return page_review.unresolved_pages(Tables(spark, folder).school_pages)


def page_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Layouts of school pages, and which of them hide the address."""
    t = Tables(spark, folder)
    return layouts.page_templates(t.school_pages, ingest.scored_rows(t.result_rows), t.gazetteer)


def school_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Where each school has been and since when."""
    t = Tables(spark, folder)
    fetches = L.page_addresses(t.school_pages.where("status = 200"))
    return moves.school_moves(moves.placed_fetches(fetches, ingest.scored_rows(t.result_rows), t.gazetteer))


def merge_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    unknown = t.school_pages.select("school_unit_code").distinct().join(t.address_lookup, "school_unit_code", "left_anti")
    new = L.page_answers(t.school_pages, unknown).withColumnRenamed("school_id", "school_unit_code")
    return L.merge_lookup(t.address_lookup.select(*I.ADDRESS_COLUMNS), new, "school_unit_code")


def retry_failed_lookups(spark: SparkSession, folder: str,
                         out_dir: str | None = None) -> DataFrame:
    """Re-resolve remembered failures; write the new address lookup snapshot."""
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "retry_failed_lookups")
    rows = _materialize(I.retry_failed_lookups(t.address_lookup, t.school_pages), f"{out}/rows")
    rows.select(*I.ADDRESS_COLUMNS).write.parquet(f"{out}/address_lookup")
    return rows


def page_worklist(spark: SparkSession, folder: str,
                  base_url: str = SCHOOL_PAGE_BASE_URL) -> DataFrame:
    t = Tables(spark, folder)
    misses = L.lookup_misses(ingest.scored_rows(t.result_rows), t.address_lookup)
    fetched = t.school_pages.select(F.col("school_unit_code").alias("school_id"))
    todo = misses.join(fetched, "school_id", "left_anti")
    return todo.select("school_id", F.concat(F.lit(base_url), F.col("school_id")).alias("url"))


# -------------------------------------------------------------- resolution

def resolve_addresses(spark: SparkSession, folder: str,
                      out_dir: str | None = None) -> DataFrame:
    """Addresses per scored id; the grown address lookup is written as a snapshot."""
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "resolve_addresses")
    resolved = _materialize(
        L.resolve_addresses(ingest.scored_rows(t.result_rows), t.address_lookup,
                            t.school_pages), f"{out}/resolved")
    L.grown_address_lookup(t.address_lookup, resolved).drop("added").write.parquet(
        f"{out}/address_lookup")
    return resolved


def _resolved_pairs(t: Tables, addresses: DataFrame) -> DataFrame:
    return L.address_pairs(ingest.scored_rows(t.result_rows), addresses)


def _addresses_once(spark: SparkSession, t: Tables) -> DataFrame:
    """Per-id addresses, checkpointed: the pairs built from them are read several times."""
    checkpoint_root(spark)
    return L.resolve_addresses(ingest.scored_rows(t.result_rows), t.address_lookup,
                               t.school_pages).checkpoint(eager=True)


def resolve_coords(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Coordinates per key; the grown coordinate lookup is written as a snapshot."""
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "resolve_coords")
    addresses = _addresses_once(spark, t)
    pairs = _resolved_pairs(t, addresses)
    coords = _materialize(L.resolve_coords(pairs, t.coord_lookup, t.gazetteer),
                          f"{out}/resolved")
    L.grown_coord_lookup(t.coord_lookup, coords).drop("added").write.parquet(
        f"{out}/coord_lookup")
    return coords


def locate_misspelt_addresses(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Addresses placed by a slightly different spelling; writes the corrected coordinate lookup."""
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "misspelt_addresses")
    pairs = _resolved_pairs(t, _addresses_once(spark, t))
    placed = _materialize(spelling.misspelt_addresses(pairs, t.coord_lookup, t.gazetteer), f"{out}/placed")
    spelling.corrected_coords(t.coord_lookup, placed).write.parquet(f"{out}/coord_lookup")
    return placed


def misplaced_schools(spark: SparkSession, folder: str) -> DataFrame:
    """Schools that the map puts closer to another municipality's centre than to their own."""
    t = Tables(spark, folder)
    addresses = _addresses_once(spark, t)
    coords = L.resolve_coords(_resolved_pairs(t, addresses), t.coord_lookup, t.gazetteer)
    return municipal.misplaced_schools(ingest.scored_rows(t.result_rows), addresses, coords, t.municipalities)


def school_successions(spark: SparkSession, folder: str) -> DataFrame:
    """Closed schools, each with the one that took over its address."""
    t = Tables(spark, folder)
    return successions.school_successions(ingest.latest_result_per_school(t.result_rows),
                                          ingest.scored_rows(t.result_rows), _addresses_once(spark, t))


def geocode_worklist(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    addresses = _addresses_once(spark, t)
    pairs = _resolved_pairs(t, addresses)
    return reports.geocode_worklist(pairs, t.coord_lookup, L.candidate_counts(pairs))


def geocode_cost_estimate(spark: SparkSession, folder: str,
                          price_per_1000: float = 5.0) -> DataFrame:
    t = Tables(spark, folder)
    addresses = _addresses_once(spark, t)
    pairs = _resolved_pairs(t, addresses)
    work = reports.geocode_worklist(pairs, t.coord_lookup, L.candidate_counts(pairs))
    pending_pairs = pairs.join(work.select("lookup_key"), "lookup_key", "left_semi")
    matches = L.first_match_geocode(pending_pairs, t.gazetteer)
    return reports.geocode_cost_estimate(work, matches, price_per_1000)


# -------------------------------------------------------- cached enrichment

def _enriched(t: Tables, out: str) -> DataFrame:
    rows = E.enrich_cached(t.result_rows, t.address_lookup, t.coord_lookup)
    return _materialize(rows, f"{out}/rows")


def enrich_cached(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Ranked, coloured located rows; writes CSV per year, markers, legend and report."""
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "enrich_cached")
    rows = _enriched(t, out)
    S.write_enriched_csv_by_year(rows, f"{out}/csv", list(E.ENRICHED_COLUMNS))
    S.write_marker_layer(E.marker_layer(rows), f"{out}/markers")
    classify.legend_bins(rows).write.parquet(f"{out}/legend")
    attach_coverage(reports.mean_score(rows), t).write.parquet(f"{out}/report")
    return rows.select(*E.CACHED_COLUMNS)


def enrich_cached_typed(spark: SparkSession, folder: str,
                        out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "enrich_cached_typed")
    rows = _materialize(E.enrich_cached_typed(t.result_rows, t.address_lookup, t.coord_lookup),
                        f"{out}/rows")
    csv_cols = list(E.ENRICHED_COLUMNS[:5]) + ["school_type", "latitude", "longitude"]
    S.write_enriched_csv_by_year(rows, f"{out}/csv", csv_cols)
    reports.ownership_counts(rows).write.parquet(f"{out}/ownership_counts")
    return rows.drop("source_file", "row_no")


def enrich_past_years(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each year's results, mapped where the school was at that time.

    Writes every unit's stays, and for each year the CSV, the markers and the legend.
    """
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "enrich_past_years")
    stays = _materialize(school_moves(spark, folder), f"{out}/stays")
    rows = _materialize(E.enrich_past_years(t.result_rows, stays, t.address_lookup, t.coord_lookup), f"{out}/rows")
    S.write_enriched_csv_by_year(rows, f"{out}/csv", list(E.ENRICHED_COLUMNS))
    S.write_marker_layer(E.marker_layer(rows), f"{out}/markers")
    classify.legend_bins(rows).write.partitionBy("school_year").parquet(f"{out}/legend")
    return rows


def rank_by_score(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    rows = E.enrich_cached(t.result_rows, t.address_lookup, t.coord_lookup)
    return rows.select("school_year", "rank", "total", "school_id", "merit_value",
                       "source_file", "row_no")


def _bucketed(t: Tables) -> DataFrame:
    return classify.bucket_rows(E.located_cached(t.result_rows, t.address_lookup,
                                                 t.coord_lookup))


def score_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return _bucketed(Tables(spark, folder)).select(
        "school_id", "source_file", "row_no", "school_year", "normalized", "bucket")


def bucket_color(spark: SparkSession, folder: str) -> DataFrame:
    return _bucketed(Tables(spark, folder)).select(
        "school_id", "source_file", "row_no", "school_year", "bucket", "color")


def bucket_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return classify.bucket_histogram(_bucketed(Tables(spark, folder)))


def legend_bins(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return classify.legend_bins(E.located_cached(t.result_rows, t.address_lookup,
                                                 t.coord_lookup))


def score_extent(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    scored = ingest.scored_rows(t.result_rows)
    located = L.located_rows(scored, t.address_lookup, t.coord_lookup)
    return reports.score_extent(scored, located)


def mean_score(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.mean_score(E.located_cached(t.result_rows, t.address_lookup, t.coord_lookup))


def ownership_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.ownership_counts(
        E.located_cached(t.result_rows, t.address_lookup, t.coord_lookup))


def popup_text(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return E.popup_rows(E.enrich_cached(t.result_rows, t.address_lookup, t.coord_lookup))


def marker_layer(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The ranked marker layer, written as a table per school year and read back."""
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "marker_layer")
    layer = E.marker_layer(E.enrich_cached(t.result_rows, t.address_lookup, t.coord_lookup))
    S.write_marker_layer(layer, f"{out}/markers")
    back = spark.read.parquet(f"{out}/markers")
    return back.select("school_year", "rank", "latitude", "longitude", "radius", "stroke_color",
                       "fill_color", "fill_opacity", "weight", "popup", "rank_label")


def map_layers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Markers of every map style, written as one table partitioned by style and year."""
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "map_layers")
    typed = E.enrich_cached_typed(t.result_rows, t.address_lookup, t.coord_lookup)
    top = E.enrich_top_cached(t.result_rows, t.address_lookup, t.coord_lookup)
    layers = E.map_layers(typed, top)
    layers.write.partitionBy("style", "school_year").parquet(f"{out}/layers")
    return spark.read.parquet(f"{out}/layers").select(*layers.columns)


def colocated_schools(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.colocated_schools(
        E.located_cached(t.result_rows, t.address_lookup, t.coord_lookup))


def _located_schools(t: Tables) -> DataFrame:
    """The latest result of each school and year, where the lookups give its position."""
    latest = ingest.latest_result_per_school(t.result_rows)
    return L.located_rows(latest, t.address_lookup, t.coord_lookup).where("longitude IS NOT NULL")


def map_tiles(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Schools per map tile and zoom level, written as a table per school year and zoom."""
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "map_tiles")
    found = tiles.map_tiles(_located_schools(t),
                            E.located_cached(t.result_rows, t.address_lookup, t.coord_lookup))
    found.write.partitionBy("school_year", "zoom").parquet(f"{out}/tiles")
    return spark.read.parquet(f"{out}/tiles").select(*found.columns)


def nearest_schools(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each located school's ``k`` nearest other schools of the same year."""
    return neighbours.nearest_schools(_located_schools(Tables(spark, folder)), k)


def school_areas(spark: SparkSession, folder: str, radius_km: float = 3.0, minimum: int = 5) -> DataFrame:
    """Areas where located schools lie close together, whatever the municipality borders."""
    return areas.school_areas(_located_schools(Tables(spark, folder)), radius_km, minimum)


def colocated_sites(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sites.colocated_sites(E.located_cached(t.result_rows, t.address_lookup,
                                                  t.coord_lookup))


def enrich_top_cached(spark: SparkSession, folder: str, k: int = 100,
                      out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "enrich_top_cached")
    rows = _materialize(E.enrich_top_cached(t.result_rows, t.address_lookup, t.coord_lookup, k),
                        f"{out}/rows")
    S.write_enriched_csv_by_year(rows, f"{out}/csv", list(E.ENRICHED_COLUMNS))
    report = attach_coverage(reports.mean_score(rows), t)
    report.write.parquet(f"{out}/report")
    return rows.select(*E.TOP_COLUMNS)


def attach_coverage(df: DataFrame, t: Tables) -> DataFrame:
    return attach_one_row(df, reports.lookup_coverage(t.address_lookup, t.coord_lookup))


# ------------------------------------------------------------ full enrichment

def _full_outputs(t: Tables, run: E.FullRun, out: str, scored: DataFrame,
                  with_legend: bool) -> DataFrame:
    """Write the grown lookups, rows, CSV, legend (binned runs) and report of a full run."""
    rows = _materialize(run.rows, f"{out}/rows")
    run.address_lookup.drop("added").write.parquet(f"{out}/address_lookup")
    run.coord_lookup.drop("added").write.parquet(f"{out}/coord_lookup")
    S.write_enriched_csv_by_year(rows, f"{out}/csv", list(E.ENRICHED_COLUMNS))
    if with_legend:
        classify.legend_bins(rows).write.parquet(f"{out}/legend")
    hits = reports.flag_cache_hits(scored, t.address_lookup)
    reports.enrichment_report(scored, rows, hits, run.addresses).write.parquet(f"{out}/report")
    return rows


def _keeper(out: str):
    """Materialise intermediate answers below ``out`` so that they are resolved once."""
    return lambda df, name: _materialize(df, f"{out}/{name}")


def enrich_full(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Resolve and colour every scored school; write grown lookups, CSV, legend and report."""
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "enrich_full")
    run = E.enrich_full(t.result_rows, t.address_lookup, t.school_pages, t.coord_lookup,
                        t.gazetteer, keep=_keeper(out))
    rows = _full_outputs(t, run, out, ingest.scored_rows(t.result_rows), with_legend=True)
    return rows.select(*E.FULL_COLUMNS)


def enrich_top_full(spark: SparkSession, folder: str, k: int = 100,
                    out_dir: str | None = None) -> DataFrame:
    """Resolve each year's k best rows with the street cascade; colour them by bands."""
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "enrich_top_full")
    top = _materialize(E.top_scored(t.result_rows, k), f"{out}/top")
    run = E.enrich_top_full(top, t.address_lookup, t.school_pages, t.coord_lookup, t.gazetteer,
                            keep=_keeper(out))
    rows = _full_outputs(t, run, out, top, with_legend=False)
    return rows.select(*E.TOP_COLUMNS)


def enrichment_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The summary of one full run (its answers are materialised below ``out_dir``)."""
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "enrichment_report")
    scored = ingest.scored_rows(t.result_rows)
    run = E.enrich_full(t.result_rows, t.address_lookup, t.school_pages, t.coord_lookup,
                        t.gazetteer, keep=_keeper(out))
    hits = reports.flag_cache_hits(scored, t.address_lookup)
    located = run.processed.where(F.col("latitude").isNotNull())
    return reports.enrichment_report(scored, located, hits, run.addresses)


def enrich_resume(spark: SparkSession, folder: str, state_dir: str | None = None,
                  batches: int | None = None) -> DataFrame:
    """A full run that saves its lookup growth in committed batches and can be restarted.

    Without ``batches``, the work is cut into batches of at most
    ``KEYS_PER_BATCH`` school ids, so a restart repeats at most one batch.
    """
    t = Tables(spark, folder)
    state = state_dir or scratch_path(spark, "enrich_resume")
    if batches is None:
        ids = ingest.scored_rows(t.result_rows).select("school_id").distinct().count()
        batches = max(1, -(-ids // I.KEYS_PER_BATCH))
    rows = I.enrich_resume(spark, t.result_rows, t.address_lookup, t.school_pages,
                           t.coord_lookup, t.gazetteer, state, batches)
    return rows.select(*E.FULL_COLUMNS)


def _load_limits(t: Tables, runs: int) -> list[str | None]:
    """Load times that cut the results rows into ``runs`` windows of like size; the last one is open."""
    if runs < 2:
        return [None]
    micros = t.result_rows.select(F.unix_micros(F.col("loaded_at").cast("timestamp")).alias("u"))
    cuts = micros.agg(F.percentile_approx("u", [i / runs for i in range(1, runs)], 10000).alias("q"))
    times = cuts.select(F.transform("q", lambda u: F.timestamp_micros(u).cast("timestamp_ntz").cast("string")).alias("t"))
    return [*(times.first()["t"] or []), None]


def municipality_revisions(spark: SparkSession, folder: str, state_dir: str | None = None, runs: int = 2) -> DataFrame:
    """Every state of each municipality's yearly results, from ``runs`` consecutive loads."""
    t = Tables(spark, folder)
    state = state_dir or scratch_path(spark, "municipality_revisions")
    for until in _load_limits(t, runs):
        revisions.load_versions(spark, t.result_rows, state, until)
    return revisions.municipality_revisions(spark, state)


def enrich_new_exports(spark: SparkSession, folder: str, state_dir: str | None = None,
                       runs: int = 2) -> DataFrame:
    """Enrich the results in ``runs`` consecutive load windows, then read the output.

    Each run takes the rows loaded after the previous run's committed mark, up
    to the next load-time quantile (the last run takes everything left).
    """
    t = Tables(spark, folder)
    state = state_dir or scratch_path(spark, "enrich_new_exports")
    for until in _load_limits(t, runs):
        I.enrich_new_exports(spark, t.result_rows, t.address_lookup, t.school_pages,
                             t.coord_lookup, t.gazetteer, state, until=until)
    return I.enriched_output(spark, state).select(*E.FULL_COLUMNS)


def enrich_files(spark: SparkSession, exports: str, caches: str, school_pages: DataFrame,
                 gazetteer: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The whole job from files: a folder of results exports and one of old JSON caches.

    Returns the located schools, ranked and coloured per school year.  Writes
    them as CSV, markers and legend, with both grown caches as JSON, a report,
    and the lines and cache files that could not be read.
    """
    out = _out(spark, out_dir, "enrich_files")
    keep = _keeper(out)
    lines = keep(raw_files.read_export_lines(spark, exports), "lines")
    dumps = raw_files.read_cache_files(spark, caches)
    scored, run = from_files.enrich_lines(lines, dumps, school_pages, gazetteer, keep)
    rows = keep(run.rows, "rows")
    from_files.rejected_lines(lines).write.parquet(f"{out}/quarantine/lines")
    CD.unparsable_chunks(dumps).write.parquet(f"{out}/quarantine/caches")
    S.write_json_export(run.address_lookup, f"{out}/address_cache", "school_unit_code",
                        S.address_export_value())
    S.write_json_export(run.coord_lookup, f"{out}/coord_cache", "lookup_key", S.coord_export_value())
    S.write_enriched_csv_by_year(rows, f"{out}/csv", list(E.ENRICHED_COLUMNS))
    S.write_marker_layer(E.marker_layer(rows), f"{out}/markers")
    classify.legend_bins(rows).write.parquet(f"{out}/legend")
    known = spark.read.parquet(f"{out}/cached_addresses")
    hits = reports.flag_cache_hits(scored, known)
    reports.enrichment_report(scored, rows, hits, run.addresses).write.parquet(f"{out}/report")
    return rows.select(F.col("source_file").alias("file_name"), F.col("row_no").alias("line_no"),
                       *E.CACHED_COLUMNS)


# ------------------------------------------------------- lookups and dumps

def import_legacy_caches(spark: SparkSession, folder: str,
                         out_dir: str | None = None) -> DataFrame:
    """Merge dump entries into both lookups; write snapshots and a chunk quarantine."""
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "import_legacy_caches")
    merged = _materialize(I.import_legacy_caches(t.cache_dumps, t.address_lookup,
                                                 t.coord_lookup), f"{out}/merged")
    merged.where(F.col("kind") == "address").select(
        F.col("lookup_key").alias("school_unit_code"), "address").write.parquet(
        f"{out}/address_lookup")
    merged.where(F.col("kind") == "coord").select(
        "lookup_key", "latitude", "longitude").write.parquet(f"{out}/coord_lookup")
    CD.unparsable_chunks(t.cache_dumps).write.parquet(f"{out}/quarantine")
    return merged


def gazetteer_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    return I.gazetteer_from_responses(Tables(spark, folder).geocoder_responses)


def refresh_gazetteer_from_responses(spark: SparkSession, folder: str,
                                     out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "refresh_gazetteer")
    return _materialize(I.refresh_gazetteer(t.gazetteer, t.geocoder_responses),
                        f"{out}/gazetteer")


def approx_heavy_fetched_units(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_fetched_units(Tables(spark, folder).school_pages)


# ---------------------------------------------------------------- streams

def stream_clean_results(spark: SparkSession, folder: str, out_dir: str | None = None,
                         max_files_per_trigger: int = 16) -> DataFrame:
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "stream_clean_results")
    clean_results.run(spark, t.path("result_rows"), f"{out}/tables", f"{out}/checkpoint",
                      max_files_per_trigger)
    return clean_results.scored_table(spark, f"{out}/tables")


def stream_resolve_addresses(spark: SparkSession, folder: str, out_dir: str | None = None,
                             max_files_per_trigger: int = 16) -> DataFrame:
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "stream_resolve_addresses")
    stream_addresses.run(spark, t.path("school_pages"), t.address_lookup, f"{out}/tables",
                         f"{out}/checkpoint", max_files_per_trigger)
    return stream_addresses.lookup_table(spark, f"{out}/tables", t.address_lookup)


def stream_fetch_outcomes_hourly(spark: SparkSession, folder: str,
                                 out_dir: str | None = None,
                                 max_files_per_trigger: int = 16) -> DataFrame:
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "stream_fetch_outcomes")
    fetch_outcomes.run(spark, t.path("school_pages"), f"{out}/tables", f"{out}/checkpoint",
                       max_files_per_trigger)
    return fetch_outcomes.counts_table(spark, f"{out}/tables")


def stream_gazetteer_updates(spark: SparkSession, folder: str, out_dir: str | None = None,
                             max_files_per_trigger: int = 16) -> DataFrame:
    t = Tables(spark, folder)
    out = _out(spark, out_dir, "stream_gazetteer_updates")
    gazetteer_updates.run(spark, t.path("geocoder_responses"), f"{out}/tables",
                          f"{out}/checkpoint", max_files_per_trigger)
    updates = gazetteer_updates.updates_table(spark, f"{out}/tables")
    gazetteer_updates.upserted_gazetteer(t.gazetteer, updates).write.parquet(
        f"{out}/gazetteer")
    return updates


