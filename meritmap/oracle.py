"""Index of the reference SQL kept beside each query's code.

Each statement is DuckDB SQL over views named after the input tables and
states the full result of one query; tests compare the Spark jobs with it.
Queries whose result depends on HTML parsing, geocoding of fetched pages,
connected components or approximation have no entry here; their tests use
brute-force Python versions or stated error bounds instead.
"""

from meritmap.operators import ingest, lookups, municipal, reports
from meritmap.plans import enrich, incremental, revisions
from meritmap.streaming import fetch_outcomes

ORACLE_SQL: dict[str, str] = {
    "ingest_results_export": ingest.INGEST_RESULTS_EXPORT_SQL,
    "stream_clean_results": ingest.INGEST_RESULTS_EXPORT_SQL,
    "quarantine_bad_rows": ingest.QUARANTINE_BAD_ROWS_SQL,
    "parse_decimal_comma": ingest.PARSE_DECIMAL_COMMA_SQL,
    "ingest_counts": ingest.INGEST_COUNTS_SQL,
    "latest_result_per_school": ingest.LATEST_RESULT_PER_SCHOOL_SQL,
    "municipality_results": municipal.MUNICIPALITY_RESULTS_SQL,
    "municipality_revisions": revisions.MUNICIPALITY_REVISIONS_SQL,
    "rank_within_municipality": ingest.RANK_WITHIN_MUNICIPALITY_SQL,
    "normalize_school_ids": ingest.NORMALIZE_SCHOOL_IDS_SQL,
    "top_k_by_score": ingest.TOP_K_BY_SCORE_SQL,
    "threshold_band": ingest.THRESHOLD_BAND_SQL,
    "band_counts": ingest.BAND_COUNTS_SQL,
    "ownership_style": ingest.OWNERSHIP_STYLE_SQL,
    "join_cached_address": lookups.JOIN_CACHED_ADDRESS_SQL,
    "join_cached_coords": lookups.JOIN_CACHED_COORDS_SQL,
    "display_address": lookups.DISPLAY_ADDRESS_SQL,
    "lookup_key": lookups.LOOKUP_KEY_SQL,
    "lookup_misses": lookups.LOOKUP_MISSES_SQL,
    "page_worklist": lookups.PAGE_WORKLIST_SQL,
    "accept_pages": lookups.ACCEPT_PAGES_SQL,
    "geocode_candidates": lookups.GEOCODE_CANDIDATES_SQL,
    "geocode_candidates_street": lookups.GEOCODE_CANDIDATES_STREET_SQL,
    "first_match_geocode": lookups.FIRST_MATCH_GEOCODE_SQL,
    "geocode_level_mix": lookups.GEOCODE_LEVEL_MIX_SQL,
    "enrich_cached": enrich.ENRICH_CACHED_SQL,
    "enrich_cached_typed": enrich.ENRICH_CACHED_TYPED_SQL,
    "rank_by_score": enrich.RANK_BY_SCORE_SQL,
    "score_bucket": enrich.SCORE_BUCKET_SQL,
    "bucket_color": enrich.BUCKET_COLOR_SQL,
    "bucket_histogram": enrich.BUCKET_HISTOGRAM_SQL,
    "legend_bins": enrich.LEGEND_BINS_SQL,
    "score_extent": enrich.SCORE_EXTENT_SQL,
    "mean_score": enrich.MEAN_SCORE_SQL,
    "ownership_counts": enrich.OWNERSHIP_COUNTS_SQL,
    "popup_text": enrich.POPUP_TEXT_SQL,
    "marker_layer": enrich.MARKER_LAYER_SQL,
    "map_layers": enrich.MAP_LAYERS_SQL,
    "colocated_schools": enrich.COLOCATED_SCHOOLS_SQL,
    "municipality_coverage": enrich.MUNICIPALITY_COVERAGE_SQL,
    "write_enriched_csv": enrich.WRITE_ENRICHED_CSV_SQL,
    "enrich_top_cached": enrich.ENRICH_TOP_CACHED_SQL,
    "lookup_coverage": reports.LOOKUP_COVERAGE_SQL,
    "flag_cache_hits": reports.FLAG_CACHE_HITS_SQL,
    "lookup_key_collisions": reports.LOOKUP_KEY_COLLISIONS_SQL,
    "unlocated_schools": reports.UNLOCATED_SCHOOLS_SQL,
    "score_trend": ingest.SCORE_TREND_SQL,
    "unit_history": enrich.UNIT_HISTORY_SQL,
    "gazetteer_from_responses": incremental.GAZETTEER_FROM_RESPONSES_SQL,
    "refresh_gazetteer_from_responses": incremental.REFRESH_GAZETTEER_SQL,
    "stream_gazetteer_updates": incremental.LATEST_HITS_SQL,
    "write_lookup": incremental.WRITE_LOOKUP_SQL,
    "stream_fetch_outcomes_hourly": fetch_outcomes.FETCH_OUTCOMES_HOURLY_SQL,
}
