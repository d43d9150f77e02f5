"""Properties of the jobs: partition independence, idempotent growth, atomic commits."""

from __future__ import annotations

from pyspark.sql import functions as F

from meritmap import jobs
from meritmap.operators import ingest, lookups as L
from meritmap.plans import enrich as E
from meritmap.plans.incremental import ADDRESS_SCHEMA, IncrementStore
from meritmap.session import scratch_path, write_text_file
from meritmap.tables import Tables
from tests.compare import normalized
from tests.conftest import sample


def test_results_do_not_depend_on_partitioning(spark):
    folder = sample("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = normalized(jobs.enrich_cached(spark, folder).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = normalized(jobs.enrich_cached(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_second_run_over_grown_lookups_resolves_nothing_new(spark):
    t = Tables(spark, sample("odd"))
    run = E.enrich_full(t.result_rows, t.address_lookup, t.school_pages, t.coord_lookup,
                        t.gazetteer)
    grown_addr = run.address_lookup.drop("added").checkpoint()
    grown_coord = run.coord_lookup.drop("added").checkpoint()
    # Growing again with the same answers adds nothing (merging is idempotent).
    again = L.grown_address_lookup(grown_addr, run.addresses)
    assert again.where(F.col("added")).count() == 0
    assert again.count() == grown_addr.count()
    scored = ingest.scored_rows(t.result_rows)
    second = L.resolve_addresses(scored, grown_addr, t.school_pages)
    assert second.where(F.col("source") == "page").count() == 0
    pairs = L.address_pairs(scored, second)
    coords = L.resolve_coords(pairs, grown_coord, t.gazetteer)
    assert coords.where(F.col("source") == "gazetteer").count() == 0


def test_cached_run_after_full_run_keeps_rows_with_real_addresses(spark):
    t = Tables(spark, sample("odd"))
    run = E.enrich_full(t.result_rows, t.address_lookup, t.school_pages, t.coord_lookup,
                        t.gazetteer)
    full = run.processed.where(F.col("latitude").isNotNull() & (F.col("address") != ""))
    cached = E.located_cached(t.result_rows, run.address_lookup.drop("added"),
                              run.coord_lookup.drop("added"))
    cols = ["school_id", "source_file", "row_no", "address", "latitude", "longitude"]
    assert normalized(cached.select(*cols).collect()) == normalized(full.select(*cols).collect())


def test_uncommitted_increments_stay_invisible(spark):
    root = scratch_path(spark, "store-test")
    store = IncrementStore(spark, root)
    # Made-up lookup rows.
    rows = spark.createDataFrame([("00000001", "Väg 1"), ("00000002", None)], ADDRESS_SCHEMA)
    rows.write.parquet(f"{root}/address/half-written")
    assert store.read("address", ADDRESS_SCHEMA).count() == 0
    store.commit("batch-1", {"address": rows})
    assert store.read("address", ADDRESS_SCHEMA).count() == 2
    write_text_file(spark, f"{root}/_commits/notes.txt", "not a marker")
    assert [m["name"] for m in IncrementStore(spark, root).committed()] == ["batch-1"]
