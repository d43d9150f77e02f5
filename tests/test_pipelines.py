"""Full enrichment and page-based queries against the plain-Python statement."""

from __future__ import annotations

import pytest

from meritmap import jobs
from meritmap.plans import incremental as I
from meritmap.session import scratch_path
from meritmap.tables import Tables
from tests.compare import normalized
from tests.conftest import sample

FOLDERS = ["sf0.01", "odd"]
FULL = ["school_id", "school_name", "municipality", "address", "merit_value", "latitude",
        "longitude", "school_year", "bucket", "color"]


def table(spark, folder, name):
    return [r.asDict() for r in Tables(spark, sample(folder)).__getattr__(name).collect()]


def inputs(spark, folder):
    names = ["result_rows", "address_lookup", "school_pages", "coord_lookup", "gazetteer"]
    return {n: table(spark, folder, n) for n in names}


def project(rows, cols):
    return normalized([tuple(r[c] for c in cols) for r in rows])


def test_resumed_run_equals_one_run(spark):
    folder = sample("sf0.01")
    state = scratch_path(spark, "resume-test")
    t = Tables(spark, folder)
    args = (spark, t.result_rows, t.address_lookup, t.school_pages, t.coord_lookup,
            t.gazetteer, state)
    stops = 0
    while True:
        try:
            # A restart may ask for another number of batches; the first one holds.
            rows = I.enrich_resume(*args, batches=3 + stops, stop_after=2)
            break
        except I.Interrupted:
            stops += 1
    assert stops >= 2
    one = jobs.enrich_full(spark, folder).collect()
    assert normalized(rows.select(*FULL).collect()) == normalized(one)
    # Every saved key is saved once, and a further run adds nothing.
    store = I.IncrementStore(spark, state)
    before = len(store.committed())
    addr = store.read("address", I.ADDRESS_SCHEMA)
    assert addr.count() == addr.select("school_unit_code").distinct().count()
    coord = store.read("coord", I.COORD_SCHEMA)
    assert coord.count() == coord.select("lookup_key").distinct().count()
    again = I.enrich_resume(*args, batches=3)
    assert len(store.committed()) == before
    assert normalized(again.select(*FULL).collect()) == normalized(one)


def test_new_exports_in_batches_equal_one_run(spark):
    folder = sample("odd")
    state = scratch_path(spark, "new-exports-test")
    got = jobs.enrich_new_exports(spark, folder, state_dir=state, runs=3).collect()
    one = jobs.enrich_full(spark, folder).collect()
    assert normalized(got) == normalized(one)
    t = Tables(spark, folder)
    # A rerun over the same rows commits nothing new.
    store = I.IncrementStore(spark, state)
    before = len(store.committed())
    I.enrich_new_exports(spark, t.result_rows, t.address_lookup, t.school_pages,
                         t.coord_lookup, t.gazetteer, state)
    assert len(store.committed()) == before
