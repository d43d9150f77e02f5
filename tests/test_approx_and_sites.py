"""Approximate queries keep their stated bounds; sites equal a union-find."""

from __future__ import annotations

import pytest

from meritmap import jobs
from meritmap.operators import ingest
from meritmap.tables import Tables
from tests.conftest import sample


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_bound(spark, folder):
    scored = ingest.scored_rows(Tables(spark, sample(folder)).result_rows).collect()
    exact = {}
    for r in scored:
        exact.setdefault((r.municipality_code, r.school_year), set()).add(r.school_id)
    got = {(r.municipality_code, r.school_year): r.units_estimate
           for r in jobs.approx_distinct_schools_by_municipality(spark, sample(folder)).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= max(1, 0.05 * len(ids))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_bound(spark, folder):
    scored = ingest.scored_rows(Tables(spark, sample(folder)).result_rows).collect()
    by_year = {}
    for r in scored:
        by_year.setdefault(r.school_year, []).append(r.merit_value)
    got = jobs.approx_merit_quantiles(spark, sample(folder)).collect()
    assert len(got) == 5 * len(by_year)
    for r in got:
        values = sorted(by_year[r.school_year])
        n = len(values)
        assert r.merit in values
        lo = sum(v < r.merit for v in values)
        hi = sum(v <= r.merit for v in values)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_fetched_units(spark, folder):
    pages = Tables(spark, sample(folder)).school_pages.collect()
    total = len(pages)
    counts = {}
    for p in pages:
        counts[p.school_unit_code] = counts.get(p.school_unit_code, 0) + 1
    got = {r.school_unit_code: r.fetches_estimate
           for r in jobs.approx_heavy_fetched_units(spark, sample(folder)).collect()}
    for code, n in counts.items():
        if n >= 0.01 * total:
            assert code in got
        if n < 0.005 * total:
            assert code not in got
    for code, est in got.items():
        assert abs(est - counts[code]) <= 0.001 * total
