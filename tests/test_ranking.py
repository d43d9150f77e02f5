"""Ranking and first-row flags stay exact under heavy ties, copies and hot groups."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from meritmap.operators.ranking import rank_rows
from meritmap.operators.reports import flag_cache_hits


def skewed_rows(n=3000, seed=3):
    """Made-up scored rows: a third share one score, a tenth are copies of one row."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        year = 2020 if i % 3 else 2021
        merit = 200.0 if i % 3 == 0 else round(rnd.uniform(80, 340), 1)
        rows.append((f"{rnd.randrange(500):08d}", merit, year, f"f{i % 7}", i))
    rows += [("00000042", 250.0, 2020, "dup", 1)] * (n // 10)
    rows.append(("00000043", 100.0, None, "nullyear", 1))
    return rows


def by_year_rank(t):
    return (t[0] is None, t[0] or 0, t[1])


SCHEMA = "school_id string, merit_value double, school_year int, source_file string, row_no long"


@pytest.mark.parametrize("slices", [1, 5, 16])
def test_rank_rows_matches_a_sort(spark, slices):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    order = [F.desc("merit_value"), "school_id", "source_file", "row_no"]
    got = rank_rows(df, ["school_year"], order, extent_of="merit_value", slices=slices)
    got = [(r.school_year, r.rank, r.total, r.school_id, r.merit_value, r.source_file,
            r.row_no, r.merit_value_min, r.merit_value_max) for r in got.collect()]
    want = []
    for year in {r[2] for r in rows}:
        group = sorted((r for r in rows if r[2] == year),
                       key=lambda r: (-r[1], r[0], r[3], r[4]))
        lo, hi = min(r[1] for r in group), max(r[1] for r in group)
        want += [(year, i + 1, len(group), *r[:2], r[3], r[4], lo, hi)
                 for i, r in enumerate(group)]
    assert sorted(got, key=by_year_rank) == sorted(want, key=by_year_rank)


def test_flag_cache_hits_with_copies(spark):
    rows = skewed_rows(600)
    df = spark.createDataFrame(rows, SCHEMA)
    lookup = spark.createDataFrame([("00000001", None), ("00000002", "Väg 1")],
                                   "school_unit_code string, address string")
    got = flag_cache_hits(df, lookup).collect()
    cached = {"00000001", "00000002"}
    seen, want = set(), []
    for r in sorted(rows, key=lambda r: (-r[1], r[0], r[3], r[4])):
        want.append((r[0], r[3], r[4], r[0] in cached or r[0] in seen))
        seen.add(r[0])
    assert sorted(tuple(x) for x in got) == sorted(want)
    misses = {}
    for r in got:
        misses[r.school_id] = misses.get(r.school_id, 0) + (not r.hit)
    assert max(misses.values()) == 1
