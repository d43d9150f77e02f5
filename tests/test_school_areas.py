"""Areas of close schools, compared with counting and linking every pair of schools.

All schools are made up for the tests.
"""

from __future__ import annotations

import math
import random

import pytest

from meritmap import jobs
from meritmap.operators import areas
from tests.conftest import sample
from tests.test_school_maps import SCHOOLS, km, made_up_schools


def compared_in_pairs(rows, radius, minimum):
    """(year, school): its area, whether it is central, and the area's size and mean score."""
    out = {}
    for year in {r[0] for r in rows}:
        own = {r[1]: r for r in rows if r[0] == year}
        near = {a: [b for b in own if km(own[a], own[b]) <= radius] for a in own}
        central = {a for a in own if len(near[a]) >= minimum}
        area: dict = {}
        for first in sorted(central):
            reached = [] if first in area else [first]
            while reached:
                a = reached.pop()
                if a not in area:
                    area[a] = first
                    reached += [b for b in near[a] if b in central]
        for a in own.keys() - central:
            beside = [(km(own[a], own[b]), b) for b in near[a] if b in central]
            if beside:
                area[a] = area[min(beside)[1]]
        for a, name in area.items():
            merits = [own[b][2] for b in area if area[b] == name]
            out[year, a] = (name, a in central, len(merits), sum(merits) / len(merits))
    return out


def check(found, expected):
    got = {(r.school_year, r.school_id): r for r in found.collect()}
    assert got.keys() == expected.keys()
    for key, (area, central, schools, merit) in expected.items():
        r = got[key]
        assert (r.area_id, r.central, r.area_schools) == (area, central, schools)
        assert math.isclose(r.area_merit, merit)


def crowds():
    """Forty years, each with crowds of schools at distances about the radius, and single schools around."""
    r = random.Random(11)
    rows = []
    for year in range(2000, 2040):
        spots = [(59 + r.random() / 8, 18 + r.random() / 4) for _ in range(5)]
        width = r.choice([0.002, 0.01, 0.03])
        for i in range(70):
            lat, lon = r.choice(spots) if i < 60 else (59 + r.random() / 8, 18 + r.random() / 4)
            rows.append((year, f"{i:02}:{year}", float(r.randrange(100, 300)), lat + width * r.random(), lon + 2 * width * r.random()))
    return rows


def close_edges():
    """Two crowds a year, apart by more than 3 km but for the northern edge of the southern one."""
    rows = []
    for year in range(2000, 2030):
        south = 59 + (year - 2000) / 70
        lats = [south + i * 0.0002 for i in range(5)] + [south + 3.05 / 111.195 + i * 0.0002 for i in range(5)]
        rows += [(year, f"{i}", 200.0 + i, lat, 18.0) for i, lat in enumerate(lats)]
    return rows


@pytest.mark.parametrize("make, radius, minimum", [(crowds, 3.0, 5), (close_edges, 3.0, 5), (made_up_schools, 0.2, 4), (made_up_schools, 80.0, 3)])
def test_areas_equal_all_pairs_compared(spark, make, radius, minimum):
    rows = make()
    check(areas.school_areas(spark.createDataFrame(rows, SCHOOLS), radius, minimum), compared_in_pairs(rows, radius, minimum))


def test_areas_of_the_odd_tables(spark):
    located = jobs._located_schools(jobs.Tables(spark, sample("odd")))
    rows = [tuple(r) for r in located.select("school_year", "school_id", "merit_value", "latitude", "longitude").collect()]
    check(jobs.school_areas(spark, sample("odd")), compared_in_pairs(rows, 3.0, 5))


def test_no_schools_no_areas(spark):
    assert areas.school_areas(spark.createDataFrame([], SCHOOLS)).count() == 0
