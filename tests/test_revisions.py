"""Revisions of municipality results, however the loads are split."""

from __future__ import annotations

import pytest

from meritmap import jobs
from meritmap.plans import revisions
from meritmap.session import scratch_path
from tests.compare import assert_same_rows, normalized
from tests.conftest import sample


@pytest.mark.parametrize("folder, runs", [("sf0.01", 1), ("sf0.01", 5), ("odd", 3)])
def test_splitting_the_loads_changes_nothing(spark, folder, runs):
    found = jobs.municipality_revisions(spark, sample(folder), runs=runs)
    assert_same_rows(found, sample(folder), revisions.MUNICIPALITY_REVISIONS_SQL)


def test_replaced_and_moved_results_are_taken_back(spark):
    # Made-up loads: a school's score is replaced, then it moves to another municipality within the day.
    columns = ("school_unit_code string, school_name string, municipality string, municipality_code string, owner_type string, merit_raw string, "
               "school_year int, source_file string, row_no long, loaded_at string")
    loads = [("1", "A", "100", 1, "2020-01-01 08:00:00"), ("2", "A", "200", 2, "2020-01-01 09:00:00"), ("1", "A", "300", 3, "2020-01-02 08:00:00"),
             ("1", "B", "300", 4, "2020-01-03 08:00:00"), ("1", "C", "50", 5, "2020-01-03 09:00:00"), ("2", "A", "200", 2, "2020-01-01 09:00:00")]
    rows = spark.createDataFrame([(u, "n", "m", c, None, m, 2020, "f", n, at) for u, c, m, n, at in loads], columns)
    rows = rows.withColumn("loaded_at", rows.loaded_at.cast("timestamp_ntz"))
    want = [("A", "2020-01-01", 2, 150.0), ("A", "2020-01-02", 2, 250.0), ("A", "2020-01-03", 1, 200.0), ("C", "2020-01-03", 1, 50.0)]
    # The second division cuts the third day in two, and one load is run twice.
    for limits in ([None], ["2020-01-01 08:30:00", "2020-01-03 08:30:00", "2020-01-03 08:30:00", None, None]):
        state = scratch_path(spark, "revisions-test")
        for until in limits:
            revisions.load_versions(spark, rows, state, until)
        found = revisions.municipality_revisions(spark, state)
        got = normalized(found.selectExpr("municipality_code", "string(day)", "schools", "mean_merit").collect())
        assert [r for r in got if r[0] != "B"] == sorted(want)
        # Loaded in one go or in two, municipality B never held the school at the end of a day.
        assert not [r for r in got if r[0] == "B"]
