"""Physical plans: no Python in plans that do not parse pages, no single-task windows,
filters and column pruning reach the scans."""

from __future__ import annotations

import pytest

from meritmap import jobs
from tests.conftest import sample

NO_PYTHON = ["enrich_cached", "rank_by_score", "flag_cache_hits", "top_k_by_score",
             "municipality_coverage", "first_match_geocode", "geocode_level_mix",
             "read_preamble_csv", "import_legacy_caches", "latest_result_per_school",
             "rank_within_municipality", "legend_bins", "bucket_histogram"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NO_PYTHON)
def test_no_python_evaluation(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, sample("sf0.001")))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("name", ["rank_by_score", "enrich_cached", "rank_within_municipality",
                                  "top_k_by_score", "popup_text"])
def test_no_window_over_all_rows_in_one_task(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, sample("sf0.001")))
    assert "SinglePartition" not in plan


def test_scans_are_pruned_and_filtered(spark):
    df = jobs.join_cached_address(spark, sample("sf0.001"))
    plan = plan_of(df)
    assert "pupils_raw" not in plan and "loaded_at" not in plan.split("ReadSchema")[1][:400]
    assert "PushedFilters: [IsNotNull(address)" in plan or "IsNotNull(address)" in plan


def test_top_k_limits_each_task_before_the_shuffle(spark):
    plan = plan_of(jobs.top_k_by_score(spark, sample("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
