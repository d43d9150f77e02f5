"""Every query with reference SQL returns exactly the rows that SQL states."""

from __future__ import annotations

import pytest

from meritmap import jobs
from meritmap.oracle import ORACLE_SQL
from tests.compare import assert_same_rows
from tests.conftest import sample


def job_for(name: str):
    return getattr(jobs, name, None) or getattr(jobs, f"{name}_query")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, name, folder):
    path = sample(folder)
    assert_same_rows(job_for(name)(spark, path), path, ORACLE_SQL[name])
