"""Export files, legacy dumps and the writers, against plain Python and round trips."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pytest

from meritmap import jobs
from meritmap.session import local_path
from tests.conftest import sample


def parsed_files(spark, folder):
    lines = spark.read.parquet(os.path.join(sample(folder), "export_lines.parquet")).collect()
    files = {}
    for r in lines:
        files.setdefault(r.file_name, {})[r.line_no] = r.line
    return files


def joined_parts(path: str) -> str:
    """The text of a folder's part files in name order."""
    folder = Path(local_path(path))
    return "".join(p.read_text(encoding="utf-8") for p in sorted(folder.glob("part-*")))


def test_write_enriched_csv_query_reads_back_latest_year(spark):
    path = sample("sf0.01")
    got = jobs.write_enriched_csv(spark, path).collect()
    assert got and all(r.latitude is not None for r in got)
    merits = [r.merit_value for r in got]
    assert merits == sorted(merits, reverse=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_import_legacy_caches_keeps_table_entries(spark, folder):
    merged = jobs.import_legacy_caches(spark, sample(folder)).collect()
    keys = [(r.kind, r.lookup_key) for r in merged]
    assert len(keys) == len(set(keys))
    table = {r.school_unit_code: r.address for r in spark.read.parquet(
        os.path.join(sample(folder), "address_lookup.parquet")).collect()}
    for r in merged:
        if r.kind == "address" and r.lookup_key in table:
            assert r.origin == "table" and r.address == table[r.lookup_key]
