"""The command line lists the jobs and runs one into a new output folder."""

from __future__ import annotations

from meritmap.__main__ import job_names, main
from meritmap.session import scratch_path
from tests.conftest import sample


def test_lists_every_job(capsys):
    main(["list"])
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert {"enrich_cached", "value_after_label", "extract_address", "stream_clean_results"} \
        <= set(listed)


def test_runs_a_job_into_an_output_folder(spark, capsys):
    out = scratch_path(spark, "cli-test")
    main(["lookup_coverage", sample("sf0.001"), "--out", out])
    assert "wrote" in capsys.readouterr().out
    row = spark.read.parquet(f"{out}/result").collect()[0]
    assert row.address_entries >= row.address_failures
