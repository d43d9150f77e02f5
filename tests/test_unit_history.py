"""unit_history on a handful of built rows: latest version, municipal rank, colour."""

from __future__ import annotations

from datetime import datetime

from meritmap.functions.style import PALETTE
from meritmap.plans.enrich import unit_history

RESULT_DDL = ("source_file string, row_no long, school_unit_code string, school_name string, "
              "municipality string, municipality_code string, owner_type string, "
              "merit_raw string, pupils_raw string, pass_share_raw string, "
              "math_points_raw string, school_year int, loaded_at timestamp")


def result_row(source_file, row_no, code, municipality, municipality_code, merit, loaded):
    return (source_file, row_no, code, f"Skola {code}", municipality, municipality_code,
            "Kommunal", merit, "20", "90,0", "15,0", 2024, loaded)


def test_latest_version_rank_and_colour(spark):
    # Made-up schools, addresses and coordinates for this test only.
    early, late = datetime(2024, 6, 1), datetime(2024, 9, 1)
    rows = [
        result_row("prelim.csv", 1, "00000001", "Aby", "0001", "200,0", early),
        result_row("final.csv", 1, "00000001", "Aby", "0001", "220,0", late),
        result_row("final.csv", 1, "00000001", "Aby", "0001", "220,0", late),  # loaded twice
        result_row("final.csv", 2, "00000002", "Aby", "0001", "250,0", late),
        result_row("final.csv", 3, "00000003", "Byn", "0002", "100,0", late),
    ]
    results = spark.createDataFrame(rows, RESULT_DDL)
    addresses = spark.createDataFrame(
        [("00000001", "Storgatan 1", late), ("00000002", "Storgatan 2", late)],
        "school_unit_code string, address string, cached_at timestamp")
    coords = spark.createDataFrame(
        [("Storgatan 1|Aby", 59.0, 18.0, late), ("Storgatan 2|Aby", 59.1, 18.1, late)],
        "lookup_key string, latitude double, longitude double, cached_at timestamp")

    got = {r.school_id: r for r in unit_history(results, addresses, coords).collect()}

    assert set(got) == {"00000001", "00000002", "00000003"}
    one, two, three = got["00000001"], got["00000002"], got["00000003"]
    assert one.merit_value == 220.0 and two.merit_value == 250.0
    assert (two.rank, one.rank, one.group_size) == (1, 2, 2)
    assert (three.rank, three.group_size) == (1, 1)
    # The year's located scores span 200..250, so 220 falls in bucket 4 and 250 in the last.
    assert (one.bucket, one.color) == (4, PALETTE[4])
    assert (two.bucket, two.color) == (9, PALETTE[9])
    assert three.bucket is None and three.color is None
