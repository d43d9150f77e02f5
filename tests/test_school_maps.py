"""Map tiles, nearest schools, relocations, page review and the job that starts from files.

All rows are made up for the tests.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from meritmap import jobs
from meritmap.operators import neighbours, page_review, relocation, tiles
from meritmap.session import local_path, scratch_path

SCHOOLS = "school_year int, school_id string, merit_value double, latitude double, longitude double"


def km(a, b):
    p, q = math.radians(a[3]), math.radians(b[3])
    h = (math.sin((q - p) / 2) ** 2
         + math.cos(p) * math.cos(q) * math.sin(math.radians(b[4] - a[4]) / 2) ** 2)
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def made_up_schools():
    r = random.Random(5)
    rows = [(2020, f"c{i:03}", 200.0, 59.3 + r.random() / 50, 18.0 + r.random() / 50) for i in range(120)]
    rows += [(2020, f"s{i:03}", 210.0, 55 + 14 * r.random(), 11 + 13 * r.random()) for i in range(60)]
    rows += [(2020, f"p{i:03}", 220.0, 59.31, 18.01) for i in range(40)]
    rows += [(2020, "w1", 1.0, 10.0, 179.99), (2020, "w2", 1.0, 10.0, -179.99), (2020, "south", 1.0, -90.0, 0.0)]
    return rows + [(2021, "a", 1.0, 59.0, 18.0), (2021, "b", 2.0, 60.0, 18.0), (2022, "alone", 3.0, 59.0, 18.0)]


def test_nearest_schools_equal_all_distances_compared(spark):
    rows = made_up_schools()
    got = {(r.school_year, r.school_id, r.neighbour_no): r for r in
           neighbours.nearest_schools(spark.createDataFrame(rows, SCHOOLS), 5).collect()}
    expected = {}
    for a in rows:
        near = sorted((km(a, b), b[1]) for b in rows if b[0] == a[0] and b[1] != a[1])[:5]
        expected |= {(a[0], a[1], i): n for i, n in enumerate(near, 1)}
    assert got.keys() == expected.keys()
    for key, (distance, other) in expected.items():
        assert got[key].neighbour_id == other and abs(got[key].distance_km - distance) < 1e-6


def rows_made(plan) -> list[int]:
    """How many rows each step of a finished plan put out."""
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        return rows_made(plan.executedPlan())
    if plan.getClass().getSimpleName().endswith("QueryStageExec"):
        return rows_made(plan.plan())
    counts = [plan.metrics().get(name) for name in ("numOutputRows", "pythonNumRowsReceived")]
    children = plan.children()
    return ([c.get().value() for c in counts if c.isDefined()]
            + [n for i in range(children.size()) for n in rows_made(children.apply(i))])


def test_nearest_schools_are_found_among_few_candidates(spark):
    r = random.Random(6)
    rows = [(2020, f"{i:04}", 200.0, 59 + r.random(), 18 + r.random()) for i in range(3000)]
    found = neighbours.nearest_schools(spark.createDataFrame(rows, SCHOOLS), 5)
    assert len(found.collect()) == 5 * len(rows)
    assert max(rows_made(found._jdf.queryExecution().executedPlan())) < 15 * len(rows)


def test_tiles_follow_the_projection_at_every_zoom(spark):
    rows = made_up_schools()
    df = spark.createDataFrame(rows, SCHOOLS)
    expected: dict = {}
    for year, _, merit, lat, lon in rows:
        for zoom in range(5, 19):
            n, phi = 2 ** zoom, math.radians(lat)
            x = math.floor(n * (lon + 180) / 360)
            y = n - 1 if lat == -90 else math.floor(n * (1 - math.log(math.tan(phi) + 1 / math.cos(phi)) / math.pi) / 2)
            expected.setdefault((year, zoom, x, y), []).append(merit)
    got = {(r.school_year, r.zoom, r.tile_x, r.tile_y): r for r in tiles.map_tiles(df, df).collect()}
    assert got.keys() == expected.keys()
    for key, merits in expected.items():
        assert got[key].schools == len(merits)
        assert math.isclose(got[key].mean_merit, sum(merits) / len(merits))
        assert got[key].color.startswith("#")


def test_relocation_moves_only_schools_with_a_placed_newer_address(spark):
    old, new = datetime(2020, 1, 1), datetime(2021, 1, 1)
    units = ("placed", "older", "unplaced", "same")
    lookup = spark.createDataFrame([(u, "Väg 1", old) for u in units],
                                   "school_unit_code string, address string, cached_at timestamp_ntz")
    drift = spark.createDataFrame(
        [("placed", "Väg 1", "Gata 2", new), ("older", "Väg 1", "Gata 2", datetime(2019, 1, 1)),
         ("unplaced", "Väg 1", "Kontakt", new), ("same", "Väg 1", "Väg 1 A", new)],
        "school_unit_code string, cached_address string, page_address string, fetched_at timestamp_ntz")
    scored = spark.createDataFrame([(u, "Lund", old, "f", 1) for u in units] + [("placed", "Ystad", new, "f", 1)],
                                   "school_id string, municipality string, loaded_at timestamp_ntz, source_file string, row_no long")
    coords = spark.createDataFrame([("Väg 1|Lund", 1.0, 2.0, old)],
                                   "lookup_key string, latitude double, longitude double, cached_at timestamp_ntz")
    gazetteer = spark.createDataFrame(
        [("Gata 2, Sweden", 9.0, 9.0), ("Gata 2, Ystad, Sweden", 3.0, 4.0), ("Lund, Sweden", 5.0, 5.0),
         ("Väg 1 A, Lund, Sweden", 1.0, 2.0)], "query string, latitude double, longitude double")
    moved = relocation.relocated_schools(drift, lookup, scored, coords, gazetteer)
    assert [tuple(r) for r in moved.collect()] == [
        ("placed", "Ystad", "Väg 1", "Gata 2", None, None, 3.0, 4.0, new)]
    addresses = {r[0]: (r[1], r[2]) for r in relocation.corrected_addresses(lookup, moved).collect()}
    assert addresses == {u: ("Gata 2", new) if u == "placed" else ("Väg 1", old) for u in units}
    assert {tuple(r) for r in relocation.corrected_coords(coords, moved).collect()} == {
        ("Väg 1|Lund", 1.0, 2.0, old), ("Gata 2|Ystad", 3.0, 4.0, new)}


def test_unresolved_pages_show_the_strongest_line(spark):
    day = datetime(2020, 1, 1)
    pages = [("a", 1, day, 200, "<p>Om oss</p>\n<p> Storgatan 12 B </p>\n\n<p>123 45 Lund</p>\n<p>Ring 5-6</p>"),
             ("b", 2, day, 200, "<p>Adress: Storgatan 1</p>"), ("c", 3, day, 200, None),
             ("d", 4, day, 200, "<p>Hej</p>"), ("e", 5, day, 404, "<p>Storgatan 1</p>"),
             ("f", 6, day, 200, "<p>Storgatan 1</p>"), ("f", 7, day, 200, "<p>Adress: Storgatan 1</p>")]
    df = spark.createDataFrame(pages, "school_unit_code string, fetch_id long, fetched_at timestamp_ntz, status int, html string")
    got = {r.school_unit_code: (r.strength, r.line, r.context) for r in page_review.unresolved_pages(df).collect()}
    assert got == {"a": (1, "Storgatan 12 B", "Om oss\nStorgatan 12 B\n123 45 Lund"),
                   "c": (0, None, None), "d": (0, None, None)}


def test_files_in_map_rows_and_grown_caches_out(spark):
    base = Path(local_path(scratch_path(spark, "files-test")))
    header = "Skola;Skol-enhetskod;Skolkommun;Genomsnittligt meritvärde (17 ämnen)"
    lines = ["x"] * 5 + [header, "Norr;1;Lund;250,5", "Syd;2;Lund;200", "Öst;3;Lund;..", "fel", "Väst;;Lund;210"]
    (base / "exports").mkdir(parents=True)
    (base / "exports" / "skolor_2023.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    for kind, text in (("address", '{"1": "Väg 1", "9": null}'), ("coord", '{"Väg 1|Lund": [55.0, 13.0]}'), ("coord", "{")):
        part = base / "caches" / f"kind={kind}" / "dump_name=d" / "written_at=2020-01-01" / f"chunk_no={len(text)}"
        part.mkdir(parents=True)
        (part / "body.json").write_text(text, encoding="utf-8")
    pages = spark.createDataFrame([(1, "2", datetime(2020, 1, 1), 200, "<p>Adress: Gata 2</p>")],
                                  "fetch_id long, school_unit_code string, fetched_at timestamp_ntz, status int, html string")
    gazetteer = spark.createDataFrame([("Gata 2, Lund, Sweden", 56.0, 14.0)], "query string, latitude double, longitude double")
    out = scratch_path(spark, "files-out")
    rows = jobs.enrich_files(spark, str(base / "exports"), str(base / "caches"), pages, gazetteer, out).orderBy("rank").collect()
    assert [(r.file_name, r.line_no, r.school_id, r.address, r.latitude, r.school_year, r.bucket, r.rank, r.total)
            for r in rows] == [("skolor_2023.csv", 7, "1", "Väg 1", 55.0, 2023, 9, 1, 2),
                               ("skolor_2023.csv", 8, "2", "Gata 2", 56.0, 2023, 0, 2, 2)]

    def export(name):
        return json.loads("".join(p.read_text(encoding="utf-8")
                                  for p in sorted(Path(local_path(f"{out}/{name}")).glob("part-*"))))

    assert export("address_cache") == {"1": "Väg 1", "9": None, "2": "Gata 2"}
    assert export("coord_cache") == {"Väg 1|Lund": [55.0, 13.0], "Gata 2|Lund": [56.0, 14.0]}
    rejected = spark.read.parquet(f"{out}/quarantine/lines").select("line_no", "reason").collect()
    assert {tuple(r) for r in rejected} == {(9, "bad_score"), (10, "bad_width"), (11, "missing_id")}
    assert spark.read.parquet(f"{out}/quarantine/caches").count() == 1
    assert spark.read.parquet(f"{out}/legend").count() == 10
    assert spark.read.parquet(f"{out}/markers").count() == 2
    assert spark.read.parquet(f"{out}/report").select(F.col("processed"), "mapped").first()[:] == (2, 2)
