"""Small cases, written out by hand, for inputs that real files hold only rarely."""

from __future__ import annotations

from pyspark.sql import functions as F

from meritmap.functions.responses import first_location
from meritmap.functions.scores import parse_decimal_comma
from meritmap.functions.text import with_page_text
from meritmap.operators import lookups
from meritmap.operators.components import connected_components
from meritmap.operators.ingest import select_canonical
from meritmap.operators.reports import flag_cache_hits


def test_custom_elements_and_stray_quotes(spark):
    pages = ["<p>a</p><style-guide>b</style-guide><script-box>c</script-box><p>d</p>", "<p class=it's>e</p>f", '<p title="x>y">g</p>']
    df = spark.createDataFrame(enumerate(pages), "i int, html string")
    assert [r.text.strip() for r in with_page_text(df, "html", "text").orderBy("i").collect()] == ["abcd", "ef", "g"]


def test_only_whole_arrays_are_geocoder_answers(spark):
    hit = '{"geometry": {"location": {"lat": 1.0, "lng": 2.0}}}'
    good = [f"[{hit}]", f"\r\n\t [{hit}] \n", f"[{hit}, 5]", f'[{hit}, {{"geometry": 3}}]']
    bad = [hit, f"[{hit}] more", f"[{hit}] junk]", f"[{hit}] [{hit}]", f"[{hit}],[{hit}]", f'[{hit}],"a":[1]', f"[{hit}", f"[{hit},]", "[]", "", None]
    df = spark.createDataFrame(enumerate(good + bad), "i int, body string")
    found = df.select("i", first_location(F.lit("OK"), F.col("body")).alias("f")).orderBy("i").collect()
    assert [r.f.hit for r in found] == [True] * len(good) + [False] * len(bad)


def test_only_latest_pages_of_pending_units_are_read(spark, monkeypatch):
    # Made-up fetches: unit 'a' is remembered, 'b' was fetched three times, 'c' failed last.
    page = lambda street: f"<p>Adress: {street}</p>"
    pages = spark.createDataFrame(
        [(1, "a", 1, 200, page("Gatan 1")), (2, "b", 1, 200, page("Gatan 2")), (3, "b", 3, 200, page("Gatan 3")), (4, "b", 2, 200, page("Gatan 4")),
         (5, "c", 1, 200, page("Gatan 5")), (6, "c", 2, 404, page("Gatan 6"))],
        "fetch_id long, school_unit_code string, fetched_at int, status int, html string")
    read = []
    extract = lookups.with_page_address
    monkeypatch.setattr(lookups, "with_page_address", lambda rows: (read.extend(r.fetch_id for r in rows.collect()), extract(rows))[1])
    scored = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "school_id string")
    known = spark.createDataFrame([("a", None)], "school_unit_code string, address string")
    for most in (lookups.SENT_FETCHES, 0):
        monkeypatch.setattr(lookups, "SENT_FETCHES", most)
        found = lookups.resolve_addresses(scored, known, pages)
        assert sorted(map(tuple, found.collect())) == [("a", None, "cache"), ("b", "Gatan 3", "page"), ("c", None, "page"), ("d", None, "unfetched")]
    assert read == [3, 3]


def test_missing_ownership_column_and_line_break_in_a_score(spark):
    columns = "school_unit_code string, school_name string, municipality string, municipality_code string, merit_raw string, school_year int, source_file string, row_no long, loaded_at string"
    df = spark.createDataFrame([("1", "n", "m", "c", "12\n", 2020, "f", 1, "t")], columns)
    row = select_canonical(df).first()
    assert (row.school_type, row.merit_value) == ("Unknown", None)
    assert df.select(parse_decimal_comma(F.lit("12,5"))).first()[0] == 12.5


def test_long_chain_is_one_component(spark):
    links = spark.range(1000).selectExpr("id as a", "id + 1 as b")
    found = connected_components(links).groupBy("component").count().collect()
    assert [tuple(r) for r in found] == [(0, 1001)]


def test_copies_of_a_first_row_miss_once(spark):
    scored = spark.createDataFrame([("1", 2.0, "f", 1)] * 3 + [("1", 1.0, "f", 2), ("2", 1.0, "f", 3)], "school_id string, merit_value double, source_file string, row_no long")
    cached = spark.createDataFrame([("2",)], "school_unit_code string")
    got = sorted((r.school_id, r.row_no, r.hit) for r in flag_cache_hits(scored, cached).collect())
    assert got == [("1", 1, False), ("1", 1, True), ("1", 1, True), ("1", 2, True), ("2", 3, True)]
