"""Hand-written edge cases for parsing, extraction, the cascade, bins, bands and ranking.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meritmap.functions.scores import parse_decimal_comma, ingest_school_id, canonical_code
from meritmap.functions.style import legend_label, score_bucket, threshold_band
from meritmap.functions.text import extract_address, value_after_label, value_by_pattern
from meritmap.operators import lookups as L
from meritmap.operators.classify import bucket_rows, legend_bins
from meritmap.operators.ingest import top_k_rows, score_order
from meritmap.plans.enrich import with_default_school_type
from meritmap.operators.reports import ownership_counts


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_scores(spark):
    good = {"227,6": 227.6, "227.6": 227.6, "1e2": 100.0, "2.28e2": 228.0, "-3,5": -3.5,
            ".5": 0.5}
    bad = ["..", ".", "~100", "", "1.234,5", "1 234,5", "NaN", "1d", "inf", "-", None,
           "1e999", " 12"]
    df = one_column(spark, list(good) + bad)
    got = {r.v: r.m for r in df.select("v", parse_decimal_comma(F.col("v")).alias("m"))
           .collect()}
    assert {k: got[k] for k in good} == good
    assert all(got[b] is None for b in bad)


def test_codes(spark):
    cases = {" 01234567 ": ("01234567", "01234567"), "1234567.0": ("01234567", "01234567"),
             "123456789.0": ("123456789", "123456789"), "": (None, None),
             "12AB": ("12AB", None), "42": ("42", "00000042"), "  ": (None, None)}
    df = one_column(spark, list(cases))
    got = {r.v: (r.a, r.b) for r in df.select(
        "v", ingest_school_id(F.col("v")).alias("a"), canonical_code(F.col("v")).alias("b"))
        .collect()}
    assert got == cases


ADDRESS_CASES = [
    ("Adress\nStorgatan 1", "Storgatan 1", "Storgatan 1"),
    ("Adress\nAB\nAdress\nLånggatan 4", "Långgatan 4", "Långgatan 4"),
    ("Adress\n\nVägen 2", None, "Vägen 2"),
    ("Adress\nAB", None, "AB"),
    ("Adress: Torget 3\nx", None, "Torget 3"),
    ("Adressuppgifter saknas", None, "uppgifter saknas"),
    ("Adress:", None, ":"),
    ("Adress:  ", None, ""),
    ("Adress", None, None),
    ("inget", None, None),
]


def test_address_branches(spark):
    df = one_column(spark, [c[0] for c in ADDRESS_CASES], "t string")
    got = df.select(value_after_label(F.col("t")).alias("a"),
                    extract_address(F.col("t")).alias("e"),
                    value_by_pattern(F.col("t")).alias("p")).collect()
    for (text, label, address), row in zip(ADDRESS_CASES, got):
        assert row.a == label, text
        assert row.e == address, text
        assert row.p == (None if text in ("Adress", "inget") else row.p), text


def test_cascade_levels_and_remembered_failures(spark):
    pairs = spark.createDataFrame(
        [("Gata 1", "Åby"), ("Gata 2", "Åby"), ("Gata 3", "Åby"), ("Gata 4", "Åby"),
         (None, "Åby"), ("Gata 5", "Öby"), ("Gata 6", None), ("Gata 7", "Åby")],
        "address string, municipality string").withColumn(
        "lookup_key", F.concat(F.coalesce(F.col("address"), F.lit("None")), F.lit("|"),
                               F.coalesce(F.col("municipality"), F.lit("nan"))))
    gazetteer = spark.createDataFrame(
        [("Gata 1, Åby, Sweden", 1.0, 1.0), ("Gata 1, Sweden", 9.0, 9.0),
         ("Gata 2, Sweden", 2.0, 2.0), ("Gata, Åby, Sweden", 3.0, 3.0),
         ("Åby, Sweden", 4.0, 4.0), ("Gata 6, Sweden", 6.0, 6.0)],
        "query string, latitude double, longitude double")
    levels = {r.lookup_key: r.level for r in L.first_match_geocode(pairs, gazetteer).collect()}
    assert levels == {"Gata 1|Åby": 1, "Gata 2|Åby": 2, "Gata 3|Åby": 3, "Gata 4|Åby": 3,
                      "None|Åby": 1, "Gata 5|Öby": None, "Gata 6|nan": 1, "Gata 7|Åby": 3}
    street = {r.lookup_key: r.level
              for r in L.first_match_geocode(pairs, gazetteer, with_street=True).collect()}
    assert street["Gata 3|Åby"] == 3 and street["Gata 4|Åby"] == 3
    assert street["Gata 7|Åby"] == 3 and street["Gata 1|Åby"] == 1
    # A remembered failure stays failed although the gazetteer could now answer.
    cached = spark.createDataFrame([("Gata 1|Åby", None, None)],
                                   "lookup_key string, latitude double, longitude double")
    out = {r.lookup_key: (r.latitude, r.source)
           for r in L.resolve_coords(pairs, cached, gazetteer).collect()}
    assert out["Gata 1|Åby"] == (None, "cache")
    assert out["Gata 2|Åby"] == (2.0, "gazetteer")


def test_bins_bands_and_legend(spark):
    df = spark.createDataFrame([(v,) for v in [100.0, 119.9, 120.0, 200.0, 300.0]],
                               "v double")
    b = df.select(score_bucket(F.col("v"), F.lit(100.0), F.lit(300.0)).alias("b")).collect()
    assert [r.b for r in b] == [0, 0, 1, 5, 9]
    bands = one_column(spark, [199.9, 200.0, 249.9, 250.0], "v double").select(
        threshold_band(F.col("v")).alias("b")).collect()
    assert [r.b for r in bands] == ["red", "orange", "orange", "green"]
    label = spark.range(1).select(legend_label(F.lit(82.5), F.lit(83.5)).alias("l")).collect()
    assert label[0].l == "82 - 84"


def test_single_row_and_empty_years(spark):
    rows = spark.createDataFrame([(2020, 150.0)], "school_year int, merit_value double")
    assert [r.bucket for r in bucket_rows(rows).collect()] == [0]
    assert len(legend_bins(rows).collect()) == 10
    empty = rows.where("false")
    assert bucket_rows(empty).count() == 0 and legend_bins(empty).count() == 0


def test_tie_across_top_k_cut_and_repeated_ids(spark):
    rows = spark.createDataFrame(
        [("b", 250.0, 2020, "f", 1), ("a", 250.0, 2020, "f", 2), ("c", 240.0, 2020, "f", 3),
         ("a", 250.0, 2020, "f", 2)],
        "school_id string, merit_value double, school_year int, source_file string, "
        "row_no long")
    top = top_k_rows(rows, ["school_year"], score_order(), 2).collect()
    assert sorted((r.position, r.school_id) for r in top) == [(1, "a"), (2, "a")]


@pytest.mark.parametrize("with_column", [True, False])
def test_ownership_types(spark, with_column):
    types = ["Enskild", "Kommunal", "Region", None, "enskild", " Enskild"]
    df = spark.createDataFrame([(2020, t) for t in types], "school_year int, school_type string")
    if not with_column:
        df = df.drop("school_type")
    df = with_default_school_type(df)
    row = ownership_counts(df).collect()[0]
    if with_column:
        assert (row.enskild, row.kommunal, row.other) == (1, 1, 4)
    else:
        assert (row.enskild, row.kommunal, row.other) == (0, 0, 6)
        assert {r.school_type for r in df.collect()} == {"Unknown"}
