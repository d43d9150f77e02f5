"""Addresses that the gazetteer holds in a slightly different spelling.

Two texts that differ by at most two characters become equal when up to two
characters are deleted from each, and so do their beginnings.  Each text is
therefore listed under every form of its beginning with up to two deletions, and
only texts that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritmap.functions.keys import COUNTRY, lookup_key
from meritmap.functions.scores import WHITE, strip_white

MOST_EDITS = 2
#: Characters at the beginning of a text that its forms are made of.
BEGINNING = 16


def plain(text: Column) -> Column:
    """The text in lower case, without white space at its ends and with single spaces inside."""
    return F.lower(F.regexp_replace(strip_white(text), rf"(?U){WHITE}+", " "))


def deletions(text: Column) -> Column:
    """Hashes of all forms of the text's beginning with up to ``MOST_EDITS`` characters deleted."""
    def shorter(forms: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(forms, lambda form: F.when(
            form != "", F.transform(F.sequence(F.lit(1), F.length(form)),
                                    lambda i: F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.length(form)))))
            .otherwise(F.array(form)))))

    forms = [F.array(F.substring(text, 1, BEGINNING))]
    for _ in range(MOST_EDITS):
        forms.append(shorter(forms[-1]))
    return F.array_distinct(F.transform(F.concat(*forms), lambda form: F.xxhash64(form)))


def streets(gazetteer: DataFrame) -> DataFrame:
    """Every reading of a query 'street, municipality, country': (query, place, street, town), plain.

    Either part may hold commas itself, so each comma is tried as the one between them.
    """
    tail = f", {COUNTRY}"
    parts = F.split(F.substring(F.col("query"), F.lit(1), F.length("query") - len(tail)), ", ", -1)
    read = gazetteer.where(F.endswith("query", F.lit(tail))).select("query", F.struct("latitude", "longitude").alias("place"), parts.alias("parts"))
    cut = read.where(F.size("parts") > 1).select("*", F.explode(F.sequence(F.lit(1), F.size("parts") - 1)).alias("cut"))
    return cut.select("query", "place", plain(F.array_join(F.slice("parts", F.lit(1), F.col("cut")), ", ")).alias("street"),
                      plain(F.array_join(F.slice("parts", F.col("cut") + 1, F.size("parts")), ", ")).alias("town"))


def unplaced_pairs(pairs: DataFrame, coord_lookup: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Pairs with an address that the gazetteer lacks, and that the coordinate lookup puts
    nowhere, or at the centre of the municipality."""
    places = gazetteer.select("query", F.struct("latitude", "longitude").alias("place"))
    tail = F.lit(f", {COUNTRY}")
    asked = pairs.where("address != '' AND municipality != ''")
    for query in (F.concat("address", F.lit(", "), "municipality", tail), F.concat("address", tail)):
        asked = asked.withColumn("query", query).join(places.select("query"), "query", "left_anti").drop("query")
    towns = places.withColumnsRenamed({"place": "centre"})
    known = coord_lookup.select("lookup_key", F.lit(True).alias("known"), F.struct("latitude", "longitude").alias("place"))
    asked = (asked.withColumn("query", F.concat("municipality", tail)).join(towns, "query", "left")
             .join(known, "lookup_key", "left"))
    nowhere = F.col("known").isNull() | F.col("place.latitude").isNull() | F.col("place.longitude").isNull()
    return asked.where(nowhere | (F.col("place") == F.col("centre"))).select("address", "municipality")


def misspelt_addresses(pairs: DataFrame, coord_lookup: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """(address, municipality, query, edits, latitude, longitude): the closest spelling of unplaced addresses.

    ``pairs`` has address, municipality and lookup_key.  House numbers must agree, so that
    a neighbouring house is no match.  If several spellings are equally close, the first
    counts if all are at one position; else the address stays unplaced.
    """
    numbers = lambda text: F.array_join(F.regexp_extract_all(text, F.lit("[0-9]+"), F.lit(0)), " ")
    wanted = unplaced_pairs(pairs, coord_lookup, gazetteer).select(
        "address", "municipality", plain(F.col("address")).alias("written"), plain(F.col("municipality")).alias("town"))
    wanted = wanted.withColumn("numbers", numbers(F.col("written")))
    offered = streets(gazetteer).withColumn("numbers", numbers(F.col("street"))).join(
        wanted.select("town", "numbers").distinct(), ["town", "numbers"], "left_semi")
    alike = (wanted.withColumn("form", F.explode(deletions(F.col("written"))))
             .join(offered.withColumn("form", F.explode(deletions(F.col("street")))), ["town", "numbers", "form"])
             .withColumn("edits", F.levenshtein("written", "street", MOST_EDITS)).where("edits >= 0"))
    by_edits = alike.groupBy("address", "municipality", "edits").agg(
        F.min(F.struct("query", "place")).alias("first"), F.min("place").alias("low"), F.max("place").alias("high"))
    closest = by_edits.groupBy("address", "municipality").agg(F.min(F.struct("edits", "first", "low", "high")).alias("m"))
    return closest.where("m.low = m.high").select(
        "address", "municipality", "m.first.query", "m.edits", "m.first.place.latitude", "m.first.place.longitude")


def corrected_coords(coord_lookup: DataFrame, placed: DataFrame) -> DataFrame:
    """The coordinate lookup with the new positions; other entries stay as they are."""
    new = placed.groupBy(lookup_key(F.col("address"), F.col("municipality")).alias("lookup_key")).agg(
        F.min(F.struct("latitude", "longitude")).alias("p")).select("lookup_key", "p.*")
    others = coord_lookup.select("lookup_key", "latitude", "longitude").join(new, "lookup_key", "left_anti")
    return others.unionByName(new)
