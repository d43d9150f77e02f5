"""Remembered addresses that a newer school page contradicts, and what to do about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritmap.functions.keys import COUNTRY, KEY_SEPARATOR, MISSING_MUNICIPALITY, lookup_key


def _latest_municipality(scored: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct("municipality"), F.struct("loaded_at", "source_file", "row_no"))
    return scored.groupBy("school_id").agg(latest.alias("v")).select("school_id", "v.municipality")


def relocated_schools(drift: DataFrame, address_lookup: DataFrame, scored: DataFrame,
                      coord_lookup: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Schools whose page gives a newer address that has a place of its own on the map.

    ``drift`` holds the remembered addresses that differ from the latest page's.
    The new address counts only where the gazetteer knows it, with or without
    its municipality; the municipality alone would move schools to its centre
    for any text that is no address.  Adds ``fetched_at``.
    """
    cached = address_lookup.select("school_unit_code", "cached_at")
    newer = drift.join(cached, "school_unit_code").where("fetched_at > cached_at").select(
        F.col("school_unit_code").alias("school_id"), "cached_address", "page_address", "fetched_at")
    units = newer.join(_latest_municipality(scored), "school_id")

    tail = F.lit(f", {COUNTRY}")
    queries = F.array(F.concat("page_address", F.lit(", "), "municipality", tail),
                      F.concat("page_address", tail))
    asked = units.select("school_id", F.posexplode(queries).alias("step", "query"))
    places = gazetteer.select("query", F.struct("latitude", "longitude").alias("place"))
    found = asked.join(places, "query").groupBy("school_id").agg(F.min_by("place", "step").alias("new"))

    old_key = F.concat("cached_address", F.lit(KEY_SEPARATOR),
                       F.coalesce("municipality", F.lit(MISSING_MUNICIPALITY)))
    old = coord_lookup.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        F.col("lookup_key").alias("_key"), F.col("latitude").alias("old_latitude"),
        F.col("longitude").alias("old_longitude"))
    moved = units.join(found, "school_id").withColumn("_key", old_key).join(old, "_key", "left")
    same = (F.col("new.latitude").eqNullSafe(F.col("old_latitude"))
            & F.col("new.longitude").eqNullSafe(F.col("old_longitude")))
    return moved.where(~same).select(
        "school_id", "municipality", "cached_address", "page_address", "old_latitude",
        "old_longitude", "new.latitude", "new.longitude", "fetched_at")


def corrected_addresses(address_lookup: DataFrame, relocated: DataFrame) -> DataFrame:
    """The address lookup with the page's address and fetch time for relocated schools."""
    new = relocated.select(F.col("school_id").alias("school_unit_code"), "page_address", "fetched_at")
    moved = F.col("page_address").isNotNull()
    return address_lookup.join(new, "school_unit_code", "left").select(
        "school_unit_code", F.when(moved, F.col("page_address")).otherwise(F.col("address")).alias("address"),
        F.when(moved, F.col("fetched_at")).otherwise(F.col("cached_at")).alias("cached_at"))


def corrected_coords(coord_lookup: DataFrame, relocated: DataFrame) -> DataFrame:
    """The coordinate lookup with the new positions under the new addresses' keys."""
    key = lookup_key(F.col("page_address"), F.col("municipality"))
    new = relocated.groupBy(key.alias("lookup_key")).agg(
        F.min(F.struct("latitude", "longitude")).alias("p"), F.max("fetched_at").alias("cached_at"))
    new = new.select("lookup_key", "p.latitude", "p.longitude", "cached_at")
    others = coord_lookup.join(new.select("lookup_key"), "lookup_key", "left_anti")
    return others.select(*new.columns).unionByName(new)
