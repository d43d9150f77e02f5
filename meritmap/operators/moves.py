"""Where schools have been and since when, from the addresses on their pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meritmap.functions.keys import COUNTRY, has_text
from meritmap.operators.ingest import latest_row_per_school
from meritmap.session import checkpoint_root


def placed_fetches(fetches: DataFrame, scored: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add ``latitude`` and ``longitude`` of each fetch's address, or nulls.

    ``fetches`` has school_unit_code and address, of which an empty one counts as none.
    The gazetteer is asked for the address in the municipality of the unit's latest
    scored row, then for the address alone; the municipality alone would place any
    text that is no address.
    """
    checkpoint_root(fetches.sparkSession)
    towns = latest_row_per_school(scored, "municipality").withColumnRenamed("school_id", "school_unit_code")
    # Written down, as the addresses are read twice and cost much to extract.
    asked = fetches.join(towns, "school_unit_code", "left").checkpoint(eager=True)
    tail = F.lit(f", {COUNTRY}")
    queries = F.array(F.concat("address", F.lit(", "), "municipality", tail), F.concat("address", tail))
    pairs = asked.where(has_text(F.col("address"))).select("address", "municipality").distinct()
    places = gazetteer.select("query", F.struct("latitude", "longitude").alias("place"))
    found = (pairs.select("address", "municipality", F.posexplode(queries).alias("step", "query")).join(places, "query")
             .groupBy("address", "municipality").agg(F.min_by("place", "step").alias("place"))
             .withColumnsRenamed({"address": "_address", "municipality": "_municipality"}))
    same = (F.col("address") == F.col("_address")) & F.col("municipality").eqNullSafe(F.col("_municipality"))
    return asked.join(found, same, "left").select(*fetches.columns, "place.latitude", "place.longitude")


def _joined_runs(rows: DataFrame, *keys: str) -> DataFrame:
    """Neighbouring rows of one position joined to one row, in the order of their first fetch."""
    in_order = Window.partitionBy(*keys).orderBy("fetched_at", "fetch_id")
    stayed = F.lag("place").over(in_order).eqNullSafe(F.col("place"))
    runs = rows.withColumn("_begins", F.when(stayed, 0).otherwise(1)).withColumn(
        "_run", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.struct("fetched_at", "fetch_id", "address", "place")
    return runs.groupBy(*keys, "_run").agg(
        F.min_by(first, F.struct("fetched_at", "fetch_id")).alias("f"), F.sum("fetches").alias("fetches")).select(
        *keys, "f.*", "fetches")


def school_moves(placed: DataFrame) -> DataFrame:
    """One row for each stay of a unit at one position, numbered from 1.

    ``placed`` holds fetches with their position, as from ``placed_fetches``; those
    without one are ignored.  Fetches are first joined within each day, so that a
    unit fetched very often is dealt to many tasks, and then the few rows left.
    """
    rows = placed.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        "school_unit_code", F.to_date("fetched_at").alias("_day"), "fetched_at", "fetch_id", "address",
        F.struct("latitude", "longitude").alias("place"), F.lit(1).cast("bigint").alias("fetches"))
    stays = _joined_runs(_joined_runs(rows, "school_unit_code", "_day").drop("_day"), "school_unit_code")
    in_order = Window.partitionBy("school_unit_code").orderBy("fetched_at", "fetch_id")
    return stays.select(
        "school_unit_code", F.row_number().over(in_order).alias("stay_no"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_order).alias("valid_to"), "address", "place.latitude", "place.longitude", "fetches")


def located_in_their_time(results: DataFrame, stays: DataFrame) -> DataFrame:
    """Results of units with stays, placed where the unit was when the year's results first came.

    ``results`` has school_id, school_year and first_loaded.  The last stay that began by
    then counts, or the first one if all began later.
    """
    stay = stays.select(F.col("school_unit_code").alias("school_id"), "stay_no", "valid_from",
                        F.struct("address", "latitude", "longitude").alias("at"))
    had_begun = F.when(F.col("valid_from") <= F.col("first_loaded"), F.col("stay_no"))
    found = (results.select("school_id", "school_year", "first_loaded").join(stay, "school_id")
             .groupBy("school_id", "school_year").agg(
                 F.max_by("at", had_begun).alias("then"), F.min_by("at", "stay_no").alias("first")))
    place = found.select("school_id", "school_year", F.coalesce("then", "first").alias("at"))
    return results.join(place, ["school_id", "school_year"]).select(*results.columns, "at.*")
