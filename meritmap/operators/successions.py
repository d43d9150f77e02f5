"""Closed schools and those that took over their address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritmap.operators.ingest import latest_row_per_school


def school_successions(latest: DataFrame, scored: DataFrame, addresses: DataFrame) -> DataFrame:
    """One row for each closed unit and each unit that opened next at its address.

    ``latest`` has one result for each unit and year, ``addresses`` each unit's address.  A
    site is an address in a municipality (by code).  A unit's successors are those whose
    first year is the earliest one after the unit's last.  That year is looked up among
    the site's few opening years, so the units of a site are never all compared.
    """
    result = F.struct("school_year", "merit_value")
    units = (latest.groupBy("school_id").agg(F.min_by(result, "school_year").alias("first"), F.max_by(result, "school_year").alias("last"))
             .join(addresses.select("school_id", "address"), "school_id")
             .join(latest_row_per_school(scored, "municipality_code"), "school_id")
             .where("address != '' AND municipality_code != ''"))
    site = ["address", "municipality_code"]
    opened = units.select(*site, F.col("first.school_year").alias("first_year")).distinct()
    old = units.select(*site, F.col("school_id").alias("old_id"), F.col("last.school_year").alias("last_year"),
                       F.col("last.merit_value").alias("last_merit"))
    following = (old.join(opened, site).where("first_year > last_year").groupBy(*old.columns)
                 .agg(F.min("first_year").alias("first_year")))
    new = units.select(*site, F.col("school_id").alias("new_id"), F.col("first.school_year").alias("first_year"),
                       F.col("first.merit_value").alias("first_merit"))
    return following.join(new, [*site, "first_year"]).select(
        "old_id", "new_id", "address", "last_year", "first_year", "last_merit", "first_merit")
