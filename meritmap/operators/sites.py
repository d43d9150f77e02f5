"""Sites: units linked by a shared lookup key or identical coordinates.

The links form a bipartite graph between units and *anchors* (a lookup key or
an exact position).  No pairs of units are formed, so a crowded anchor shared by
very many units costs no more than its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritmap.operators.components import connected_components


def unit_anchor_links(located: DataFrame) -> DataFrame:
    by_key = located.select("school_id", F.concat(F.lit("k:"), F.col("lookup_key")).alias("anchor"))
    by_pos = located.select("school_id", F.concat(
        F.lit("p:"), F.col("latitude").cast("string"), F.lit(","),
        F.col("longitude").cast("string")).alias("anchor"))
    return by_key.unionByName(by_pos).distinct()


def connected_units(links: DataFrame) -> DataFrame:
    """(school_id, site_id) where site_id is the smallest id of the component.

    Every unit is linked to the smallest unit of each of its anchors.
    """
    hubs = links.groupBy("anchor").agg(F.min("school_id").alias("hub"))
    groups = connected_components(links.join(hubs, "anchor").select("school_id", "hub"), "school_id", "hub")
    return groups.select(F.col("node").alias("school_id"), F.col("component").alias("site_id"))


def colocated_sites(located: DataFrame) -> DataFrame:
    """Units in components of two or more units, with site id and size."""
    sites = connected_units(unit_anchor_links(located))
    sizes = sites.groupBy("site_id").agg(F.count(F.lit(1)).alias("site_size"))
    return (sites.join(sizes, "site_id", "inner").where(F.col("site_size") >= 2)
            .select("school_id", "site_id", "site_size"))
