"""Connected components of a graph given as a table of links.

Every node is repeatedly linked to the smallest node known near it: first the
larger neighbours of each node, then the smaller ones.  Paths shorten by half
or more in each pass, so a chain of a thousand nodes takes a handful of passes,
and the loop runs until nothing changes.  All steps are grouped minimums and
joins on a node, which Spark can split when one node has very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritmap.session import checkpoint_root


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): each linked node and the smallest node that it reaches.

    Links have no direction and may repeat.  A link of a node to itself gives
    that node a row; a link with a null end is ignored.
    """
    checkpoint_root(links.sparkSession)
    nodes = links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna().checkpoint(eager=True)
    alone = nodes.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    edges = (nodes.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint(eager=True))
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (both.where("v > u").join(smallest, "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        edges = (larger.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(smallest.select("u", F.col("m").alias("v"))).distinct().checkpoint(eager=True))
        after = _state(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")))
            .unionByName(alone).groupBy("node").agg(F.min("component").alias("component")))
