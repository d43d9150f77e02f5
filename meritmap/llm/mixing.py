"""Mixing a corpus to target weights, with Spark's own functions only.

Sources form a tree, such as domain, language, source.  A budget of tokens goes
down the tree by weight.  No node gets more than its documents can fill in
``most_epochs`` passes; what it leaves goes to its siblings by their weights,
and leaves the family only when all of them are full, because every node's own
limit already counts what its children can hold.

Each leaf then reads its documents in passes.  Every pass has an order of its
own, drawn from a seed, and the last one ends where the budget does.  The order
is that of a hash, so a leaf's choice is a number of full passes and one hash up
to which documents belong to the last: a small table, joined to the documents
without sorting them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meritmap.session import scratch_path

#: Words are counted as tokens.
WORD = r"[^\x20\x09-\x0D]+"
#: High bits of the order's hash that documents are first summed by.
SLOT_BITS = 12

Weights = Mapping[str, Mapping[str, float]]


def _weight(level: str, weights: Weights) -> Column:
    """A node's weight among its siblings: 1 where none is given."""
    known = weights.get(level, {})
    if not known:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for pair in known.items() for x in (pair[0], float(pair[1]))])
    return F.coalesce(F.try_element_at(table, F.col(level)), F.lit(1.0))


def _order(doc_id: str, epoch: Column, seed: int) -> Column:
    return F.xxhash64(F.col(doc_id), epoch.cast("long"), F.lit(seed).cast("long"))


def budgets(leaves: DataFrame, levels: Sequence[str], weights: Weights, budget: Column, most_epochs: int) -> DataFrame:
    """Add ``budget``, in tokens, to a table of leaves with their ``tokens``.

    Nodes whose weight is 0, or that hold no tokens, get nothing.
    """
    table = leaves.withColumn("budget", F.least(budget, F.sum("tokens").over(Window.partitionBy(F.lit(0))) * most_epochs).cast("double"))
    for depth, level in enumerate(levels):
        above, own = list(levels[:depth]), list(levels[:depth + 1])
        nodes = table.groupBy(*own).agg((F.sum("tokens") * most_epochs).cast("double").alias("room"), F.first("budget").alias("budget"))
        nodes = nodes.withColumn("weight", _weight(level, weights)).withColumn("room", F.when(F.col("weight") > 0, F.col("room")).otherwise(0.0))
        # From the node that fills up first: it is full if its share of what is left exceeds its room.
        family = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        order = family.orderBy(F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(0.0), level)
        left = F.col("budget") - F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rivals = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("full", F.col("room") * rivals <= F.col("weight") * left)
        rest = F.col("budget") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(family)
        share = F.col("weight") / F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(family)
        nodes = nodes.select(*own, F.when(F.col("full"), F.col("room")).otherwise(F.least("room", rest * share)).alias("budget"))
        table = table.drop("budget").join(nodes, own)
    return table


def mixed(docs: DataFrame, levels: Mapping[str, Column], weights: Weights, seed: int = 1,
          budget_share: float = 1.0, most_epochs: int = 4) -> DataFrame:
    """The chosen documents, all columns kept, with ``epoch`` and ``epoch_order``: one row for each use.

    ``levels`` names the tree's levels from the top, with the expression that
    gives each document's node; a null node is one named ''.  ``weights`` has
    each level's weights by node; others weigh 1.  The budget is
    ``budget_share`` times all tokens.  A leaf's last pass ends before the
    document that would exceed its budget.  ``docs`` has a unique ``doc_id`` and
    ``text``; a null or empty text has no tokens and is used as others with its
    place in the order.  Documents that share an id are used together.  Columns of
    ``docs`` whose names are ``epoch``, ``epoch_order`` or begin with ``mixing_`` are
    not kept.
    """
    spark = docs.sparkSession
    names = [f"mixing_{level}" for level in levels]
    nodes = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(names, levels.values())]
    path = scratch_path(spark, "tokens-by-leaf")
    docs.select("doc_id", *nodes, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("tokens")).write.parquet(path)
    counted = spark.read.parquet(path)
    leaves = counted.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    total = F.sum("tokens").over(Window.partitionBy(F.lit(0))) * budget_share
    planned = budgets(leaves, names, {f"mixing_{k}": v for k, v in weights.items()}, total, most_epochs).where("tokens > 0")
    passes = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    planned = planned.select(*names, passes.alias("passes"), F.greatest(F.lit(0.0), F.col("budget") - passes * F.col("tokens")).alias("rest"))
    path = scratch_path(spark, "leaf-budgets")
    planned.write.parquet(path)
    planned = spark.read.parquet(path)

    # The slot of the order in which each leaf's budget ends, and then the place in it.
    ordered = counted.join(planned, names).select(*names, "tokens", "rest", _order("doc_id", F.col("passes"), seed).alias("place"))
    slot = F.shiftright("place", 64 - SLOT_BITS)
    slots = ordered.groupBy(*names, slot.alias("slot")).agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    running = Window.partitionBy(*names).orderBy("slot")
    ends = (slots.withColumn("before", F.sum("tokens").over(running) - F.col("tokens"))
            .where(F.col("before") + F.col("tokens") > F.col("rest")).groupBy(*names)
            .agg(F.min(F.struct("slot", "before")).alias("end")).select(*names, "end.*"))
    within = ordered.withColumn("slot", slot).join(ends, [*names, "slot"])
    total = F.sum("tokens").over(Window.partitionBy(*names).orderBy("place").rangeBetween(Window.unboundedPreceding, 0))
    last = (within.withColumn("total", total + F.col("before")).groupBy(*names)
            .agg(F.max(F.when(F.col("total") <= F.col("rest"), F.col("place"))).alias("fits"), F.first("slot").alias("slot")))
    path = scratch_path(spark, "leaf-choices")
    (planned.join(last, names, "left").select(*names, F.col("passes").alias("mixing_passes"), F.coalesce(
        "fits", F.shiftleft(F.col("slot").cast("long"), 64 - SLOT_BITS) - F.when(F.col("slot") > -(1 << SLOT_BITS - 1), 1).otherwise(0)).alias("mixing_last"))
     .write.parquet(path))
    kept = [c for c in docs.columns if c not in ("epoch", "epoch_order") and not c.startswith("mixing_")]
    chosen = docs.select(*[docs[c] for c in kept], *nodes).join(spark.read.parquet(path), names)
    passes = F.col("mixing_passes")
    uses = F.least(F.lit(most_epochs).cast("long"), passes + F.when(_order("doc_id", passes, seed) <= F.col("mixing_last"), 1).otherwise(0))
    epoch = F.col("mixing_epoch")
    return (chosen.withColumn("mixing_epoch", F.explode(F.sequence(F.lit(0).cast("long"), uses))).where(epoch < uses)
            .select(*kept, *names, epoch.alias("epoch"), _order("doc_id", epoch, seed).alias("epoch_order")))
