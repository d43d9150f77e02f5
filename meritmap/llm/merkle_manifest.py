"""A manifest of a dataset as a tree of hashes, and the check of received rows against it.

Every row is hashed to a leaf.  Within a group, each ``arity`` consecutive nodes
become their common hash, level by level, until one is left; the groups' last nodes
become the root in the same way.  A parent keeps a copy of its hash state from
before each child, so when one child is replaced, hashing resumes at its place and
takes in the replacement and the siblings to its right only.

A tree is cut into blocks of at most ``BLOCK_NODES`` nodes, each built in one
task, and the tops of the blocks are the nodes of the next, far smaller, tree.
The way from a block to the root is worked out once and serves all its rows.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritmap.operators.ranking import rank_rows
from meritmap.session import scratch_path

#: Nodes that one task reads of a tree at once.
BLOCK_NODES = 4096

PATH = "array<struct<left:string,right:string>>"
PATH_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def row_digest(*fields: Column) -> Column:
    """The hash of a row: each field's length in bytes, a colon and its value, or ``-`` for a null."""
    written = [c.cast("string") for c in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in written]), 256)


def levels_above(nodes: int, arity: int) -> int:
    """How many times ``nodes`` nodes are joined until one is left."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // arity), levels + 1
    return levels


class Subtree:
    """The hashes above consecutive nodes, and every parent's hash state before each child."""

    def __init__(self, nodes: list[bytes], levels: int, arity: int):
        self.arity, self.levels, self.states = arity, [nodes], []
        for _ in range(levels):
            parents, states = [], []
            for at in range(0, len(nodes), arity):
                state = sha256()
                for child in nodes[at:at + arity]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.states.append(states)
            self.levels.append(nodes := parents)
        self.top = nodes[0]

    def siblings(self, place: int) -> list[tuple[bytes, bytes]]:
        """On each level, the nodes left and right of the one above ``place`` that share its parent."""
        out = []
        for nodes in self.levels[:-1]:
            first = place - place % self.arity
            out.append((b"".join(nodes[first:place]), b"".join(nodes[place + 1:first + self.arity])))
            place //= self.arity
        return out

    def folded(self, place: int, node: bytes) -> bytes:
        """The top if ``node`` stood at ``place``."""
        for nodes, states in zip(self.levels, self.states):
            state = states[place].copy()
            state.update(node)
            for sibling in nodes[place + 1:place - place % self.arity + self.arity]:
                state.update(sibling)
            node, place = state.hexdigest().encode(), place // self.arity
        return node


def _block_levels(arity: int) -> tuple[int, int]:
    """The levels of a whole block, and its nodes."""
    levels = 1
    while arity ** (levels + 1) <= BLOCK_NODES:
        levels += 1
    return levels, arity ** levels


def _subtree(rows: dict[str, list], arity: int, whole: int) -> Subtree:
    return Subtree([d.encode() for d in rows["digest"]], min(levels_above(rows["size"][0], arity), whole), arity)


def _paths(nodes: DataFrame, arity: int) -> DataFrame:
    """(tree, block, top, path): for each block of each tree, the tree's top and the siblings up to it.

    ``nodes`` has tree, place (from 0), size (nodes in the tree) and digest.
    """
    whole, width = _block_levels(arity)
    spark = nodes.sparkSession
    blocks = nodes.withColumn("block", F.floor(F.col("place") / width))

    def tops(table: pa.Table) -> pa.Table:
        rows = table.sort_by("place").to_pydict()
        return pa.table({"tree": rows["tree"][:1], "place": rows["block"][:1], "size": [-(-rows["size"][0] // width)],
                         "digest": [_subtree(rows, arity, whole).top.decode()]})

    path = scratch_path(spark, "tops")
    blocks.groupBy("tree", "block").applyInArrow(tops, "tree string, place long, size long, digest string").write.parquet(path)
    above = spark.read.parquet(path)
    single = above.where("size = 1").select("tree", F.col("place").alias("block"), F.col("digest").alias("top"), F.array().cast(PATH).alias("path"))
    several = above.where("size > 1")
    if several.isEmpty():
        return single
    path = scratch_path(spark, "paths")
    single.unionByName(_node_paths(several, arity).withColumnRenamed("place", "block")).write.parquet(path)
    return spark.read.parquet(path)


def _node_paths(nodes: DataFrame, arity: int) -> DataFrame:
    """(tree, place, top, path): as ``_paths``, for each of the nodes."""
    whole, width = _block_levels(arity)

    def extended(left: pa.Table, right: pa.Table) -> pa.Table:
        rows, (way,) = left.sort_by("place").to_pydict(), right.to_pylist()
        tree = _subtree(rows, arity, whole)
        paths = [[{"left": a.decode(), "right": b.decode()} for a, b in tree.siblings(i)] + way["path"] for i in range(len(rows["place"]))]
        return pa.table({"tree": rows["tree"], "place": rows["place"], "top": [way["top"]] * len(paths), "path": pa.array(paths, PATH_TYPE)})

    return (nodes.withColumn("block", F.floor(F.col("place") / width)).groupBy("tree", "block")
            .cogroup(_paths(nodes, arity).groupBy("tree", "block"))
            .applyInArrow(extended, f"tree string, place long, top string, path {PATH}"))


def verified(rows: DataFrame, fields: list[str], received: dict[str, str] | None = None, group: str = "lang",
             key: str = "doc_id", arity: int = 2) -> DataFrame:
    """Check every received row, on its own, against the manifest of the recorded ones.

    ``fields`` are the columns that make up a row, and ``received`` names, for those
    that may have changed on the way, the column with the value as received.
    Returns for each row the key, its recorded ``leaf``, its group's ``subroot``, the
    ``root``, ``proof_sha256`` (the hash of all siblings on the way up), ``folded_root``
    (the root that the received row leads to) and ``verified``, whether that is the root.

    Groups follow each other in the order of their bytes and a null group comes first;
    rows are ordered by key, null first, and by leaf.  A null is a value of its own and
    differs from empty text.  Repeated rows are leaves of their own.  Without
    rows the result is empty.  Other columns are ignored.
    """
    spark = rows.sparkSession
    whole, width = _block_levels(arity)
    received = received or {}
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(key).alias("key"),
        row_digest(*[F.col(f) for f in fields]).alias("digest"), row_digest(*[F.col(received.get(f, f)) for f in fields]).alias("received"))
    ranked = rank_rows(leaves, ["tree"], [F.asc_nulls_first("key"), F.asc("digest")], rank_col="place", total_col="size")
    path = scratch_path(spark, "leaves")
    ranked.withColumn("place", F.col("place") - 1).write.parquet(path)
    leaves = spark.read.parquet(path)
    ways = _paths(leaves.select("tree", "place", "size", "digest"), arity)

    # The groups' last nodes are the leaves of one more tree.
    groups = rank_rows(ways.where("block = 0").select(F.lit("groups").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest")),
                       ["tree"], ["name"], rank_col="place", total_col="size").withColumn("place", F.col("place") - 1)
    path = scratch_path(spark, "groups")
    groups.write.parquet(path)
    groups = spark.read.parquet(path)
    to_root = groups.select("place", "name").join(_node_paths(groups.drop("name"), arity), "place").select(
        F.col("name").alias("tree"), F.col("top").alias("root"), F.col("path").alias("rest"))
    path = scratch_path(spark, "ways")
    ways.join(to_root, "tree").select("tree", "block", F.col("top").alias("subroot"), "root", F.concat("path", "rest").alias("path")).write.parquet(path)
    ways = spark.read.parquet(path)

    def checked(left: pa.Table, right: pa.Table) -> pa.Table:
        left = left.sort_by("place")
        nodes, (way,) = left.select(["size", "digest", "received"]).to_pydict(), right.to_pylist()
        tree = _subtree(nodes, arity, whole)
        above, after = [], []
        for step in way["path"]:
            above.append(sha256(step["left"].encode()))
            after.append(step["right"].encode())
        common = b"".join(s[side].encode() for s in way["path"] for side in ("left", "right"))
        proofs, roots = [], []
        for place, leaf in enumerate(nodes["received"]):
            proofs.append(sha256(b"".join(a + b for a, b in tree.siblings(place)) + common).hexdigest())
            node = tree.folded(place, leaf.encode())
            for before, right_siblings in zip(above, after):
                state = before.copy()
                state.update(node)
                state.update(right_siblings)
                node = state.hexdigest().encode()
            roots.append(node.decode())
        n = len(roots)
        return pa.table({key: left["key"], "leaf": left["digest"], "subroot": [way["subroot"]] * n, "root": [way["root"]] * n,
                         "proof_sha256": proofs, "folded_root": roots, "verified": [r == way["root"] for r in roots]})

    kind = rows.schema[key].dataType.simpleString()
    return (leaves.withColumn("block", F.floor(F.col("place") / width)).groupBy("tree", "block")
            .cogroup(ways.groupBy("tree", "block"))
            .applyInArrow(checked, f"{key} {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"))
