"""Dense row numbering within groups that scales past one task per group.

``row_number()`` over a window partitioned by school year sends a whole year
to one task.  Instead the rows are range-partitioned on (group, order keys),
so every task holds a contiguous, balanced slice of the global order even when
one group, one score or one set of copies holds a large share of the rows.
Each task numbers its slice locally; a small table of per-slice counts (one
row per slice and group) is turned into offsets and joined back.  It grows with
the number of groups, so Spark chooses the join by its measured size.

Rows are checkpointed to the shared checkpoint folder with the random number that
spreads copies, and again once numbered.  A task that is run again after an
executor was lost therefore places and numbers every row as it did before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meritmap.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _sort_expr(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rank_rows(df: DataFrame, group_cols: list[str], order: list, *,
              rank_col: str = "rank", total_col: str = "total",
              extent_of: str | None = None, slices: int | None = None) -> DataFrame:
    """Add ``rank`` (1..N per group, in ``order``) and ``total`` (N).

    ``order`` must break every tie that matters; exact copies of a row get
    consecutive ranks in either order.  With ``extent_of``, also adds
    ``<extent_of>_min`` and ``<extent_of>_max`` per group from the same pass.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group_cols] + [_sort_expr(o) for o in order]
    # A random last key lets range partitioning split a huge group of copies.
    salted = df.withColumn("_salt", F.rand(seed=7)).checkpoint(eager=True)
    numbered = (salted.repartitionByRange(n, *keys, F.col("_salt"))
                .sortWithinPartitions(*keys, F.col("_salt"))
                .withColumn("_rowid", F.monotonically_increasing_id())
                .drop("_salt")
                .checkpoint(eager=True))
    part = F.shiftrightunsigned(F.col("_rowid"), _ROW_BITS)
    local = F.col("_rowid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    aggs = [F.count(F.lit(1)).alias("_n"), F.min(local).alias("_first")]
    if extent_of:
        aggs += [F.min(extent_of).alias("_lo"), F.max(extent_of).alias("_hi")]
    stats = numbered.groupBy(part.alias("_part"), *group_cols).agg(*aggs)
    by_group = Window.partitionBy(*group_cols)
    running = by_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = (stats.withColumn("_before", F.coalesce(F.sum("_n").over(running), F.lit(0)))
             .withColumn(total_col, F.sum("_n").over(by_group)))
    keep = ["_part", *group_cols, "_first", "_before", total_col]
    if extent_of:
        stats = (stats.withColumn(f"{extent_of}_min", F.min("_lo").over(by_group))
                 .withColumn(f"{extent_of}_max", F.max("_hi").over(by_group)))
        keep += [f"{extent_of}_min", f"{extent_of}_max"]
    # Group keys may be null (one group), so they are matched null-safely.
    renamed = {g: f"_g{i}" for i, g in enumerate(group_cols)}
    stats = stats.select(*[F.col(c).alias(renamed.get(c, c)) for c in keep])
    left = numbered.withColumn("_part", part)
    cond = [left["_part"] == stats["_part"]] + [
        left[g].eqNullSafe(stats[renamed[g]]) for g in group_cols]
    joined = left.join(stats, on=cond, how="inner").drop(stats["_part"])
    ranked = joined.withColumn(rank_col, local - F.col("_first") + F.col("_before") + 1)
    return ranked.drop("_part", "_first", "_before", "_rowid", *renamed.values())
