"""Where patterns match in texts, with Spark's own functions only.

Spark's functions return what a pattern matched but not where.  Splitting a
text by the same pattern gives the pieces between the matches, and a running
total over the lengths of both gives every start, for any number of matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def matches(text: Column, pattern: Column) -> Column:
    """An array with one struct (gap, match) for each match.

    ``gap`` is the text between the match and the one before it.
    """
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, pattern, -1)
    return F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("match")),
                       lambda x: F.struct(x["gap"].alias("gap"), x["match"].alias("match")))


def with_starts(rows: DataFrame, keys: list[str], place: str = "place", gap: str = "gap_size", size: str = "size") -> DataFrame:
    """Add ``start``: the first position of each match, from the lengths before it.

    ``keys`` tell texts apart.  If a text occurs several times, so does each of its
    matches, and only one of them is kept.
    """
    in_order = Window.partitionBy(*keys).orderBy(place)
    copies = F.count(F.lit(1)).over(in_order.rangeBetween(0, 0))
    up_to = F.sum(F.col(gap) + F.col(size)).over(in_order.rangeBetween(Window.unboundedPreceding, 0))
    numbered = rows.withColumn("_copies", copies).withColumn("_number", F.row_number().over(in_order) - 1).withColumn("start", up_to)
    return (numbered.where(F.col("_number") % F.col("_copies") == 0)
            .withColumn("start", (F.col("start") / F.col("_copies")).cast("long") - F.col(size)).drop("_copies", "_number"))
