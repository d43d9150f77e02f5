"""Located schools summarised per map tile, for maps of very many schools.

Tiles are those of web maps: zoom level z cuts the Mercator square into 2^z by
2^z tiles, and a tile's parent one level up has half its numbers.  Schools are
therefore counted once, at the deepest level, and those counts are added up
for every other level.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritmap.functions.style import bucket_color, score_bucket

FIRST_ZOOM = 5
LAST_ZOOM = 18


def tile_x(longitude: Column, zoom: int) -> Column:
    n = 1 << zoom
    return F.least(F.greatest(F.floor(F.lit(n) * (longitude + 180) / 360), F.lit(0)),
                   F.lit(n - 1)).cast("bigint")


def tile_y(latitude: Column, zoom: int) -> Column:
    """The tile row; positions beyond the square's edges take its first or last row."""
    n = 1 << zoom
    angle = F.radians(F.least(F.abs(latitude), F.lit(90.0)))
    # The projection is odd in the latitude; near the south pole, the logarithm
    # of the plain formula would be that of a rounding error.
    north = F.signum(latitude) * F.log(F.tan(angle) + 1 / F.cos(angle))
    return F.least(F.greatest(F.floor(F.lit(n) * (1 - north / math.pi) / 2), F.lit(0)),
                   F.lit(n - 1)).cast("bigint")


def map_tiles(schools: DataFrame, located: DataFrame, first_zoom: int = FIRST_ZOOM,
              last_zoom: int = LAST_ZOOM) -> DataFrame:
    """Schools, mean score and colour per year, zoom level and tile.

    ``schools`` holds one located row for each school and year; ``located`` the
    rows that set each year's colour scale.
    """
    deepest = schools.groupBy(
        "school_year", tile_x(F.col("longitude"), last_zoom).alias("x"),
        tile_y(F.col("latitude"), last_zoom).alias("y")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("merit_value").alias("s"))
    levels = deepest.select("*", F.explode(F.sequence(F.lit(first_zoom), F.lit(last_zoom)))
                            .alias("zoom"))
    up = F.lit(last_zoom) - F.col("zoom")
    tiles = levels.groupBy("school_year", "zoom", F.call_function("shiftright", "x", up).alias("tile_x"),
                           F.call_function("shiftright", "y", up).alias("tile_y")).agg(
        F.sum("n").alias("schools"), (F.sum("s") / F.sum("n")).alias("mean_merit"))
    scale = located.groupBy("school_year").agg(F.min("merit_value").alias("lo"),
                                               F.max("merit_value").alias("hi"))
    # One row for each school year, which does not grow with the data.
    colored = tiles.join(F.broadcast(scale), tiles["school_year"].eqNullSafe(scale["school_year"])
                         ).drop(scale["school_year"])
    bucket = F.greatest(score_bucket(F.col("mean_merit"), F.col("lo"), F.col("hi")), F.lit(0))
    return colored.select("school_year", "zoom", "tile_x", "tile_y", "schools", "mean_merit",
                          bucket_color(bucket).alias("color"))
