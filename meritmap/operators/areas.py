"""Areas where schools lie close together, without comparing all schools.

Space is cut into cubes so small that all schools of one cube lie within the
radius of each other.  A cube with the minimum number of schools is *full*: its
schools are all central and of one area, so none of them is counted or linked
singly.  Every other cube holds fewer schools than the minimum, and only these
look at the schools around them, so the work grows with the schools, however
densely they lie.

Two full cubes belong together if any two of their schools are close enough.
One position of each eighth-size part speaks for the part first; positions are
compared one by one only where these leave open whether the cubes meet.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritmap.operators.components import connected_components
from meritmap.operators.neighbours import EARTH_RADIUS_KM, great_circle_km
from meritmap.session import checkpoint_root

CUBE = ["school_year", "cx", "cy", "cz"]
#: Parts of a full cube along each side.
PARTS = 8


def _around(places: DataFrame) -> DataFrame:
    """Each place once for every cube that may hold a place within the radius."""
    for c in ("cx", "cy", "cz"):
        near = F.explode(F.sequence(F.col(c) - 2, F.col(c) + 2)).alias(c)
        places = places.select(*[near if name == c else name for name in places.columns])
    return places


def _renamed(places: DataFrame, keep: list[str]) -> DataFrame:
    return places.select(*[c if c in keep else F.col(c).alias(f"other_{c}") for c in places.columns])


def _distance() -> Column:
    return great_circle_km(F.col("latitude"), F.col("longitude"), F.col("other_latitude"), F.col("other_longitude"))


def _links_of_full_cubes(full: DataFrame, radius_km: float, part_km: float) -> DataFrame:
    """(node, other_node): pairs of full cubes with places within the radius of each other."""
    part = ["node", "px", "py", "pz"]
    speakers = full.groupBy(*CUBE, *part).agg(F.min(F.struct("latitude", "longitude")).alias("s")).select(*CUBE, *part, "s.*")
    # Places of two parts are closer than their speakers by the width of both parts at most.
    pairs = (_around(speakers).join(_renamed(speakers, CUBE), CUBE).where("node < other_node")
             .withColumn("km", _distance()).where(F.col("km") <= radius_km + 2 * part_km)
             .select(*part, *[f"other_{c}" for c in part], "km").checkpoint())
    linked = pairs.where(F.col("km") <= radius_km).select("node", "other_node").distinct()
    places = full.select(*part, "latitude", "longitude")
    rest = (pairs.join(linked, ["node", "other_node"], "left_anti").join(places, part)
            .join(_renamed(places, []), [f"other_{c}" for c in part]).where(_distance() <= radius_km))
    return linked.unionByName(rest.select("node", "other_node").distinct())


def school_areas(schools: DataFrame, radius_km: float = 3.0, minimum: int = 5) -> DataFrame:
    """The area of each school that has one, with the area's size and mean score.

    A school is central if ``minimum`` schools of its year, itself included, lie
    within ``radius_km``.  Central schools that close to each other share an area,
    transitively, and other schools join that of the nearest central school within
    the radius, ties by school id.  An area is named by its smallest central id.
    ``schools`` holds one row for each school and year, with its position.
    """
    checkpoint_root(schools.sparkSession)
    chord = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    # A little under the radius from corner to corner, so that rounding cannot matter.
    side = 0.999 * chord / math.sqrt(3)
    part_km = 1.001 * 2 * EARTH_RADIUS_KM * math.asin(side / PARTS * math.sqrt(3) / 2)
    place = ["school_year", "latitude", "longitude"]
    # Adding 0.0 turns -0.0, which is the same place, into 0.0.
    schools = schools.select("school_year", "school_id", "merit_value", (F.col("latitude") + 0.0).alias("latitude"),
                             (F.col("longitude") + 0.0).alias("longitude"))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    # A place is named by its year and first school, and a full cube by its first place.
    name = F.concat_ws(":", "school_year", F.min("school_id"))
    places = schools.groupBy(*place).agg(F.count(F.lit(1)).alias("n"), name.alias("place")).select(
        "*", *[F.floor(v / side).alias(f"c{a}") for a, v in axes.items()],
        *[F.floor(v / side * PARTS).alias(f"p{a}") for a, v in axes.items()])
    cubes = places.groupBy(*CUBE).agg((F.sum("n") >= minimum).alias("full"), F.min("place").alias("first"))
    places = (places.join(cubes, CUBE).withColumn("node", F.when(F.col("full"), F.col("first")).otherwise(F.col("place")))
              .drop("first").checkpoint())
    full = places.where("full")

    seen = places.select(*CUBE, "place", "latitude", "longitude", "n", "full", "node")
    near = (_around(places.where("not full").select(*CUBE, "place", "latitude", "longitude"))
            .join(_renamed(seen, CUBE), CUBE).withColumn("km", _distance()).where(F.col("km") <= radius_km)
            .select("place", "km", "other_place", "other_n", "other_full", "other_node").checkpoint())
    central = near.groupBy("place").agg(F.sum("other_n").alias("n")).where(F.col("n") >= minimum).select(
        "place", F.lit(True).alias("central"))
    to_central = (near.join(_renamed(central, []), "other_place", "left").where("other_full or other_central")
                  .join(central, "place", "left").select("place", F.coalesce("central", F.lit(False)).alias("central"),
                                                         "km", "other_place", "other_node"))
    links = (to_central.where("central").select(F.col("place").alias("node"), "other_node")
             .unionByName(full.select("node", F.col("node").alias("other_node")).distinct())
             .unionByName(_links_of_full_cubes(full, radius_km, part_km)))
    areas = connected_components(links, "node", "other_node")
    # The nearest central place of a central place is itself.
    joined = (to_central.groupBy("place", "central").agg(F.min(F.struct("km", "other_place", "other_node")).alias("c"))
              .select("place", "central", F.col("c.other_node").alias("node"))
              .unionByName(full.select("place", F.lit(True).alias("central"), "node")))
    members = (joined.join(areas, "node").join(places.select("place", *place), "place")
               .select(*place, "central", F.expr("substr(component, instr(component, ':') + 1)").alias("area_id")))
    found = schools.join(members, place).select("school_year", "school_id", "area_id", "central", "merit_value")
    sizes = found.groupBy("school_year", "area_id").agg(F.count(F.lit(1)).alias("area_schools"),
                                                        F.avg("merit_value").alias("area_merit"))
    return found.join(sizes, ["school_year", "area_id"]).select(
        "school_year", "school_id", "area_id", "central", "merit_value", "area_schools", "area_merit")
