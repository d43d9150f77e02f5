"""The nearest schools of every school, without comparing all schools.

Schools are sorted along a curve that keeps near ones together, and cut into
blocks of some hundred.  The nearest schools of its own block tell how far a
position has to look, and only blocks whose bounding box lies within that reach
are searched.  So a position visits few blocks, and a block returns only schools
within reach, however densely they lie.  Distances are compared along straight
lines through the sphere, which puts them in the same order.

All schools at one position have the same distances, so a position is searched
once, and offers only its first k + 1 schools: later ones are nobody's neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meritmap.session import scratch_path

EARTH_RADIUS_KM = 6371.0
#: Schools of a block.  Every task gets the boxes of all blocks, so beyond MOST_BLOCKS the blocks grow instead.
BLOCK_SCHOOLS = 400
MOST_BLOCKS = 20_000
#: Schools that one task sorts.
SORTED_SCHOOLS = 20_000
#: Positions compared at once.
COMPARED = 500


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere, accurate for near points as well."""
    half_lat = F.sin(F.radians(lat2 - lat1) / 2)
    half_lon = F.sin(F.radians(lon2 - lon1) / 2)
    h = (half_lat * half_lat
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_lon * half_lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _on_sphere() -> list[Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def _points(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Positions on the unit sphere, one row each."""
    lat, lon = (np.radians(rows.column(c).to_numpy()) for c in ("latitude", "longitude"))
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1)


def _along_curve() -> Column:
    """A position's place on a curve through a grid of 2^21 cells a side."""
    def spread(c: Column) -> Column:
        cell = F.least(F.floor((c + 1) * (1 << 20)), F.lit((1 << 21) - 1))
        # Binary digits read as octal ones are three bits apart.
        return F.conv(F.bin(cell), 8, 10).cast("bigint")

    x, y, z = (spread(c) for c in _on_sphere())
    return x + 2 * y + 4 * z


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((a[:, i, None] - b[None, :, i]) ** 2 for i in range(3)))


def _reach(distances: np.ndarray, k: int) -> np.ndarray:
    """The distance that holds k + 1 of each row's points; rounding never puts an equal one beyond it."""
    if distances.shape[1] <= k:
        return np.full(len(distances), np.inf)
    return np.partition(distances, k, 1)[:, k] * (1 + 1e-12) + 1e-14


def _in_blocks(offered: DataFrame, k: int, most: int) -> DataFrame:
    """Sorted schools with their ``block``, and the ``reach`` that holds k + 1 of its schools."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            edges = np.flatnonzero(np.diff(batch.column("school_year").to_numpy())) + 1
            for year in np.split(np.arange(batch.num_rows), edges):
                for own in np.array_split(year, -(-len(year) // most) or 1):
                    rows, number = batch.slice(own[0] if len(own) else 0, len(own)), number + 1
                    points = _points(rows)
                    reach = [_reach(_distances(points[i:i + COMPARED], points), k) for i in range(0, len(own), COMPARED)]
                    yield pa.RecordBatch.from_arrays(
                        [*rows.columns, pa.array(np.full(len(own), number)), pa.array(np.concatenate([*reach, points[:0, 0]]))],
                        names=[*rows.schema.names, "block", "reach"])

    return offered.mapInArrow(cut, f"{', '.join(f'`{c}` {t}' for c, t in offered.dtypes)}, block long, reach double")


def _visits(positions: DataFrame, boxes: pa.Table, k: int) -> DataFrame:
    """Each position once for every block of its year that may hold one of its k + 1 nearest schools."""
    block, of_year, schools = (boxes.column(c).to_numpy() for c in ("block", "school_year", "n"))
    low, high = (np.stack([boxes.column(f"{side}{i}").to_numpy() for i in range(3)], 1) for side in ("low", "high"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, COMPARED):
                rows = batch.slice(at, COMPARED)
                point, year, reach = _points(rows), rows.column("school_year").to_numpy(), rows.column("reach").to_numpy().copy()
                # A block of few schools tells nothing, but any larger one holds k + 1 within its farthest corner.
                for i in np.flatnonzero(np.isinf(reach)):
                    large = (of_year == year[i]) & (schools > k)
                    corner = np.maximum(np.abs(point[i] - low[large]), np.abs(point[i] - high[large]))
                    reach[i] = np.sqrt((corner ** 2).sum(1)).min(initial=np.inf) * (1 + 1e-12) + 1e-14
                around = reach[:, None]
                near = np.flatnonzero(((low <= (point + around).max(0)) & (high >= (point - around).min(0))).all(1))
                gap = sum(np.maximum(0, np.maximum(low[None, near, i] - point[:, i, None], point[:, i, None] - high[None, near, i])) ** 2
                          for i in range(3))
                row, box = np.nonzero((np.sqrt(gap) <= around + 1e-14) & (year[:, None] == of_year[None, near]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block[near[box]]), *(rows.column(c).take(pa.array(row)) for c in ("school_year", "latitude", "longitude")),
                     pa.array(reach[row])], names=["block", "school_year", "latitude", "longitude", "reach"])

    return positions.select("school_year", "latitude", "longitude", "reach").mapInArrow(
        send, "block long, school_year int, latitude double, longitude double, reach double")


def nearest_schools(schools: DataFrame, k: int = 5) -> DataFrame:
    """Each school's ``k`` nearest others of its year, ties by school id.

    ``schools`` holds one row for each school and year, with its position.
    """
    spark = schools.sparkSession
    place = ["school_year", "latitude", "longitude"]
    path = scratch_path(spark, "schools")
    # Adding 0.0 turns -0.0, which is the same place, into 0.0.
    (schools.select("school_year", "school_id", "merit_value", (F.col("latitude") + 0.0).alias("latitude"),
                    (F.col("longitude") + 0.0).alias("longitude"))
     .where("school_year is not null and not isnan(sin(latitude) + sin(longitude))").write.parquet(path))
    schools = spark.read.parquet(path)
    count = schools.count()
    in_order = Window.partitionBy(*place).orderBy("school_id")
    offered = (schools.withColumn("_n", F.row_number().over(in_order)).where(F.col("_n") <= k + 1)
               .select("*", (F.col("_n") == 1).alias("first"), _along_curve().alias("curve")).drop("_n"))
    along = ["school_year", "curve", "latitude", "longitude"]
    offered = (offered.repartitionByRange(1 + count // SORTED_SCHOOLS, *along).sortWithinPartitions(*along).drop("curve"))
    path = scratch_path(spark, "blocks")
    _in_blocks(offered, k, max(BLOCK_SCHOOLS, count // MOST_BLOCKS)).write.parquet(path)
    blocks = spark.read.parquet(path)
    boxes = blocks.groupBy("block", "school_year").agg(
        F.count(F.lit(1)).alias("n"), *[F.min(c).alias(f"low{i}") for i, c in enumerate(_on_sphere())],
        *[F.max(c).alias(f"high{i}") for i, c in enumerate(_on_sphere())]).toArrow()

    def search(visits: pa.Table, block: pa.Table) -> pa.Table:
        points, seekers, reach = _points(block), _points(visits), visits.column("reach").to_numpy()
        found = [np.zeros((2, 0), np.int64)]
        for i in range(0, len(seekers), COMPARED):
            distances = _distances(seekers[i:i + COMPARED], points)
            within = np.minimum(reach[i:i + COMPARED], _reach(distances, k))
            found.append(np.stack(np.nonzero(distances <= within[:, None])) + [[i], [0]])
        seeker, school = (pa.array(x) for x in np.concatenate(found, 1))
        return pa.table([*(visits.column(c).take(seeker) for c in place),
                         *(block.column(c).take(school) for c in ("school_id", "merit_value", "latitude", "longitude"))],
                        names=[*place, "neighbour_id", "neighbour_merit", "_lat", "_lon"])

    near = (_visits(blocks.where("first"), boxes, k).groupBy("block")
            .cogroup(blocks.select("block", "school_id", "merit_value", "latitude", "longitude").groupBy("block"))
            .applyInArrow(search, "school_year int, latitude double, longitude double, neighbour_id string, "
                                  "neighbour_merit double, _lat double, _lon double"))
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    near = near.select(*place, F.struct(distance.alias("distance_km"), "neighbour_id", "neighbour_merit").alias("o"))
    near = near.groupBy(*place).agg(F.slice(F.sort_array(F.collect_list("o")), 1, k + 1).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["neighbour_id"] != F.col("school_id")), 1, k)
    return (schools.join(near, place).select("school_year", "school_id", "merit_value", F.posexplode(others).alias("_i", "o"))
            .select("school_year", "school_id", (F.col("_i") + 1).alias("neighbour_no"), "o.neighbour_id",
                    "o.distance_km", "merit_value", "o.neighbour_merit"))
