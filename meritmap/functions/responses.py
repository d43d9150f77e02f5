"""Stored geocoder answers: the first result's position."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meritmap.functions.json_text import whole_json

RESULT_SCHEMA = "geometry struct<location:struct<lat:double,lng:double>>"
OK_STATUS = "OK"


def first_location(status: Column, body: Column) -> Column:
    """struct(latitude, longitude, hit) of the first result of an 'OK' answer.

    White space around the array doesn't matter; anything else around it makes the
    body unparsable.  Other statuses, null or unparsable bodies, empty arrays and results without
    both coordinates are misses with null coordinates.
    """
    first = F.get(whole_json(body, "array<string>"), 0)
    loc = F.from_json(first, RESULT_SCHEMA).getField("geometry").getField("location")
    lat, lng = loc.getField("lat"), loc.getField("lng")
    hit = (status == OK_STATUS) & lat.isNotNull() & lng.isNotNull()
    hit = F.coalesce(hit, F.lit(False))
    return F.struct(F.when(hit, lat).alias("latitude"), F.when(hit, lng).alias("longitude"),
                    hit.alias("hit"))
