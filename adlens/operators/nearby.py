"""Business districts near a place, for places whose own map cell has none.

Points and district cells are put on a coarse grid whose squares are as wide as
the search radius, so all cells within reach of a point lie in its square or in
the eight around it.  Only these are measured.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.coords import IN_BOX, LAT_RANGE, LAT_VALUE, LON_VALUE, with_coordinates
from adlens.functions.geohash import GEOHASH_ALPHABET, with_cell_centre, with_geohash
from adlens.functions.text import not_blank
from adlens.operators.tags import GEOHASH_PRECISION, district_names, events_with_ids
from adlens.session import stored

EARTH_RADIUS = 6_371_000.0  # metres
PLACE = ["lat_value", "lon_value"]


def great_circle(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Metres between two points given in degrees, rounded to a millionth, so
    that points equally far away stay equal."""
    half = lambda a, b: F.sin(F.radians(b - a) / 2)
    h = half(lat_a, lat_b) ** 2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b) ** 2
    return F.round(F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2 * EARTH_RADIUS), 6)


def _grid(radius: float) -> tuple[float, float]:
    """Height and width in degrees of squares that are nowhere in the service
    box narrower than the radius."""
    angle = radius / EARTH_RADIUS * (1 + 1e-9) + 1e-12
    reach = math.sin(min(angle, math.pi / 2)) / math.cos(math.radians(LAT_RANGE[1]))
    return math.degrees(angle), math.degrees(math.asin(reach)) if reach < 1 else 360.0


def nearest_districts(places: DataFrame, cells: DataFrame, radius: float) -> DataFrame:
    """(lat_value, lon_value, business): the district of the nearest cell whose
    centre is at most ``radius`` metres away, ties by geohash."""
    height, width = _grid(radius)
    square = lambda lat, lon: (F.floor(F.col(lat) / height).alias("y"), F.floor(F.col(lon) / width).alias("x"))
    around = lambda c: F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)).alias(c)
    centres = with_cell_centre(cells, "geohash", GEOHASH_PRECISION).select("geohash", "business", "cell_lat", "cell_lon", *square("cell_lat", "cell_lon"))
    centres = centres.select("geohash", "business", "cell_lat", "cell_lon", around("y"), "x").withColumn("x", around("x"))
    metres = great_circle(*(F.col(c) for c in (*PLACE, "cell_lat", "cell_lon")))
    near = places.select(*PLACE, *square(*PLACE)).join(centres, ["y", "x"]).withColumn("metres", metres)
    return (near.where(F.col("metres") <= radius)
            .groupBy(*PLACE).agg(F.min(F.struct("metres", "geohash", "business"))["business"].alias("business")))


def nearby_district_tags(ad_log: DataFrame, district_cells: DataFrame, radius: float = 500.0) -> DataFrame:
    """(user_id, tag, weight): ``BS`` tags of the places a device was seen at.

    A place takes the district of its own map cell or else of the nearest one
    within ``radius`` metres.  ``weight`` counts the device's events there.
    """
    events = with_coordinates(events_with_ids(ad_log).select("user_id", "lat", "long")).where(F.col(IN_BOX))
    visits = stored(events.groupBy("user_id", F.col(LAT_VALUE).alias(PLACE[0]), F.col(LON_VALUE).alias(PLACE[1]))
                    .agg(F.count(F.lit(1)).alias("events")))
    key = F.col("geohash").rlike(f"^[{GEOHASH_ALPHABET}]{{{GEOHASH_PRECISION}}}\\z")
    cells = stored(district_cells.where(not_blank(F.col("business")) & key).select("geohash", "business"))
    places = stored(with_geohash(visits.select(*PLACE).distinct(), *PLACE, precision=GEOHASH_PRECISION).join(cells, "geohash", "left"))
    known = places.where(F.col("business").isNotNull()).select(*PLACE, "business")
    found = nearest_districts(places.where(F.col("business").isNull()), cells, radius)
    tags = known.unionByName(found).select(*PLACE, F.explode_outer(district_names(F.col("business"))).alias("name"))
    return (visits.join(tags.where(F.col("name").isNotNull()), PLACE)
            .groupBy("user_id", F.concat(F.lit("BS"), "name").alias("tag")).agg(F.sum("events").cast("bigint").alias("weight")))
