"""Coordinates of the log: text columns parsed with Java rules.

The service area is a box around China: strictly ``3 < lat < 54`` and
``73 < long < 136``.  Coordinates stay text in the log, and two texts of the
same point (``39.9`` and ``39.90``) are different keys wherever the text is
compared; the parsed value decides the box and the geohash cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.geohash import with_geohash
from adlens.functions.number_parsing import parse_double_or_null
from adlens.functions.text import is_blank

# The service box: exclusive bounds on latitude and longitude.
LAT_RANGE = (3.0, 54.0)
LON_RANGE = (73.0, 136.0)

LAT_VALUE, LON_VALUE, IN_BOX = "_lat_value", "_lon_value", "_in_box"


def parse_coordinate(c: Column) -> Column:
    """Numeric value of coordinate text, NULL when it is not a number or NaN."""
    v = parse_double_or_null(c)
    return F.when(~F.isnan(v), v)


def box_test(lat_value: Column, lon_value: Column,
             lat_range: tuple[float, float] = LAT_RANGE,
             lon_range: tuple[float, float] = LON_RANGE) -> Column:
    """True when both parsed values lie strictly inside the box; never NULL."""
    inside = (lat_value > F.lit(lat_range[0])) & (lat_value < F.lit(lat_range[1])) & \
             (lon_value > F.lit(lon_range[0])) & (lon_value < F.lit(lon_range[1]))
    return F.coalesce(inside, F.lit(False))


def in_service_box(lat: Column, lon: Column) -> Column:
    """Box test on coordinate text (parses each side)."""
    return box_test(parse_coordinate(lat), parse_coordinate(lon))


def with_coordinates(df: DataFrame, lat: str = "lat", lon: str = "long") -> DataFrame:
    """Add the parsed values and the box flag, each computed once per row."""
    parsed = df.withColumns({LAT_VALUE: parse_coordinate(F.col(lat)),
                             LON_VALUE: parse_coordinate(F.col(lon))})
    return parsed.withColumn(IN_BOX, box_test(F.col(LAT_VALUE), F.col(LON_VALUE)))


def with_cell(df: DataFrame, out: str = "geohash", precision: int = 8,
              lat: str = "lat", lon: str = "long") -> DataFrame:
    """Add the geohash cell of in-box rows (NULL elsewhere) and the box flag."""
    staged = with_coordinates(df, lat, lon)
    return with_geohash(staged, LAT_VALUE, LON_VALUE, out, precision, when=F.col(IN_BOX))


def coordinate_status(lat: Column, lon: Column) -> Column:
    """'missing', 'unreadable', 'outside' or 'inside' for a coordinate pair."""
    la = parse_coordinate(lat)
    lo = parse_coordinate(lon)
    return (
        F.when(is_blank(lat) | is_blank(lon), F.lit("missing"))
        .when(la.isNull() | lo.isNull(), F.lit("unreadable"))
        .when(box_test(la, lo), F.lit("inside"))
        .otherwise(F.lit("outside"))
    )


def filter_bounding_box(df: DataFrame, lat: str = "lat", lon: str = "long",
                        lat_range: tuple[float, float] = LAT_RANGE,
                        lon_range: tuple[float, float] = LON_RANGE) -> DataFrame:
    """Rows whose coordinate texts parse and lie strictly inside the box."""
    return df.where(box_test(parse_coordinate(F.col(lat)), parse_coordinate(F.col(lon)), lat_range, lon_range))


def assign_geo_cells(df: DataFrame, precision: int = 8, out: str = "geohash") -> DataFrame:
    """Add the geohash cell of every in-box row (NULL elsewhere)."""
    return with_cell(df, out, precision).drop(LAT_VALUE, LON_VALUE, IN_BOX)
