"""Geohash cells, the service box and stored geocoder answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adlens.functions.coords import coordinate_status, with_cell

CELLS = [("57.64911", "10.40744", "u4pruydq", False), ("42.6", "-5.6", "ezs42e44", False),
         ("39.9042", "116.4074", "wx4g0bm6", True), ("39.90421", "116.40741", "wx4g0bm6", True),
         ("31.2304", "121.4737", "wtw3sjq6", True), ("3.5", "73.5", "t8s7bt1h", True)]


def test_known_geohashes_and_box(spark):
    df = spark.createDataFrame([(a, b) for a, b, _, _ in CELLS], "lat string, long string")
    got = {(r["lat"], r["long"]): (r["geohash"], r["_in_box"])
           for r in with_cell(df, precision=8).collect()}
    for lat, lon, cell, inside in CELLS:
        assert got[(lat, lon)] == ((cell if inside else None), inside)


def test_geohash_outside_box_still_standard(spark):
    from adlens.functions.geohash import with_geohash
    df = spark.createDataFrame([(float(a), float(b)) for a, b, _, _ in CELLS], "la double, lo double")
    got = [r["g"] for r in with_geohash(df, "la", "lo", "g", 8).collect()]
    assert got == [c for _, _, c, _ in CELLS]


def test_cell_edge_goes_to_upper_cell(spark):
    from adlens.functions.geohash import with_geohash
    df = spark.createDataFrame([(0.0, 0.0), (-1e-12, -1e-12)], "la double, lo double")
    got = [r["g"] for r in with_geohash(df, "la", "lo", "g", 1).collect()]
    assert got == ["s", "7"]


@pytest.mark.parametrize("lat,lon,status", [
    ("3", "100", "outside"), ("54", "100", "outside"), ("30", "73", "outside"), ("30", "136", "outside"),
    ("", "100", "missing"), (None, "100", "missing"), (" ", "100", "missing"), ("abc", "100", "unreadable"),
    ("NaN", "100", "unreadable"), ("30.5", "100.5", "inside"), ("3.5", "73.5", "inside"),
    (" 30.5 ", "100.5d", "inside"),
])
def test_coordinate_status(spark, lat, lon, status):
    df = spark.createDataFrame([(lat, lon)], "lat string, long string")
    assert df.select(coordinate_status(F.col("lat"), F.col("long"))).first()[0] == status


WRAP = "renderReverse&&renderReverse({})"
RESPONSES = [
    (200, WRAP.format('{"result":{"business":"North,Mall"}}'), "North,Mall", "ok"),
    (200, WRAP.format('{"result":{"business":""},"pois":[{"tag":"food"}]}'), "food", "ok"),
    (200, WRAP.format('{"result":{"business":"","pois":[{"tag":"food"}]}}'), None, "blank"),
    (200, WRAP.format('{"status":1}'), None, "blank"),
    (200, '{"result":{"business":"x"}}', None, "unwrapped"),
    (200, WRAP.format('{"result":{"business":"x"'), None, "bad_json"),
    (200, WRAP.format('{"result":{"location":{"lng":NaN}},"pois":[{"tag":"t"}]}'), "t", "ok"),
    (500, WRAP.format('{"result":{"business":"x"}}'), None, "status"),
    (200, None, None, "no_body"),
]
