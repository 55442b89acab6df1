"""Nearest districts against measuring every cell."""

from __future__ import annotations

import math
import random

from adlens.functions.geohash import GEOHASH_ALPHABET, with_geohash
from adlens.operators.nearby import nearby_district_tags, nearest_districts
from tests.test_ingest_reports import typed_rows


def centre(cell: str) -> tuple[float, float]:
    bits = "".join(f"{GEOHASH_ALPHABET.index(c):05b}" for c in cell)
    halves = [(int(b, 2) + 0.5) / (1 << len(b)) for b in (bits[1::2], bits[::2])]
    return halves[0] * 180 - 90, halves[1] * 360 - 180


def metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    (la, lo), (lb, lp) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(math.sqrt(h)), 6)


def test_nearest_equals_measuring_every_cell(spark):
    rng = random.Random(6)
    corners = [(39.9, 116.4), (53.99, 135.9), (3.01, 73.01)]
    near = lambda spread: [(round(la + rng.uniform(-spread, spread), 5), round(lo + rng.uniform(-spread, spread), 5)) for la, lo in corners * 60]
    places = near(0.01)
    frame = spark.createDataFrame(near(0.01), "lat double, lon double")
    cells = with_geohash(frame, "lat", "lon").select("geohash").distinct().toPandas()["geohash"].tolist()
    cell_rows = spark.createDataFrame([(c, c.upper()) for c in cells], "geohash string, business string")
    for radius in (60.0, 500.0, 3000.0):
        found = nearest_districts(spark.createDataFrame(places, "lat_value double, lon_value double"), cell_rows, radius).collect()
        expected = {}
        for place in places:
            distance, cell = min((metres(place, centre(c)), c) for c in cells)
            if distance <= radius:
                expected[place] = cell.upper()
        assert {(r.lat_value, r.lon_value): r.business for r in found} == expected and expected


def test_own_cell_wins_and_odd_keys_match_nothing(spark):
    log = typed_rows(spark, [dict(imei="a", lat="39.9042", long="116.4074")] * 2 + [dict(imei="a", lat="39.9052", long="116.4074"),
                                                                                   dict(imei="a", lat="41", long="116.4074"), dict(imei="b", lat="x", long="1")])
    cells = spark.createDataFrame([("wx4g0bm6", "North,Mall,North"), ("WX4G0BM9", "Upper"), ("wx4g0", "Short"), ("wx4g0bm7", " ")],
                                  "geohash string, business string")
    assert {tuple(r) for r in nearby_district_tags(log, cells).collect()} == {("IM:A", "BSNorth", 3), ("IM:A", "BSMall", 3)}
    assert {tuple(r) for r in nearby_district_tags(log, cells, 50).collect()} == {("IM:A", "BSNorth", 2), ("IM:A", "BSMall", 2)}
