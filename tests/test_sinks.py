"""Round trips through the sinks and the small table operators."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adlens.functions.coords import assign_geo_cells, filter_bounding_box
from adlens.functions.funnel import with_bid_flags, with_request_flags
from adlens.functions.ids import filter_has_user_id, with_primary_id, with_user_ids
from adlens.operators.apps import app_store_diff, fill_app_names, lookup_app_names, upsert_app_dict
from adlens.operators.tags import join_districts, remove_stopwords
from adlens.sources.ad_log import read_ad_log
from adlens.sources.dictionaries import load_app_dict, read_app_catalog_text
from tests.test_ingest_reports import typed_rows


def test_app_dictionary_operators(spark, scratch_dir):
    lines = spark.createDataFrame([(1, "1\tOld\tx\ty\ta1"), (2, ""), (3, "2\tNew\tx\ty\ta1\textra"),
                                   (4, "3\t\tx\ty\ta2"), (5, "short\tline")], "line_no bigint, line string")
    d = load_app_dict(lines)
    assert sorted(map(tuple, d.collect())) == [("a1", "New"), ("a2", "")]
    store = spark.createDataFrame([("a1", "Old"), ("a3", "Kept")], "appid string, app_name string")
    once = upsert_app_dict(store, d)
    assert sorted(map(tuple, once.collect())) == [("a1", "New"), ("a2", ""), ("a3", "Kept")]
    assert sorted(map(tuple, upsert_app_dict(once, d).collect())) == sorted(map(tuple, once.collect()))
    diff = sorted(map(tuple, app_store_diff(d, store).collect()))
    assert diff == [("a1", "changed", "Old", "New"), ("a2", "added", None, ""), ("a3", "store_only", "Kept", None)]
    log = typed_rows(spark, [dict(appid="a1", appname=""), dict(appid="zz", appname=" "), dict(appid="a1", appname="X")])
    assert sorted(r["appname"] for r in fill_app_names(log, d).collect()) == ["New", "X", "unknow"]
    assert sorted((r["appname"] or "-") for r in lookup_app_names(log, d).collect()) == ["-", "New", "X"]
    text = os.path.join(scratch_dir, "catalog.txt")
    with open(text, "w", encoding="utf-8") as fh:
        fh.write("1\tOld\tx\ty\ta1\n2\tNew\tx\ty\ta1\n")
    assert [tuple(r) for r in load_app_dict(read_app_catalog_text(spark, text)).collect()] == [("a1", "New")]


def test_row_operators(spark):
    log = typed_rows(spark, [dict(imei="x", mac="m", lat="30", long="100", requestmode=1, processnode=3,
                                  iseffective=1, isbilling=1, isbid=1, adorderid=1, iswin=1),
                             dict(uuid="only", lat="abc", long="100")])
    assert filter_has_user_id(log).count() == 1
    ids = with_primary_id(with_user_ids(log)).where(F.col("user_id").isNotNull()).first()
    assert ids["user_ids"] == ["IM:X", "MC:M"] and ids["alias_ids"] == ["MC:M"]
    flags = with_bid_flags(with_request_flags(log)).first()
    assert (flags["raw_requests"], flags["valid_requests"], flags["ad_requests"], flags["bids"], flags["wins"]) == (1, 1, 1, 1, 1)
    assert filter_bounding_box(log).count() == 1
    cells = assign_geo_cells(log.select("lat", "long"))
    assert cells.columns == ["lat", "long", "geohash"]
    district = spark.createDataFrame([(cells.first()["geohash"], "A")], "geohash string, business string")
    assert join_districts(cells, district).where(F.col("business") == "A").count() == 1
    tokens = spark.createDataFrame([("the",), (" the",)], "token string")
    stop = spark.createDataFrame([("the",)], "word string")
    assert [r[0] for r in remove_stopwords(tokens, stop).collect()] == [" the"]
