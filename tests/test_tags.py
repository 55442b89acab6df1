"""Tag families and merged profiles on a small hand-worked log."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adlens.operators import identity as I
from adlens.operators import tags as TG
from tests.test_ingest_reports import typed_rows

EVENTS = [
    dict(imei="a1", mac="m1", adspacetype=2, adspacetypename="banner", adplatformproviderid=7, appid="a1",
         client=1, device="X1", networkmannername="wifi", ispname="移动", provincename="P", cityname="C",
         lat="39.9042", long="116.4074", keywords="news|news|tv|the| the|ninechars"),
    dict(imei="A1", client=1),
    dict(mac="m1", client=2),
    dict(uuid="u1"),
]


def dictionaries(spark):
    apps = spark.createDataFrame([("a1", "Alpha")], "appid string, app_name string")
    stop = spark.createDataFrame([("the",)], "word string")
    cells = spark.createDataFrame([("wx4g0bm6", "North,Mall")], "geohash string, business string")
    return stop, apps, cells


def profile(spark, families=TG.ALL_FAMILIES):
    stop, apps, cells = dictionaries(spark)
    return TG.tag_events(typed_rows(spark, EVENTS), families, stop, apps, cells)


def as_dict(df, key="user_id"):
    out: dict = {}
    for r in df.collect():
        out.setdefault(r[key], {})[r["tag"]] = r["weight"]
    return out


def test_user_profile_worked_case(spark):
    got = as_dict(profile(spark))
    ones = ["LC2", "LNbanner", "CN7", "APPAlpha", "DNX1", "D00020001", "D00020005", "D00030001",
            "D00030004", "ZPP", "ZCC", "Knews", "K the", "BSNorth", "BSMall"]
    expected_a1 = {"D00010001": 2, "MC:M1": 0, **{t: 1 for t in ones}}
    assert got["IM:A1"] == expected_a1
    assert got["MC:M1"] == {"D00010002": 1, "D00020005": 1, "D00030004": 1}
    assert set(got) == {"IM:A1", "MC:M1"}


def test_a_tag_tells_its_family(spark):
    for family in TG.ALL_FAMILIES:
        tags = {t for weights in as_dict(profile(spark, [family])).values() for t in weights}
        assert tags and {TG.family_of(t) for t in tags} == {family}


def test_named_apps_get_no_app_tag_and_misses_give_nothing(spark):
    stop, apps, cells = dictionaries(spark)
    rows = [dict(imei="x", appid="a1", appname="Named"), dict(imei="x", appid="zz", appname=""),
            dict(imei="x", appid="a1", appname="　")]
    got = as_dict(TG.tag_events(typed_rows(spark, rows), ["app"], stop, apps, cells))
    assert got == {"IM:X": {"APPAlpha": 1}}


def test_district_value_split_keeps_inner_empty_names(spark):
    stop, apps, _ = dictionaries(spark)
    cells = spark.createDataFrame([("wx4g0bm6", ",X,X,")], "geohash string, business string")
    rows = [dict(imei="x", lat="39.9042", long="116.4074"), dict(imei="x", lat="abc", long="116.4074")]
    got = as_dict(TG.tag_events(typed_rows(spark, rows), ["district"], stop, apps, cells))
    assert got == {"IM:X": {"BS": 1, "BSX": 1}}


def test_custom_rule_adds_weighted_tags(spark):
    stop, apps, cells = dictionaries(spark)
    rule = F.array(F.struct(F.concat(F.lit("PM"), F.col("paymode").cast("string")).alias("tag"),
                            F.lit(2).alias("weight")))
    rows = [dict(imei="x", paymode=1), dict(imei="x", paymode=1), dict(imei="x", paymode=3)]
    got = as_dict(TG.tag_events(typed_rows(spark, rows), ["channel"], stop, apps, cells, [rule]))
    assert got == {"IM:X": {"PM1": 4, "PM3": 2}}


def test_person_profile_merges_linked_ids(spark):
    stop, apps, cells = dictionaries(spark)
    log = typed_rows(spark, EVENTS)
    persons = I.identity_components(log)
    assert sorted(map(tuple, persons.collect())) == [("IM:A1", "IM:A1"), ("MC:M1", "IM:A1")]
    tags = {r["tag"]: r["weight"] for r in I.person_profiles(log, stop, apps, None, persons).collect()}
    assert tags["D00010001"] == 2 and tags["D00020005"] == 2 and tags["D00030004"] == 2
    assert tags["D00010002"] == 1 and tags["Knews"] == 1
    assert not any(t.startswith("BS") or ":" in t for t in tags)
    nested = I.nest_person_profiles(I.person_profiles(log, stop, apps, None, persons), persons).first()
    assert nested["person_id"] == "IM:A1" and nested["user_ids"] == ["IM:A1", "MC:M1"]


def test_one_function_per_family(spark):
    stop, apps, cells = dictionaries(spark)
    log = typed_rows(spark, EVENTS)
    def tags(df):
        return sorted((r["user_id"], r["tag"], r["weight"]) for r in df.collect())
    assert tags(TG.tag_slot_type(log)) == [("IM:A1", "LC2", 1)]
    assert tags(TG.tag_slot_name(log)) == [("IM:A1", "LNbanner", 1)]
    assert tags(TG.tag_os(log)) == [("IM:A1", "D00010001", 2), ("MC:M1", "D00010002", 1)]
    assert tags(TG.tag_network(log)) == [("IM:A1", "D00020001", 1), ("IM:A1", "D00020005", 1), ("MC:M1", "D00020005", 1)]
    assert tags(TG.tag_device_model(log)) == [("IM:A1", "DNX1", 1)]
    assert tags(TG.tag_keywords(log, stop)) == [("IM:A1", "K the", 1), ("IM:A1", "Knews", 1)]
    assert tags(TG.tag_districts(log, cells)) == [("IM:A1", "BSMall", 1), ("IM:A1", "BSNorth", 1)]
    assert tags(TG.tag_aliases(log)) == [("IM:A1", "MC:M1", 0)]
    named = typed_rows(spark, [dict(imei="x", appid="a1", appname="Named"), dict(imei="x", appid="a1", appname="")])
    assert tags(TG.tag_app(named, apps)) == [("IM:X", "APPAlpha", 1)]
    assert tags(TG.tag_app(named, apps, include_named=True)) == [("IM:X", "APPAlpha", 1), ("IM:X", "APPNamed", 1)]
    rule = F.array(F.struct(F.lit("X").alias("tag"), F.lit(3).alias("weight")))
    assert tags(TG.tag_custom(log, rule)) == [("IM:A1", "X", 6), ("MC:M1", "X", 3)]


def test_placeholder_ids_can_be_excluded_from_linking(spark):
    rows = [dict(imei="1", mac="00:00"), dict(imei="2", mac="00:00"), dict(imei="2", idfa="d")]
    log = typed_rows(spark, rows)
    linked = dict(map(tuple, I.identity_components(log).collect()))
    assert set(linked.values()) == {"DF:D"}
    placeholder = spark.createDataFrame([("MC:00:00",)], "id string")
    apart = dict(map(tuple, I.identity_components(log, placeholder).collect()))
    assert apart == {"IM:1": "IM:1", "IM:2": "DF:D", "DF:D": "DF:D", "MC:00:00": "MC:00:00"}


def test_keyword_may_begin_with_any_character(spark):
    rows = [dict(imei="A1", keywords="\0newsy|sport")]
    got = TG.tag_events(typed_rows(spark, rows), ["keyword"], spark.createDataFrame([("sport",)], "word string"))
    assert [(r["tag"], r["weight"]) for r in got.collect()] == [("K\0newsy", 1)]


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_profiles_are_dealt_by_user(spark):
    profiles = TG.tag_events(typed_rows(spark, [dict(imei="A1", keywords="news")]), ["keyword"])
    persons = spark.createDataFrame([("IM:A1", "P")], "user_id string, person_id string")
    assert shuffles(profiles.groupBy("user_id").count()) == shuffles(profiles)
    assert shuffles(profiles.join(persons.hint("merge"), "user_id")) == shuffles(profiles) + 1


def test_sums_are_shuffled_once_per_user_and_once_per_person(spark):
    events = [dict(imei="A1", keywords="news")] * 3 + [dict(imei="B1", keywords="news|tv show"), dict(imei="C1", keywords="news")]
    profiles = TG.tag_events(typed_rows(spark, events), ["keyword"])
    persons = spark.createDataFrame([("IM:A1", "P"), ("IM:B1", "P"), ("IM:C1", "Q")], "id string, person_id string")
    tags = I.person_tags(profiles, persons.hint("broadcast"))
    assert shuffles(profiles) == 1 and shuffles(tags) == 2
    assert shuffles(tags.groupBy("person_id").count()) == 2
    assert as_dict(tags, "person_id") == {"P": {"Knews": 4, "Ktv show": 1}, "Q": {"Knews": 1}}


def test_links_of_events_are_shuffled_once(spark):
    from adlens.operators.identity import co_occurrence_stars
    stars = co_occurrence_stars(typed_rows(spark, [dict(imei="A1", mac="M1"), dict(imei="A1", mac="M1")])).distinct()
    assert shuffles(stars) == 1 and sorted(map(tuple, stars.collect())) == [("IM:A1", "IM:A1"), ("IM:A1", "MC:M1")]
