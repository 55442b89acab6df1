"""App names learned from the log."""

from __future__ import annotations

from adlens.operators.apps import learn_app_names, upsert_app_dict


def test_names_are_learned_for_unknown_apps_only(spark):
    events = [("new", "Beta"), ("new", "Beta"), ("new", "Alpha"), ("new", None), ("new", " "),
              ("tie", "b"), ("tie", "B"), ("tie", "é"), ("known", "Other"), ("blank", "Named"),
              ("unnamed", ""), ("unnamed", "　"), ("", "No id"), (None, "No id")]
    log = spark.createDataFrame(events, "appid string, appname string")
    store = spark.createDataFrame([("known", "Known"), ("blank", "\t"), ("idle", "")], "appid string, app_name string")
    learned = learn_app_names(log, store)
    assert sorted(map(tuple, learned.collect())) == [("blank", "Named", 1), ("new", "Beta", 2), ("tie", "B", 1)]
    assert sorted(map(tuple, upsert_app_dict(store, learned).collect())) == [
        ("blank", "Named"), ("idle", ""), ("known", "Known"), ("new", "Beta"), ("tie", "B")]
    assert learn_app_names(log.limit(0), store).count() == 0
