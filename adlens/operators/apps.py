"""The app-name dictionary: loading into the store, differences, conflicts.

The store is a key-value table (appid -> app_name).  Loading the mapping
file adds new ids, replaces matching ids and keeps the others.  A store is
replaced by writing a new snapshot, never the folder being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import is_blank, not_blank
from adlens.sources.dictionaries import parse_app_catalog


def upsert_app_dict(current: DataFrame, updates: DataFrame) -> DataFrame:
    """New store: updated ids take the new name (even ''), other ids keep theirs."""
    fresh = updates.select("appid", "app_name")
    kept = current.select("appid", "app_name").join(fresh.select("appid"), "appid", "left_anti")
    return kept.unionByName(fresh)


def app_store_diff(app_dict: DataFrame, store: DataFrame) -> DataFrame:
    """(appid, state, old_name, new_name) for ids a load would add or rename,
    and ids only the store holds."""
    new = app_dict.select("appid", F.col("app_name").alias("new_name"))
    old = store.select("appid", F.col("app_name").alias("old_name"))
    both = new.join(old, "appid", "full_outer")
    state = (F.when(F.col("old_name").isNull(), F.lit("added"))
             .when(F.col("new_name").isNull(), F.lit("store_only"))
             .when(F.col("old_name") != F.col("new_name"), F.lit("changed")))
    return (both.select("appid", state.alias("state"), "old_name", "new_name")
            .where(F.col("state").isNotNull()))


def app_dict_conflicts(catalog_lines: DataFrame) -> DataFrame:
    """(appid, names, lines, winner) for ids the mapping file names in more than one way."""
    parsed = parse_app_catalog(catalog_lines)
    per_name = parsed.groupBy("appid", "app_name").agg(F.count(F.lit(1)).alias("n"),
                                                       F.max("line_no").alias("last"))
    return (per_name.groupBy("appid")
            .agg(F.array_sort(F.collect_list("app_name")).alias("names"),
                 F.sum("n").cast("bigint").alias("lines"),
                 F.max_by("app_name", "last").alias("winner"))
            .where(F.size("names") >= 2))


def unresolved_app_ids(ad_log: DataFrame, app_dict: DataFrame) -> DataFrame:
    """(appid, events) of events without an app name whose id the dictionary lacks."""
    unnamed = ad_log.where(is_blank(F.col("appname"))).select(
        F.coalesce(F.col("appid"), F.lit("")).alias("appid"))
    counts = unnamed.groupBy("appid").agg(F.count(F.lit(1)).alias("events"))
    return counts.join(app_dict.select("appid"), "appid", "left_anti")


def learn_app_names(ad_log: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """(appid, app_name, events) of apps without a name in ``dictionaries``.

    ``app_name`` is the one that most of the app's events carry, the smallest
    of equally frequent ones, and ``events`` counts them.  Apps whose events
    carry no name, and events without an app id, are left out.
    """
    named = ad_log.where((F.col("appid") != "") & not_blank(F.col("appname")))
    counts = named.groupBy("appid", F.col("appname").alias("app_name")).agg(F.count(F.lit(1)).alias("events"))
    most = counts.groupBy("appid").agg(F.min(F.struct((-F.col("events")).alias("less"), "app_name")).alias("best"))
    known = dictionaries.where(not_blank(F.col("app_name"))).select("appid")
    return (most.join(known, "appid", "left_anti")
            .select("appid", "best.app_name", (-F.col("best.less")).alias("events")))


def fill_app_names(ad_log: DataFrame, app_dict: DataFrame, missing: str | None = "unknow") -> DataFrame:
    """A blank ``appname`` becomes the dictionary name of its ``appid``, or ``missing``.

    The dictionary has one row per id, so the left join never multiplies
    events; Spark broadcasts it when its size estimate is small.
    """
    names = app_dict.select(F.col("appid").alias("_fill_id"), F.col("app_name").alias("_fill_name"))
    joined = ad_log.join(names, ad_log["appid"] == names["_fill_id"], "left")
    filled = F.when(is_blank(F.col("appname")), F.coalesce(F.col("_fill_name"), F.lit(missing).cast("string"))) \
        .otherwise(F.col("appname"))
    return joined.withColumn("appname", filled).drop("_fill_id", "_fill_name")


def lookup_app_names(ad_log: DataFrame, app_store: DataFrame) -> DataFrame:
    """A blank ``appname`` becomes the store's name of its ``appid``, or NULL on a miss."""
    return fill_app_names(ad_log, app_store, None)
