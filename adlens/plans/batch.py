"""The whole daily batch: ingest, dictionaries, reports, profiles, daily store.

Steps run in dependency order and hand data to each other through the files
they write, as the separate jobs of a scheduled pipeline would:

1. ingest the raw lines into the typed log, partitioned by province and city
   (the later steps read a copy of it in few files, as each would otherwise
   open one file or more for every city);
2. refresh the app store from the mapping file and the district store from
   the new log's coordinates and the stored geocoder answers;
3. write the region count (JSON), region funnel and app funnel (text) reports;
4. tag the day's events into user profiles (JSON lines) with the fresh stores;
5. store the profiles in the daily profile store for ``day``.

Each output is a new folder under ``out``; nothing read is overwritten.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import apps as A
from adlens.operators import geo as G
from adlens.operators import profiles as PR
from adlens.operators import reports as R
from adlens.operators import tags as TG
from adlens.plans.inputs import ingested_log
from adlens.session import work_path
from adlens.sinks.writers import (
    write_ad_log, write_ad_log_partitioned, write_delimited_report, write_json_report, write_profiles,
)
from adlens.schema import AD_LOG_COLUMNS
from adlens.sources.ad_log import read_ad_log
from adlens.sources.dictionaries import load_app_dict, load_stopwords
from adlens.sources.tables import read_table

PARTITION_KEYS = ("provincename", "cityname")


def daily_batch_run(spark: SparkSession, tables_dir: str, day: str = "2026-03-07",
                    out: str | None = None) -> DataFrame:
    """Run the day's batch and return (output, path, rows) for every output written."""
    out = out or work_path(spark, "daily_batch_run")
    paths = {name: os.path.join(out, name) for name in (
        "ad_log", "app_store", "district_store", "region_counts", "region_funnel",
        "app_funnel", "user_profiles", "profile_store")}

    typed = ingested_log(spark, tables_dir).select(*AD_LOG_COLUMNS)
    working_copy = os.path.join(out, "_ad_log")
    write_ad_log(typed, working_copy)
    log = read_ad_log(spark, working_copy, PARTITION_KEYS)
    write_ad_log_partitioned(log, paths["ad_log"], PARTITION_KEYS)

    catalog = read_table(spark, tables_dir, "app_catalog")
    app_dict = load_app_dict(catalog)
    A.upsert_app_dict(read_table(spark, tables_dir, "app_store"), app_dict) \
        .write.parquet(paths["app_store"])
    app_store = spark.read.parquet(paths["app_store"])

    cells = G.build_district_dict(log, read_table(spark, tables_dir, "geo_responses"))
    G.upsert_district_dict(read_table(spark, tables_dir, "district_cells"), cells) \
        .write.parquet(paths["district_store"])
    district_store = spark.read.parquet(paths["district_store"])

    write_json_report(R.region_counts(log), paths["region_counts"])
    write_delimited_report(R.vector_layout(R.region_funnel(log), list(PARTITION_KEYS)), paths["region_funnel"])
    write_delimited_report(R.vector_layout(R.app_funnel_resolved(log, app_store), ["appname"]),
                           paths["app_funnel"])

    stop_lines = read_table(spark, tables_dir, "stop_words")
    profiles = TG.tag_events(log, TG.ALL_FAMILIES, load_stopwords(stop_lines), app_store, district_store)
    profiles.write.parquet(os.path.join(out, "_profiles_long"))
    profiles = spark.read.parquet(os.path.join(out, "_profiles_long"))
    write_profiles(PR.nest_user_profiles(profiles), paths["user_profiles"], "json")

    PR.store_daily_profiles(paths["profile_store"], profiles, day,
                            seed=read_table(spark, tables_dir, "profile_store"))

    readers = {
        "ad_log": lambda p: spark.read.parquet(p),
        "app_store": lambda p: spark.read.parquet(p),
        "district_store": lambda p: spark.read.parquet(p),
        "region_counts": lambda p: spark.read.text(p),
        "region_funnel": lambda p: spark.read.text(p),
        "app_funnel": lambda p: spark.read.text(p),
        "user_profiles": lambda p: spark.read.text(p),
        "profile_store": lambda p: spark.read.parquet(p),
    }
    summary = [(name, path, readers[name](path).count()) for name, path in paths.items()]
    return spark.createDataFrame(summary, "output string, path string, rows bigint")
