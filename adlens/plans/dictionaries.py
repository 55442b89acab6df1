"""Dictionary and store jobs: the app mapping file, stop words, profile store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import apps as A
from adlens.operators import profiles as PR
from adlens.plans.inputs import ad_log
from adlens.plans.tags import tags_for
from adlens.operators.tags import ALL_FAMILIES, family_of
from adlens.session import materialize, work_path
from adlens.sources.dictionaries import load_app_dict, load_stopwords
from adlens.sources.tables import read_table


def load_app_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One app name per app id from the mapping file, the last line winning."""
    return load_app_dict(read_table(spark, tables_dir, "app_catalog"))


def load_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_stopwords(read_table(spark, tables_dir, "stop_words"))


def app_dict_to_store(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Load the mapping file into the app store, written as a new snapshot."""
    new_store = A.upsert_app_dict(read_table(spark, tables_dir, "app_store"),
                                  load_app_dictionary(spark, tables_dir))
    target = out or work_path(spark, "app_store")
    new_store.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def app_store_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.app_store_diff(load_app_dictionary(spark, tables_dir), read_table(spark, tables_dir, "app_store"))


def app_dict_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.app_dict_conflicts(read_table(spark, tables_dir, "app_catalog"))


def unresolved_app_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.unresolved_app_ids(ad_log(spark, tables_dir), load_app_dictionary(spark, tables_dir))


def app_names_from_log(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Name apps that neither dictionary can name as most of their own events do.

    Returns the learned names and writes a new snapshot of the app store that
    holds them; names known before never change.
    """
    store = read_table(spark, tables_dir, "app_store")
    learned = materialize(A.learn_app_names(ad_log(spark, tables_dir),
                                            store.unionByName(load_app_dictionary(spark, tables_dir))))
    A.upsert_app_dict(store, learned).write.mode("errorifexists").parquet(out or work_path(spark, "app_store"))
    return learned


def profile_store_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.profile_store_latest(read_table(spark, tables_dir, "profile_store"))


def profile_store_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.profile_store_rollup(read_table(spark, tables_dir, "profile_store"))


def daily_profile_store_update(spark: SparkSession, tables_dir: str, day: str = "2026-03-07",
                               out: str | None = None) -> DataFrame:
    """Store today's profiles in the day-partitioned store at ``out``.

    Only ``day``'s partition is rewritten, so reruns replace that day's rows
    of profiled users and leave every other day alone.  A store folder that
    does not exist yet is first created from the input ``profile_store``
    table.
    """
    profiles = tags_for(spark, tables_dir, ALL_FAMILIES)
    target = out or work_path(spark, "profile_store")
    return PR.store_daily_profiles(target, profiles, day, seed=read_table(spark, tables_dir, "profile_store"))


def audience_segment(spark: SparkSession, tables_dir: str, tag: str = "D00020001",
                     min_weight: int = 3) -> DataFrame:
    """Users whose profile carries ``tag`` (default: Wi-Fi) at least ``min_weight`` times.

    Only the family that the tag belongs to is built.
    """
    return PR.audience_segment(tags_for(spark, tables_dir, [family_of(tag)]), tag, min_weight)


def profile_tag_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.profile_tag_reach(tags_for(spark, tables_dir, ALL_FAMILIES))
