"""Tagging and profile jobs over the typed log and its dictionaries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import nearby
from adlens.operators import tags as TG
from adlens.operators.profiles import nest_user_profiles
from adlens.session import work_path
from adlens.sinks.writers import write_and_read_profiles
from adlens.plans.inputs import ad_log
from adlens.sources.dictionaries import load_app_dict, load_stopwords
from adlens.sources.tables import read_table


class Dictionaries:
    """The three lookups of the tagger, each read once per job."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.catalog_lines = read_table(spark, tables_dir, "app_catalog")
        self.app_dict = load_app_dict(self.catalog_lines)
        self.stop_lines = read_table(spark, tables_dir, "stop_words")
        self.stop_words = load_stopwords(self.stop_lines)
        self.district_cells = read_table(spark, tables_dir, "district_cells")


def tags_for(spark: SparkSession, tables_dir: str, families: Iterable[str],
             custom_rules: Iterable[Column] = ()) -> DataFrame:
    d = Dictionaries(spark, tables_dir)
    return TG.tag_events(ad_log(spark, tables_dir), families, d.stop_words, d.app_dict,
                         d.district_cells, custom_rules)


def slot_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad-slot type (LC) and slot name (LN) tags per user."""
    return tags_for(spark, tables_dir, ["slot"])


def channel_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad-platform channel (CN) tags per user."""
    return tags_for(spark, tables_dir, ["channel"])


def app_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary app-name (APP) tags for events that logged no app name."""
    return tags_for(spark, tables_dir, ["app"])


def device_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OS, network, carrier and device-model tags per user."""
    return tags_for(spark, tables_dir, ["device"])


def region_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province (ZP) and city (ZC) tags per user."""
    return tags_for(spark, tables_dir, ["region"])


def keyword_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content keyword (K) tags per user, stop words removed."""
    return tags_for(spark, tables_dir, ["keyword"])


def district_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business-district (BS) tags of the geohash cells users were seen in."""
    return tags_for(spark, tables_dir, ["district"])


def alias_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Other device IDs seen with each primary ID, as weight-0 tags."""
    return tags_for(spark, tables_dir, ["alias"])


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All tag families summed per primary device ID: (user_id, tag, weight)."""
    return tags_for(spark, tables_dir, TG.ALL_FAMILIES)


def day_part_rule() -> Column:
    """Example custom family: the part of day of the request time.

    ``TD`` + night (0-5 h), morning (6-11 h), afternoon (12-17 h) or
    evening (18-23 h), weight 1; no tag when the time is malformed.
    """
    d = F.col("requestdate")
    hour = F.when(d.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"), F.substring(d, 12, 2).cast("int"))
    part = (F.when(hour < 6, F.lit("night")).when(hour < 12, F.lit("morning"))
            .when(hour < 18, F.lit("afternoon")).when(hour < 24, F.lit("evening")))
    return F.when(part.isNotNull(),
                  F.array(F.struct(F.concat(F.lit("TD"), part).alias("tag"), F.lit(1).alias("weight"))))


def custom_tag_rule(spark: SparkSession, tables_dir: str, rule: Column | None = None) -> DataFrame:
    """User profiles with a caller-defined tag family added.

    ``rule`` is a Column over log columns giving
    ``array<struct<tag: string, weight: int>>`` per event; the default tags
    the part of day.  Its tags are summed with the built-in families.
    """
    return tags_for(spark, tables_dir, TG.ALL_FAMILIES, [rule if rule is not None else day_part_rule()])


def user_profile_job(spark: SparkSession, tables_dir: str, out: str | None = None,
                     fmt: str = "json") -> DataFrame:
    """Whole profiling job: one record per user with its tags sorted, written as JSON lines."""
    return write_and_read_profiles(nest_user_profiles(user_profiles(spark, tables_dir)),
                                   out or work_path(spark, "user_profile_job"), fmt)


def nearby_district_tags(spark: SparkSession, tables_dir: str, radius: float = 500.0) -> DataFrame:
    """District tags that also reach places up to ``radius`` metres from a known map cell."""
    return nearby.nearby_district_tags(ad_log(spark, tables_dir), read_table(spark, tables_dir, "district_cells"), radius)
