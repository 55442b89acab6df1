"""Approximate statistics and learning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import approx as AP
from adlens.operators import models as M
from adlens.operators.tags import ALL_FAMILIES
from adlens.plans.inputs import ad_log
from adlens.plans.tags import tags_for
from adlens.session import materialize
from adlens.sources.dictionaries import load_stopwords
from adlens.sources.tables import read_table


def approx_distinct_users_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AP.approx_distinct_users(ad_log(spark, tables_dir), ["provincename", "cityname"])


def approx_app_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AP.approx_distinct_users(ad_log(spark, tables_dir), ["appid"])


def approx_bid_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AP.approx_bid_price_quantiles(ad_log(spark, tables_dir))


def approx_top_keywords(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    stop = read_table(spark, tables_dir, "stop_words")
    return AP.top_keywords(ad_log(spark, tables_dir), load_stopwords(stop), k)


def win_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win probability of held-out bids from a model trained on the other bids."""
    return M.win_probability(ad_log(spark, tables_dir))


def lookalike_audience(spark: SparkSession, tables_dir: str, seed_tag: str = "Kgame") -> DataFrame:
    """How much every other user is like the seed audience (users carrying
    ``seed_tag``); order by ``score`` and take as many as a campaign needs.

    The seed tag itself is left out of the similarity, so the ranking
    reflects everything else the seed users have in common.  Alias tags
    (weight 0) never count.
    """
    profiles = materialize(tags_for(spark, tables_dir, ALL_FAMILIES))
    seeds = profiles.where((F.col("tag") == seed_tag) & (F.col("weight") > 0)).select("user_id")
    return M.lookalike(profiles, seeds, exclude_tags=[seed_tag])


def keyword_interest_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Users grouped by their keyword and app tag profiles, with each cluster's top tags."""
    profiles = tags_for(spark, tables_dir, ["keyword", "app"])
    return M.interest_clusters(profiles, k)
