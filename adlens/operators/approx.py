"""Approximate audience and price statistics.

Distinct users use HyperLogLog++ (``approx_count_distinct``) with 1 %
relative standard deviation: fixed memory per group, mergeable partial
aggregates, no shuffle of user IDs.  Quantiles use Spark's Greenwald-Khanna
summaries (``percentile_approx``) with rank error 1/accuracy.  Keyword
counts are exact: the token vocabulary is small next to the event count and
partial aggregation keeps the shuffle to one row per token and task, so the
top-k needs no sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.reports import key
from adlens.operators.tags import events_with_ids, keyword_tokens

DISTINCT_LOG_BINS = 14  # 2**14 bins: under 1 % error; small groups stay exact and small
QUANTILE_ACCURACY = 10_000


def approx_distinct_users(ad_log: DataFrame, keys: list[str], log_bins: int = DISTINCT_LOG_BINS) -> DataFrame:
    events = events_with_ids(ad_log)
    return events.groupBy(*[key(k) for k in keys]).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_bins)).alias("users"))


def approx_bid_price_quantiles(ad_log: DataFrame, quantiles=(0.5, 0.9, 0.99),
                               accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    bids = ad_log.where((F.coalesce(F.col("isbid"), F.lit(0)) == 1) & F.col("bidprice").isNotNull())
    q = F.percentile_approx("bidprice", list(quantiles), accuracy)
    agg = bids.groupBy(F.coalesce(F.col("adspacetype"), F.lit(0)).alias("adspacetype")).agg(
        F.count(F.lit(1)).alias("bids"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return agg.select("adspacetype", "bids", *[F.get("_q", i).alias(n) for i, n in enumerate(names)])


def top_keywords(ad_log: DataFrame, stop_words: DataFrame, k: int = 20) -> DataFrame:
    """(token, events): the ``k`` most frequent qualifying keywords, once per event."""
    tokens = ad_log.select(F.explode_outer(keyword_tokens()).alias("token")).where(F.col("token").isNotNull())
    words = stop_words.select(F.col("word").alias("token"))
    counts = (tokens.join(words, "token", "left_anti")
              .groupBy("token").agg(F.count(F.lit(1)).alias("events")))
    return counts.orderBy(F.desc("events"), F.asc("token")).limit(k)
