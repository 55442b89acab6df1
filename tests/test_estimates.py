"""Approximate and learned results against brute-force answers and held-out accuracy."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from adlens.operators.reports import key
from adlens.operators.tags import events_with_ids, keyword_tokens
from adlens.plans import models
from adlens.plans.inputs import ad_log
from adlens.sources.dictionaries import load_stopwords
from adlens.sources.tables import read_table


def _within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_distinct_user_estimates(spark, sf001):
    events = events_with_ids(ad_log(spark, sf001))
    for job, keys in [(models.approx_distinct_users_by_city, ["provincename", "cityname"]),
                      (models.approx_app_reach, ["appid"])]:
        exact = {tuple(r[:-1]): r[-1] for r in
                 events.groupBy(*[key(k) for k in keys]).agg(F.count_distinct("user_id")).collect()}
        got = {tuple(r[:-1]): r[-1] for r in job(spark, sf001).collect()}
        assert set(got) == set(exact)
        assert all(_within(got[k], exact[k]) for k in exact)


def test_bid_price_quantiles_are_close_in_rank(spark, sf001):
    bids = ad_log(spark, sf001).where((F.col("isbid") == 1) & F.col("bidprice").isNotNull())
    values: dict[int, list[float]] = {}
    for r in bids.select(F.coalesce("adspacetype", F.lit(0)).alias("t"), "bidprice").collect():
        values.setdefault(r["t"], []).append(r["bidprice"])
    for r in models.approx_bid_price_quantiles(spark, sf001).collect():
        vals = sorted(values[r["adspacetype"]])
        n = len(vals)
        assert r["bids"] == n
        for q, got in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (q, got)


def test_top_keywords_against_exact_counts(spark, sf001):
    log = ad_log(spark, sf001)
    stop = {r[0] for r in load_stopwords(read_table(spark, sf001, "stop_words")).collect()}
    exact: dict[str, int] = {}
    for r in log.select(keyword_tokens().alias("t")).collect():
        for t in r["t"]:
            if t not in stop:
                exact[t] = exact.get(t, 0) + 1
    total = sum(exact.values())
    got = {r["token"]: r["events"] for r in models.approx_top_keywords(spark, sf001).collect()}
    assert len(got) == min(20, len(exact))
    assert all(abs(got[t] - exact[t]) <= 0.005 * total for t in got)
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    assert all(t in got for t, c in exact.items() if c > twentieth + 0.01 * total)


def test_win_model_ranks_held_out_bids(spark, sf001):
    scored = models.win_probability_model(spark, sf001)
    bids = ad_log(spark, sf001).where(F.col("isbid") == 1)
    held = bids.where(F.col("sessionid").rlike(r"[01]\z"))
    assert scored.count() == held.count()
    labels = held.groupBy("sessionid").agg(F.max("iswin").cast("double").alias("label"))
    joined = scored.join(labels, "sessionid")
    assert joined.where((F.col("p_win") < 0) | (F.col("p_win") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_win", labelCol="label").evaluate(joined)
    assert auc >= 0.75


def test_lookalike_scores_every_other_user(spark, sf001):
    from adlens.plans.tags import user_profiles
    scores = {r["user_id"]: r["score"] for r in models.lookalike_audience(spark, sf001, seed_tag="Kgame").collect()}
    profiles = user_profiles(spark, sf001)
    seeds = {r[0] for r in profiles.where("tag = 'Kgame' AND weight > 0").select("user_id").collect()}
    everyone = {r[0] for r in profiles.select("user_id").distinct().collect()}
    assert set(scores) == everyone - seeds
    assert all(0 <= s <= 1 + 1e-9 for s in scores.values()) and max(scores.values()) > 0.3


def test_interest_clusters_assign_each_user_once(spark, sf001):
    clusters = models.keyword_interest_clusters(spark, sf001, k=4)
    rows = clusters.collect()
    assert len(rows) == len({r["user_id"] for r in rows})
    assert {r["cluster"] for r in rows} <= set(range(4))
    assert all(t.startswith(("K", "APP")) for r in rows for t in r["top_tags"])
