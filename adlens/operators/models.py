"""Learning on the log and the profiles with Spark ML.

* Win probability: logistic regression on pre-auction bid features.  The
  bid margin over the floor carries most of the signal; outcome columns
  (win price, payment) are never features.
* Lookalike audience: cosine similarity of each user's tag profile to the
  centroid of a seed audience; the centroid is one row per tag.
* Interest clusters: k-means over L2-normalised keyword and app tag
  profiles with sub-linear (log) term weights.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import materialize


MAX_CODE = 16
CLUSTER_TERMS = 1 << 15  # width of the vectors that tags are hashed into


def _n(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("double")


def _code(name: str) -> Column:
    """A small category code; any other number shares one slot."""
    code = F.coalesce(F.col(name), F.lit(0))
    return F.when(code.between(0, MAX_CODE - 1), code).otherwise(MAX_CODE)


def bid_features(bids: DataFrame) -> DataFrame:
    bid, floor = _n("bidprice"), _n("bidfloor")
    margin = bid - floor
    return bids.select(
        "*",
        margin.alias("f_margin"),
        (margin > 0).cast("double").alias("f_above_floor"),
        F.greatest(margin, F.lit(0.0)).alias("f_margin_pos"),
        F.least(margin, F.lit(0.0)).alias("f_margin_neg"),
        bid.alias("f_bid"),
        floor.alias("f_floor"),
        _code("adspacetype").alias("f_slot"),
        _code("client").alias("f_client"),
        _n("requestmode").alias("f_mode"),
        _n("processnode").alias("f_node"),
    )


def held_out_bid() -> Column:
    """Bids whose session id ends in 0 or 1 are held out for scoring."""
    return F.col("sessionid").rlike(r"[01]\z")


def win_probability(ad_log: DataFrame, reg: float = 0.01) -> DataFrame:
    """(sessionid, p_win) for every held-out bid; the model learns from the others."""
    bids = bid_features(ad_log.where(F.coalesce(F.col("isbid"), F.lit(0)) == 1))
    bids = bids.withColumn("label", _n("iswin"))
    train = bids.where(~F.coalesce(held_out_bid(), F.lit(False)))
    test = bids.where(F.coalesce(held_out_bid(), F.lit(False)))
    onehot = OneHotEncoder(inputCols=["f_slot", "f_client"], outputCols=["f_slot_v", "f_client_v"],
                           handleInvalid="keep")
    assemble = VectorAssembler(
        inputCols=["f_margin", "f_above_floor", "f_margin_pos", "f_margin_neg", "f_bid", "f_floor",
                   "f_mode", "f_node", "f_slot_v", "f_client_v"],
        outputCol="raw_features", handleInvalid="keep")
    scale = StandardScaler(inputCol="raw_features", outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100)
    fitted = Pipeline(stages=[onehot, assemble, scale, model]).fit(train)
    scored = fitted.transform(test)
    return scored.select("sessionid", F.get(vector_to_array("probability"), 1).alias("p_win"))


def _unit_profiles(profiles: DataFrame, exclude_tags: list[str]) -> DataFrame:
    p = profiles.where((F.col("weight") > 0) & ~F.col("tag").isin(*exclude_tags)) if exclude_tags \
        else profiles.where(F.col("weight") > 0)
    w = F.log1p(F.col("weight").cast("double"))
    norms = p.groupBy("user_id").agg(F.sqrt(F.sum(w * w)).alias("_norm"))
    return p.join(norms, "user_id").select("user_id", "tag", (w / F.col("_norm")).alias("x"))


def lookalike(profiles: DataFrame, seed_users: DataFrame, exclude_tags: list[str] | None = None) -> DataFrame:
    """(user_id, score): every non-seed user's similarity to the seed audience.

    Profiles are log-weighted and L2-normalised; the seed centroid is the
    mean seed vector, so the score is the cosine similarity to it, 0 for
    users who share no tag with the seed.  Without seed users all score 0.
    """
    unit = materialize(_unit_profiles(profiles, exclude_tags or []))
    seeds = materialize(seed_users.select("user_id").distinct())
    centroid = materialize(unit.join(seeds, "user_id").groupBy("tag").agg(F.sum("x").alias("c")))
    c_norm = centroid.agg(F.sqrt(F.sum(F.col("c") * F.col("c"))).alias("n")).first()["n"] or 1.0
    scores = (unit.join(centroid, "tag").groupBy("user_id")
              .agg((F.sum(F.col("x") * F.col("c")) / F.lit(c_norm)).alias("score")))
    others = profiles.select("user_id").distinct().join(seeds, "user_id", "left_anti")
    return others.join(scores, "user_id", "left").select("user_id", F.coalesce("score", F.lit(0.0)).alias("score"))


def interest_clusters(profiles: DataFrame, k: int = 8, seed: int = 7,
                      prefixes: tuple[str, ...] = ("K", "APP")) -> DataFrame:
    """(user_id, cluster, top_tags): k-means clusters of keyword and app tag profiles.

    Tags are hashed into vectors of fixed width, so none is left out however
    many there are; each cluster's top tags come from its users' counts.
    """
    wanted = reduce(Column.__or__, [F.col("tag").startswith(p) for p in prefixes])
    tagged = materialize(profiles.where(wanted & (F.col("weight") > 0)).select("user_id", "tag", "weight"))
    repeats = F.ceil(F.log2(F.col("weight").cast("double") + 1)).cast("int")
    docs = materialize(tagged.groupBy("user_id").agg(
        F.flatten(F.collect_list(F.array_repeat(F.col("tag"), repeats))).alias("terms")))
    vectorize = HashingTF(inputCol="terms", outputCol="tf", numFeatures=CLUSTER_TERMS)
    normalize = Normalizer(inputCol="tf", outputCol="features", p=2.0)
    kmeans = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=30)
    model = Pipeline(stages=[vectorize, normalize, kmeans]).fit(docs)
    assigned = materialize(model.transform(docs).select("user_id", F.col("cluster").cast("int").alias("cluster")))
    users = tagged.join(assigned, "user_id").groupBy("cluster", "tag").agg(F.count(F.lit(1)).alias("users"))
    ranked = users.withColumn("place", F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("users"), "tag")))
    names = ranked.where("place <= 5").groupBy("cluster").agg(
        F.array_sort(F.collect_list(F.struct("place", "tag"))).alias("top")).select("cluster", F.col("top.tag").alias("top_tags"))
    return assigned.join(names, "cluster").select("user_id", "cluster", "top_tags")
