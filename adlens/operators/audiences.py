"""Audiences: how many devices and persons ads and apps reach.

The log is first summed per advertiser (or app, or day) and device, so all
later steps see one row per pair, however many events a device has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.funnel import CLICK, DISPLAY, num, win
from adlens.functions.ids import device_ids, primary_id
from adlens.functions.times import parse_time
from adlens.operators.tags import events_with_ids
from adlens.session import materialize, stored


def _with_person(per_user: DataFrame, persons: DataFrame) -> DataFrame:
    return per_user.join(persons.select(F.col("id").alias("user_id"), "person_id"), "user_id", "left")


def _advertiser_contacts(ad_log: DataFrame, persons: DataFrame) -> DataFrame:
    """Displays, clicks and payment per advertiser and device; the row of
    events without any device ID has no ``user_id``."""
    per_user = ad_log.groupBy("advertisersid", primary_id(device_ids()).alias("user_id")).agg(
        F.count_if(num("requestmode") == DISPLAY).alias("displays"),
        F.count_if(num("requestmode") == CLICK).alias("clicks"),
        F.sum(F.when(win(), num("adpayment"))).alias("ad_payment"))
    return _with_person(per_user, persons)


def advertiser_reach(ad_log: DataFrame, persons: DataFrame) -> DataFrame:
    """Per advertiser: displays, clicks, payment for won ads, and the devices
    and persons (column ``id`` to ``person_id`` of ``persons``) its displays reached."""
    contacts = _advertiser_contacts(ad_log, persons)
    seen, known = F.col("displays") > 0, F.col("user_id").isNotNull()
    return contacts.groupBy("advertisersid").agg(
        F.sum("displays").alias("displays"), F.sum("clicks").alias("clicks"),
        F.coalesce(F.sum("ad_payment"), F.lit(0.0)).alias("ad_payment"),
        F.sum(F.when(known, 0).otherwise(F.col("displays"))).alias("displays_without_id"),
        F.count_if(seen & known).alias("user_ids"),
        F.count_distinct(F.when(seen, F.col("person_id"))).alias("persons"))


def exposure_frequency(ad_log: DataFrame, persons: DataFrame) -> DataFrame:
    """(advertisersid, displays, persons, clickers): how many persons saw an
    advertiser's ads that often, and how many of them clicked.

    Persons who clicked without a display count under 0 displays.
    """
    per_person = (_advertiser_contacts(ad_log, persons).where(F.col("person_id").isNotNull())
                  .groupBy("advertisersid", "person_id").agg(F.sum("displays").alias("displays"), F.sum("clicks").alias("clicks"))
                  .where((F.col("displays") > 0) | (F.col("clicks") > 0)))
    return per_person.groupBy("advertisersid", "displays").agg(
        F.count(F.lit(1)).alias("persons"), F.count_if(F.col("clicks") > 0).alias("clickers"))


def audience_retention(ad_log: DataFrame, persons: DataFrame) -> DataFrame:
    """(first_day, day, persons): of the persons first seen on a day, how many
    were seen on each day.  A person has one list of days, as long as the log's span."""
    seen = events_with_ids(ad_log).select("user_id", parse_time(F.col("requestdate")).cast("date").alias("day")) \
        .where(F.col("day").isNotNull()).distinct()
    days = _with_person(seen, persons).groupBy("person_id").agg(F.collect_set("day").alias("days"))
    return (days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
            .groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("persons")))


#: Users whose apps are compared.  A share of 0.5 % of them is known within 1.4 % (standard error).
COMPARED_USERS = 1 << 20


def audience_overlap(ad_log: DataFrame, min_share: float = 0.005, compared_users: int = COMPARED_USERS) -> DataFrame:
    """(app_a, app_b, shared_users, users_a, users_b): pairs of apps that
    ``min_share`` of all users have in common.

    Audiences are exact.  Shared users are exact up to ``compared_users``
    users; beyond it they are estimated from about that many, drawn by the
    hash of their ID, so the work on pairs doesn't grow with the log.  Only
    apps whose own audience is large enough are compared.
    """
    users = stored(events_with_ids(ad_log).where(F.col("appid") != "").select("appid", "user_id").distinct())
    count = users.select("user_id").distinct().count()
    share = min(1.0, compared_users / max(count, 1))
    apps = stored(users.groupBy("appid").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= min_share * count))
    drawn = users.where(F.pmod(F.xxhash64("user_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    drawn = materialize(drawn.join(apps, "appid"))
    one = lambda side: drawn.select("user_id", F.col("appid").alias(f"app_{side}"), F.col("users").alias(f"users_{side}"))
    pairs = one("a").join(one("b"), "user_id").where(F.col("app_a") < F.col("app_b"))
    shared = F.round(F.count(F.lit(1)) / share).cast("long")
    return (pairs.groupBy("app_a", "app_b", "users_a", "users_b").agg(shared.alias("shared_users"))
            .where(F.col("shared_users") >= min_share * count)
            .select("app_a", "app_b", "shared_users", "users_a", "users_b"))
