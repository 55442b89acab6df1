"""Volume and funnel reports over the ad log.

Every report is one hash aggregation: Spark computes partial sums map-side
and shuffles only one row per group and task, so a province or app that holds
a third of all rows costs no more than any other.  Group keys are compared
verbatim with NULL read as ''; measures count repeated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.funnel import (
    ad_request, bid, kpi_valid_request, num, raw_request, valid_request, win,
)
from adlens.functions.text import is_blank

FUNNEL = ["raw_requests", "valid_requests", "ad_requests", "bids"]


def key(name: str) -> Column:
    """A string group key with NULL read as ''."""
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def funnel_measures() -> list[Column]:
    return [
        F.count_if(raw_request()).alias("raw_requests"),
        F.count_if(valid_request()).alias("valid_requests"),
        F.count_if(ad_request()).alias("ad_requests"),
        F.count_if(bid()).alias("bids"),
    ]


def funnel(df: DataFrame, keys: list[Column | str], extra: list[Column] | None = None) -> DataFrame:
    """The four funnel measures per group, plus any ``extra`` aggregates."""
    return df.groupBy(*keys).agg(*funnel_measures(), *(extra or []))


def region_counts(ad_log: DataFrame) -> DataFrame:
    """Events per (provincename, cityname)."""
    return ad_log.groupBy(key("provincename"), key("cityname")).agg(F.count(F.lit(1)).alias("ct"))


def region_kpis(ad_log: DataFrame) -> DataFrame:
    """Valid requests (node >= 2), ad requests, bids and wins per province and city."""
    return ad_log.groupBy(key("provincename"), key("cityname")).agg(
        F.count_if(kpi_valid_request()).alias("valid_requests"),
        F.count_if(ad_request()).alias("ad_requests"),
        F.count_if(bid()).alias("bids"),
        F.count_if(win()).alias("wins"),
    )


def region_funnel(ad_log: DataFrame) -> DataFrame:
    return funnel(ad_log, [key("provincename"), key("cityname")])


def has_app() -> Column:
    """The app reports keep events naming an app id or an app name."""
    appid = F.col("appid")
    appname = F.col("appname")
    return (appid.isNotNull() & (appid != "")) | (appname.isNotNull() & (appname != ""))


def filter_has_app(ad_log: DataFrame) -> DataFrame:
    return ad_log.where(has_app())


def app_funnel(ad_log: DataFrame) -> DataFrame:
    """Funnel per app name exactly as logged; '' and ' ' are separate groups."""
    return funnel(filter_has_app(ad_log), [key("appname")])


def app_funnel_resolved(ad_log: DataFrame, app_names: DataFrame,
                        missing: str | None = None) -> DataFrame:
    """Funnel per app name, a blank name replaced by the stored name of its id.

    The log is first reduced to one row per (appid, appname) with partial
    funnel sums; only those rows meet the dictionary, so the join is as small
    as the number of distinct apps, whatever the log size.  Misses become
    ``missing`` (NULL by default) and form one group.
    """
    per_app = funnel(filter_has_app(ad_log), [F.col("appid"), F.col("appname")])
    store = app_names.select(F.col("appid").alias("_sid"), F.col("app_name").alias("_sname"))
    joined = per_app.join(store, per_app["appid"].eqNullSafe(store["_sid"]) & is_blank(per_app["appname"]),
                          "left")
    resolved = F.when(is_blank(F.col("appname")),
                      F.coalesce(F.col("_sname"), F.lit(missing).cast("string"))) \
        .otherwise(F.col("appname"))
    return (joined.groupBy(resolved.alias("appname"))
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in FUNNEL]))


def province_app_funnel(ad_log: DataFrame) -> DataFrame:
    return funnel(ad_log, [key("provincename"), key("appid")], [F.count(F.lit(1)).alias("events")])


def request_hour() -> Column:
    """'YYYY-MM-DD HH' of a well-formed request time, else NULL."""
    d = F.col("requestdate")
    return F.when(d.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"), F.substring(d, 1, 13))


def hourly_funnel(ad_log: DataFrame) -> DataFrame:
    return funnel(ad_log, [request_hour().alias("hour")], [F.count(F.lit(1)).alias("events")])


def slot_type_funnel(ad_log: DataFrame) -> DataFrame:
    return funnel(ad_log, [num("adspacetype").alias("adspacetype")],
                  [F.count_if(win()).alias("wins"), F.count(F.lit(1)).alias("events")])


def win_spend_by_region(ad_log: DataFrame) -> DataFrame:
    w = win()
    return ad_log.groupBy(key("provincename"), key("cityname")).agg(
        F.count_if(w).alias("wins"),
        F.coalesce(F.sum(F.when(w, F.col("winprice"))), F.lit(0.0)).alias("win_price"),
        F.coalesce(F.sum(F.when(w, F.col("adpayment"))), F.lit(0.0)).alias("ad_payment"),
    )


def top_k_per_group(counts: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` with a 1-based rank.

    Spark plans this as a per-group top-k: ``row_number() <= k`` under a
    window lets each task keep only k rows per group before the sort.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_apps_per_province(ad_log: DataFrame, k: int = 5) -> DataFrame:
    counts = ad_log.groupBy(key("provincename"), key("appid")).agg(F.count(F.lit(1)).alias("events"))
    return top_k_per_group(counts, ["provincename"], [F.desc("events"), F.asc("appid")], k)


def vector_layout(df: DataFrame, keys: list[str]) -> DataFrame:
    """The funnel as seven doubles: the four measures, then three unused 0.0 slots."""
    return df.select(*keys, *[F.col(c).cast("double").alias(c) for c in FUNNEL],
                     *[F.lit(0.0).alias(f"unused_{i}") for i in range(1, 4)])


def sql_over_log(ad_log: DataFrame, sql: str, view: str = "log") -> DataFrame:
    """Expose ``ad_log`` as a temporary view and run ``sql`` over it."""
    ad_log.createOrReplaceTempView(view)
    return ad_log.sparkSession.sql(sql)
