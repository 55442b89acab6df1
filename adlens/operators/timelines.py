"""Events in the order of time: attribution of clicks, visits and dated values.

A device ID, a map cell or an advertiser may hold a large part of all events.
So events are first reduced to one row per second, and every timeline is
worked through in short pieces (an hour or a day), whose few remaining rows
are then joined in a second step.  No task sees all events of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.funnel import CLICK, DISPLAY, num
from adlens.functions.ids import device_ids
from adlens.functions.times import DAY_CHARS, HOUR_CHARS, has_time_syntax, parse_time
from adlens.operators.tags import events_with_ids
from adlens.session import materialize

ON_DEVICE = ["advertisersid", "id"]


def _last_displays(ad_log: DataFrame) -> DataFrame:
    """(advertisersid, id, requestdate, displayed_at): for each time of a click
    on a device ID the latest display up to then."""
    shown = num("requestmode") == DISPLAY
    moments = (events_with_ids(ad_log).where(num("requestmode").isin(DISPLAY, CLICK) & has_time_syntax(F.col("requestdate")))
               .select("advertisersid", "requestdate", shown.alias("shown"), F.explode_outer("ids").alias("id")).distinct()
               .withColumn("hour", F.substring("requestdate", 1, HOUR_CHARS)))
    moments = materialize(moments)
    display = F.when(F.col("shown"), F.col("requestdate"))
    so_far = Window.partitionBy(*ON_DEVICE, "hour").orderBy("requestdate", F.desc("shown")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*ON_DEVICE).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (moments.groupBy(*ON_DEVICE, "hour").agg(F.max(display).alias("latest"))
             .select(*ON_DEVICE, "hour", F.max("latest").over(earlier).alias("before")))
    clicks = moments.withColumn("within", F.max(display).over(so_far)).where(~F.col("shown"))
    return (clicks.join(hours, [*ON_DEVICE, "hour"])
            .select(*ON_DEVICE, "requestdate", F.coalesce("within", "before").alias("displayed_at")))


def click_attribution(ad_log: DataFrame) -> DataFrame:
    """(sessionid, advertisersid, clicked_at, displayed_at) for every click.

    ``displayed_at`` is the latest time, not after the click, at which the
    same advertiser showed an ad on a device that shares any ID with the
    click's; NULL if there is none or the click's own time is malformed.  The
    last display is carried forward in time, so displays and clicks are never
    paired.
    """
    click = ["sessionid", "advertisersid", "requestdate", "ids"]
    clicks = (ad_log.where(num("requestmode") == CLICK).withColumn("ids", device_ids())
              .groupBy(*click).agg(F.count(F.lit(1)).cast("int").alias("rows")))
    by_id = clicks.withColumn("id", F.explode_outer("ids"))
    traced = (by_id.join(_last_displays(ad_log), [*ON_DEVICE, "requestdate"], "left")
              .groupBy(*click, "rows").agg(F.max("displayed_at").alias("displayed_at")))
    every_row = F.explode(F.array_repeat(F.lit(0), F.col("rows")))
    return (traced.select("*", every_row.alias("row"))
            .select("sessionid", "advertisersid", F.col("requestdate").alias("clicked_at"), "displayed_at"))


def _join_spans(spans: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Join spans of one key with less than the gap between them."""
    in_time = Window.partitionBy(*keys).orderBy("started_at")
    pause = F.timestamp_diff("SECOND", parse_time(F.lag("ended_at").over(in_time)), parse_time(F.col("started_at")))
    starts = F.coalesce(pause >= gap_seconds, F.lit(True)).cast("int")
    return (spans.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_time))
            .groupBy(*keys, "session").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                                           F.sum("events").alias("events")))


def device_sessions(ad_log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(user_id, started_at, ended_at, events): each device's visits.

    A visit ends when ``gap_minutes`` or more pass without an event.  Visits
    may go on past midnight.  Events without a valid time or device ID don't count.
    """
    seconds = (events_with_ids(ad_log).where(parse_time(F.col("requestdate")).isNotNull())
               .groupBy("user_id", F.col("requestdate").alias("started_at")).agg(F.count(F.lit(1)).alias("events"))
               .withColumns({"ended_at": F.col("started_at"), "day": F.substring("started_at", 1, DAY_CHARS)}))
    days = _join_spans(seconds, ["user_id", "day"], gap_minutes * 60)
    return _join_spans(days, ["user_id"], gap_minutes * 60).select("user_id", "started_at", "ended_at", "events")


def periods(values: DataFrame, key: str, value: str, at: str) -> DataFrame:
    """(key, value, valid_from, valid_to): how each key's value changed in time.

    Of several values at one time the greatest counts.  A value holds from its
    time to that of the next different one; the last period has no end.
    """
    def changes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        before = F.lag(value).over(Window.partitionBy(*keys).orderBy(at))
        return rows.withColumn("before", before).where(~F.col(value).eqNullSafe(F.col("before"))).drop("before")

    rows = values.groupBy(key, at).agg(F.max(value).alias(value)).withColumn("day", F.substring(at, 1, DAY_CHARS))
    starts = changes(changes(rows, [key, "day"]), [key])
    end = F.lead(at).over(Window.partitionBy(key).orderBy(at))
    return starts.select(key, value, F.col(at).alias("valid_from"), end.alias("valid_to"))
