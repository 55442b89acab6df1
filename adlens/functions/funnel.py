"""Per-event funnel flags.

A request passes up to three stages: processnode 1 is a raw request, 2 a
valid one and 3 an ad request, each counting toward the lower stages too.
Only ``requestmode = 1`` (a request, not a display or click) counts.  A bid
needs the event effective, billed and bid with a non-zero order; a win needs
it effective, billed and won.  NULL numbers read as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


REQUEST, DISPLAY, CLICK = 1, 2, 3  # values of requestmode


def num(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def _request(min_node: int) -> Column:
    node = num("processnode")
    return (num("requestmode") == REQUEST) & (node >= min_node) & (node <= 3)


def raw_request() -> Column:
    return _request(1)


def valid_request() -> Column:
    return _request(2)


def ad_request() -> Column:
    return _request(3)


def kpi_valid_request() -> Column:
    """The KPI report's valid request: any processnode from 2 up."""
    return (num("requestmode") == REQUEST) & (num("processnode") >= 2)


def bid() -> Column:
    return (num("iseffective") == 1) & (num("isbilling") == 1) & (num("isbid") == 1) & \
        (num("adorderid") != 0)


def win() -> Column:
    return (num("iseffective") == 1) & (num("isbilling") == 1) & (num("iswin") == 1)


def with_request_flags(df: DataFrame) -> DataFrame:
    """Add 0/1 columns raw_requests, valid_requests and ad_requests."""
    return df.withColumns({
        "raw_requests": raw_request().cast("int"),
        "valid_requests": valid_request().cast("int"),
        "ad_requests": ad_request().cast("int"),
    })


def with_bid_flags(df: DataFrame) -> DataFrame:
    """Add 0/1 columns bids and wins."""
    return df.withColumns({"bids": bid().cast("int"), "wins": win().cast("int")})
