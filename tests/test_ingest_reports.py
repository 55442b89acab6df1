"""Raw-line ingest and the funnel reports on small hand-made logs."""

from __future__ import annotations

from adlens.operators import reports as R
from adlens.schema import AD_LOG_COLUMNS, AD_LOG_LAYOUT, N_FIELDS
from adlens.sources.raw_log import ingest_lines, rejected_lines


def line(**values) -> str:
    fields = []
    for name, kind in AD_LOG_LAYOUT:
        default = "" if kind == "string" else "0"
        fields.append(str(values.get(name, default)))
    return ",".join(fields)


def typed_rows(spark, rows: list[dict]):
    """A typed log built from hand-made rows through the raw-line ingest."""
    lines = spark.createDataFrame([(line(**r),) for r in rows], "value string")
    return ingest_lines(lines)


def test_ingest_drops_short_lines_and_keeps_extra_fields(spark):
    full = line(sessionid="s1", requestmode="1", bidprice="1.5")
    lines = [("",), ("," * 83,), ("," * 84,), (full + ",extra",), ("a,b",)]
    df = spark.createDataFrame(lines, "value string")
    typed = ingest_lines(df).collect()
    assert len(typed) == 2
    empty = [r for r in typed if r["sessionid"] == ""][0]
    assert empty["requestmode"] == 0 and empty["bidprice"] == 0.0
    kept = [r for r in typed if r["sessionid"] == "s1"][0]
    assert kept["requestmode"] == 1 and kept["bidprice"] == 1.5 and kept["mediatype"] == 0
    assert rejected_lines(df).count() == 3


def test_comma_inside_value_shifts_later_fields(spark):
    # A quoted comma is still a separator: the quote is data.
    raw = line(sessionid='"a', advertisersid='b"')
    df = spark.createDataFrame([(raw,)], "value string")
    r = ingest_lines(df).first()
    assert r["sessionid"] == '"a' and r["advertisersid"] == 0


def test_bad_numbers_become_zero(spark):
    rows = [{"requestmode": v} for v in ["7", "+7", "-7", "007", " 1", "1.5", "1e2", "x", "2147483648"]]
    got = [r["requestmode"] for r in typed_rows(spark, rows).collect()]
    assert sorted(got) == sorted([7, 7, -7, 7, 0, 0, 0, 0, 0])


FUNNEL_CASE = [
    dict(requestmode=1, processnode=1, iseffective=0, isbilling=0, isbid=0, adorderid=0, iswin=0, appid="a1", appname="Alpha"),
    dict(requestmode=1, processnode=2, iseffective=1, isbilling=1, isbid=1, adorderid=5, iswin=0, appid="a1", appname=""),
    dict(requestmode=1, processnode=3, iseffective=1, isbilling=1, isbid=1, adorderid=5, iswin=1, appid="a2", appname=""),
    dict(requestmode=1, processnode=4, iseffective=1, isbilling=1, isbid=1, adorderid=0, iswin=1, appid="a1", appname=" "),
    dict(requestmode=2, processnode=3, iseffective=1, isbilling=1, isbid=0, adorderid=5, iswin=1, appid="", appname=""),
]


def funnel_log(spark):
    return typed_rows(spark, [dict(r, provincename="P", cityname="C") for r in FUNNEL_CASE])


def test_app_funnels(spark):
    log = funnel_log(spark)
    got = {r["appname"]: tuple(r)[1:] for r in R.app_funnel(log).collect()}
    assert got == {"Alpha": (1, 0, 0, 0), "": (2, 2, 1, 2), " ": (0, 0, 0, 0)}
    store = spark.createDataFrame([("a1", "Alpha")], "appid string, app_name string")
    resolved = {r["appname"]: tuple(r)[1:] for r in R.app_funnel_resolved(log, store).collect()}
    assert resolved == {"Alpha": (2, 1, 0, 1), None: (1, 1, 1, 1)}
    named = {r["appname"]: tuple(r)[1:] for r in R.app_funnel_resolved(log, store, "unknow").collect()}
    assert named == {"Alpha": (2, 1, 0, 1), "unknow": (1, 1, 1, 1)}


def test_null_keys_and_numbers_read_as_empty_and_zero(spark):
    schema = ", ".join(f"{n} {k}" for n, k in AD_LOG_LAYOUT)
    row = [None] * N_FIELDS
    log = spark.createDataFrame([tuple(row), tuple(row)], schema)
    assert [tuple(r) for r in R.region_funnel(log).collect()] == [("", "", 0, 0, 0, 0)]
    assert [tuple(r) for r in R.slot_type_funnel(log).collect()] == [(0, 0, 0, 0, 0, 0, 2)]
    assert R.app_funnel(log).count() == 0
    assert log.select(*AD_LOG_COLUMNS).count() == 2


def test_hourly_funnel_counts_late_rows_in_their_hour(spark):
    rows = [dict(requestdate="2026-03-02 10:15:00"), dict(requestdate="2026-03-01 09:00:00"),
            dict(requestdate="2026-03-02 10:59:59"), dict(requestdate=""), dict(requestdate="2026-03-02 1:00:00")]
    got = {r["hour"]: r["events"] for r in R.hourly_funnel(typed_rows(spark, rows)).collect()}
    assert got == {"2026-03-02 10": 2, "2026-03-01 09": 1, None: 2}


def test_top_apps_rank_ties_by_appid(spark):
    rows = [dict(provincename="P", appid=a) for a in ["b", "b", "a", "a", "c", "d", "e", "f", ""]]
    got = [(r["appid"], r["events"], r["rank"])
           for r in R.top_apps_per_province(typed_rows(spark, rows)).orderBy("rank").collect()]
    assert got == [("a", 2, 1), ("b", 2, 2), ("", 1, 3), ("c", 1, 4), ("d", 1, 5)]
