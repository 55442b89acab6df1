"""Attribution, visits and dated values against plain loops."""

from __future__ import annotations

import datetime as dt
import random
from adlens.operators.timelines import click_attribution, device_sessions, periods
from tests.test_ingest_reports import typed_rows


def moment(rng: random.Random, hours: int = 60) -> str:
    seconds = rng.choice([0, 1800, 3599, 3600, rng.randrange(3600 * hours)]) + 3600 * rng.randrange(hours)
    return (dt.datetime(2026, 2, 27, 21) + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def random_log(seed: int, n: int) -> list[dict]:
    """Few devices and advertisers, so that most events share something; the
    placeholder "0" sits in a third of all rows."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        row = dict(sessionid=f"s{i % 50}", advertisersid=rng.randrange(3), requestmode=rng.choice([1, 2, 2, 3]), requestdate=moment(rng))
        for column in ("imei", "mac", "idfa"):
            if rng.random() < 0.4:
                row[column] = rng.choice("0abcdefgh")
        rows.append(row)
    odd = ["", "2026-02-28", "2026-02-30 10:00:00", "2026-02-28 10:00:00 ", "soon"]
    return rows + [dict(rows[i], requestdate=odd[i % 5]) for i in range(25)] + rows[:20]


def ids(row: dict) -> list[str]:
    return [prefix + row[c].upper() for c, prefix in (("imei", "IM:"), ("idfa", "DF:"), ("mac", "MC:")) if row.get(c)]


def well_formed(text: str | None) -> bool:
    return bool(text) and len(text) == 19 and text[10] == " "


def test_clicks_take_the_latest_display_of_the_device(spark):
    log = random_log(1, 1500)
    shown = [(r["advertisersid"], set(ids(r)), r["requestdate"]) for r in log if r["requestmode"] == 2 and well_formed(r["requestdate"])]
    expected = []
    for r in log:
        if r["requestmode"] == 3:
            own = set(ids(r)) if well_formed(r["requestdate"]) else set()
            at = [d for a, i, d in shown if a == r["advertisersid"] and i & own and d <= r["requestdate"]]
            expected.append((r["sessionid"], r["advertisersid"], r["requestdate"], max(at, default=None)))
    got = [tuple(r) for r in click_attribution(typed_rows(spark, log)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str) and sum(e[3] is not None for e in expected) > 100


def test_visits_end_after_a_pause(spark):
    log = random_log(2, 1200)
    events: dict = {}
    for r in log:
        try:
            if ids(r) and well_formed(r["requestdate"]):
                events.setdefault(ids(r)[0], []).append(dt.datetime.strptime(r["requestdate"], "%Y-%m-%d %H:%M:%S"))
        except ValueError:
            continue
    expected = []
    for user, times in events.items():
        times.sort()
        visit = [times[0]]
        for t in [*times[1:], dt.datetime.max]:
            if t - visit[-1] >= dt.timedelta(minutes=30):
                expected.append((user, str(visit[0]), str(visit[-1]), len(visit)))
                visit = []
            visit.append(t)
    got = [tuple(r) for r in device_sessions(typed_rows(spark, log)).collect()]
    assert sorted(got) == sorted(expected)
    assert any(start[:10] != end[:10] for _, start, end, _ in got)


def test_periods_with_equal_times_and_a_returning_value(spark):
    rows = [("a", "X", "2026-03-01 10:00:00"), ("a", "X", "2026-03-01 11:00:00"), ("a", "Y", "2026-03-02 09:00:00"),
            ("a", "Z", "2026-03-02 09:00:00"), ("a", "Z", "2026-03-03 00:00:00"), ("a", "X", "2026-03-03 00:00:01"),
            ("a", "X", "2026-03-05 00:00:00"), ("b", "x", "2026-03-01 10:00:00"), ("b", "X", "2026-03-01 10:00:01")]
    random.Random(1).shuffle(rows)
    got = periods(spark.createDataFrame(rows, "place string, name string, at string"), "place", "name", "at").collect()
    assert {tuple(r) for r in got} == {
        ("a", "X", "2026-03-01 10:00:00", "2026-03-02 09:00:00"), ("a", "Z", "2026-03-02 09:00:00", "2026-03-03 00:00:01"),
        ("a", "X", "2026-03-03 00:00:01", None), ("b", "x", "2026-03-01 10:00:00", "2026-03-01 10:00:01"), ("b", "X", "2026-03-01 10:00:01", None)}
