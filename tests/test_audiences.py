"""Reach, overlap and updated persons on small logs."""

from __future__ import annotations

import random

from adlens.operators.audiences import advertiser_reach, audience_overlap, audience_retention, exposure_frequency
from adlens.operators.identity import identity_components, update_persons
from tests.test_ingest_reports import typed_rows

LOG = [
    # One person with two devices, linked by a request that no advertiser paid for.
    dict(imei="a", mac="m", advertisersid=9, requestmode=1, requestdate="2026-03-01 08:00:00"),
    dict(imei="a", advertisersid=1, requestmode=2, requestdate="2026-03-01 09:00:00", iseffective=1, isbilling=1, iswin=1, adpayment=2.5),
    dict(mac="m", advertisersid=1, requestmode=2, requestdate="2026-03-03 09:00:00"),
    dict(mac="m", advertisersid=1, requestmode=3, requestdate="2026-03-03 09:00:05"),
    dict(imei="b", advertisersid=1, requestmode=2, requestdate="2026-03-03 10:00:00"),
    dict(imei="c", advertisersid=1, requestmode=3, requestdate="bad"),
    dict(advertisersid=1, requestmode=2, requestdate="2026-03-03 11:00:00"),
]


def test_two_devices_of_one_person(spark):
    log = typed_rows(spark, LOG)
    persons = identity_components(log)
    assert {tuple(r) for r in advertiser_reach(log, persons).collect()} == {(1, 4, 2, 2.5, 1, 3, 2), (9, 0, 0, 0.0, 0, 0, 0)}
    assert {tuple(r) for r in exposure_frequency(log, persons).collect()} == {(1, 2, 1, 1), (1, 1, 1, 0), (1, 0, 1, 1)}
    assert {(str(r.first_day), str(r.day), r.persons) for r in audience_retention(log, persons).collect()} == {
        ("2026-03-01", "2026-03-01", 1), ("2026-03-01", "2026-03-03", 1), ("2026-03-03", "2026-03-03", 1)}


def test_overlap_is_close_when_only_some_users_are_compared(spark):
    rng = random.Random(4)
    apps: dict[str, set] = {a: set() for a in "abcdef"}
    log = []
    for user in range(12_000):
        for app, chance in zip(apps, (0.9, 0.5, 0.3, 0.2, 0.1, 0.004)):
            if rng.random() < chance:
                apps[app].add(user)
                log.append((f"u{user}", app))
    events = typed_rows(spark, [dict(imei="x", appid="a")]).drop("imei", "appid") \
        .crossJoin(spark.createDataFrame(log, "imei string, appid string"))
    got = {(r.app_a, r.app_b): r for r in audience_overlap(events, min_share=0.01, compared_users=6_000).collect()}
    true = {(a, b): len(apps[a] & apps[b]) for a in apps for b in apps if a < b}
    assert set(got) == {pair for pair, shared in true.items() if shared >= 120}
    for (a, b), r in got.items():
        assert abs(r.shared_users - true[a, b]) <= 0.2 * true[a, b] and (r.users_a, r.users_b) == (len(apps[a]), len(apps[b]))


def test_updated_persons_equal_a_full_run(spark):
    rng = random.Random(8)
    rows = [dict(imei=f"i{rng.randrange(80)}", mac=f"m{rng.randrange(90)}") for _ in range(90)] + [dict(uuid="no id")]
    for cut in (0, 60, 91):
        old, new = typed_rows(spark, rows[:cut] or [dict()]), typed_rows(spark, rows[cut:] or [dict()])
        before = identity_components(old)
        got = update_persons(before, new).collect()
        full = {r.id: r.person_id for r in identity_components(typed_rows(spark, rows)).collect()}
        assert {r.id: r.person_id for r in got} == full and len(got) == len(full)
        assert {r.id: r.previous_person_id for r in got if r.previous_person_id} == {r.id: r.person_id for r in before.collect()}
