"""The stream of distinct events over several deliveries."""

from __future__ import annotations

import os

from adlens.streaming.distinct_events import read_log_stream, start_distinct_events
from tests.test_ingest_reports import typed_rows


def day(number: int, session: str, hour: int = 8, **columns) -> dict:
    return dict(sessionid=session, requestdate=f"2026-03-{number:02d} {hour:02d}:00:00", **columns)


def test_late_copies_are_dropped_and_old_events_forgotten(spark, scratch_dir):
    incoming, out, checkpoint = (os.path.join(scratch_dir, name) for name in ("in", "out", "checkpoint"))

    def deliver(rows: list[dict]):
        typed_rows(spark, rows).coalesce(1).write.mode("append").parquet(incoming)
        query = start_distinct_events(read_log_stream(spark, incoming), out, checkpoint, max_delay="3 days")
        query.awaitTermination()
        return max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress[-1:])

    deliver([day(1, "a"), day(1, "a"), day(1, "a", appid="x"), dict(sessionid="undated"), dict(sessionid="undated")])
    deliver([day(1, "a"), day(2, "b"), day(2, "b", appid=""), dict(sessionid="undated")])
    held = [deliver([day(n, "c", appid=str(i)) for i in range(40)] + [day(n - 1, "c", appid="3")]) for n in range(4, 20)]
    deliver([day(1, "a"), day(19, "c", appid="5")])
    rows = spark.read.parquet(out).select("sessionid", "requestdate", "appid").collect()
    assert sum(r.sessionid == "undated" for r in rows) == 3
    dated = [tuple(r) for r in rows if r.sessionid != "undated"]
    assert len(dated) == len(set(dated)) and sum(r[0] == "c" for r in dated) == 16 * 40 + 1
    assert sum(r[0] == "a" for r in dated) == 2
    assert max(held) <= 6 * 41  # a few days, however long it runs
