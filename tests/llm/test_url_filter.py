"""URL rules and the spread of trust and distrust over links."""

from __future__ import annotations

import os
import re

import pytest

from adlens.llm.url_filter import RULES, judge_urls, page_verdicts, propagate


def expected(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fit = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fit, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best and best.verdict


def test_job_on_tables(spark, sf001):
    got = {r.page_id: r for r in page_verdicts(spark, sf001).collect()}
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet")).select("page_id", "url").collect()
    assert len(got) == len(pages)
    for p in pages:
        host, path, rule, verdict = expected(p.url)
        r = got[p.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict)
        assert r.verdict in ("allow", "block")


def test_links_decide_where_rules_do_not(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">x</a>' for h in hosts)
    rows = [(1, "http://good.com/", link("friend.org")), (2, "http://friend.org/a", link("farm.org")), (3, "http://bad.net/es/1", ""),
            (4, "http://shill.org/", link("bad.net", "BAD.net")), (5, "http://alone.org", None), (6, None, link("bad.net")),
            (7, "no url", ""), (7, "no url", ""), (8, "HTTP://Example.COM/en/1?x#y", ""), (9, "http://com?x", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'mine' as rule", "1 as share")
    got = [(r.page_id, r.rule, r.verdict) for r in judge_urls(pages).collect()]
    assert sorted(got, key=str) == sorted([
        (1, "com/", "allow"), (2, None, "allow"), (3, "net/es/", "block"), (4, None, "block"), (5, None, "allow"), (6, None, "allow"),
        (7, None, "allow"), (7, None, "allow"), (8, "example.com/en/", "block"), (9, None, "allow")], key=str)
    assert judge_urls(pages.limit(0)).count() == 0


def test_propagation_is_the_matrix_series(spark):
    seeds = spark.createDataFrame([("a", 1.0, 0.0), ("b", 0.0, 1.0)], "host string, trust double, distrust double")
    links = spark.createDataFrame([("a", "c", 3), ("a", "b", 1), ("c", "a", 1)], "src string, dst string, links long")
    got = {r.host: (r.trust, r.distrust) for r in propagate(seeds, links, tolerance=1e-9).collect()}
    a = 1 / (1 - 0.85 ** 2 * 0.75)
    assert got["a"] == pytest.approx((a, 0.85 / (1 - 0.85 ** 2)), rel=1e-5)
    assert got["c"] == pytest.approx((0.85 * 0.75 * a, 0.85 * got["a"][1]), rel=1e-5)
    assert got["b"] == pytest.approx((0.85 * 0.25 * a, 1.0), rel=1e-5)


def test_a_host_with_many_links_passes_trust_to_all(spark):
    seeds = spark.createDataFrame([("hub", 1.0, 0.0)], "host string, trust double, distrust double")
    links = spark.range(10_000).selectExpr("'hub' AS src", "concat('h', id) AS dst", "1L AS links")
    got = propagate(seeds, links).where("trust > 0").count()
    assert got == 10_001
