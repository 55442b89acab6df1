"""Which crawled pages to use, by URL rules and by who links to whom.

A rule names a host (with all its subdomains) and the beginning of a path; of
the rules that fit a URL the longest decides.  Hosts that no rule decides are
judged by links between hosts:

* trust starts at hosts whose pages rules allow and follows the links
  (personalised PageRank);
* distrust starts at hosts whose pages rules block and goes against the links,
  to hosts that link to them.

A host is blocked if its distrust exceeds both its trust and a threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.session import materialize
from adlens.sources.tables import read_table

DAMPING = 0.85
TOLERANCE = 0.001
BLOCK_ABOVE = 0.05
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = [Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("www.example.com", "/en/", "allow"),
         Rule("net", "/es/", "block"), Rule("net", "/fr/", "block")]


def lower_ascii(c: Column) -> Column:
    return F.translate(c, ascii_uppercase, ascii_lowercase)


def with_rule(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, and the name and verdict of the rule
    that decides (null without one).  A URL that is null or lacks ``://`` has
    an empty host and path."""
    part = lambda i: F.coalesce(F.regexp_extract(url, _URL, i), F.lit(""))
    placed = pages.withColumns({"host": lower_ascii(part(1)), "path": part(2)})
    first = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.verdict)):  # the longest is asked first
        own = F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        first = F.when(rule.fits(F.col("host"), F.col("path")), own).otherwise(first)
    return placed.withColumn("__by", first).select(*placed.columns, "__by.rule", "__by.verdict")


def host_links(pages: DataFrame, html: str = "html") -> DataFrame:
    """(src, dst, links): absolute links between different hosts.  Links count
    once for each page."""
    targets = F.array_distinct(F.regexp_extract_all(html, F.lit(_LINK), F.lit(1)))
    return (pages.where("host <> ''").select(F.col("host").alias("src"), F.explode(targets).alias("dst"))
            .withColumn("dst", lower_ascii(F.col("dst"))).where("src <> dst")
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links")))


def propagate(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(host, trust, distrust) from the seeds of the same columns.

    Each round a host passes ``damping`` of its trust on to the hosts it links
    to and of its distrust to the hosts that link to it, by share of links.
    What is passed on shrinks by ``damping`` every round; it ends when all hosts
    together pass on no more than ``tolerance`` of what the seeds held.
    """
    share = lambda of, to: links.groupBy(of).agg(F.sum("links").alias("all")).join(links, of).select(
        F.col(of).alias("host"), F.col(to).alias("to"), (damping * F.col("links") / F.col("all")).alias("share"))
    edges = materialize(share("src", "dst").withColumn("forward", F.lit(True))
                        .unionByName(share("dst", "src").withColumn("forward", F.lit(False))))
    moving = lambda df: df.agg(F.sum(F.col("trust") + F.col("distrust"))).first()[0] or 0.0
    passed = total = seeds
    enough = tolerance * moving(seeds)
    while not edges.isEmpty():
        amount = lambda forward, c: F.sum(F.when(F.col("forward") == forward, F.col(c) * F.col("share")).otherwise(0.0)).alias(c)
        passed = materialize(edges.join(passed, "host").groupBy(F.col("to").alias("host"))
                             .agg(amount(True, "trust"), amount(False, "distrust")))
        if moving(passed) <= enough:
            break
        total = materialize(total.unionByName(passed).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")))
    return total


def judge_urls(pages: DataFrame, rules: list[Rule] | None = None, url: str = "url", html: str = "html",
               block_above: float = BLOCK_ABOVE) -> DataFrame:
    """``pages`` without their HTML, with ``host``, ``path``, ``rule``, ``verdict``
    (allow or block), ``trust`` and ``distrust``; columns of these names are
    replaced.  Pages without a host are allowed."""
    made = ["host", "path", "rule", "verdict", "trust", "distrust"]
    ruled = with_rule(pages.drop(*[c for c in made if c not in (url, html)]), RULES if rules is None else rules, url)
    share = lambda verdict, name: F.avg(F.when(F.col("verdict") == verdict, 1.0).otherwise(0.0)).alias(name)
    seeds = materialize(ruled.where("host <> ''").groupBy("host").agg(share("allow", "trust"), share("block", "distrust")))
    scores = propagate(seeds, materialize(host_links(ruled, html)))
    by_links = F.when((F.col("distrust") > F.col("trust")) & (F.col("distrust") > block_above), "block").otherwise("allow")
    return (ruled.drop(html).join(scores, "host", "left")
            .select(*[c for c in ruled.columns if c not in (html, "verdict")], F.coalesce("verdict", by_links).alias("verdict"),
                    F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: host, path, deciding rule and verdict."""
    return judge_urls(read_table(spark, tables_dir, "pages")).select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust")
