"""The main text of crawled pages, without what their neighbours share.

Pages of one site that lie next to each other by URL mostly come from one
template.  URLs are sorted by host, path and query; each page's lines are
aligned with those of a page of the URL before and after its own by longest
common subsequence, and lines found in a neighbour too are deleted.

Pages say much about their parts themselves.  Menus, headers, footers, adverts
and the like go by their markup, and text inside an ``article`` or ``main``
element is the page's own even if a neighbour repeats it (articles are copied
and quoted).  Differencing decides on all blocks without such marks, those
beside an article included: a headline above it stays, the site's name goes.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.url_filter import with_rule
from adlens.session import materialize, stored
from adlens.sources.tables import read_table

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>|[^<]+|<", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Elements whose content is not markup, up to their closing tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe"}
#: Elements around text that is not the page's own.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "select", "button", "dialog", "head", "template", "svg", "object", *RAW}
#: Words in class, id or role that say the same, as do those that begin with "advert".
ASIDE_NAMES = {"ad", "ads", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
               "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu", "nav", "navbar", "navigation",
               "newsletter", "notice", "popup", "promo", "related", "share", "sidebar", "social", "sponsored", "subscribe", "toolbar"}
OWN = {"article", "main"}
#: Inside an article these hold its title.
TITLES = {"header", "masthead"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
          "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "option", "p",
          "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HEAD = {"base", "link", "meta", "template", *RAW} - {"textarea", "iframe"}
#: Elements that confine what tags inside them can end.
CELLS = {"button", "caption", "object", "table", "td", "template", "th"}
_PARTS = {"caption", "colgroup", "tbody", "td", "tfoot", "th", "thead", "tr"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_AROUND_ITEMS = BLOCKS - {"address", "div", "p", "li", "dd", "dt"} | CELLS
#: Start tags that end an open element: which ones, and what confines the search.
ENDS = {"li": ({"li"}, _AROUND_ITEMS), "option": ({"option"}, {"select"}), "tr": ({"caption", "colgroup", "tr"}, {"table"}),
        **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _AROUND_ITEMS)), **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table", "tr"})),
        **dict.fromkeys(("tbody", "tfoot", "thead"), ({"caption", "colgroup", "tbody", "tfoot", "thead"}, {"table"}))}


def _set_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is not the page's own text.

    An article's parts may be named after their subject (``share-price``), so
    there a name counts as a whole, elsewhere each of its words does.
    """
    if tag in ASIDE:
        return not (in_article and tag in TITLES)
    if tag in ("html", "body", *OWN) or "=" not in attributes:
        return False
    named = {w for n in _NAMES.findall(attributes) for w in re.split(r"\s+" if in_article else r"[^a-z]+", "".join(n).lower())}
    return not (ASIDE_NAMES - TITLES if in_article else ASIDE_NAMES).isdisjoint(named) or any(w.startswith("advert") for w in named)


def page_lines(html: str) -> list[tuple[str, bool]]:
    """The text blocks in page order, each with whether it is marked as the
    page's own.  White space in a block becomes single spaces."""
    lines, words = [], []
    inside: list[str] = []  # open elements
    count: Counter[str] = Counter()
    skipped = None  # how many elements are open around the one that is skipped
    at = 0

    def close() -> None:
        if line := " ".join(unescape("".join(words)).split()):
            lines.append((line, count["article"] + count["main"] > 0))
        words.clear()

    def end(names: set[str], confined: set[str]) -> None:
        """End the innermost open element of these names with all inside it."""
        nonlocal skipped
        if not any(count[n] for n in names):
            return
        for k in range(len(inside) - 1, -1, -1):
            if inside[k] in names:
                count.subtract(inside[k:])
                del inside[k:]
                if skipped is not None and k <= skipped:
                    skipped = None
                return
            if inside[k] in confined:
                return

    while m := _TOKEN.match(html, at):
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            if not m[0].startswith(("<!", "<?")):
                if inside and inside[-1] == "head" and not m[0].isspace():
                    end({"head"}, set())
                if skipped is None:
                    words.append(m[0])
            continue
        if tag in BLOCKS:
            close()
        elif tag == "br" and skipped is None:
            words.append(" ")
        if m[1]:
            if tag not in ("html", "body"):
                end(_HEADINGS if tag in _HEADINGS else {tag},
                    {"table"} if tag in _PARTS | {"table"} else CELLS | {"ol", "ul"} if tag == "li" else CELLS if tag in BLOCKS | ASIDE else BLOCKS | CELLS)
            continue
        if count["head"] and tag not in HEAD:
            end({"head"}, {"template"})
        if tag in ENDS:
            end(*ENDS[tag])
        if tag in BLOCKS and tag not in _PARTS and tag != "option":
            end({"p"}, CELLS)
        if tag in VOID or m[3].endswith("/"):
            continue
        if tag in RAW:
            close()
            last = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = last.end() if last else len(html)
            continue
        if skipped is None and _set_aside(tag, m[3], count["article"] > 0):
            close()
            skipped = len(inside)
        if tag not in ("html", "body"):
            inside.append(tag)
            count[tag] += 1
    close()
    return lines


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Which lines of ``a`` are in a longest common subsequence with ``b``.

    Only equal lines are looked at: taken in the order of ``a``, from the last
    place in ``b`` to the first, they form the sequence whose longest
    increasing run is wanted.
    """
    places: dict[str, list[int]] = {}
    for j in range(len(b) - 1, -1, -1):
        places.setdefault(b[j], []).append(j)
    tails: list[int] = []
    ends: list[int] = []
    steps: list[tuple[int, int]] = []  # (line of a, step before)
    for i, line in enumerate(a):
        for j in places.get(line, ()):
            k = bisect_left(tails, j)
            steps.append((i, ends[k - 1] if k else -1))
            tails[k:k + 1], ends[k:k + 1] = [j], [len(steps) - 1]
    found, step = set(), ends[-1] if ends else -1
    while step >= 0:
        i, step = steps[step]
        found.add(i)
    return found


def template_lines(lines: list, own: list[bool], neighbours: list[list]) -> list[int]:
    """Which lines of a page are not its own: those that a neighbour shares,
    unless markup says that they are the article's.

    A page with an article but without a neighbour to compare it with keeps its
    article only.
    """
    # A copy under another URL does not tell the template from the text.
    others = [other for other in neighbours if other != lines]
    shared = set().union(*(shared_lines(lines, other) for other in others)) if others or not any(own) else range(len(lines))
    return [i for i in shared if not own[i]]


def _fingerprint(line: str) -> int:
    return int.from_bytes(blake2b(line.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def neighbouring_urls(urls: DataFrame) -> DataFrame:
    """``urls`` (host, path, query, version; one row for each URL) with ``near``,
    the path, query and version of the URLs before and after it on its host."""
    ordered = materialize(urls.select("host", "path", "query", "version").repartitionByRange("host", "path", "query")
                          .sortWithinPartitions("host", "path", "query"))

    def ends(batches):
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first, last = first or batch.slice(0, 1).to_pylist()[0], batch.slice(batch.num_rows - 1).to_pylist()[0]
        if first:
            rows = [{"part": TaskContext.get().partitionId(), **r} for r in (first, last)]
            yield pa.RecordBatch.from_pylist(rows)

    edges = ordered.mapInArrow(ends, "part long, host string, path string, query string, version long").collect()
    edges = [tuple(e) for e in edges]
    parts = sorted({e[0] for e in edges})
    first, last = {e[0]: e[1:] for e in reversed(edges)}, {e[0]: e[1:] for e in edges}
    around = {p: (last[parts[i - 1]] if i else None, first[parts[i + 1]] if i + 1 < len(parts) else None) for i, p in enumerate(parts)}
    near = "array<struct<path:string,query:string,version:long>>"
    kind = pa.list_(pa.struct([("path", pa.string()), ("query", pa.string()), ("version", pa.int64())]))

    def run(batches):
        before, after = around.get(TaskContext.get().partitionId(), (None, None))
        page = None

        def out(done):
            return pa.RecordBatch.from_arrays(
                [*(pa.array([p[i] for p, _ in done], pa.string()) for i in range(3)),
                 pa.array([[dict(zip(("path", "query", "version"), n[1:])) for n in ns if n and n[0] == p[0]] for p, ns in done], kind)],
                names=["host", "path", "query", "near"])

        for batch in batches:
            done = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if page:
                    done.append((page, (before, row)))
                    before = page
                page = row
            yield out(done)
        if page:
            yield out([(page, (before, after))])

    return ordered.mapInArrow(run, f"host string, path string, query string, near {near}")


def main_text(pages: DataFrame, url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with each page's main text in the column ``text`` instead of the
    HTML (an own column of that name is replaced).

    A null or empty page has an empty text.  Pages without a host are each
    taken alone, and a page is not compared with one of the same URL.
    """
    kept = [c for c in pages.columns if c not in (html, text)]
    address = ["host", "path", "query"]
    placed = with_rule(pages.select(F.col(url).alias("u"), F.struct(*kept).alias("row"), F.col(html).alias("html")), [], "u").select(
        "host", "path", F.coalesce(F.regexp_extract("u", r"^[^?#]*\?([^#]*)", 1), F.lit("")).alias("query"),
        "row", "html", F.xxhash64("html").alias("version"))

    def fingerprints(batches):
        for batch in batches:
            pages = [page_lines(source) for source in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in page), pa.array([[_fingerprint(line) for line, _ in p] for p in pages], pa.list_(pa.int64())),
                 pa.array([[own for _, own in p] for p in pages], pa.list_(pa.bool_()))], names=[*page, "lines", "own"])

    def compared(batches):
        for batch in batches:
            gone = [template_lines(lines, own, near or []) for lines, own, near in zip(*(batch.column(c).to_pylist() for c in ("lines", "own", "near")))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in page), pa.array(gone, pa.list_(pa.int32()))], names=[*page, "gone"])

    def texts(batches):
        for batch in batches:
            out = []
            for host, source, gone in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "gone"))):
                lines = page_lines(source or "")
                gone = set(gone or () if host else template_lines([line for line, _ in lines], [own for _, own in lines], []))
                out.append("\n".join(line for i, (line, _) in enumerate(lines) if i not in gone))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(out, pa.string())], names=["row", "text"])

    # Neighbours exchange fingerprints of their lines, not the pages themselves.
    page = [*address, "version"]
    key = "host string, path string, query string, version long"
    known = placed.where("host <> '' and html is not null").select(*page, "html").mapInArrow(
        fingerprints, f"{key}, lines array<long>, own array<boolean>")
    known = stored(known.groupBy(*page).agg(F.first("lines").alias("lines"), F.first("own").alias("own")))
    pairs = neighbouring_urls(known.groupBy(*address).agg(F.min("version").alias("version"))).select(*address, F.explode("near").alias("other"))
    near = pairs.join(known.select("host", F.struct("path", "query", "version").alias("other"), "lines"), ["host", "other"]) \
        .groupBy(*address).agg(F.collect_list("lines").alias("near"))
    gone = stored(known.join(near, address, "left").select(*page, "lines", "own", "near")
                  .mapInArrow(compared, f"{key}, gone array<int>").where(F.size("gone") > 0))
    result = placed.join(gone, page, "left").select("row", "host", "html", "gone")
    result = result.mapInArrow(texts, result.select("row", F.lit("").alias("text")).schema)
    return result.select(*[F.col(f"row.`{c}`").alias(c) for c in kept], F.col("text").alias(text))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its URL and main text, with the text's length."""
    return main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html")) \
        .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
