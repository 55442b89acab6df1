"""Near-duplicate documents by an inverted join of MinHash signatures.

A document is the set of its word shingles; two documents are linked when
their sets' Jaccard similarity reaches the threshold.  Texts with equal sets
are joined first, and one of each class goes on:

1. A signature holds the least hash of the set under each of ``COORDINATES``
   hash functions.  The document is posted under each coordinate-value pair.
2. Only pairs of documents that agree in at least ``MATCHES`` coordinates
   matter.  With every document's postings ordered from rare to common, such
   a pair must meet in one of the first ``COORDINATES - MATCHES + 1`` (the
   prefix), so the long lists of common phrases are skipped.  At similarity
   0.8, fewer than 1 in 10,000 pairs agree less often.
3. In every list each document is compared with the list's first one, so a
   group of near copies costs one comparison for each copy.
4. Documents that are somewhat alike but still apart form regions.  In each
   region the documents outside its largest component are compared with all
   others, in blocks of bounded size.  Pairs that share a list but no region
   are compared one by one.
5. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm.text_arrays import (
    FOLDED_BYTE_VALUES, SPACED, Fingerprints, TextSlice, mix, signed, slices,
)
from adlens.operators.graph import connected_components
from adlens.session import materialize
from adlens.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
COORDINATES = 32
MATCHES = 16
BLOCK_DOCUMENTS = 1000
MERGED_AT_ONCE = 1_000_000

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(101, COORDINATES + 101, dtype=np.uint64))


def shingles(s: TextSlice, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles, sorted, one row after another, and where
    each row's begin.  A text with fewer words is one shingle, one without any
    has none."""
    start, end, first = s.words(SPACED)
    h = Fingerprints(s.data, FOLDED_BYTE_VALUES).spans(start, end)
    padded = np.r_[h, np.zeros(words, np.uint64)]
    joined = np.zeros(len(h), np.uint64)
    for i in range(words):
        joined = mix(joined + padded[i:i + len(h)])
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(joined[a:b - words + 1]))
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for i in range(a, b):
                whole = mix(whole + h[i:i + 1])
            sets.append(whole)
        else:
            sets.append(h[:0])
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def signatures(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The coordinate-value pairs of each (non-empty) set."""
    out = np.empty((len(starts), COORDINATES), np.uint64)
    for i in range(COORDINATES):
        out[:, i] = np.minimum.reduceat(values * _FACTORS[i] + _SHIFTS[i], starts)
    return mix(out + _FACTORS)


def _lists(ends: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(signed(values)))


def _describe(words: int):
    """Tasks that give each document's set size, set key and postings."""
    def run(batches):
        for batch in batches:
            at = 0
            for s in slices(batch.column(1)):
                values, ends = shingles(s, words)
                size = np.diff(ends)
                some = np.flatnonzero(size)
                keys, posts = np.zeros(s.rows, np.uint64), np.zeros((0, COORDINATES), np.uint64)
                if len(some):
                    keys[some] = mix(np.add.reduceat(mix(values), ends[some]) + size[some].astype(np.uint64))
                    posts = signatures(values, ends[some])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, s.rows), pa.array(size), pa.array(signed(keys)),
                     _lists(np.r_[0, np.cumsum((size > 0) * COORDINATES)], posts.ravel())],
                    names=["doc", "n", "set_key", "posts"])
                at += s.rows
    return run


def _full_sets(words: int):
    """Tasks that replace the text, in the last column, by its full set."""
    def run(batches):
        for batch in batches:
            at = 0
            for s in slices(batch.column(batch.num_columns - 1)):
                values, ends = shingles(s, words)
                yield pa.RecordBatch.from_arrays([*(c.slice(at, s.rows) for c in batch.columns[:-1]), _lists(ends, values)],
                                                 names=[*batch.schema.names[:-1], "shingles"])
                at += s.rows
    return run


def _with_sets(wanted: DataFrame, source: DataFrame, words: int) -> DataFrame:
    """``wanted`` with each document's full set in the column ``shingles``."""
    rows = source.join(wanted, "doc").select(*wanted.columns, "text")
    return rows.mapInArrow(_full_sets(words), wanted.withColumn("shingles", F.lit(None).cast("array<long>")).schema)


def _prefix_postings(classes: DataFrame) -> DataFrame:
    """(post, doc, n): the postings in which documents with enough agreeing
    coordinates must meet."""
    posts = classes.select("doc", "n", F.explode("posts").alias("post"))
    shared = materialize(posts.groupBy("post").agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
    own = Window.partitionBy("doc")
    # Postings that nobody shares come first in the order; they use up their
    # places of the prefix without being looked at.
    return (posts.join(shared, "post")
            .withColumn("place", F.row_number().over(own.orderBy("size", "post")))
            .withColumn("shared", F.count(F.lit(1)).over(own))
            .where(F.col("place") <= F.col("shared") - (MATCHES - 1))
            .select("post", "doc", "n"))


def _similar_sizes(a: str, b: str, percent: int) -> F.Column:
    return (100 * F.least(a, b) >= percent * F.greatest(a, b))


def _agreeing(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose signatures agree in enough coordinates."""
    of = lambda name: classes.select(F.col("doc").alias(name), F.col("posts").alias(f"posts_{name}"))
    return (pairs.join(of("a"), "a").join(of("b"), "b")
            .where(F.size(F.array_intersect("posts_a", "posts_b")) >= MATCHES).select("a", "b"))


def _confirmed(pairs: DataFrame, source: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough.

    Only texts that are in a pair are looked at; b's set travels to a's.
    """
    roles = materialize(pairs.select(F.col("b").alias("doc"), F.col("a").alias("partner"))
                   .unionByName(pairs.select(F.col("a").alias("doc"), F.lit(None).cast(pairs.schema["a"].dataType).alias("partner")))
                   .groupBy("doc").agg(F.collect_set("partner").alias("partners"),
                                       (F.count(F.lit(1)) > F.count("partner")).alias("compared")))
    sets = _with_sets(roles, source, words)
    left = sets.where("compared").select(F.col("doc").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.explode("partners").alias("a"), F.col("doc").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    return (right.join(left, "a").where(100 * both >= percent * (F.size("left") + F.size("right") - both))
            .select("a", "b").distinct())


def _join_components(percent: int):
    """Tasks that compare the asking documents of a block with all others.  Of
    the links found, those that join two components are returned."""
    def run(table: pa.Table) -> pa.Table:
        docs, component = table["doc"].to_pylist(), table["component"].to_pylist()
        asks = table["asks"].to_numpy()
        sets = table["shingles"].combine_chunks()
        values, ends = sets.flatten().to_numpy(), np.r_[0, np.cumsum(sets.value_lengths().to_numpy())]
        size, owner = np.diff(ends), np.repeat(np.arange(len(docs)), np.diff(ends))
        order = np.argsort(values)
        values, owner, own = values[order], owner[order], values
        parent = {c: c for c in component}

        def root(c):
            while parent[c] != c:
                parent[c] = c = parent[parent[c]]
            return c
        links = []
        for x in np.flatnonzero(asks):
            mine = own[ends[x]:ends[x + 1]]
            low, count = np.searchsorted(values, mine), np.searchsorted(values, mine, "right")
            count -= low
            places = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
            both = np.bincount(owner[places], minlength=len(docs))
            for y in np.flatnonzero(100 * both >= percent * (size + size[x] - both)):
                a, b = root(component[x]), root(component[y])
                if a != b:
                    parent[a] = b
                    links.append((docs[x], docs[y]))
        kind = table.schema.field("doc").type
        return pa.table({"a": pa.array([a for a, _ in links], kind), "b": pa.array([b for _, b in links], kind)})
    return run


def _links_in_regions(regions: DataFrame, source: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join components within each region (doc, component,
    region)."""
    whole = materialize(regions.groupBy("region").agg(F.mode("component").alias("largest"), F.count(F.lit(1)).alias("size"),
                                                      F.min("component").alias("low"), F.max("component").alias("high"))
                        .where("low <> high"))
    parts = F.ceil(F.col("size") / BLOCK_DOCUMENTS).cast("int")
    wanted = materialize(regions.join(whole, "region").select(
        "doc", "component", "region", (F.col("component") != F.col("largest")).alias("asks"), parts.alias("parts")))
    sets = _with_sets(wanted, source, words)
    own, all_parts = F.pmod(F.xxhash64("doc"), "parts").cast("int"), F.sequence(F.lit(0), F.col("parts") - 1)
    # Part i of those that ask meets part j of the region; in block (i, i) they are the same rows.
    asking = sets.where("asks").withColumn("i", own).withColumn("j", F.explode(all_parts))
    asked = sets.withColumn("j", own).withColumn("i", F.explode(all_parts)).where(~F.col("asks") | (F.col("i") != own)).withColumn("asks", F.lit(False))
    columns = ("region", "i", "j", "doc", "component", "asks", "shingles")
    kind = source.schema["doc"].dataType.simpleString()
    return asking.select(*columns).unionByName(asked.select(*columns)).groupBy("region", "i", "j") \
        .applyInArrow(_join_components(percent), f"a {kind}, b {kind}")


def _merged_in_tasks(pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) as stars around the least document that each task can
    reach with its own pairs: the same components, found in fewer rounds."""
    def run(batches):
        parent: dict = {}

        def root(x):
            while (up := parent[x]) != x:
                parent[x] = x = parent[up]
            return x

        def stars():
            ends = [(root(x), x) for x in parent]
            parent.clear()
            return pa.record_batch([pa.array([p[i] for p in ends], kinds[i]) for i in (0, 1)], names=["a", "b"])
        kinds = None
        for batch in batches:
            kinds = batch.schema.types
            for a, b in zip(*(c.to_pylist() for c in batch.columns)):
                parent.setdefault(a, a)
                parent.setdefault(b, b)
                a, b = root(a), root(b)
                parent[max(a, b)] = min(a, b)
            if len(parent) > MERGED_AT_ONCE:
                yield stars()
        if parent:
            yield stars()
    return pairs.select("a", "b").where("a is not null and b is not null").mapInArrow(run, pairs.select("a", "b").schema)


def _components_of_both(links: DataFrame, alike: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(doc, component) of each of two graphs, whose rounds run together."""
    in_graph = lambda pairs, graph: _merged_in_tasks(pairs).select(
        *[F.struct(F.lit(graph).alias("graph"), F.col(c).alias("doc")).alias(c) for c in ("a", "b")])
    both = materialize(connected_components(in_graph(links, 0).unionByName(in_graph(alike, 1)), src="a", dst="b"))
    first, second = (both.where(F.col("id.graph") == graph).select("id.doc", F.col("component.doc").alias("component"))
                     for graph in (0, 1))
    return first, second


def _joined_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` after more links (a, b), which join whole components."""
    of = lambda end: components.select(F.col("doc").alias(end), F.col("component").alias(f"component_{end}"))
    between = links.join(of("a"), "a", "left").join(of("b"), "b", "left").select(
        *[F.coalesce(f"component_{end}", end).alias(end) for end in ("a", "b")])
    joined = materialize(connected_components(_merged_in_tasks(between), src="a", dst="b"))
    return (components.withColumnRenamed("component", "id").join(joined, "id", "full")
            .select(F.coalesce("doc", "id").alias("doc"), F.coalesce("component", "id").alias("component")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row for each row of ``docs``: its id, ``n_shingles``,
    ``component_id`` (the smallest id reachable by links, its own included)
    and ``kept`` (it is that id).

    Rows without words are linked with nothing.  Rows that share an id are one
    document.  A row without an id is linked with nothing either; it has no
    component and is kept.
    """
    source = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    kind = source.schema["doc"].dataType.simpleString()
    described = materialize(source.mapInArrow(_describe(shingle_words), f"doc {kind}, n long, set_key long, posts array<long>"))
    linkable = described.where("n > 0 and doc is not null")
    classes = materialize(linkable.groupBy("set_key").agg(
        F.min("doc").alias("doc"), F.first("n").alias("n"), F.first("posts").alias("posts")))
    copies = linkable.join(classes.select("set_key", F.col("doc").alias("a")), "set_key") \
        .where("a <> doc").select("a", F.col("doc").alias("b"))

    postings = materialize(_prefix_postings(classes))
    first = materialize(postings.groupBy("post").agg(F.min(F.struct("doc", "n")).alias("first")))
    stars = (postings.join(first, "post").where(F.col("doc") != F.col("first.doc"))
             .where(_similar_sizes("n", "first.n", percent))
             .select(F.col("first.doc").alias("a"), F.col("doc").alias("b")).distinct())
    alike = materialize(_agreeing(stars, classes))
    links = materialize(copies.unionByName(_confirmed(alike, source, shingle_words, percent)))
    components, regions = _components_of_both(links, alike)
    regions = materialize(regions.withColumnRenamed("component", "region").join(components, "doc", "left")
                          .select("doc", "region", F.coalesce("component", "doc").alias("component")))
    more = _links_in_regions(regions, source, shingle_words, percent)
    rest = materialize(_pairs_across(postings, first, components, regions, classes, percent))
    if not rest.isEmpty():
        more = more.unionByName(_confirmed(rest, source, shingle_words, percent))
    more = materialize(more)
    if not more.isEmpty():
        components = _joined_components(components, more)
    component = F.coalesce("component", "doc")
    return (described.join(components, "doc", "left")
            .select(F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(F.col("doc") == component, F.lit(True)).alias("kept")))


def _pairs_across(postings: DataFrame, first: DataFrame, components: DataFrame, regions: DataFrame,
                  classes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose signatures agree and that share a list but neither a component
    nor a region, without those compared with the list's first document."""
    placed = postings.join(components, "doc", "left") \
        .withColumn("component", F.coalesce("component", "doc")) \
        .join(regions.select("doc", "region"), "doc", "left").withColumn("region", F.coalesce("region", "doc"))
    open_lists = placed.groupBy("post").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                            F.count(F.lit(1)).alias("size")).where("low <> high and size > 2")
    members = placed.join(open_lists.select("post"), "post").join(first, "post").where(F.col("doc") != F.col("first.doc"))
    prefixes = members.groupBy("doc").agg(F.collect_set("post").alias("prefix")).join(classes.select("doc", "posts"), "doc")
    members = materialize(members.select("post", "doc", "n", "component", "region").join(prefixes, "doc"))
    a, b = members.alias("a"), members.alias("b")
    agree = F.size(F.array_intersect("a.posts", "b.posts")) >= MATCHES
    once = F.array_min(F.array_intersect("a.prefix", "b.prefix")) == F.col("a.post")
    return (a.join(b, (F.col("a.post") == F.col("b.post")) & (F.col("a.component") != F.col("b.component"))
                   & (F.col("a.region") != F.col("b.region"))
                   & (F.col("a.doc") < F.col("b.doc")) & _similar_sizes("a.n", "b.n", percent) & agree & once)
            .select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b")))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the
    smallest id stays, once.  Rows without an id all stay."""
    gone = near_duplicates(docs, doc_id, text, **options).where("not kept").select(doc_id).distinct()
    left = docs.join(gone, doc_id, "left_anti")
    named = left.where(F.col(doc_id).isNotNull()).dropDuplicates([doc_id])
    return named.unionByName(left.where(F.col(doc_id).isNull()))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: set size, component and whether it is kept, on shingles
    of two words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)
