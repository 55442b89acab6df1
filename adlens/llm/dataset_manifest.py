"""Merkle manifests: one digest for a whole dataset, and a proof for every row.

Each row's digest is a leaf.  The leaves of a group (say, a source) stand in
order of their id, and runs of sixteen siblings are hashed to their parent
until one node is left; these group roots are joined in the same way to the
root of the dataset.  With its proof, the siblings on the way up, a single row
can be checked against the published root without reading any other.

A level is built by a self-join: the first node of each run asks for the
places next to its own, and emits the parent.  Keys are places in a tree, so a
group that holds most of the rows is spread like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import stored

RUN = 16


def row_digest(*values: Column) -> Column:
    """SHA-256 (hex) of values written as UTF-8 length, ``:`` and text each; null is ``-``."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def root_from(digest: Column, proof: Column) -> Column:
    """The dataset's root as it follows from a row's digest and its proof."""
    return F.aggregate(proof, digest, lambda d, step: F.sha2(F.concat(step["before"], d, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """The digests in a proof, from the row up to the root and left to right, as one text."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each node's ``place`` in its ``tree`` (from 0) and the tree's ``size``.

    Nodes are dealt by ranges and counted there, so no task sees a whole tree.
    """
    rows = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("row", F.monotonically_increasing_id()))
    rows = rows.withColumn("block", F.shiftright("row", 33))  # that id's upper bits number the partition
    blocks = rows.groupBy("tree", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    blocks = blocks.select("tree", "block", "first", F.sum("n").over(tree).alias("size"),
                           (F.sum("n").over(tree.orderBy("block")) - F.col("n")).alias("before"))
    return (rows.join(blocks, ["tree", "block"])
            .select(*nodes.columns, (F.col("row") - F.col("first") + F.col("before")).alias("place"), "size"))


def _runs(nodes: DataFrame, carried: Sequence[str]) -> DataFrame:
    """(tree, parent, size, members, digest): runs of siblings with their
    parent's place and digest.  A lone node passes on its own digest."""
    first = nodes.where(F.col("place") % RUN == 0)
    last_place = F.least(F.col("place") + (RUN - 1), F.col("size") - 1)
    wanted = first.select("tree", "size", F.expr(f"place div {RUN}").alias("parent"),
                          F.explode(F.sequence("place", last_place)).alias("place"))
    found = wanted.join(nodes.drop("size"), ["tree", "place"])
    members = F.array_sort(F.collect_list(F.struct("place", "digest", *carried)))
    runs = found.groupBy("tree", "parent", "size").agg(members.alias("members"))
    joined = F.sha2(F.array_join("members.digest", ""), 256)
    return runs.withColumn("digest", F.when(F.col("size") == 1, F.get("members", 0)["digest"]).otherwise(joined))


def _grow(nodes: DataFrame, carried: Sequence[str]) -> tuple[list[DataFrame], DataFrame]:
    """All levels of all trees, lowest first, and (tree, digest) of their roots."""
    nodes = stored(nodes)
    size = nodes.agg(F.max("size")).first()[0] or 0
    levels = []
    while size > 1 or not levels:
        levels.append(stored(_runs(nodes, carried if not levels else ())))
        nodes = levels[-1].select("tree", F.col("parent").alias("place"), F.ceil(F.col("size") / RUN).alias("size"), "digest")
        size = -(-size // RUN)
    return levels, nodes.select("tree", "digest")


def _with_proofs(levels: list[DataFrame], roots: DataFrame, carried: Sequence[str]) -> DataFrame:
    """The lowest nodes with their ``proof``, which goes on with that of their
    tree's root, and with the other columns of ``roots``."""
    shared = [c for c in roots.columns if c not in ("tree", "proof")]
    above = roots.withColumn("parent", F.lit(0).cast("long"))
    for level in reversed(levels):
        digests = F.col("members.digest")
        step = lambda i: F.struct(F.array_join(F.slice(digests, F.lit(1), i), "").alias("before"),
                                  F.array_join(F.slice(digests, i + 2, F.lit(RUN)), "").alias("after"))
        steps = F.transform("members", lambda m, i: F.struct(m.alias("node"), F.when(F.col("size") > 1, F.array(step(i)))
                                                             .otherwise(F.array()).alias("step")))
        nodes = level.drop("digest").join(above, ["tree", "parent"]).select("tree", "proof", *shared, F.inline(steps))
        own = [F.col("node.digest").alias("digest"), *(F.col(f"node.{c}").alias(c) for c in carried)] if level is levels[0] else []
        above = nodes.select("tree", F.col("node.place").alias("parent"), F.concat("step", "proof").alias("proof"), *shared, *own)
    return above.drop("parent")


def with_proofs(rows: DataFrame, order: Sequence[str], group: str = "source", digest: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` (of their group), ``root`` and ``proof`` added.

    The leaves of a group stand in the order of the columns ``order``, nulls
    first; groups stand in binary order, the null group first.  Rows that are
    equal in all of ``order`` stand in the order of their digests.  No column
    may be named ``tree``, ``place``, ``size``, ``row`` or ``block``.
    """
    carried = [c for c in rows.columns if c != digest]
    # A key for each group that is never null and keeps their order.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(digest).alias("digest"), *carried)
    levels, subroots = _grow(_placed(leaves, [*order, "digest"]), carried)
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    top_levels, top = _grow(_placed(groups, ["name"]), ["name"])
    step = "array<struct<before:string,after:string>>"
    top = top.select("tree", F.array().cast(step).alias("proof"), F.col("digest").alias("root"))
    subroots = stored(_with_proofs(top_levels, top, ["name"])
                      .select(F.col("name").alias("tree"), "proof", "root", F.col("digest").alias("subroot")))
    return _with_proofs(levels, subroots, carried).select(*carried, F.col("digest").alias(digest), "subroot", "root", "proof")


DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def document_digest(text: Column | None = None) -> Column:
    """Digest of a document's fields; ``text`` may stand in for its column."""
    return row_digest(*(F.col(c) if c != "text" or text is None else text for c in DOCUMENT_FIELDS))


def document_manifest(docs: DataFrame) -> DataFrame:
    """(doc_id, source, leaf, subroot, root, proof) for each row of ``docs``
    (doc_id, source, lang, n_chars, text; other columns are ignored).

    Nulls count as values of their own, repeated rows as leaves of their own,
    and an empty table has an empty manifest.
    """
    leaves = stored(docs.select("doc_id", "source", document_digest().alias("leaf")))  # texts are read once
    return with_proofs(leaves, ["doc_id"])


def changed_documents(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """(doc_id, state) of the documents that differ from ``manifest``:
    'changed', 'added' or 'missing'.  Ids must be unique and not null."""
    now = docs.select("doc_id", document_digest().alias("now"))
    then = manifest.select("doc_id", "root", "proof", F.lit(True).alias("known"))
    both = now.join(then, "doc_id", "full")
    state = (F.when(F.col("known").isNull(), "added").when(F.col("now").isNull(), "missing")
             .when(root_from(F.col("now"), F.col("proof")) != F.col("root"), "changed"))
    return both.select("doc_id", state.alias("state")).where("state is not null")
