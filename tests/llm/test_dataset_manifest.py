"""Manifests against plain loops over a handful of documents."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from adlens.llm.dataset_manifest import changed_documents, document_manifest, root_from, siblings

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, place string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and the joined siblings of every node on the way to it."""
    members, found = [[i] for i in range(len(nodes))], [""] * len(nodes)
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for at in runs:
            for place in range(at, min(at + 16, len(nodes))):
                for m in members[place]:
                    found[m] += "".join(nodes[at:place] + nodes[place + 1:at + 16])
        nodes, members = [sha("".join(nodes[at:at + 16])) for at in runs], [sum(members[at:at + 16], []) for at in runs]
    return nodes[0], found


def plain_manifest(rows) -> list[tuple]:
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: tree([leaf(r) for r in groups[name]]) for name in names}
    root, tops = tree([trees[name][0] for name in names])
    return sorted((str(r[0]), leaf(r), trees[name][0], root, own + top)
                  for name, top in zip(names, tops) for r, own in zip(groups[name], trees[name][1]))


def documents(n: int = 300):
    rows = [(i, "big", "en", i % 7, f"text {i}", "x") for i in range(n)]
    rows += [(1000 + i, "pair", None, None, "Ünï", "x") for i in range(2)]
    rows += [(2000, None, "de", 0, "", "x"), (2001, "", None, None, None, "x"), (2002, "lone", "fr", 5, "z" * 200_000, "x"),
             (None, "pair", "en", 1, "no id", "x"), (7, "big", "en", 0, "text 7", "x"), (7, "big", "en", 0, "text 7", "x")]
    return rows


def test_manifest_equals_plain_loops(spark):
    rows = documents()
    got = document_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5))
    proven = got.select(F.col("doc_id").cast("string"), "leaf", "subroot", "root", siblings(F.col("proof")),
                        root_from(F.col("leaf"), F.col("proof")).alias("again")).collect()
    assert sorted((str(r[0]), *r[1:5]) for r in proven) == plain_manifest(rows)
    assert all(r.again == r.root for r in proven)


def test_one_row_and_no_rows(spark):
    rows = documents()[:1]
    only = document_manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.leaf, r.subroot, r.root, r.proof) for r in only] == [(leaf(rows[0]),) * 3 + ([],)]
    assert document_manifest(spark.createDataFrame([], SCHEMA)).collect() == []


def test_changed_documents(spark):
    rows = [r for r in documents(40) if r[0] is not None][:42]
    before = spark.createDataFrame(rows, SCHEMA)
    after = spark.createDataFrame([(r[0], r[1], r[2], r[3], "changed" if r[0] == 3 else r[4], r[5]) for r in rows if r[0] != 5]
                                  + [(77, "new", "en", 1, "t", "x")], SCHEMA)
    found = changed_documents(after, document_manifest(before)).collect()
    assert {(r.doc_id, r.state) for r in found} == {(3, "changed"), (5, "missing"), (77, "added")}
