"""Connected components against union-find, on hand-made and random graphs."""

from __future__ import annotations

import random

from adlens.operators.graph import _centre_links, _least_neighbours, component_members, connected_components
from adlens.operators.identity import merge_identity_records
from adlens.sources.identity_records import read_identity_records


def union_find(vertices, edges):
    parent = {v: v for v in vertices}
    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def components(spark, vertices, edges, kind="bigint"):
    e = spark.createDataFrame(edges, f"src {kind}, dst {kind}")
    v = spark.createDataFrame([(x,) for x in vertices], f"id {kind}")
    return {r["id"]: r["component"] for r in connected_components(e, v).collect()}


def test_member_graph_case(spark):
    ages = {1: 23, 2: 24, 6: 18, 9: 24, 133: 30, 16: 23, 21: 25, 44: 20, 138: 31, 5: 28, 7: 19, 158: 26}
    edges = [(1, 133), (2, 133), (9, 133), (6, 133), (6, 138), (16, 138), (44, 138), (21, 138), (5, 158), (7, 158)]
    nodes = spark.createDataFrame([(k, f"v{k}", a) for k, a in ages.items()], "id bigint, name string, age int")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    members = {r["id"]: r["component"] for r in component_members(nodes, e).collect()}
    assert {k for k, c in members.items() if c == 1} == {1, 2, 6, 9, 16, 21, 44, 133, 138}
    assert {k for k, c in members.items() if c == 5} == {5, 7, 158}


def test_odd_graphs(spark):
    edges = [(3, 3), (4, 5), (5, 4), (4, 5), (6, 7), (7, 8), (8, 6), (100, 9)]
    got = components(spark, [1, 2, 3, 4], edges)
    assert got == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 6, 8: 6, 9: 9, 100: 9}


def test_long_path_and_star(spark):
    path = [(i, i + 1) for i in range(1, 1000)]
    random.Random(3).shuffle(path)
    star = [(5000, 5001 + i) for i in range(300)]
    got = components(spark, [], path + star)
    assert set(got[i] for i in range(1, 1001)) == {1}
    assert set(got[i] for i in range(5000, 5301)) == {5000}


def test_random_graphs_match_union_find(spark):
    rng = random.Random(11)
    for n, m in [(60, 40), (200, 150), (300, 400)]:
        edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]
        vertices = list(range(n))
        assert components(spark, vertices, edges) == union_find(vertices, edges)


def test_string_ids_never_merge_by_hash(spark):
    # "IM:0O" and "IM:10" share a 32-bit Java string hash; as strings they stay apart.
    got = components(spark, ["IM:0O", "IM:10"], [("IM:0O", "IM:0O")], kind="string")
    assert got == {"IM:0O": "IM:0O", "IM:10": "IM:10"}


def test_identity_records_merge(spark):
    lines = spark.createDataFrame([
        (1, "a\tb\tfilm:2\tmusic:1"), (2, "b\tc\tfilm:3"), (3, "d\tsport:1"), (4, "orphan:9"),
        (5, "e\te\tx:1\tx:2\tbad:\t:3\tw:1.5\tbig:2147483648\t\t"),
    ], "line_no bigint, value string")
    records = {r["line_no"]: (r["names"], [tuple(t) for t in r["tags"]])
               for r in read_identity_records(lines).collect()}
    assert records[5] == (["e", "e"], [("x", 1), ("x", 2)])
    assert records[4] == ([], [("orphan", 9)])
    merged = {r["group_label"]: (r["names"], r["tags"]) for r in merge_identity_records(read_identity_records(lines)).collect()}
    assert merged == {"a": (["a", "b", "c"], {"film": 5, "music": 1}), "d": (["d"], {"sport": 1}),
                      "e": (["e"], {"x": 3})}


def test_rounds_carry_centres_only(spark):
    # Ten centres, each with a hundred vertices of its own, and one vertex that joins two centres.
    edges = [(1000 * c + i, c) for c in range(1, 11) for i in range(100)] + [(5000, 2)]
    pairs = spark.createDataFrame(edges, "a bigint, b bigint")
    assert [tuple(r) for r in _centre_links(pairs, _least_neighbours(pairs)).collect()] == [(5, 2)]
    got = components(spark, [], edges)
    assert got[5] == got[5099] == 2 and len(set(got.values())) == 9 and len(got) == 1010
