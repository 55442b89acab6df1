"""Links and components of embeddings against comparing all pairs."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from adlens.llm.embedding_links import ask_shards, build_shard, near_duplicate_embeddings, near_duplicate_vectors
from adlens.llm.small_world import SmallWorld


def expected(vectors):
    ids, x = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    component = ids.copy()
    while (new := np.where(near, component, ids.max()).min(axis=1)).tolist() != component.tolist():
        component = new
    return {int(i): (int(n), int(c)) for i, n, c in zip(ids, near.sum(1) - 1, component)}


def test_search_finds_near_vectors():
    r = np.random.default_rng(1)
    x = r.normal(size=(3000, 32))
    x[1500:] = x[:1500] + r.normal(size=(1500, 32)) * 0.15
    x[100:160] = x[0] + r.normal(size=(60, 32)) * 0.1
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)[r.permutation(3000)]
    graph = SmallWorld.from_bytes(SmallWorld.build(x, 0.9).to_bytes())
    query, found = (np.concatenate(c) for c in zip(*graph.within(x, 0.9)))
    truth = x @ x.T >= 0.9
    assert truth[query, found].all() and len(set(zip(query, found))) == len(query) >= 0.95 * truth.sum()


def test_vectors_stream_past_a_graph():
    x = np.random.default_rng(4).normal(size=(900, 8))
    rows = pa.table({"width": pa.array([8] * 900, pa.int32()), "shard": pa.array([0] * 900, pa.int32()), "node": range(900),
                     "copies": [1] * 900, "vector": x.tolist()})
    graph = build_shard(0.9)(rows).to_batches()
    rows = rows.drop_columns("copies")
    schema = pa.unify_schemas([graph[0].schema, rows.schema])
    whole = lambda part: pa.RecordBatch.from_arrays(
        [part.column(f.name) if f.name in part.schema.names else pa.nulls(len(part), f.type) for f in schema], schema=schema)
    read = []

    def batches():
        for part in graph + rows.to_batches(max_chunksize=100):
            read.append(len(part))
            yield whole(part)
    links, first = 0, None
    for found in ask_shards(0.9)(batches()):
        first = first or len(read)
        links += sum(found["links"].to_pylist())
    assert first == 2 and read == [1] + [100] * 9
    assert links == sum(n for n, _ in expected(list(enumerate(x.tolist()))).values())


def test_job_on_tables(spark, sf001):
    table = spark.read.parquet(os.path.join(sf001, "embeddings.parquet"))
    got = near_duplicate_embeddings(spark, sf001).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected([(r.vec_id, r.embedding) for r in table.collect()])
    slips = [table.selectExpr(f"vec_id + {k} * 10000 as vec_id",
                              f"transform(embedding, (x, i) -> cast(x + {k} * 0.02 * sin(i + vec_id) as float)) as embedding") for k in range(5)]
    copies = slips[0].union(slips[1]).union(slips[2]).union(slips[3]).union(slips[4])
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(copies, shard_vectors=700).collect()}
    want = expected([(r.vec_id, r.embedding) for r in copies.collect()])
    assert sum(n for n, _ in want.values()) > 2000
    assert np.mean([got[i] == want[i] for i in want]) > 0.95


def test_shards_of_thousands_and_a_large_group(spark):
    r = np.random.default_rng(2)
    x = r.normal(size=(9000, 24))
    x[3000:6000] = x[:3000] + r.normal(size=(3000, 24)) * 0.2
    x[6000:7000] = x[0] + r.normal(size=(1000, 24)) * 0.2
    vectors = [(i, v) for i, v in enumerate(x.tolist())]
    got = near_duplicate_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), shard_vectors=3000)
    got, want = {r.vec_id: (r.n_links, r.component_id) for r in got.collect()}, expected(vectors)
    assert max(n for n, _ in want.values()) > 900
    assert np.mean([got[i] == want[i] for i in want]) > 0.98


def test_one_id_with_two_vectors(spark):
    rows = [("b", [1.0, 0.0]), ("b", [0.0, 1.0]), ("a", [0.1, 1.0])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id string, embedding array<float>")).collect()
    assert sorted(map(tuple, got)) == [("a", 1, "a", True), ("b", 0, "b", True), ("b", 1, "a", False)]


@pytest.mark.parametrize("shard_vectors", [4, 1000])
def test_odd_rows(spark, shard_vectors):
    nan, inf = float("nan"), float("inf")
    rows = [(5, [1.0, 0.0]), (3, [1.0, 0.0]), (3, [1.0, 0.0]), (7, [2.0, 0.1]), (1, [0.0, 1.0]), (8, [0.0, 0.0]), (9, [nan, 1.0]),
            (10, [inf, 1.0]), (11, None), (12, []), (13, [None, 1.0]), (None, [1.0, 0.0]), (14, [1.0, 0.0, 0.0]), (15, [1e-30, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as class", "2 as n_links")
    got = near_duplicate_vectors(vectors, shard_vectors=shard_vectors).collect()
    want = {5: (3, 3), 3: (3, 3), 7: (3, 3), 15: (3, 3), None: (0, None)} | {i: (0, i) for i in (1, 8, 9, 10, 11, 12, 13, 14)}
    assert len(got) == len(rows) and {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0
