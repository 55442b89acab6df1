"""Nearest neighbours by the multi-index against comparing all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from adlens.llm.multi_index import MultiIndex, nearest_vectors

SCHEMA = "vec_id bigint, embedding array<double>, place int"


def all_pairs(vectors: dict[int, list[float]], every: int, k: int) -> dict[int, list[tuple[int, float]]]:
    ids = np.array(sorted(vectors))
    v = np.array([vectors[i] for i in ids])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    out = {}
    for at in np.flatnonzero(ids % every == 0):
        scores = (v @ v[at]).round(12)
        order = [o for o in np.lexsort((ids, -scores)) if o != at][:k]
        out[int(ids[at])] = [(int(ids[o]), scores[o]) for o in order]
    return out


def search(spark, rows, every=10, k=5, parts=4):
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA).repartition(parts)
    found: dict[int, list] = {}
    for r in sorted(nearest_vectors(df, F.col("vec_id") % every == 0, k).collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 12)))
        assert r["rank"] == len(found[r.query_id])
    return found


def recall(found, true) -> float:
    hits = sum(len({i for i, _ in found.get(q, [])} & {i for i, _ in near}) for q, near in true.items())
    return hits / sum(len(near) for near in true.values())


def test_clustered_and_random_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 24))
    clustered = centres[rng.integers(60, size=6000)] + 0.3 * rng.normal(size=(6000, 24))
    for vectors in (clustered, rng.normal(size=(3000, 16))):
        rows = {i: v for i, v in enumerate(vectors.tolist())}
        found, true = search(spark, rows.items()), all_pairs(rows, 10, 5)
        assert set(found) == set(true) and all(len(f) == 5 for f in found.values())
        assert recall(found, true) >= 0.9
        right = [(f, t) for q in true for f, t in zip(found[q], true[q]) if f[0] == t[0]]
        assert all(abs(f[1] - t[1]) < 1e-9 for f, t in right)


def test_copies_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(2)
    rows = {i: v for i, v in enumerate(rng.normal(size=(200, 8)).tolist())}
    rows |= {i: [1.0] * 8 for i in range(500, 900)}  # 40 of these are queries themselves
    found, true = search(spark, rows.items()), all_pairs(rows, 10, 5)
    assert {i for i, _ in found[500]} == {501, 502, 503, 504, 505} and [i for i, _ in found[890]] == [500, 501, 502, 503, 504]
    assert recall(found, true) >= 0.9
    odd = [(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, []), (None, [1.0, 0.0]),
           (10, [2.0]), (11, [1e300, 1e300]), (11, [1e300, 1e300]), (20, [-1.0, 0.0]), (30, [float("inf"), 0.0])]
    half = round(0.5 ** 0.5, 12)
    assert search(spark, odd) == {0: [(10, 1.0), (11, half), (20, -1.0)], 10: [(0, 1.0), (11, half), (20, -1.0)],
                                  20: [(11, -half), (0, -1.0), (10, -1.0)]}


def test_no_vectors_and_no_neighbours(spark):
    assert search(spark, []) == {} and search(spark, [(0, [1.0, 2.0])]) == {} and search(spark, [(1, [1.0]), (2, [1.0])]) == {}


def test_cells_are_visited_in_order_of_distance():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 6))
    grid = MultiIndex(vectors, 2000)
    grid.set_sizes(np.bincount(grid.cells(vectors), minlength=grid.side ** 2))
    first, second = grid.books
    for query, cells in zip(vectors[:20], grid.visits(vectors[:20], 150)):
        total = ((query[:3] - first) ** 2).sum(1)[:, None] + ((query[3:] - second) ** 2).sum(1)
        expected = [c for c in np.argsort(total.ravel(), kind="stable") if grid.sizes[c]]
        assert cells == expected[:len(cells)]
        assert grid.sizes[cells[:-1]].sum() < 150 <= grid.sizes[cells].sum()
