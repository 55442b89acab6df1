"""Nearest neighbours with an inverted multi-index.

The two halves of a vector are quantised by codebooks of their own, so a pair
of centroids names a cell, and few centroids make many cells.  A query visits
cells in the order of the summed distances of their centroids, taken from a
heap, until it has seen a set number of vectors, which are then compared in
double precision.

How many vectors to look at is measured, not guessed: for some of the queries
the true neighbours are found by comparing all vectors, and the number is
chosen so that nearly all of these would have been seen.  On vectors without
structure that can be a good part of the table.

Equal vectors are one entry with its smallest ids, so copies of a vector cost
no more than one, whether they are asked for or found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.session import stored
from adlens.sources.tables import read_table

CELL_VECTORS = 32
MOST_CENTROIDS = 512  # of each half
SAMPLE = 40 * MOST_CENTROIDS  # vectors that the codebooks are learnt from
ROUNDS = 10
BLOCK_VECTORS = 2048
AUDITED = 200
RECALL = 0.97
KEY = ["key1", "key2"]
_TIES = 1e-9  # cosines this close may change places when computed exactly


def _unit(column: pa.Array, width: int) -> np.ndarray:
    """Rows of length 1; shorter vectors end in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    out /= np.abs(out).max(axis=1, keepdims=True)  # so that squares stay in range
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, less the points' own squared lengths."""
    return (centroids ** 2).sum(axis=1) - 2 * points @ centroids.T


def _codebook(points: np.ndarray, size: int) -> np.ndarray:
    """Lloyd's algorithm from random points: where many vectors lie, many centroids start."""
    centroids = points[np.random.default_rng(0).choice(len(points), size, replace=False)]
    for _ in range(ROUNDS):
        nearest = _distances(points, centroids).argmin(axis=1)
        sums, counts = np.zeros_like(centroids), np.bincount(nearest, minlength=size)
        np.add.at(sums, nearest, points)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


class MultiIndex:
    """Codebooks of both halves and the number of vectors in each cell."""

    def __init__(self, sample: np.ndarray, vectors: int):
        self.width = sample.shape[1]
        size = int(min(max(1, (vectors / CELL_VECTORS) ** 0.5), MOST_CENTROIDS, len(sample)))
        self._half = self.width // 2
        self.books = [_codebook(half, size) for half in (sample[:, :self._half], sample[:, self._half:])]
        self.side = size
        self.set_sizes(np.zeros(size * size, np.int64))

    def set_sizes(self, sizes: np.ndarray) -> None:
        """Pack cells into blocks of about equal size; a large cell takes several."""
        self.sizes = sizes
        self.first_block = (np.cumsum(sizes) - sizes) // BLOCK_VECTORS
        self.blocks = np.maximum(1, -(-sizes // BLOCK_VECTORS))

    def _halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [_distances(half, book) for half, book in zip((vectors[:, :self._half], vectors[:, self._half:]), self.books)]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (d.argmin(axis=1) for d in self._halves(vectors))
        return first * self.side + second

    def visits(self, vectors: np.ndarray, enough: int) -> Iterator[list[int]]:
        """For each vector its cells, nearest first, until they hold ``enough`` vectors."""
        sizes = self.sizes.tolist()
        for near in zip(*self._halves(vectors)):
            (a, first), (b, second) = ((np.sort(d).tolist(), np.argsort(d).tolist()) for d in near)
            heap, cells, seen = [(a[0] + b[0], 0, 0)], [], 0
            while heap and seen < enough:
                _, i, j = heapq.heappop(heap)
                cell = first[i] * self.side + second[j]
                if sizes[cell]:
                    cells.append(cell)
                    seen += sizes[cell]
                if j + 1 < self.side:
                    heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
                if j == 0 and i + 1 < self.side:
                    heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
            yield cells


def _best(query: np.ndarray, score: np.ndarray, least_id: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` highest scores of each query, ties by smaller id."""
    order = np.lexsort((least_id, -score, query))
    starts = np.flatnonzero(np.r_[True, np.diff(query[order]) != 0]) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < k]


def _compare(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, cosine) of the ``k`` nearest vectors of each query, and those tied with them."""
    near = queries @ vectors.T
    if near.shape[1] > k:
        query, vector = np.nonzero(near >= np.partition(near, -k, axis=1)[:, -k, None] - _TIES)
    else:
        query, vector = (part.ravel() for part in np.indices(near.shape))
    return query, vector, np.einsum("ij,ij->i", queries[query], vectors[vector])


def _audit(index: DataFrame, grid: MultiIndex, queries: np.ndarray, k: int) -> int:
    """How many vectors a query must see so that RECALL of the true neighbours are among them."""
    def nearest(batches):
        for batch in batches:
            query, vector, score = _compare(queries, _unit(batch.column("vector"), grid.width), k)
            yield pa.record_batch({"query": query, "cell": batch.column("cell").take(pa.array(vector)), "score": score})

    found = index.select("cell", "vector").mapInArrow(nearest, "query long, cell long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    true = found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "cell").collect()  # AUDITED * k rows at most
    seen_at = []
    for cells in grid.visits(queries, int(grid.sizes.sum())):
        seen_at.append(dict(zip(cells, np.cumsum(grid.sizes[cells]).tolist())))
    needed = [seen_at[r.query][r.cell] for r in true]
    return int(np.quantile(needed, RECALL, method="higher")) if needed else 0


def _deal(grid: MultiIndex, enough: int):
    """Rows of each block: its vectors, and the queries that visit some of its cells."""
    def run(batches):
        for batch in batches:
            cell, key = batch.column("cell").to_numpy(), batch.column("key1").to_numpy()
            entries = pa.table({"block": grid.first_block[cell] + key % grid.blocks[cell], "cells": pa.array(cell[:, None].tolist(), pa.list_(pa.int64())),
                                "asks": np.zeros(len(batch), bool), **{c: batch.column(c) for c in (*KEY, "ids", "vector")}})
            yield from entries.to_batches()
            asking = batch.filter(batch.column("asked"))
            row, block, cells = [], [], []
            for i, visited in enumerate(grid.visits(_unit(asking.column("vector"), grid.width), enough)):
                of_block: dict[int, list[int]] = {}
                for c in visited:
                    for b in range(grid.first_block[c], grid.first_block[c] + grid.blocks[c]):
                        of_block.setdefault(b, []).append(c)
                row += [i] * len(of_block)
                block += of_block
                cells += of_block.values()
            asking = asking.take(pa.array(row, pa.int64()))
            yield from pa.table({"block": pa.array(block, pa.int64()), "cells": pa.array(cells, pa.list_(pa.int64())),
                                 "asks": np.ones(len(row), bool), **{c: asking.column(c) for c in (*KEY, "ids", "vector")}}).to_batches()
    return run


def _search(width: int, k: int):
    """The best vectors of each block for each query; a block's vectors come before its queries."""
    def run(batches):
        held: list[pa.RecordBatch] = []
        block = vectors = ids = cell = None
        for batch in batches:
            blocks, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for at, end in zip([0, *edges], [*edges, len(batch)]):
                part = batch.slice(at, end - at)
                if not len(part):
                    continue
                if blocks[at] != block:
                    block, held, vectors = blocks[at], [], None
                if not asks[at]:
                    held.append(part)
                    continue
                if vectors is None:
                    entries = pa.Table.from_batches(held).combine_chunks()
                    vectors = _unit(entries["vector"].chunk(0), width)
                    ids, cell = entries["ids"].chunk(0), entries["cells"].chunk(0).flatten().to_numpy()
                    by_cell = np.argsort(cell, kind="stable")
                    held = []
                queries = _unit(part.column("vector"), width)
                visited = part.column("cells").flatten().to_numpy()
                visitor = np.repeat(np.arange(len(part)), part.column("cells").value_lengths().to_numpy())
                order = np.argsort(visited, kind="stable")
                cells, starts = np.unique(visited[order], return_index=True)
                found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
                for c, asking in zip(cells, np.split(visitor[order], starts[1:])):
                    members = by_cell[np.searchsorted(cell, c, "left", by_cell):np.searchsorted(cell, c, "right", by_cell)]
                    query, vector, score = _compare(queries[asking], vectors[members], k)
                    found.append((asking[query], members[vector], score))
                query, vector, score = (np.concatenate(f) for f in zip(*found))
                least = ids.flatten().to_numpy()[ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()]
                best = _best(query, score, least[vector], k)
                chosen = part.take(pa.array(query[best]))
                yield pa.record_batch({**{c: chosen.column(c) for c in KEY}, "ids": ids.take(pa.array(vector[best])), "score": score[best]})
    return run


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 5, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of highest cosine for each
    row of ``vectors`` that ``queries`` holds for, nearest first, ties by id.

    Every row is searched but the query's own.  Vectors that are null, empty,
    all zero, or hold null or non-finite numbers take no part, nor do rows
    without an id.  Vectors shorter than the longest count as ending in zeros.
    Repeated rows are one; of an id with several vectors the nearest counts.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = F.forall("vector", finite) & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull()
    rows = vectors.select(F.col(vector_id).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asked")) \
        .where(usable).select("*", F.xxhash64("vector").alias("key1"), F.xxhash64(F.lit(1), "vector").alias("key2"))
    count, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    layout = "query_id long, rank int, vec_id long, score double"
    if not count:
        return vectors.sparkSession.createDataFrame([], layout)

    distinct = rows.groupBy(*KEY).agg(F.first("vector").alias("vector"), F.max("asked").alias("asked"))

    def some(wanted: int, of: DataFrame) -> np.ndarray:
        share = int(min(1.0, wanted / count) * (1 << 30))
        return _unit(of.where(F.pmod("key1", F.lit(1 << 30)) < share).select("vector").toArrow()["vector"].combine_chunks(), width)

    grid = MultiIndex(some(SAMPLE, distinct), count)
    least = F.row_number().over(Window.partitionBy(*KEY).orderBy("id"))
    ids = rows.select(*KEY, "id").distinct().withColumn("place", least).where(F.col("place") <= k + 1) \
        .groupBy(*KEY).agg(F.array_sort(F.collect_list("id")).alias("ids"))

    def assign(batches):
        for batch in batches:
            yield batch.append_column("cell", pa.array(grid.cells(_unit(batch.column("vector"), width)), pa.int64()))

    entries = distinct.join(ids, KEY)
    index = stored(entries.mapInArrow(assign, entries.withColumn("cell", F.lit(0).cast("long")).schema))
    sizes = np.zeros_like(grid.sizes)
    for row in index.groupBy("cell").count().collect():  # one row for each cell
        sizes[row["cell"]] = row["count"]
    grid.set_sizes(sizes)
    asked = index.where("asked")
    audited = some(AUDITED * count // max(1, asked.count()), asked)
    enough = _audit(index, grid, audited, k + 1) if len(audited) else count

    kind = index.schema["vector"].dataType.simpleString()
    dealt = index.mapInArrow(_deal(grid, enough), f"block long, cells array<long>, asks boolean, key1 long, key2 long, ids array<long>, vector {kind}")
    found = dealt.repartition("block").sortWithinPartitions("block", "asks") \
        .mapInArrow(_search(width, k + 1), "key1 long, key2 long, ids array<long>, score double")
    rank = F.row_number().over(Window.partitionBy(*KEY).orderBy(F.desc("score"), F.get("ids", 0)))
    best = stored(found.withColumn("place", rank).where(F.col("place") <= k + 1)
                  .groupBy(*KEY).agg(F.collect_list(F.struct("score", "ids")).alias("found")))
    near = rows.where("asked").select(F.col("id").alias("query_id"), *KEY).join(best, KEY) \
        .select("query_id", F.inline("found")).select("query_id", "score", F.explode("ids").alias("vec_id")) \
        .where(F.col("vec_id") != F.col("query_id")).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
