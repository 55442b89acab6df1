"""Near-duplicate embeddings by small-world graphs, one for each shard.

Vectors are spread over shards of bounded size, and a task builds the graph of
each shard (:mod:`adlens.llm.small_world`), widening its beam until an audit
against all of the shard passes.  Every vector then asks every shard for
vectors within the threshold: the vectors stream past the graph.  Each link found is confirmed in
double precision and counted; a task passes on only as many links as join the
same components.

Equal vectors are one vector with copies, so a vector that a third of all rows
share is indexed and asked for once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.small_world import SmallWorld
from adlens.operators.graph import connected_components
from adlens.session import materialize
from adlens.sources.tables import read_table

COSINE = 0.9
SHARD_VECTORS = 16_000
LARGER = 4
_MARGIN = 1e-4  # single precision is this close


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    exact = vectors.astype(np.float64)
    exact /= np.abs(exact).max(axis=1, keepdims=True)  # so that squares stay in range
    return exact / np.linalg.norm(exact, axis=1, keepdims=True)


def build_shard(cosine: float):
    """Grouped tasks that index the vectors of one shard: one row with all of it."""
    def run(table: pa.Table) -> pa.Table:
        table = table.take(np.random.default_rng(0).permutation(len(table)))
        graph = SmallWorld.build(_unit(_matrix(table["vector"].combine_chunks())).astype(np.float32), cosine - _MARGIN)
        whole = lambda name: pa.ListArray.from_arrays([0, len(table)], table[name].combine_chunks())
        return pa.table({"width": table["width"][:1], "shard": table["shard"][:1], "nodes": whole("node"), "copies": whole("copies"),
                         "vectors": whole("vector"), "graph": pa.array([graph.to_bytes()], pa.binary())})
    return run


class _Shard:
    """One shard's graph and vectors, and which of them its links have joined so far."""

    def __init__(self, row: pa.RecordBatch, cosine: float):
        column = lambda name: row.column(name).flatten()
        self.width = row.column("width")[0]
        self._nodes, self._copies = column("nodes").to_numpy(), column("copies").to_numpy()
        self._exact, self._cosine = _unit(_matrix(column("vectors"))), cosine
        self._graph = SmallWorld.from_bytes(row.column("graph")[0].as_py())
        self._first = np.arange(len(self._nodes))  # of each vector's component, as far as known

    def ask(self, asked: pa.RecordBatch) -> pa.RecordBatch:
        """Each asking vector that is linked, with one of those it is linked to and how many they are."""
        a, b, counts = [], [], []
        nodes, first, cosine = self._nodes, self._first, self._cosine
        own, queries = asked.column("node").to_numpy(), _unit(_matrix(asked.column("vector")))
        for query, found in self._graph.within(queries.astype(np.float32), cosine - _MARGIN):
            near = np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", queries[query[i:i + 65536]], self._exact[found[i:i + 65536]])
                                                  for i in range(0, len(query), 65536))])
            real = (near >= cosine) & (own[query] != nodes[found])
            order = np.argsort(query[real], kind="stable")
            query, found = query[real][order], found[real][order]
            asking, at = np.unique(query, return_index=True)
            for linked in np.split(found, at[1:]) if len(at) else []:
                joined = np.unique(first[linked])
                if len(joined) > 1:
                    first[np.isin(first, joined)] = joined[0]
            a.append(own[asking])
            b.append(nodes[found[at]])
            counts.append(np.add.reduceat(self._copies[found], at) if len(at) else at)
        return _links(a, b, counts)

    def joined(self) -> pa.RecordBatch:
        """Links that join the shard's vectors as all links found do: at most one for each vector."""
        moved = np.flatnonzero(self._first != np.arange(len(self._nodes)))
        return _links([self._nodes[moved]], [self._nodes[self._first[moved]]], [np.zeros(len(moved), np.int64)])


def _links(*columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *c]), pa.int64()) for c in columns],
                                      names=["a", "b", "links"])


def ask_shards(cosine: float):
    """Tasks that read a shard's graph, then the vectors that ask it, batch by batch."""
    def run(batches):
        shard = None
        for batch in batches:
            graphs = np.flatnonzero(batch.column("graph").is_valid().to_numpy(zero_copy_only=False)).tolist()
            for at, end in zip([0, *graphs], [*graphs, len(batch)]):
                rows = batch.slice(at, end - at)
                if len(rows) and rows.column("graph")[0].is_valid:
                    if shard:
                        yield shard.joined()
                    shard, rows = _Shard(rows.slice(0, 1), cosine), rows.slice(1)
                if shard:  # vectors of a length that the shard doesn't hold have nothing to ask
                    rows = rows.filter(pc.equal(rows.column("width"), shard.width))
                    if len(rows):
                        yield shard.ask(rows)
        if shard:
            yield shard.joined()
    return run


def embedding_links(vectors: DataFrame, cosine: float = COSINE, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """(a, b, links) over the rows of ``vectors`` (node, vector, copies), which
    must be distinct, valid vectors with distinct nodes.

    ``links`` sums up, over all rows of one ``a``, to the copies of the vectors
    that it is linked to.  The pairs a, b join the same components as all links
    do, but are no more than the vectors that meet in a task, however many of
    them are near each other.

    Once there is a shard of ``shard_vectors`` for every core, shards grow to
    ``LARGER`` times that before there are more of them.
    """
    count, cores = vectors.count(), vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(1, min(-(-count // shard_vectors), cores), -(-count // (LARGER * shard_vectors)))
    parts = -(-2 * cores // shards)  # of the asking vectors, so that few shards keep all cores busy, too
    part = lambda n, salt: F.pmod(F.xxhash64("node", F.lit(salt)), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    placed = vectors.select("node", "vector", "copies", F.size("vector").alias("width"))
    kind = vectors.schema["vector"].dataType.simpleString()
    index = materialize(placed.withColumn("shard", part(shards, 1)).groupBy("width", "shard").applyInArrow(
        build_shard(cosine), f"width int, shard int, nodes array<long>, copies array<long>, vectors array<{kind}>, graph binary"))
    asked = placed.drop("copies").withColumn("part", part(parts, 2)).withColumn("shard", each(shards))
    met = index.withColumn("part", each(parts)).unionByName(asked, allowMissingColumns=True)
    # A graph comes before the vectors that ask it, so a task holds one graph and one batch of vectors.
    return (met.repartitionById(shards * parts, F.col("shard") * parts + F.col("part"))
            .sortWithinPartitions("width", F.col("graph").isNull()).mapInArrow(ask_shards(cosine), "a long, b long, links long"))


def near_duplicate_vectors(vectors: DataFrame, vector_id: str = "vec_id", vector: str = "embedding", cosine: float = COSINE,
                           shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row for each row of ``vectors``: its id, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest id reachable by links, its
    own included) and ``kept`` (it is that id).

    Vectors that are null, empty, all zero, or hold null or non-finite numbers
    link with nothing, nor do rows without an id; vectors of different lengths
    never link.  Repeated rows are one vector; different vectors of one id are
    judged each for itself.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = F.coalesce(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull(), F.lit(False))
    rows = vectors.select(F.col(vector_id).alias("id"), F.col(vector).alias("vector")) \
        .withColumn("node", F.when(usable, F.xxhash64("vector")))
    members = rows.where("node is not null")
    copies = members.select("node", "id").distinct().groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("id"))
    nodes = materialize(members.groupBy("node").agg(F.first("vector").alias("vector")).join(copies, "node"))
    links = materialize(embedding_links(nodes, cosine, shard_vectors))
    linked = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("others"))
    components = connected_components(links, src="a", dst="b").withColumnsRenamed({"id": "node"})
    placed = materialize(nodes.drop("vector").join(linked, "node", "left").join(components, "node", "left").select(
        "node", "id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")))
    smallest = materialize(placed.groupBy("component").agg(F.min("id").alias("component_id")))
    summary = materialize(placed.join(smallest, "component").select("node", "n_links", "component_id"))
    component = F.coalesce("component_id", "id")
    return rows.select("id", "node").join(summary, "node", "left").select(
        F.col("id").alias(vector_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its links of cosine 0.9 and more, and its component."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
