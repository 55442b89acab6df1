"""Connected components on DataFrames.

GraphX has no Python API, and a recursive query cannot stop on cycles, so
components are computed with the alternating large-star / small-star
algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond",
SoCC 2014).  Edges are kept as ``(a, b)`` with ``a > b``:

* large-star: every node ``u`` finds ``m(u)``, the least of itself and its
  smaller neighbours, and each larger neighbour ``a`` of ``u`` is relinked to
  ``m(u)``;
* small-star: every node ``a`` finds ``m``, the least of its smaller
  neighbours, and ``a`` and each of those neighbours are linked to ``m``.

Both steps are one ``groupBy(...).min`` plus one join, so a hub vertex with a
third of all edges never gathers its neighbour list in one task: ``min`` is
combined map-side, and the minima are written out before they are joined,
because adaptive execution splits a skewed join only if neither side is an
aggregate.
Most vertices of a graph of device IDs have no larger neighbour.  They are
taken out first, so the rounds only carry the centres that others hang on.

The graph converges to stars whose centres are the component minima, which
is checked exactly each round (every node has at most one parent and no
parent has one).  Rounds are O(log² n) in theory and few in practice; each
round's edges are checkpointed to the session's shared checkpoint folder,
which keeps the plan small and survives executor loss.  With
``spark.cleaner.referenceTracking.cleanCheckpoints`` Spark deletes a round's
files once nothing refers to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import checkpoint_dir, materialize, stored


def _oriented_with_loops(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(a, b) with a >= b for every input pair without NULL ends, deduplicated.

    Self-loops (a = b) stay: they carry vertices seen only alone.
    """
    e = edges.select(F.col(src).alias("s"), F.col(dst).alias("d")) \
        .where(F.col("s").isNotNull() & F.col("d").isNotNull())
    return e.select(F.greatest("s", "d").alias("a"), F.least("s", "d").alias("b")).distinct()


def _least_neighbours(pairs: DataFrame) -> DataFrame:
    """(a, m, centre): every vertex with the least of itself and its smaller
    neighbours, and whether it has a larger neighbour."""
    ends = pairs.select(F.inline(F.array(
        F.struct(F.col("a"), F.col("b"), F.lit(False).alias("centre")),
        F.struct(F.col("b").alias("a"), F.col("b"), (F.col("a") != F.col("b")).alias("centre")))))
    return ends.groupBy("a").agg(F.min("b").alias("m"), F.max("centre").alias("centre"))


def _centre_links(pairs: DataFrame, least: DataFrame) -> DataFrame:
    """Links among centres alone that join them as ``pairs`` do.

    A vertex without larger neighbours only holds its smaller ones together:
    these are linked to the least of them, and the vertex goes where that goes.
    """
    others = (pairs.where(F.col("a") != F.col("b")).join(least.select("a", "m"), "a").where(F.col("b") != F.col("m"))
              .select(F.col("b").alias("a"), F.col("m").alias("b")))
    own = least.where(F.col("centre") & (F.col("a") != F.col("m"))).select("a", F.col("m").alias("b"))
    return others.unionByName(own).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    mins = materialize(e.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m")))
    # Duplicates are left for the small-star step, which removes them.
    return (e.join(mins, e["b"] == mins["u"], "left")
            .select(F.col("a"), F.coalesce(F.col("m"), F.col("b")).alias("b")))


def _small_star(e: DataFrame) -> DataFrame:
    mins = materialize(e.groupBy("a").agg(F.min("b").alias("m")))
    relinked = (e.join(mins, "a")
                .where(F.col("b") != F.col("m"))
                .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return relinked.unionByName(mins.select("a", F.col("m").alias("b"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    roles = e.select(F.col("a").alias("v"), F.lit(1).alias("out"), F.lit(0).alias("inn")) \
        .unionByName(e.select(F.col("b").alias("v"), F.lit(0).alias("out"), F.lit(1).alias("inn")))
    per_node = roles.groupBy("v").agg(F.sum("out").alias("n_out"), F.sum("inn").alias("n_in"))
    bad = per_node.where((F.col("n_out") > 1) | ((F.col("n_out") >= 1) & (F.col("n_in") >= 1)))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame, vertices: DataFrame | None = None,
                         src: str = "src", dst: str = "dst", vertex_id: str = "id") -> DataFrame:
    """(id, component): every vertex labelled with the least vertex of its component.

    Edges are undirected; repeats and self-loops change nothing.  Vertices
    are the given ``vertices`` plus every edge endpoint; a vertex without
    other links labels itself.  Works for any orderable id type (strings
    compare in binary order).  Every round brings vertices nearer to the least
    one of their component, so the rounds end.
    """
    checkpoint_dir(edges.sparkSession)  # fail early without a shared folder
    # The input (often an explode over a large scan) is read once: all later
    # steps start from this copy.
    pairs = stored(_oriented_with_loops(edges, src, dst))
    least = stored(_least_neighbours(pairs))
    e = materialize(_centre_links(pairs, least))
    # A star forest is a fixed point of both steps, so testing after each
    # round (never before the first) only costs one extra round at most.
    while True:
        e = materialize(_small_star(materialize(_large_star(e))))
        if _is_star_forest(e):
            break

    labels = stored(e.select(F.col("a").alias("m"), F.col("b").alias("component")))
    found = least.join(labels, "m", "left").select(F.col("a").alias("id"), F.coalesce("component", "m").alias("component"))
    if vertices is None:
        return found
    all_ids = (found.select("id").unionByName(vertices.select(F.col(vertex_id).alias("id")))
               .where(F.col("id").isNotNull()).distinct())
    return all_ids.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def attach_components(records: DataFrame, components: DataFrame, on: str,
                      id_col: str = "id", label: str = "component") -> DataFrame:
    """Inner join of component labels onto records (records are not deduplicated)."""
    c = components.select(F.col(id_col).alias(on), F.col("component").alias(label))
    return records.join(c, on, "inner")


def component_members(vertices: DataFrame, edges: DataFrame, vertex_id: str = "id",
                      src: str = "src", dst: str = "dst") -> DataFrame:
    """Each vertex row with its component (reachability, not mutual friends)."""
    comps = connected_components(edges, vertices, src, dst, vertex_id)
    return attach_components(vertices, comps.withColumnRenamed("id", vertex_id), vertex_id, vertex_id)
