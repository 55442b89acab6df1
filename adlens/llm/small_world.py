"""A hierarchical navigable small-world graph over the vectors of one shard.

Vectors are put in a random order; each layer holds the first part of that
order, ``FANOUT`` times smaller than the layer below.  A search starts among
the few vectors of the top layer and goes down, each time from the nearest
ones found, keeping a beam of the best candidates.  All steps work on many
queries at once.
"""

from __future__ import annotations

import io

import numpy as np

FANOUT = 16
LINKS = 24
BUILD_BEAM = 48
FIRST_BEAM = 16  # of searches, before the audit
TOP = 256
STEP = 4  # candidates that a query follows at once
BATCH = 512
AUDITED = 512
RECALL = 0.995


class SmallWorld:
    """Directions are compared by cosine; ``vectors`` are unit rows (float32)."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray], beam: int):
        self.vectors, self.layers, self.beam = vectors, layers, beam

    @classmethod
    def build(cls, vectors: np.ndarray, near: float) -> SmallWorld:
        """Link all vectors, then widen the beam until searches for neighbours
        of cosine ``near`` and more pass an audit against all vectors.

        The audit asks for directions that lie off the shard's vectors, by up to
        the angle of ``near``, so each has a neighbour to find other than itself.
        """
        sizes = [len(vectors)]
        while sizes[-1] > TOP:
            sizes.append(sizes[-1] // FANOUT)
        self = cls(vectors, [np.full((n, LINKS), -1, np.int32) for n in sizes], FIRST_BEAM)
        for layer in range(len(sizes) - 1, -1, -1):
            at = 0
            while at < sizes[layer]:
                batch = np.arange(at, min(sizes[layer], at + max(TOP, min(at, BATCH))))
                self._insert(layer, batch, at)
                at = batch[-1] + 1
        audited = _beside(vectors[:AUDITED], near)
        real = np.count_nonzero(audited @ vectors.T >= near)
        while self.beam < len(vectors) and sum(len(q) for q, _ in self.within(audited, near)) < RECALL * real:
            self.beam *= 2
        return self

    def _insert(self, layer: int, batch: np.ndarray, size: int) -> None:
        own = self.vectors[batch]
        among = own @ own.T
        np.fill_diagonal(among, -np.inf)
        peers = batch[np.argsort(-among, axis=1)[:, :LINKS]]
        peers[np.take_along_axis(among, peers - batch[0], 1) == -np.inf] = -1
        if size:
            found, _ = self._search(layer, own, self._enter(layer, own, size), BUILD_BEAM, size)
            peers = np.concatenate([peers, found], axis=1)
        links = self._spread(batch, peers)
        self.layers[layer][batch] = links
        # The linked ones link back, as far as that keeps their links spread out.
        source, place = np.nonzero(links >= 0)
        target, source = links[source, place], batch[source]
        order = np.lexsort((-np.einsum("ij,ij->i", self.vectors[target], self.vectors[source]), target))
        target, source = target[order], source[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        rank = np.arange(len(target)) - np.repeat(first, count)
        back = np.full((len(nodes), LINKS), -1, np.int64)
        near = rank < LINKS
        back[np.repeat(np.arange(len(nodes)), count)[near], rank[near]] = source[near]
        self.layers[layer][nodes] = self._spread(nodes, np.concatenate([self.layers[layer][nodes], back], axis=1))

    def _spread(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """For each node, up to LINKS candidates, nearest first, each nearer to
        the node than to those chosen before it; free places go to the nearest
        of the rest."""
        out = np.full((len(nodes), LINKS), -1, np.int32)
        for at in range(0, len(nodes), BATCH):
            own, ids = nodes[at:at + BATCH], _once(candidates[at:at + BATCH])
            ids[ids == own[:, None]] = -1
            vectors = self.vectors[ids]
            near = np.einsum("qcd,qd->qc", vectors, self.vectors[own])
            near[ids < 0] = -np.inf
            order = np.argsort(-near, axis=1, kind="stable")
            ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
            vectors = np.take_along_axis(vectors, order[:, :, None], 1)
            between = vectors @ vectors.transpose(0, 2, 1)
            chosen = np.zeros(ids.shape, bool)
            for c in range(ids.shape[1]):
                chosen[:, c] = (ids[:, c] >= 0) & ~((between[:, c] > near[:, c, None]) & chosen).any(axis=1)
            first = np.argsort(np.where(chosen, 0, 1) + 2 * (ids < 0), axis=1, kind="stable")[:, :LINKS]
            picked = np.take_along_axis(ids, first, 1)
            out[at:at + BATCH, :picked.shape[1]] = picked
        return out

    def _enter(self, layer: int, queries: np.ndarray, size: int) -> np.ndarray:
        """Where to start in a layer: the nearest found in the layers above."""
        top = self.vectors[:min(size, len(self.layers[-1]), TOP)]
        start = np.argsort(-(queries @ top.T), axis=1)[:, :STEP]
        for above in range(len(self.layers) - 2, layer, -1):
            if len(self.layers[above]) > size:  # this layer is still being filled
                break
            start, _ = self._search(above, queries, start, STEP * 2, len(self.layers[above]))
            start = start[:, :STEP]
        return start

    def _search(self, layer: int, queries: np.ndarray, start: np.ndarray, beam: int, size: int):
        """(vectors, cosines) of the best found for each query; -1 where fewer."""
        n, links = len(queries), self.layers[layer]
        ids, near = np.full((n, beam), -1, np.int64), np.full((n, beam), -np.inf, np.float32)
        followed = np.ones((n, beam), bool)
        seen = np.zeros((n, size + 1), bool)
        seen[:, size] = True  # where -1 points
        rows, fresh = np.arange(n), start
        while len(rows):
            fresh = _once(fresh)
            fresh[seen[rows[:, None], fresh]] = -1
            seen[rows[:, None], fresh] = True
            new = np.einsum("qcd,qd->qc", self.vectors[fresh], queries[rows])
            new[fresh < 0] = -np.inf
            all_near = np.concatenate([near[rows], new], axis=1)
            best = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
            ids[rows] = np.take_along_axis(np.concatenate([ids[rows], fresh], axis=1), best, 1)
            near[rows] = np.take_along_axis(all_near, best, 1)
            followed[rows] = np.take_along_axis(np.concatenate([followed[rows], fresh < 0], axis=1), best, 1)
            rows = np.flatnonzero(~followed.all(axis=1))
            ahead = np.argsort(followed[rows], axis=1, kind="stable")[:, :STEP]  # a beam is sorted, nearest first
            nodes = np.where(np.take_along_axis(followed[rows], ahead, 1), -1, np.take_along_axis(ids[rows], ahead, 1))
            followed[rows[:, None], ahead] = True
            fresh = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(rows), STEP * LINKS).astype(np.int64)
        return ids, near

    def within(self, queries: np.ndarray, near: float):
        """The (queries, vectors) of pairs found with that cosine at least, in
        batches; all pairs of a query are in one batch.

        A query whose whole beam is that near looks again with a beam four times as
        wide; once that would take in much of the shard, with all of it.
        """
        size = len(self.vectors)
        for at in range(0, len(queries), BATCH):
            rows, beam = np.arange(at, min(at + BATCH, len(queries))), self.beam
            start, out = self._enter(0, queries[rows], size), []
            while len(rows) and (beam == FIRST_BEAM or beam * FANOUT < size):
                ids, cosines = self._search(0, queries[rows], start, beam, size)
                full = cosines[:, -1] >= near
                q, c = np.nonzero((cosines >= near) & ~full[:, None])
                out.append((rows[q], ids[q, c]))
                rows, start, beam = rows[full], ids[full, :STEP], beam * 4
            if len(rows):
                q, c = np.nonzero(queries[rows] @ self.vectors.T >= near)
                out.append((rows[q], c))
            yield tuple(np.concatenate(c) for c in zip(*out))

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, self.vectors, np.int64(self.beam), *self.layers)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> SmallWorld:
        vectors, beam, *layers = np.load(io.BytesIO(data)).values()
        return cls(vectors, layers, int(beam))


def _beside(vectors: np.ndarray, near: float) -> np.ndarray:
    """Unit vectors in random directions from the given ones, with cosines from ``near`` to 1."""
    random = np.random.default_rng(0)
    away = random.normal(size=vectors.shape)
    away -= np.einsum("ij,ij->i", away, vectors)[:, None] * vectors
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    cosine = random.uniform(near, 1, (len(vectors), 1))
    return (cosine * vectors + np.sqrt(1 - cosine ** 2) * away).astype(np.float32)


def _once(ids: np.ndarray) -> np.ndarray:
    """Each row's ids with repeats turned to -1."""
    ids = np.sort(ids.astype(np.int64), axis=1)
    ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
    return ids
