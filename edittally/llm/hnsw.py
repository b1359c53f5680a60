"""Hierarchical navigable small-world graphs over unit vectors, searched for many queries in step.

The layers are nested prefixes of the vectors: each holds a sixteenth of the one below.  A search
enters at the top, and a beam of its best finds leads it down.  In the lowest layer it also follows
every vector that is already within the wanted similarity, so a dense group is found whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

#: Links that a vector chooses, spread over directions, and links that others may add to it.
_CHOSEN, _ADDED = 12, 24
_TOP = 64
_BLOCK = 1024
#: One of so many queries is audited; beams don't get wider than the other number.
_AUDITED, _WIDEST = 16, 512


class Block(NamedTuple):
    """Pairs of queries and vectors, and what the audit saw of a sample: how many pairs there are, how many
    the graph found, and whether the block was compared exactly instead."""

    query: np.ndarray
    node: np.ndarray
    wanted: int
    found: int
    exact: bool


class Graph:
    """A graph over the rows of ``vectors`` (unit length, 32-bit)."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]) -> None:
        self.vectors, self.layers = vectors, [layer.reshape(-1, _CHOSEN + _ADDED) for layer in layers]

    @classmethod
    def build(cls, vectors: np.ndarray, beam: int = 32) -> Graph:
        """Insert all vectors layer by layer, in blocks that don't outgrow what is already there."""
        sizes = [len(vectors)]
        while sizes[-1] > _TOP:
            sizes.append(-(-sizes[-1] // 16))
        graph = cls(vectors, [])
        for size, above in zip(sizes[-2::-1], sizes[:0:-1]):
            links = np.full((size, _CHOSEN + _ADDED), -1, np.int32)
            graph.layers.append(links)
            done = 0
            while done < size:
                end = min(size, done + min(_BLOCK, done) if done else max(above, _TOP))
                graph._insert(links, done, end, beam)
                done = end
        return graph

    def _insert(self, links: np.ndarray, start: int, end: int, beam: int) -> None:
        new = self.vectors[start:end]
        near = new @ new.T
        np.fill_diagonal(near, -2)
        k = min(beam, max(1, end - start - 1))
        inside = np.argpartition(-near, k - 1, axis=1)[:, :k]
        ids, sims = inside + start, np.take_along_axis(near, inside, 1)
        if start:
            found, found_sims = self._walk(new, links, *self._descend(new, len(self.layers) - 1), beam, start)
            ids, sims = np.hstack([ids, found]), np.hstack([sims, found_sims])
        order = np.argsort(-sims, axis=1)
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        chosen = _spread(self.vectors, ids, sims)
        links[start:end, :_CHOSEN] = chosen
        # Whoever is chosen links back, and keeps the closest of those that link to it.
        source, target = np.repeat(np.arange(start, end), _CHOSEN), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        touched = np.unique(target)
        back = links[touched, _CHOSEN:]
        source = np.concatenate([source, back[back >= 0]])
        target = np.concatenate([target, np.repeat(touched, (back >= 0).sum(axis=1))])
        close = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-close, target))
        source, target = source[order], target[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        links[touched, _CHOSEN:] = -1
        links[target[place < _ADDED], _CHOSEN + place[place < _ADDED]] = source[place < _ADDED]

    def _descend(self, queries: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The best finds of each query above layer ``depth``, starting from the few vectors at the top."""
        sims = queries @ self.vectors[: -(-len(self.layers[0]) // 16)].T
        ids = np.argsort(-sims, axis=1)[:, :8]
        sims = np.take_along_axis(sims, ids, 1)
        for links in self.layers[:depth]:
            ids, sims = self._walk(queries, links, ids, sims, 8)
        return ids, sims

    def _walk(self, queries, links, ids, sims, beam, limit=None, least=None):
        """Beam search in one layer; with ``least``, also returns every pair at least that similar."""
        n, rows = limit or len(links), np.arange(len(queries))
        seen = np.zeros((len(queries), n), bool)
        seen[rows[:, None], np.where(ids < 0, ids[:, :1], ids)] = True
        open_ = ids >= 0
        pairs = [(np.repeat(rows, ids.shape[1])[(sims >= least).ravel()], ids[sims >= least])] if least is not None else []
        while open_.any():
            picked = open_ & (np.cumsum(open_, axis=1) <= 4)
            query, at = np.nonzero(picked)
            open_ &= ~picked
            query, node, sim = self._next(queries, links, seen, query, ids[query, at])
            if least is not None:
                pairs.append((query[sim >= least], node[sim >= least]))
            if not len(query):
                continue
            place = np.arange(len(query)) - np.searchsorted(query, query)
            fresh = np.full((len(rows), place.max() + 1), -2, np.float32)
            fresh_ids = np.full(fresh.shape, -1, ids.dtype)
            fresh[query, place], fresh_ids[query, place] = sim, node
            sims, ids = np.hstack([sims, fresh]), np.hstack([ids, fresh_ids])
            open_ = np.hstack([open_, fresh_ids >= 0])
            best = np.argsort(-sims, axis=1, kind="stable")[:, :beam]
            sims, ids, open_ = (np.take_along_axis(x, best, 1) for x in (sims, ids, open_))
        if least is None:
            return ids, sims
        found, wave = pairs, [np.concatenate(p) for p in zip(*pairs)]
        while len(wave[0]):
            query, node, sim = self._next(queries, links, seen, *wave)
            wave = [query[sim >= least], node[sim >= least]]
            found.append(tuple(wave))
        return ids, sims, *(np.concatenate(p) for p in zip(*found))

    def _next(self, queries, links, seen, query, node):
        """The unseen neighbours of some finds, with their similarity to the query; marks them as seen."""
        n = seen.shape[1]
        around = links[node]
        key = (query[:, None].astype(np.int64) * n + around)[(around >= 0) & (around < n)]
        key = np.unique(key[~seen.ravel()[key]])
        seen.ravel()[key] = True
        query, node = key // n, key % n
        return query, node, np.einsum("ij,ij->i", queries[query], self.vectors[node])

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(query, vector)`` found with a similarity of ``least`` or more."""
        if not self.layers:
            return np.nonzero(queries @ self.vectors.T >= least)
        ids, sims = self._descend(queries, len(self.layers) - 1)
        return self._walk(queries, self.layers[-1], ids, sims, beam, least=least)[2:]

    def audited(self, queries: np.ndarray, least: float, beam: int = 32) -> Iterator[Block]:
        """As :meth:`within`, block by block, with beams as wide as an audit demands.

        The audit compares every sixteenth query of a block with all vectors.  Each of them must
        have found 99 % of its pairs, or the block is searched again with a beam twice as wide.  A
        block that fails with the widest beam is compared exactly.
        """
        for start in range(0, len(queries), _BLOCK):
            block = queries[start : start + _BLOCK]
            sample = np.arange(0, len(block), _AUDITED)
            true = block[sample] @ self.vectors.T >= least
            wanted = true.sum(axis=1)
            width = beam
            while True:
                query, node = self.within(block, least, width)
                audited = query % _AUDITED == 0
                hit = np.zeros_like(true)
                hit[query[audited] // _AUDITED, node[audited]] = True
                found = (hit & true).sum(axis=1)
                passed = bool((found >= 0.99 * wanted).all())
                if passed or width >= _WIDEST:
                    break
                width *= 2
            if passed:
                # What the audit saw of the sampled queries is complete.
                more = np.nonzero(true & ~hit)
                query, node = np.append(query, sample[more[0]]), np.append(node, more[1])
            else:
                query, node = np.nonzero(block @ self.vectors.T >= least)
            yield Block(query + start, node, int(wanted.sum()), int(found.sum()), not passed)


def _spread(vectors: np.ndarray, ids: np.ndarray, sims: np.ndarray) -> np.ndarray:
    """Choose links from sorted candidates: first those closer to the vector than to the ones chosen
    before, which lead out of dense groups, then the closest of the others."""
    chosen = np.full((len(ids), _CHOSEN), -1, np.int32)
    size = np.zeros(len(ids), np.int64)
    free = (ids >= 0) & (sims > -2)
    for k in range(ids.shape[1]):
        rows = np.flatnonzero((size < _CHOSEN) & free[:, k])
        others = np.einsum("ijk,ik->ij", vectors[chosen[rows]], vectors[ids[rows, k]])
        others[chosen[rows] < 0] = -2
        good = rows[(others < sims[rows, k, None]).all(axis=1)]
        chosen[good, size[good]] = ids[good, k]
        size[good] += 1
        free[good, k] = False
    for k in range(ids.shape[1]):
        rows = np.flatnonzero((size < _CHOSEN) & free[:, k])
        chosen[rows, size[rows]] = ids[rows, k]
        size[rows] += 1
    return chosen
