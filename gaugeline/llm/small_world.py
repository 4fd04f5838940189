"""Per-shard hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, TPAMI 2018).

Nodes are numbered in random order, and each layer holds the first `1 / degree` of the nodes in the
layer below. Node 0 is therefore the entry point, and a layer is a neighbour matrix padded with -1.
Searches and insertions are batched so they can be vectorized with NumPy.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from gaugeline.llm.arrays import run_offsets

_BATCH_SIZE = 256
_CACHE_BLOCK_SIZE = 16


class SmallWorldGraph:
    """An HNSW graph over `vectors` that uses inner-product similarity."""

    def __init__(self, vectors: np.ndarray, degree: int) -> None:
        self._vectors = vectors / np.abs(vectors).max()
        self._degree = degree
        sizes = [len(vectors)]
        while sizes[-1] > degree:
            sizes.append(sizes[-1] // degree)
        widths = [2 * degree] + [degree] * (len(sizes) - 1)
        self._layers = [np.full(shape, -1, np.int32) for shape in zip(sizes, widths)]

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam_width: int
    ) -> SmallWorldGraph:
        """Build the graph, inserting batches that are small relative to its current size."""
        graph, n_inserted = cls(vectors, degree), 1
        while n_inserted < len(vectors):
            stop = min(
                len(vectors),
                n_inserted + min(_BATCH_SIZE, max(degree, n_inserted // 4)),
            )
            graph._insert(np.arange(n_inserted, stop), beam_width)
            n_inserted = stop
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, degree: int, neighbours: np.ndarray
    ) -> SmallWorldGraph:
        """Rebuild a graph from the values returned by `flat_neighbours`."""
        graph = cls(vectors, degree)
        for layer, indices in zip(graph._layers, graph._flat_places()[1]):
            layer[:] = neighbours[indices]
        return graph

    def flat_neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Flatten each node's adjacency lists, bottom layer first, into offsets and values."""
        offsets, layer_indices = self._flat_places()
        neighbours = np.empty(offsets[-1], np.int32)
        for layer, indices in zip(self._layers, layer_indices):
            neighbours[indices] = layer
        return offsets, neighbours

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the top `beam_width` nodes found per query, nearest first and padded with -1."""
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        nearest = np.zeros((len(queries), 1), np.int32)
        for layer in self._layers[:0:-1]:
            nearest, _ = self._search_layer(layer, scaled, nearest, self._degree)
        return self._search_layer(self._layers[0], scaled, nearest, beam_width)[0]

    def _insert(self, nodes: np.ndarray, beam_width: int) -> None:
        vectors = self._vectors[nodes]
        nearest = np.zeros((len(nodes), 1), np.int32)
        for layer in reversed(self._layers):
            new_nodes = nodes[nodes < len(layer)]
            nearest, scores = self._search_layer(
                layer, vectors, nearest, beam_width if len(new_nodes) else self._degree
            )
            if count := len(new_nodes):
                # Score the batch against itself, since its nodes are not in the graph yet.
                batch_scores = vectors[:count] @ vectors[:count].T
                np.fill_diagonal(batch_scores, -np.inf)
                candidates = np.hstack(
                    [nearest[:count], np.tile(new_nodes, (count, 1))]
                )
                candidates, scores = _top_k(
                    candidates, np.hstack([scores[:count], batch_scores]), beam_width
                )
                layer[new_nodes] = self._select(
                    new_nodes, candidates, scores, layer.shape[1]
                )
                self._link_back(layer, new_nodes)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search, expanding each query's best unexpanded node until none remain."""
        active = np.arange(len(queries))
        # Each query has a slice of `visited`, preceded by a pre-visited slot for the -1 padding.
        offsets = 1 + active[:, None] * (len(layer) + 1)
        visited = np.zeros(len(queries) * (len(layer) + 1), bool)
        visited[offsets - 1] = visited[offsets + entry_points] = True
        # Beam entries are encoded as `2 * node + is_expanded`, so -1 still means padding.
        beam, scores = _top_k(
            2 * entry_points,
            self._scores(queries, entry_points, entry_points >= 0),
            beam_width,
        )
        while True:
            next_idx = (beam[active] & 1).argmin(axis=1)
            has_unexpanded = beam[active, next_idx] & 1 == 0
            active = active[has_unexpanded]
            next_idx = next_idx[has_unexpanded]
            if not len(active):
                return beam >> 1, scores
            beam[active, next_idx] += 1
            neighbours = layer[beam[active, next_idx] >> 1]
            indices = offsets[active] + neighbours
            neighbour_scores = self._scores(
                queries[active], neighbours, ~visited.take(indices)
            )
            visited[indices] = True
            improves_beam = neighbour_scores.max(axis=1) > scores[active, -1]
            to_update = active[improves_beam]
            beam[to_update], scores[to_update] = _top_k(
                np.hstack([beam[to_update], 2 * neighbours[improves_beam]]),
                np.hstack([scores[to_update], neighbour_scores[improves_beam]]),
                beam_width,
            )

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray) -> None:
        """Add reverse edges from each new node's top neighbours and prune their adjacency lists."""
        targets = layer[nodes, : self._degree].ravel()
        sources = np.repeat(nodes, self._degree)
        is_new_edge = (targets >= 0) & ~(layer[targets] == sources[:, None]).any(axis=1)
        order = np.argsort(targets[is_new_edge], kind="stable")
        targets = targets[is_new_edge][order]
        sources = sources[is_new_edge][order]
        runs = run_offsets(targets)
        unique_targets = targets[runs[:-1]]
        sizes = np.diff(runs)
        incoming = np.full((len(unique_targets), sizes.max(initial=0)), -1, np.int32)
        incoming[np.arange(incoming.shape[1]) < sizes[:, None]] = sources
        # Batch targets with similar candidate counts to minimize work wasted on padding.
        by_size = np.argsort(sizes, kind="stable")
        for batch in np.split(
            by_size, np.arange(_BATCH_SIZE, len(by_size), _BATCH_SIZE)
        ):
            batch_nodes = unique_targets[batch]
            candidates = np.hstack(
                [layer[batch_nodes], incoming[batch, : sizes[batch].max(initial=0)]]
            )
            scores = self._scores(
                self._vectors[batch_nodes], candidates, candidates >= 0
            )
            width = min(candidates.shape[1], 2 * layer.shape[1])
            layer[batch_nodes] = self._select(
                batch_nodes, *_top_k(candidates, scores, width), layer.shape[1]
            )

    def _select(
        self,
        nodes: np.ndarray,
        candidates: np.ndarray,
        scores: np.ndarray,
        max_neighbours: int,
    ) -> np.ndarray:
        """Select neighbours with the HNSW diversity heuristic.

        Candidates must be sorted nearest first. A candidate is pruned if it is closer in angle to
        an already selected neighbour than to the node. Pruned candidates fill any remaining slots.
        """
        unit_vectors = self._directions.take(candidates, axis=0)
        node_cosines = unit_vectors @ self._directions[nodes][:, :, None]
        dominates = unit_vectors @ unit_vectors.transpose(
            0, 2, 1
        ) > node_cosines.transpose(0, 2, 1)
        is_pruned = np.isneginf(scores)
        for i in range(candidates.shape[1] - 1):
            is_selected = ~is_pruned[:, i, None]
            is_pruned[:, i + 1 :] |= is_selected & dominates[:, i, i + 1 :]
        priority = np.where(np.isneginf(scores), -np.inf, -1.0 * is_pruned)
        return _top_k(candidates, priority, max_neighbours)[0]

    @cached_property
    def _directions(self) -> np.ndarray:
        norms = np.linalg.norm(self._vectors, axis=1, keepdims=True)
        return self._vectors / np.maximum(norms, np.finfo(float).tiny)

    def _scores(
        self, queries: np.ndarray, nodes: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Compute inner products in blocks that fit the CPU cache; -inf where `mask` is false."""
        nodes, products = nodes * mask, np.empty((*nodes.shape, 1))
        for start in range(0, len(nodes), _CACHE_BLOCK_SIZE):
            block = slice(start, start + _CACHE_BLOCK_SIZE)
            products[block] = (
                self._vectors.take(nodes[block], axis=0) @ queries[block, :, None]
            )
        return np.where(mask, products[:, :, 0], -np.inf)

    def _flat_places(self) -> tuple[np.ndarray, list[np.ndarray]]:
        widths = np.zeros(len(self._vectors) + 1, np.int64)
        for layer in self._layers:
            widths[1 : len(layer) + 1] += layer.shape[1]
        offsets = np.cumsum(widths)
        indices = []
        layer_offset = 0
        for layer in self._layers:
            indices.append(
                offsets[: len(layer), None] + layer_offset + np.arange(layer.shape[1])
            )
            layer_offset += layer.shape[1]
        return offsets, indices


def _top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top `k` nodes and scores, best first, padded with -1 and -inf."""
    if (pad_width := k - nodes.shape[1]) > 0:
        nodes = np.pad(nodes, ((0, 0), (0, pad_width)))
        scores = np.pad(scores, ((0, 0), (0, pad_width)), constant_values=-np.inf)
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    order += np.arange(len(order))[:, None] * scores.shape[1]
    scores = scores.take(order)
    return np.where(np.isneginf(scores), -1, nodes.take(order)), scores
