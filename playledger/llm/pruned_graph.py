"""Per-shard nearest-neighbour search graph, based on Subramanya et al., "DiskANN" (2019).

Points are inserted in batches. The nodes expanded by a greedy search for each point become its
candidate neighbours, and pruning drops those occluded by an already selected neighbour. Vectors
have unit length, and the metric is cosine distance, which is half the squared Euclidean distance.

All steps are vectorized. Each beam entry packs a distance, a node id and an "expanded" flag into
one integer, so a plain sort orders the beam.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_NODE = -1

_BATCH = 256
_ENTRY_POINTS = 16
_EXPANSIONS_PER_STEP = 4
_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class PrunedGraph:
    """Unit `vectors`, their outgoing `edges` padded with `NO_NODE`, and the search entry points."""

    vectors: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, width: int, relaxation: float
    ) -> PrunedGraph:
        """Build the graph in a seeded random order. Every node is reachable from an entry point."""
        order = np.random.default_rng(0).permutation(len(vectors))
        shuffled = cls._insert_all(vectors[order], degree, width, relaxation)
        edges = np.append(order, NO_NODE).astype(np.int32)[shuffled.edges]
        return cls(vectors, edges[np.argsort(order)], order[shuffled.entries])

    @classmethod
    def _insert_all(
        cls, vectors: np.ndarray, degree: int, width: int, relaxation: float
    ) -> PrunedGraph:
        # Over-allocate the adjacency lists so that most reverse edges need no immediate pruning.
        edges = np.full((len(vectors), degree + degree // 2), NO_NODE, np.int32)
        n_inserted = 1
        while n_inserted < len(vectors):
            graph = cls(vectors, edges, np.arange(min(n_inserted, _ENTRY_POINTS)))
            batch = np.arange(
                n_inserted,
                min(len(vectors), n_inserted + min(n_inserted // 4 + 1, _BATCH)),
            )
            neighbours = graph.prune(
                batch, graph.search(vectors[batch], width), degree, relaxation
            )
            edges[batch, :degree] = neighbours
            graph._link_back(batch, neighbours, degree, relaxation)
            n_inserted += len(batch)

        graph = cls(vectors, edges, np.arange(min(len(vectors), _ENTRY_POINTS)))
        overflow = np.flatnonzero((edges[:, degree:] != NO_NODE).any(axis=1))
        edges[overflow, :degree] = graph.prune(
            overflow, edges[overflow], degree, relaxation
        )
        edges = edges[:, :degree].copy()
        return cls(vectors, edges, _extend_entry_points(edges, graph.entries))

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Run a beam search per query and return the expanded nodes, sorted by distance and id."""
        rows = np.arange(len(queries))[:, None]
        visited = np.zeros((len(queries), len(self.vectors) + 1), bool)
        visited[:, NO_NODE] = visited[:, self.entries] = True
        beam = np.full((len(queries), max(width, _EXPANSIONS_PER_STEP)), _EMPTY_SLOT)
        new_entries = _pack_entries(
            1 - queries @ self.vectors[self.entries].T, self.entries
        )
        expanded = []
        while True:
            beam = np.sort(np.hstack([beam, new_entries]))[:, : beam.shape[1]]
            slots = np.argsort((beam & 1).astype(bool), kind="stable")[
                :, :_EXPANSIONS_PER_STEP
            ]
            selected = np.where(beam[rows, slots] & 1, _EMPTY_SLOT, beam[rows, slots])
            if (selected == _EMPTY_SLOT).all():
                return _unpack_nodes(np.sort(np.hstack(expanded)))
            beam[rows, slots] |= 1
            expanded.append(selected)
            new_entries = np.hstack(
                [
                    self._expand(queries, nodes, visited)
                    for nodes in _unpack_nodes(selected).T
                ]
            )

    def nearest(
        self, queries: np.ndarray, k: int, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's `k` approximate nearest neighbours as (query indices, node ids)."""
        pairs = []
        for start in range(0, len(queries), _BATCH):
            neighbours = self.search(queries[start : start + _BATCH], max(width, k))[
                :, :k
            ]
            query_idx, rank = np.nonzero(neighbours != NO_NODE)
            pairs.append([start + query_idx, neighbours[query_idx, rank]])
        return tuple(np.hstack(pairs))

    def prune(
        self,
        nodes: np.ndarray,
        all_candidates: np.ndarray,
        degree: int,
        relaxation: float,
    ) -> np.ndarray:
        """Select up to `degree` neighbours from each node's candidates, nearest first.

        A candidate is occluded if it is closer to a selected neighbour than to the node.
        Unoccluded candidates take priority, which preserves long edges between clusters. Remaining
        slots go to candidates occluded by a factor of less than `relaxation`.
        """
        selected = np.full((len(nodes), degree), NO_NODE, np.int32)
        for start in range(0, len(nodes), _BATCH):
            batch = slice(start, start + _BATCH)
            candidates = all_candidates[batch]
            points = self.vectors[all_candidates[batch]]
            rows = np.arange(len(candidates))
            node_dist = np.maximum(
                1 - np.einsum("ncd,nd->nc", points, self.vectors[nodes[batch]]), 0
            )
            pairwise_dist = np.maximum(1 - points @ points.transpose(0, 2, 1), 1e-7)
            occlusion = np.where(candidates == NO_NODE, np.inf, 0).astype(np.float32)
            for slot in range(degree):
                allowed = occlusion < relaxation**2
                unoccluded = allowed & (occlusion < 1)
                eligible = np.where(
                    unoccluded.any(axis=1, keepdims=True), unoccluded, allowed
                )
                best = np.where(eligible, node_dist, np.inf).argmin(axis=1)
                selected[batch, slot] = np.where(
                    eligible[rows, best], candidates[rows, best], NO_NODE
                )
                occlusion = np.maximum(occlusion, node_dist / pairwise_dist[rows, best])
                occlusion[rows, best] = np.inf
        return selected

    def _expand(
        self, queries: np.ndarray, nodes: np.ndarray, visited: np.ndarray
    ) -> np.ndarray:
        """Visit the unvisited neighbours of one node per query and return their beam entries."""
        neighbours = np.where(nodes[:, None] == NO_NODE, NO_NODE, self.edges[nodes])
        unvisited = ~np.take_along_axis(visited, neighbours, axis=1)
        query_idx = np.nonzero(unvisited)[0]
        new_nodes = neighbours[unvisited]
        visited[query_idx, new_nodes] = True
        cosines = np.einsum(
            "nd,nd->n", self.vectors.take(new_nodes, 0), queries.take(query_idx, 0)
        )
        new_entries = np.full(neighbours.shape, _EMPTY_SLOT)
        new_entries[unvisited] = _pack_entries(1 - cosines, new_nodes)
        return new_entries

    def _link_back(
        self, batch: np.ndarray, neighbours: np.ndarray, degree: int, relaxation: float
    ) -> None:
        """Add reverse edges from `neighbours` to `batch`, pruning adjacency lists that overflow."""
        row, slot = np.nonzero(neighbours != NO_NODE)
        order = np.argsort(neighbours[row, slot], kind="stable")
        src = neighbours[row, slot][order]
        dst = batch[row][order]
        nodes, starts, counts = np.unique(src, return_index=True, return_counts=True)
        node_idx = np.searchsorted(nodes, src)
        offset = np.arange(len(src)) - starts.repeat(counts)

        capacity = self.edges.shape[1]
        out_degree = (self.edges[nodes] != NO_NODE).sum(axis=1)
        padded = np.pad(
            self.edges[nodes], [(0, 0), (0, counts.max())], constant_values=NO_NODE
        )
        padded[node_idx, out_degree[node_idx] + offset] = dst
        overflow = out_degree + counts > capacity
        padded[overflow, :degree] = self.prune(
            nodes[overflow], padded[overflow], degree, relaxation
        )
        padded[overflow, degree:] = NO_NODE
        self.edges[nodes] = padded[:, :capacity]


def _pack_entries(distances: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack beam entries as sortable integers. Non-negative floats sort like their bit patterns."""
    bits = np.abs(distances, dtype=np.float32).view(np.int32)
    return bits.astype(np.int64) << 32 | nodes << 1


def _unpack_nodes(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == _EMPTY_SLOT, NO_NODE, (entries & 0xFFFFFFFF) >> 1)


def _extend_entry_points(edges: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    """Add an entry point for each part of the graph that pruning has made unreachable."""
    visited = np.zeros(len(edges) + 1, bool)
    visited[NO_NODE] = True
    frontier = entry_points
    while len(frontier):
        visited[frontier] = True
        neighbours = np.unique(edges[frontier])
        frontier = neighbours[~visited[neighbours]]
        if not len(frontier):
            frontier = np.flatnonzero(~visited)[:1]
            entry_points = np.append(entry_points, frontier)
    return entry_points
