"""A hierarchical navigable small-world (HNSW) graph for maximum inner product search, stored in flat arrays.

Based on Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using Hierarchical
Navigable Small World graphs", 2018. Searches and inserts are batched so that they can be vectorized with
NumPy. Nodes must be in random order, which lets each layer be a prefix of the layer below, with node 0 as
the entry point.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lakeward.llm.arrays import offsets_to_row_indices, run_offsets

NO_NODE = -1
_INSERT_BATCH_SIZE = 256


def _top_k_nodes(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1)[:, :k]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index. ``layers[l][n]`` is the adjacency list of node n in layer l, padded with ``NO_NODE``."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @staticmethod
    def unlinked(vectors: np.ndarray, links: int) -> HnswGraph:
        """Allocate a graph with no edges.

        The bottom layer allows ``2 * links`` neighbours per node. Each higher layer holds ``1 / links`` of the
        nodes in the layer below.
        """
        layers = [np.full((len(vectors), 2 * links), NO_NODE, np.int32)]
        while len(layers[-1]) >= 2 * links:
            layers.append(np.full((len(layers[-1]) // links, links), NO_NODE, np.int32))
        return HnswGraph((vectors / np.abs(vectors).max()).astype(np.float32), layers)

    @staticmethod
    def build(vectors: np.ndarray, links: int, beam: int) -> HnswGraph:
        graph, start = HnswGraph.unlinked(vectors, links), 1
        while start < len(vectors):
            # End batches at layer boundaries so that all nodes in a batch belong to the same layers.
            end = min(
                2 * start,
                start + _INSERT_BATCH_SIZE,
                *(len(layer) for layer in graph.layers if len(layer) > start),
            )
            graph._insert(np.arange(start, end), links, beam)
            start = end
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Search the layers top-down and return the best ``beam`` nodes found for each query, unsorted."""
        scaled = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        results = []
        for batch in np.split(
            scaled, range(_INSERT_BATCH_SIZE, len(scaled), _INSERT_BATCH_SIZE)
        ):
            nodes = np.zeros((len(batch), 1), np.int32)
            for layer in reversed(self.layers):
                nodes, _ = self._explore(
                    layer,
                    batch,
                    nodes,
                    beam if layer is self.layers[0] else min(beam, 4),
                )
            results.append(nodes)
        return np.concatenate(results)

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = np.matmul(self.vectors.take(nodes, axis=0), queries[:, :, None])[
            :, :, 0
        ]
        scores[nodes == NO_NODE] = -np.inf
        return scores

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first search in one layer until the top ``beam`` nodes have all been expanded."""
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        nodes[:, : entry_points.shape[1]] = entry_points
        scores = self._scores(queries, nodes)
        is_open = nodes != NO_NODE
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        np.put_along_axis(visited, nodes, True, 1)

        while len(active := np.flatnonzero(is_open.any(axis=1))):
            priority = np.where(is_open[active], scores[active], -np.inf)
            discovered = []
            # Expand several nodes per step to amortize the cost of merging their neighbours into the beam.
            for _ in range(1 + beam // 32):
                best = priority.argmax(axis=1)
                priority[np.arange(len(active)), best] = -np.inf
                neighbours = np.where(
                    is_open[active, best, None], layer[nodes[active, best]], NO_NODE
                )
                is_open[active, best] = False
                discovered.append(
                    np.where(visited[active[:, None], neighbours], NO_NODE, neighbours)
                )
                visited[active[:, None], neighbours] = True
            new_nodes = np.hstack(discovered)
            pool, pool_open = np.hstack([nodes[active], new_nodes]), np.hstack(
                [is_open[active], new_nodes != NO_NODE]
            )
            pool_scores = np.hstack(
                [scores[active], self._scores(queries[active], new_nodes)]
            )
            top_idx = np.argpartition(-pool_scores, beam - 1, axis=1)[:, :beam]
            top_idx += pool.shape[1] * np.arange(len(pool))[:, None]
            nodes[active], scores[active], is_open[active] = (
                arr.take(top_idx) for arr in (pool, pool_scores, pool_open)
            )
        return nodes, scores

    def _diverse(self, nodes: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """Select ``k`` neighbours with the HNSW diversity heuristic.

        Prefer candidates closer to the node than to any already selected neighbour, then backfill with the rest.
        """
        nodes, scores = _top_k_nodes(nodes, scores, nodes.shape[1])
        vectors = self.vectors.take(nodes, axis=0)
        dominates = (
            np.matmul(vectors, vectors.transpose(0, 2, 1).copy()) > scores[:, None, :]
        )
        is_pruned = nodes == NO_NODE
        for i in range(nodes.shape[1] - 1):
            is_pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~is_pruned[:, i, None]
        return np.take_along_axis(
            nodes, np.argsort(is_pruned, axis=1, kind="stable")[:, :k], 1
        )

    def _insert(self, new_nodes: np.ndarray, links: int, beam: int) -> None:
        vectors = self.vectors[new_nodes]
        nodes = np.zeros((len(new_nodes), 1), np.int32)
        # This batch isn't in the graph yet, so add each node's predecessors in the batch as candidates directly.
        predecessors = np.where(new_nodes < new_nodes[:, None], new_nodes, NO_NODE)
        predecessor_scores = np.where(
            predecessors == NO_NODE, -np.inf, vectors @ vectors.T
        )
        for layer in reversed(self.layers):
            in_layer = new_nodes[0] < len(layer)
            nodes, scores = self._explore(
                layer, vectors, nodes, beam if in_layer else 1
            )
            if in_layer:
                candidates = _top_k_nodes(
                    np.hstack([nodes, predecessors]),
                    np.hstack([scores, predecessor_scores]),
                    beam,
                )
                layer[new_nodes, :links] = self._diverse(*candidates, links)
                self._link_back(layer, new_nodes, links)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray, links: int) -> None:
        """Add reverse edges to the new nodes, pruning any adjacency list that overflows."""
        targets = layer[new_nodes, :links].ravel()
        sources = np.repeat(new_nodes, links)
        order = np.flatnonzero(targets != NO_NODE)
        order = order[np.argsort(targets[order], kind="stable")]
        offsets = run_offsets(targets[order])
        edge_rank = np.arange(len(order)) - offsets[offsets_to_row_indices(offsets)]
        for start in range(0, edge_rank.max() + 1, links):
            batch_idx = np.flatnonzero(
                (edge_rank >= start) & (edge_rank < start + links)
            )
            batch_targets, row_idx = np.unique(
                targets[order[batch_idx]], return_inverse=True
            )
            incoming = np.full(
                (len(batch_targets), edge_rank[batch_idx].max() - start + 1),
                NO_NODE,
                np.int32,
            )
            incoming[row_idx, edge_rank[batch_idx] - start] = sources[order[batch_idx]]
            pool = -np.sort(-np.hstack([layer[batch_targets], incoming]), axis=1)
            overflows = pool[:, layer.shape[1]] != NO_NODE
            layer[batch_targets] = pool[:, : layer.shape[1]]
            scores = self._scores(
                self.vectors[batch_targets[overflows]], pool[overflows]
            )
            layer[batch_targets[overflows]] = self._diverse(
                pool[overflows], scores, layer.shape[1]
            )
