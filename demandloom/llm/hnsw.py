"""Hierarchical navigable small-world (HNSW) graphs (Malkov and Yashunin, 2018) with batched insertion and search."""

from dataclasses import dataclass

import numpy as np

# Number of vectors inserted or searched per vectorized batch.
BATCH_ROWS = 512


@dataclass(frozen=True)
class Graph:
    """An HNSW index over float32 unit ``vectors``, which must be in random order.

    ``layers[0]`` has an adjacency list, padded with -1, for every vector. Each higher layer covers a prefix of the
    layer below, which is a random sample because the vectors are shuffled. Vector 0 is the search entry point.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> "Graph":
        """Build the graph. Each node links to ``degree / 2`` of its ``beam_width`` nearest, keeping up to ``degree``."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(layer_sizes[-1] // max(2, degree // 2))
        graph = cls(
            vectors, [np.full((size, degree), -1, np.int32) for size in layer_sizes]
        )
        num_inserted = 1
        while num_inserted < len(vectors):
            stop = min(len(vectors), 2 * num_inserted, num_inserted + BATCH_ROWS)
            graph._insert(np.arange(num_inserted, stop), beam_width)
            num_inserted = stop
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit query's ``beam_width`` approximate nearest neighbours and their cosines, nearest first."""
        entry_points = np.zeros(len(queries), np.int32)
        for layer in reversed(self.layers[1:]):
            entry_points = self._walk(layer, queries, entry_points, 1)[0][:, 0]
        return self._walk(self.layers[0], queries, entry_points, beam_width)

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = np.matmul(self.vectors.take(nodes, axis=0), queries[:, :, None])[
            :, :, 0
        ]
        return np.where(nodes >= 0, dot_products, -np.inf)

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search in one layer, expanding each query's nearest open node until none remain in its beam."""
        nodes = np.full((len(queries), beam_width), -1, np.int32)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        nodes[:, 0], cosines[:, :1] = entry_points, self._cosines(
            queries, entry_points[:, None]
        )
        is_open = nodes >= 0
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[np.arange(len(queries)), entry_points] = True
        while len(active := np.flatnonzero(is_open.any(axis=1))):
            slots = is_open[active].argmax(axis=1)
            is_open[active, slots] = False
            neighbours = layer[nodes[active, slots]]
            neighbours[visited[active[:, None], neighbours]] = -1
            visited[active[:, None], neighbours] = True
            cosines[active], nodes[active], is_open[active] = _top_k_by_cosine(
                beam_width,
                np.hstack(
                    [cosines[active], self._cosines(queries[active], neighbours)]
                ),
                np.hstack([nodes[active], neighbours]),
                np.hstack([is_open[active], neighbours >= 0]),
            )
        return nodes, cosines

    def _insert(self, batch: np.ndarray, beam_width: int) -> None:
        """Insert new nodes into every layer they belong to. Nodes within the batch are compared by brute force."""
        entry_points = np.zeros(len(batch), np.int32)
        for layer in reversed(self.layers):
            if len(new_nodes := batch[batch < len(layer)]):
                new_vectors = self.vectors[new_nodes]
                graph_candidates, cosines = self._walk(
                    layer, new_vectors, entry_points[: len(new_nodes)], beam_width
                )
                batch_cosines = new_vectors @ new_vectors.T
                np.fill_diagonal(batch_cosines, -np.inf)
                batch_candidates = np.where(np.isfinite(batch_cosines), new_nodes, -1)
                nearest = _top_k_by_cosine(
                    beam_width,
                    np.hstack([cosines, batch_cosines]),
                    np.hstack([graph_candidates, batch_candidates]),
                )
                neighbours = self._diverse(*nearest, layer.shape[1] // 2)
            if layer is not self.layers[0]:
                entry_points = self._walk(layer, self.vectors[batch], entry_points, 1)[
                    0
                ][:, 0]
            if len(new_nodes):
                layer[new_nodes, : neighbours.shape[1]] = neighbours
                self._link_back(layer, new_nodes)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse links to the new nodes and prune the affected adjacency lists to the maximum degree."""
        degree = layer.shape[1]
        rows, slots = np.nonzero(layer[new_nodes] >= 0)
        sources = new_nodes[rows]
        targets = layer[new_nodes[rows], slots]
        missing_reverse = np.flatnonzero(
            (layer[targets] != sources[:, None]).all(axis=1)
        )
        order = missing_reverse[
            np.lexsort((slots[missing_reverse], targets[missing_reverse]))
        ]
        nodes, group_starts, group_idx = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        rank = np.arange(len(order)) - group_starts[group_idx]
        reverse_links = np.full((len(nodes), degree), -1, np.int32)
        reverse_links[group_idx[rank < degree], rank[rank < degree]] = sources[order][
            rank < degree
        ]
        for start in range(0, len(nodes), BATCH_ROWS):
            batch = nodes[start : start + BATCH_ROWS]
            candidates = np.hstack(
                [layer[batch], reverse_links[start : start + BATCH_ROWS]]
            )
            max_candidates = (candidates >= 0).sum(axis=1).max()
            neighbours = self._diverse(
                *_top_k_by_cosine(
                    max_candidates,
                    self._cosines(self.vectors[batch], candidates),
                    candidates,
                ),
                degree,
            )
            layer[batch, : neighbours.shape[1]] = neighbours

    def _diverse(
        self, cosines: np.ndarray, candidates: np.ndarray, k: int
    ) -> np.ndarray:
        """Select ``k`` candidates, nearest first, preferring those closer to the node than to any already selected."""
        vectors = self.vectors.take(candidates, axis=0)
        pairwise_cosines = vectors @ vectors.transpose(0, 2, 1)
        is_preferred = candidates >= 0
        for slot in range(candidates.shape[1]):
            is_dominated = (
                pairwise_cosines[:, slot, slot + 1 :] > cosines[:, slot + 1 :]
            )
            is_preferred[:, slot + 1 :] &= ~(is_dominated & is_preferred[:, slot, None])
        return np.take_along_axis(
            candidates, np.argsort(~is_preferred, axis=1, kind="stable")[:, :k], axis=1
        )


def _top_k_by_cosine(
    k: int, cosines: np.ndarray, *arrays: np.ndarray
) -> list[np.ndarray]:
    """Return each row's top ``k`` cosines in descending order, and the corresponding elements of ``arrays``."""
    flat_idx = (
        np.argsort(-cosines, axis=1)[:, :k]
        + cosines.shape[1] * np.arange(len(cosines))[:, None]
    )
    return [values.take(flat_idx) for values in (cosines, *arrays)]
