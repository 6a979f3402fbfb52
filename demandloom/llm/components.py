"""Connected components for graphs of any size, using edge contraction within tasks and pointer jumping across them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, count

from demandloom.llm.batches import flatten_lists
from demandloom.llm.salting import join_salted, compute_salt
from demandloom.runtime import materialize_and_count

_MAX_PENDING_EDGES = 2**20


class StarForest:
    """Incrementally contracts edges so that each node points to the smallest node in its component."""

    def __init__(self) -> None:
        self._parts = [np.empty((2, 0), np.int64)]
        self._pending = 0

    def add(self, nodes: np.ndarray, neighbors: np.ndarray) -> None:
        """Add an edge between each node and the corresponding neighbor."""
        self._parts.append(np.stack([nodes, neighbors]))
        self._pending += len(nodes)
        if self._pending > max(_MAX_PENDING_EDGES, self._parts[0].shape[1]):
            self.links()

    def links(self) -> np.ndarray:
        """Contract pending edges and return two rows: the non-root nodes and the smallest node connected to each."""
        nodes, edges = np.unique(
            np.concatenate(self._parts, axis=1), return_inverse=True
        )
        edges = edges.reshape(2, -1)
        roots = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(roots, next_roots := roots[roots]):
                roots = next_roots
            edges = roots[edges]
            edges = edges[:, edges[0] != edges[1]]
        non_root = roots != np.arange(len(nodes))
        self._parts, self._pending = [
            np.stack([nodes[non_root], nodes[roots[non_root]]])
        ], 0
        return self._parts[0]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges_df`` has a long ``node`` and an array of its ``partners``; a node may span several rows. Each task emits at
    most one edge per node, so the task count bounds a node's edges regardless of component size or density.
    """
    forest_df, _ = materialize_and_count(
        _contract_edges(edges_df.select("node", "partners"))
    )
    while True:
        unresolved_df, n_unresolved = materialize_and_count(
            _find_unresolved_nodes(forest_df)
        )
        if not n_unresolved:
            return forest_df
        joined_df = join_salted(forest_df, unresolved_df, ["root"], "node", "left")
        shortcuts_df = joined_df.select(
            "node", array(coalesce("next_root", "root")).alias("partners")
        )
        forest_df, _ = materialize_and_count(
            _contract_edges(shortcuts_df.repartition("node"))
        )


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        forest = StarForest()
        for batch in batches:
            neighbors, offsets = flatten_lists(batch["partners"])
            forest.add(np.repeat(batch["node"].to_numpy(), np.diff(offsets)), neighbors)
        yield pa.record_batch(list(forest.links()), names=["node", "root"])

    return edges_df.mapInArrow(contract_partition, "node long, root long")


def _find_unresolved_nodes(forest_df: DataFrame) -> DataFrame:
    """Return the nodes that have multiple roots, or both have a root and are one, each with its smallest root."""
    members_df = forest_df.select(
        col("node").alias("root"), col("root").alias("next_root")
    )
    roots_df = forest_df.select("root", compute_salt("node").alias("salt"))
    grouped = members_df.unionByName(roots_df, allowMissingColumns=True).groupBy("root")
    nodes_df = grouped.agg(
        F.min("next_root").alias("next_root"),
        count("next_root").alias("roots"),
        collect_set("salt").alias("salts"),
    )
    return nodes_df.filter("roots > 1 OR roots = 1 AND size(salts) > 0").drop("roots")
