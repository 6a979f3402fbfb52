"""Tree ensembles, stored as flat arrays."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from demandloom.kernels.boosting import TreeNode

# At this many examples per split, comparing whole binned columns is cheaper than a lookup per example.
_EXAMPLES_PER_SPLIT = 256


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each tree uses a bootstrap sample and all features, and grows to its limits."""

    tree_cnt: int = 100
    max_depth: int | None = None
    min_leaf_rows: int = 5
    bins: int = 64
    seed: int = 42


class TreeStructure(NamedTuple):
    """Tree topology. Split ``i`` routes node ``parents[i]`` to ``2i + 1``, or to ``2i + 2`` above the threshold."""

    parents: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray

    @property
    def size(self) -> int:
        """The number of nodes."""
        return 2 * len(self.parents) + 1

    def splits(self) -> Iterator[tuple[int, int, int, float]]:
        """Iterate over the left child, parent, feature and threshold of each split, from the root down."""
        return zip(range(1, self.size, 2), *(values.tolist() for values in self))

    def steps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the left child, feature and threshold of each node. Leaves point to themselves."""
        left_children = np.arange(self.size)
        features = np.zeros(self.size, np.intp)
        thresholds = np.full(self.size, np.inf, np.float32)
        left_children[self.parents] = np.arange(1, self.size, 2)
        features[self.parents], thresholds[self.parents] = (
            self.features,
            self.thresholds,
        )
        return left_children, features, thresholds

    def leaves(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf index of each example in a (features, examples) matrix."""
        is_large_batch = columns.shape[1] >= _EXAMPLES_PER_SPLIT * len(self.parents)
        if (
            is_large_batch
            and self.size <= 2**8
            and columns.dtype.kind == "u"
            and columns.flags.c_contiguous
        ):
            return self._leaves_by_split(columns)
        return self._leaves_by_level(columns)

    def _leaves_by_split(self, columns: np.ndarray) -> np.ndarray:
        nodes = np.zeros(columns.shape[1], np.uint8)
        for left, parent, feature, threshold in self.splits():
            nodes += (nodes == parent).view(np.uint8) * (
                (columns[feature] > threshold).view(np.uint8) + (left - parent)
            )
        return nodes.astype(np.intp)

    def _leaves_by_level(self, columns: np.ndarray) -> np.ndarray:
        columns = columns if columns.flags.forc else np.ascontiguousarray(columns)
        values, (feature_stride, example_stride) = (
            columns.ravel("K"),
            np.array(columns.strides) // columns.itemsize,
        )
        (left_children, features, thresholds), nodes = self.steps(), np.zeros(
            columns.shape[1], np.intp
        )
        feature_offsets = features * feature_stride
        example_offsets = np.arange(len(nodes)) * example_stride
        while ((children := left_children.take(nodes)) != nodes).any():
            nodes = children + (
                values.take(feature_offsets.take(nodes) + example_offsets)
                > thresholds.take(nodes)
            )
        return nodes


class FittedTree(NamedTuple):
    """A tree with its leaf values and the training row count of each leaf."""

    tree: TreeStructure
    values: np.ndarray
    row_cnts: np.ndarray

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Return the tree's contribution for each example in a (features, examples) matrix."""
        return self.values.take(self.tree.leaves(columns))


@dataclass(frozen=True)
class Ensemble:
    """An additive model: ``base`` plus one leaf value per tree. ``row_cnts`` counts the training rows per leaf."""

    base: float
    trees: list[TreeStructure] = field(default_factory=list)
    values: list[np.ndarray] = field(default_factory=list)
    row_cnts: list[np.ndarray] = field(default_factory=list)

    def add(
        self, tree: TreeStructure, values: np.ndarray, row_cnts: np.ndarray
    ) -> None:
        """Append a tree."""
        self.trees.append(tree)
        self.values.append(values)
        self.row_cnts.append(row_cnts)

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Return the forecast for each example in a (features, examples) matrix."""
        forecasts = np.full(columns.shape[1], self.base)
        for tree, values in zip(self.trees, self.values):
            forecasts += values.take(tree.leaves(columns))
        return forecasts

    def nodes(self) -> Iterator[TreeNode]:
        """Yield every node of the model. Tree 0 is a single leaf that holds ``base``."""
        yield TreeNode(0, 0, self.base, 1)
        for tree_no, (tree, values, row_cnts) in enumerate(
            zip(self.trees, self.values, self.row_cnts), start=1
        ):
            nodes = [
                TreeNode(tree_no, i, *leaf)
                for i, leaf in enumerate(zip(values.tolist(), row_cnts.tolist()))
            ]
            for left, parent, feature, threshold in reversed(list(tree.splits())):
                row_cnt = nodes[left].row_cnt + nodes[left + 1].row_cnt
                nodes[parent] = TreeNode(
                    tree_no, parent, 0.0, row_cnt, left, left + 1, feature, threshold
                )
            yield from nodes

    def members(self) -> list[FittedTree]:
        """Return each tree with its leaf values and row counts."""
        return list(map(FittedTree, self.trees, self.values, self.row_cnts))

    def flattened(self) -> tuple:
        """Flatten the model into five arrays for :func:`restore`. Pickling five arrays per tree is much slower."""
        parts = (*zip(*self.trees), self.values, self.row_cnts) if self.trees else ()
        return self.base, [
            (np.concatenate(arrays), list(map(len, arrays))) for arrays in parts
        ]

    def __reduce__(self) -> tuple:
        return restore, self.flattened()


def restore(base: float, parts: Sequence[tuple[np.ndarray, list[int]]]) -> Ensemble:
    """Rebuild a model from the output of :meth:`Ensemble.flattened`."""
    if not parts:
        return Ensemble(base)
    *tree_fields, values, row_cnts = (
        [flat[start:stop] for start, stop in pairwise(accumulate(sizes, initial=0))]
        for flat, sizes in parts
    )
    return Ensemble(base, list(map(TreeStructure, *tree_fields)), values, row_cnts)


def unbin_thresholds(model: Ensemble, edges: Sequence[np.ndarray]) -> Ensemble:
    """Convert a model's thresholds from bin indices to raw feature values, using the bin ``edges``."""
    thresholds = _round_down_to_float32(np.concatenate(edges))
    offsets = np.cumsum([0, *map(len, edges)])
    trees = [
        tree._replace(thresholds=thresholds[offsets[tree.features] + tree.thresholds])
        for tree in model.trees
    ]
    return Ensemble(model.base, trees, model.values, model.row_cnts)


def _round_down_to_float32(edges: np.ndarray) -> np.ndarray:
    """Round edges down to float32 thresholds that split float32 inputs exactly as the original edges do."""
    nearest = edges.astype(np.float32)
    return np.where(nearest > edges, np.nextafter(nearest, -np.inf), nearest)
