"""Least-squares gradient boosting (Friedman, 2001) on binned features, for training sets of bounded size."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from operator import iadd
from typing import NamedTuple

import numpy as np

# Sentinel for missing values. It sorts below every real value, so a single split can isolate them.
MISSING = float(np.finfo(np.float32).min)
_CACHE_BLOCK_VALUES = 2**15
# Runs of row indices share a padded block only if each is at least this fraction of the longest run's length.
_MIN_FILL_RATIO = 0.75


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Each tree samples ``row_share`` of the rows and ``column_share`` of the features."""

    tree_cnt: int = 100
    learning_rate: float = 0.1
    max_depth: int = 6
    max_leaves: int = 31
    min_leaf_rows: int = 20
    row_share: float = 1.0
    column_share: float = 1.0
    bins: int = 64
    seed: int = 42


class TreeNode(NamedTuple):
    """A tree node; 0 is the root. Values <= ``threshold`` go left. A leaf has no children and contributes ``value``."""

    tree: int
    node: int
    value: float
    row_cnt: float
    left: int = -1
    right: int = -1
    feature: int = -1
    threshold: float = 0.0


class BinnedInputs(NamedTuple):
    """Bin indices with shape (features, samples) and each feature's bin edges. Training samples come first."""

    codes: np.ndarray
    edges: list[np.ndarray]


def bin_inputs(features: np.ndarray, num_train_rows: int, bins: int) -> BinnedInputs:
    """Bin a (samples, features) matrix using edges computed from its first ``num_train_rows`` rows."""
    codes = np.empty(features.shape[::-1], np.min_scalar_type(bins - 1))
    edges = []
    for feature, column in enumerate(features.T):
        values = np.nan_to_num(column, nan=MISSING)
        edges.append(
            compute_bin_edges(
                *np.unique(values[:num_train_rows], return_counts=True), bins
            )
        )
        codes[feature] = np.searchsorted(edges[feature], values)
    return BinnedInputs(codes, edges)


def compute_bin_edges(
    distinct_values: np.ndarray, counts: np.ndarray, bins: int
) -> np.ndarray:
    """Compute bin edges between distinct values. The minimum, which may be ``MISSING``, always gets its own bin.

    Plain quantiles would put the few largest series, which account for most of the demand, into the top bin.
    The edges therefore depend on both the row counts and the distance between values.
    """
    midpoints = (distinct_values[:-1].astype(np.float64) + distinct_values[1:]) / 2
    if len(midpoints) < bins:
        return midpoints
    cum_counts = np.cumsum(counts[1:-1])
    cum_distances = np.cumsum(
        np.sqrt(counts[1:-1] * (midpoints[1:] - distinct_values[1:-1]))
    )
    cum_weights = np.append(
        0, cum_counts / cum_counts[-1] + cum_distances / cum_distances[-1]
    )
    return midpoints[
        np.unique(np.searchsorted(cum_weights, np.linspace(0, 2, bins)[:-1]))
    ]


def fit_predict(
    binned: BinnedInputs, labels: np.ndarray, settings: BoostingSettings
) -> np.ndarray:
    """Fit on the labelled samples and return predictions for the remaining samples.

    ``labels`` may have one row per target. Each target gets its own model and row of predictions,
    but all targets share the cached histogram layout.
    """
    num_train_rows = labels.shape[-1]

    @lru_cache(maxsize=1)
    def build_layout(
        sampled_features: tuple[int, ...],
    ) -> tuple[np.ndarray, _HistogramLayout]:
        codes = binned.codes[
            _drop_duplicate_inputs(sampled_features, binned.codes[:, :num_train_rows])
        ]
        layout = _HistogramLayout(codes[:, :num_train_rows], settings.bins)
        if min(settings.row_share, settings.column_share) >= 1:
            layout.sort_rows()
        return codes, layout

    predictions = [
        _fit_predict_single_target(binned.codes.shape, build_layout, target, settings)[
            num_train_rows:
        ]
        for target in np.atleast_2d(labels)
    ]
    return np.array(predictions) if labels.ndim > 1 else predictions[0]


def _fit_predict_single_target(
    shape: tuple[int, int],
    build_layout: Callable,
    labels: np.ndarray,
    settings: BoostingSettings,
) -> np.ndarray:
    """Fit one model and predict all samples. ``build_layout`` returns the codes and layout for a tree's features."""
    rng = np.random.default_rng(settings.seed)
    (num_features, num_rows), num_train_rows = shape, len(labels)
    predictions = np.full(num_rows, labels.mean())
    rows = np.arange(num_rows)
    num_sampled_rows = num_train_rows
    rounding_offset = 2.0 ** num_train_rows.bit_length()
    tree_predictions = np.empty(num_rows)
    weights = np.empty(num_train_rows)
    for tree in range(settings.tree_cnt):
        residuals = labels - predictions[:num_train_rows]
        scale = 4 * np.abs(residuals).sum()
        if scale == 0:
            break
        # Pack counts and residuals into one histogram: each weight is 1 plus the row's residual, scaled so that the
        # absolute residuals sum to less than 0.5. Rounding a sum of weights gives the row count, and the remainder is
        # the residual sum. Quantizing to a binary grid makes these sums exact, so split ties break deterministically.
        weights[:] = (residuals / scale + (1 + rounding_offset)) - rounding_offset
        sampled_features = np.sort(
            rng.permutation(num_features)[
                : math.ceil(num_features * settings.column_share)
            ]
        )
        if tree == 0 or settings.column_share < 1:
            codes, layout = build_layout(tuple(sampled_features))
        if settings.row_share < 1:
            is_sampled = rng.random(num_train_rows, np.float32) < settings.row_share
            rows[:num_train_rows] = np.concatenate(
                [is_sampled.nonzero()[0], (~is_sampled).nonzero()[0]]
            )
            num_sampled_rows = np.count_nonzero(is_sampled)

        leaves, node_weights = _grow_tree(
            codes, layout, weights, rows, num_sampled_rows, settings
        )
        node_counts = np.rint(node_weights)
        node_values = (
            settings.learning_rate
            * scale
            * (node_weights - node_counts)
            / np.maximum(node_counts, 1)
        )
        for leaf, leaf_rows in leaves.items():
            tree_predictions[leaf_rows] = node_values[leaf]
        predictions += tree_predictions
    return predictions


def _drop_duplicate_inputs(features: Sequence[int], codes: np.ndarray) -> np.ndarray:
    """Deduplicate features with identical bin codes, keeping the first, which would win every split tie anyway."""
    return np.sort(
        list({codes[feature].tobytes(): feature for feature in features[::-1]}.values())
    )


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` for indices known to be in range. Bounds checking costs more than the lookup."""
    return values.take(indices, axis=0, mode="wrap")


class _HistogramLayout:
    """Concatenated histograms of all features, with one cell per bin that contains a training row."""

    def __init__(self, codes: np.ndarray, bins: int):
        flat_bins = np.add(codes.T, np.arange(len(codes)) * bins, order="C")
        bin_counts = np.bincount(flat_bins.ravel())
        is_occupied = bin_counts > 0
        self.features, self.cuts = np.divmod(np.flatnonzero(is_occupied), bins)
        self._by_row = _take_unchecked(
            (is_occupied.cumsum() - 1).astype(np.min_scalar_type(len(is_occupied))),
            flat_bins,
        )
        self._firsts = np.flatnonzero(np.diff(self.features, prepend=-1))
        self._row_cnts = bin_counts[is_occupied]
        self._runs = []
        self._listed = None
        self._fullest = None

    def sort_rows(self) -> None:
        """Sort row indices by cell, so that a histogram of all rows is a sum per run. The cost is amortized over trees.

        Runs of similar length are stacked into a block, padded with a zero-weight row, and summed together.
        Each feature's largest cell needs no run: its sum is the total minus the sums of the other cells.
        """
        num_rows = len(self._by_row)
        sorted_rows = self._by_row.T.argsort(kind="stable").ravel()
        run_starts = self._row_cnts.cumsum() - self._row_cnts
        self._fullest = np.lexsort((-self._row_cnts, self.features))[self._firsts]
        pending_cells = np.setdiff1d(np.arange(len(self.cuts)), self._fullest)
        self._listed = pending_cells = pending_cells[
            np.argsort(-self._row_cnts[pending_cells], kind="stable")
        ]
        while len(pending_cells):
            run_lengths = self._row_cnts[pending_cells]
            num_runs = min(
                max(1, _CACHE_BLOCK_VALUES // run_lengths[0]),
                np.count_nonzero(run_lengths >= _MIN_FILL_RATIO * run_lengths[0]),
            )
            offsets = np.arange(run_lengths[0])[:, None]
            rows = sorted_rows.take(
                run_starts[pending_cells[:num_runs]] + offsets, mode="clip"
            )
            self._runs.append(
                np.where(offsets < run_lengths[:num_runs], rows, num_rows).astype(
                    np.min_scalar_type(num_rows)
                )
            )
            pending_cells = pending_cells[num_runs:]

    def count_below(self, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the cumulative histogram: for each cell, the total weight of ``rows`` in that bin or a lower one."""
        total = _take_unchecked(weights, rows).sum()
        if self._runs and len(rows) == len(self._by_row):
            histogram = np.zeros(len(self.cuts))
            padded_weights = np.append(weights, 0)
            histogram[self._listed] = np.concatenate(
                [
                    _take_unchecked(padded_weights, block).sum(axis=0)
                    for block in self._runs
                ]
            )
            histogram[self._fullest] = total - np.add.reduceat(histogram, self._firsts)
        else:
            histogram = self._count(weights, rows)
        # Subtract the previous feature's total at each feature boundary, so that one cumsum covers all features.
        histogram[self._firsts[1:]] -= total
        return histogram.cumsum(out=histogram)

    def _count(self, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
        num_features = self._by_row.shape[1]
        # Process rows in chunks that fit in the CPU cache.
        chunk_size = max(1, _CACHE_BLOCK_VALUES // num_features)
        partial_histograms = (
            np.bincount(
                _take_unchecked(self._by_row, chunk).ravel(),
                _take_unchecked(weights, chunk).repeat(num_features),
                len(self.cuts),
            )
            for chunk in (
                rows[start : start + chunk_size]
                for start in range(0, len(rows), chunk_size)
            )
        )
        return (
            reduce(iadd, partial_histograms) if len(rows) else np.zeros(len(self.cuts))
        )


def _grow_tree(
    codes: np.ndarray,
    layout: _HistogramLayout,
    weights: np.ndarray,
    rows: np.ndarray,
    num_sampled_rows: int,
    settings: BoostingSettings,
) -> tuple:
    """Grow a tree on the first ``num_sampled_rows`` of ``rows``; the remaining rows are only routed to leaves.

    Each of the ``max_depth`` steps allocates an equal share of the remaining leaf budget to the highest-gain splits.
    Returns the row indices of each leaf and the total weight of each node.
    """
    max_nodes = 2 * settings.max_leaves - 1
    gains = np.zeros(max_nodes)
    best_cells = np.zeros(max_nodes, np.intp)
    cum_histograms = {0: layout.count_below(weights, rows[:num_sampled_rows])}
    leaves = {0: rows}
    node_weights = [cum_histograms[0].item(-1)]
    num_evaluated = 0
    for remaining_steps in range(settings.max_depth, 0, -1):
        for node in range(num_evaluated, len(node_weights)):
            if round(node_weights[node]) >= 2 * settings.min_leaf_rows:
                gains[node], best_cells[node] = _find_best_split(
                    cum_histograms[node], settings.min_leaf_rows
                )
        num_evaluated = len(node_weights)
        num_splits = min(
            math.ceil((settings.max_leaves - len(leaves)) / remaining_steps),
            np.count_nonzero(gains),
        )
        if num_splits == 0:
            break
        parents = (-gains).argsort(kind="stable")[:num_splits]
        gains[parents] = 0
        for parent, cell in zip(parents.tolist(), best_cells[parents].tolist()):
            feature = layout.features.item(cell)
            split_bin = layout.cuts.item(cell)
            parent_rows = leaves.pop(parent)
            parent_histogram = cum_histograms.pop(parent)
            left = len(node_weights)
            goes_right = _take_unchecked(codes[feature], parent_rows) > split_bin
            leaves[left], leaves[left + 1] = parent_rows.compress(
                ~goes_right
            ), parent_rows.compress(goes_right)
            node_weights += parent_histogram.item(cell), node_weights[
                parent
            ] - parent_histogram.item(cell)
            smaller, larger = (
                (left, left + 1)
                if node_weights[left] < node_weights[left + 1]
                else (left + 1, left)
            )
            if (
                remaining_steps > 1
                and round(node_weights[larger]) >= 2 * settings.min_leaf_rows
            ):
                # Histogram subtraction: scan only the smaller child and derive the larger one from the parent.
                cum_histograms[smaller] = layout.count_below(
                    weights, leaves[smaller][: round(node_weights[smaller])]
                )
                cum_histograms[larger] = np.subtract(
                    parent_histogram, cum_histograms[smaller], out=parent_histogram
                )
    return leaves, np.array(node_weights)


def _find_best_split(
    cum_histogram: np.ndarray, min_leaf_rows: int
) -> tuple[float, int]:
    """Return the gain (reduction in squared error) and histogram cell of a node's best split."""
    num_rows = float(max(round(cum_histogram.item(-1)), 1))
    left_counts = np.rint(cum_histogram)
    count_products = num_rows - left_counts
    count_products *= left_counts
    np.putmask(
        count_products,
        count_products < min_leaf_rows * max(num_rows - min_leaf_rows, min_leaf_rows),
        np.inf,
    )
    left_counts *= cum_histogram.item(-1) / num_rows
    scores = np.subtract(cum_histogram, left_counts, out=left_counts)
    np.divide(np.square(scores, out=scores), count_products, out=scores)
    best_cell = scores.argmax()
    return scores.item(best_cell) * num_rows, best_cell
