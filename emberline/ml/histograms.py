"""Histogram-based training of weighted regression trees, with one Spark job per tree level.

Each partition is cached as a few flat arrays during training. Only the histograms are collected to
the driver, and their size depends only on the number of nodes and bins.
"""

from __future__ import annotations

import gc
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import RDD

from emberline.ml.blocks import (
    CHUNK_ROWS,
    Block,
    Route,
    cache_blocks,
    apply_route,
    make_split,
    sum_over_partitions,
)
from emberline.trace import FEATURES

_FEW_OBJECTS = 1000


@dataclass
class Branch:
    """A tree node with `sums` of weights, weighted targets, weighted squared targets and row count.

    If it has `children`, rows whose `feature` bin is at most `cut` go to the first (left) child.
    """

    sums: np.ndarray
    feature: int = 0
    cut: int = 0
    gain: float = 0.0
    children: tuple[Branch, ...] = ()

    @property
    def mean(self) -> float:
        return float(self.sums[1] / self.sums[0]) if self.sums[0] > 0 else 0.0


def grow_tree(
    examples: RDD,
    feature_draws: Iterator[list[int]],
    n_bins: int,
    max_depth: int,
    min_leaf_rows: int,
) -> Branch:
    """Fit a weighted regression tree and return its root.

    Each block in `examples` must contain `bins`, `target` and `curvature` (the sample weight).
    Each node takes its candidate split features from the next item of `feature_draws`.
    """
    blocks = cache_blocks(examples)
    root = Branch(np.zeros(4))
    level, depth = [root], 0
    try:
        while level and depth < max_depth:
            histograms = _build_histograms(
                blocks, _build_level_route(level, root), len(level), n_bins
            )
            feature_subsets = np.array([next(feature_draws) for _ in level])
            if not depth:
                nonempty_bins = [
                    np.flatnonzero(bin_counts) for bin_counts in histograms[3, 0]
                ]
                root.sums = _total(histograms[:, 0], feature_subsets[0], nonempty_bins)
            _split_level(
                level, histograms, feature_subsets, nonempty_bins, min_leaf_rows
            )
            level, depth = _next_level(level), depth + 1
    finally:
        blocks.unpersist()
    return _prune(root)


def _build_histograms(
    blocks: RDD, route: Route, n_nodes: int, n_bins: int
) -> np.ndarray:
    """Aggregate the four `Branch` sums by node, feature and bin. `route` maps rows to nodes."""
    n_features = len(FEATURES)
    n_cells = (n_nodes + 1) * n_bins

    def aggregate_partition(partition: Iterator[Block]) -> np.ndarray:
        # Workers run GC after every task, and scanning loaded modules costs more than a short task.
        if gc.get_freeze_count() < _FEW_OBJECTS:
            gc.freeze()
        # Pack two sums into each complex number to accumulate both in one pass.
        sums = np.zeros((2, n_features, n_cells), complex)
        buffer = np.full((2, CHUNK_ROWS), 1j)
        for block in partition:
            node_offsets = (
                apply_route(route, block["bins"]).astype(np.min_scalar_type(n_cells))
                * n_bins
            )
            for start in range(0, len(node_offsets), CHUNK_ROWS):
                chunk = slice(start, start + CHUNK_ROWS)
                target = block["target"][chunk]
                weight = block["curvature"][chunk]
                weighted_target = weight * target
                stats = buffer[:, : len(target)]
                stats[0].real, stats[0].imag = weight, weighted_target
                stats[1].real = weighted_target * target
                for feature, compact_ids in enumerate(
                    node_offsets[chunk] + block["bins"][:, chunk]
                ):
                    cell_ids = compact_ids.astype(np.intp)
                    np.add.at(sums[0, feature], cell_ids, stats[0])
                    np.add.at(sums[1, feature], cell_ids, stats[1])
        pairs = sums.reshape(2, n_features, -1, n_bins).swapaxes(1, 2)[:, :n_nodes]
        return np.array([part for pair in pairs for part in (pair.real, pair.imag)])

    return np.broadcast_to(
        sum_over_partitions(blocks, aggregate_partition),
        (4, n_nodes, n_features, n_bins),
    )


def _variance(sums: np.ndarray) -> np.ndarray:
    weight, total, sum_squares, _ = sums
    return (sum_squares - total * total / weight) / weight


def _total(
    histograms: np.ndarray, feature_subset: np.ndarray, nonempty_bins: list[np.ndarray]
) -> np.ndarray:
    """Compute the root's sums by adding both sides of its first candidate split."""
    feature = max(feature_subset, key=lambda index: len(nonempty_bins[index]) > 1)
    cumulative = histograms[:, feature].cumsum(axis=-1)
    left = cumulative[:, min(nonempty_bins[feature], default=0)]
    return left + (cumulative[:, -1] - left)


def _split_level(
    level: list[Branch],
    histograms: np.ndarray,
    feature_subsets: np.ndarray,
    nonempty_bins: list[np.ndarray],
    min_leaf_rows: int,
) -> None:
    """Split each node in place using the valid split with the largest variance reduction, if any."""
    left = histograms.cumsum(axis=-1)
    right = left[..., -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = np.array([_variance(node.sums) for node in level])[:, None, None]
        for side in (left, right):
            gains = gains - side[0] / (left[0] + right[0]) * _variance(side)
    gains[(np.minimum(left[3], right[3]) < min_leaf_rows) | ~np.isfinite(gains)] = 0
    for i, node in enumerate(level):
        subset_index, split_bin = divmod(
            gains[i, feature_subsets[i]].argmax(), gains.shape[-1]
        )
        feature = int(feature_subsets[i, subset_index])
        if (gain := gains[i, feature, split_bin]) > 0:
            # Place the threshold midway across any empty bins between the two sides.
            next_bin = nonempty_bins[feature][nonempty_bins[feature] > split_bin][0]
            node.feature, node.cut = feature, int(split_bin + next_bin) // 2
            node.gain = float(gain * node.sums[0])
            node.children = tuple(
                Branch(side[:, i, feature, split_bin]) for side in (left, right)
            )


def _next_level(level: list[Branch]) -> list[Branch]:
    """Return the child nodes that still have non-negligible target variance."""
    children = [child for node in level for child in node.children]
    return [
        c
        for c in reversed(children)
        if abs(_variance(c.sums)) >= sys.float_info.epsilon
    ]


def _build_level_route(level: list[Branch], root: Branch) -> Route:
    """Build a route from rows to node indices in `level`. All other leaves map to `len(level)`."""
    node_indices = {id(node): index for index, node in enumerate(level)}
    index_type = np.min_scalar_type(len(level)).type

    def build_route(node: Branch) -> Route:
        if node.children:
            return make_split(node.feature, node.cut, *map(build_route, node.children))
        return index_type(node_indices.get(id(node), len(level)))

    return build_route(root)


def _prune(node: Branch) -> Branch:
    """Remove splits whose leaves predict the same value, since their gain is rounding error."""
    if node.children:
        left, right = node.children = tuple(map(_prune, node.children))
        if not (left.children or right.children) and left.mean == right.mean:
            return left
    return node
