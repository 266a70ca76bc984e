"""Boosted tree models: persistence as a table with one row per tree, and inference."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.session import collect_bounded, create_local_dataframe
from emberline.sources import files
from emberline.sources.dataset import SCHEMAS
from emberline.sources.table import Table, read_rows
from emberline.trace import FEATURES

DECISION_THRESHOLD = 0.5

# Limit the model size because every task receives a copy.
MAX_TREES = 2000
MAX_LEAVES = 64

_TREES_PER_LOOKUP = 32


class ModelNotFoundError(FileNotFoundError):
    """There is no model where one was expected."""


class Node(NamedTuple):
    """A split, which sends values at or below `threshold` left, or a leaf with only a value."""

    feature: str | None = None
    threshold: float | None = None
    gain: float | None = None
    left_node: int | None = None
    right_node: int | None = None
    leaf_value: float | None = None


Tree = tuple[Node, ...]


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to a row's margin (log-odds for a classifier)."""

    trees: tuple[Tree, ...] = ()

    def __post_init__(self):
        if len(self) > MAX_TREES or any(
            len(tree) >= 2 * MAX_LEAVES for tree in self.trees
        ):
            raise ValueError(
                f"A model has at most {MAX_TREES} trees of {MAX_LEAVES} leaves."
            )

    def __len__(self) -> int:
        return len(self.trees)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        """Load a model from `path`, either written by `save` or stored as plain Parquet."""
        rows = []
        if Table(spark, path).exists or files.has_data(spark, path):
            trees_df = read_rows(spark, path, SCHEMAS["model_trees"]).select(
                "tree_no", "nodes"
            )
            rows = collect_bounded(trees_df, MAX_TREES, "trees")
        if not rows:
            raise ModelNotFoundError(f"There is no model at {path}. Train one first.")
        sorted_rows = sorted(rows, key=lambda row: row.tree_no)
        return cls(
            tuple(tuple(Node(*node) for node in row.nodes) for row in sorted_rows)
        )

    def save(self, spark: SparkSession, path: str, **notes) -> None:
        """Save the model as a new version at `path`, with `notes` as metadata (e.g. metrics)."""
        Table(spark, path).replace(
            self.to_frame(spark).coalesce(1), features=FEATURES, **notes
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_local_dataframe(
            spark, enumerate(self.trees, start=1), SCHEMAS["model_trees"]
        )

    def rescaled(self, slope: float, intercept: float) -> BoostedTrees:
        """Return a new model whose margin is `slope * margin + intercept`."""

        def scale_node(node: Node) -> Node:
            return node if node.feature else Node(leaf_value=slope * node.leaf_value)

        trees = (tuple(map(scale_node, tree)) for tree in self.trees)
        return BoostedTrees((*trees, (Node(leaf_value=intercept),)))

    def margins(self, tree_counts: Sequence[int]) -> Column:
        """Return an array column of margins from the first n trees, for each n in `tree_counts`."""
        leaf_values = [
            np.array([node.leaf_value or 0.0 for node in tree]) for tree in self.trees
        ]
        last_tree_indices = np.array(tree_counts) - 1

        def accumulate_margins(
            n_rows: int, leaves_by_tree: Iterator[np.ndarray]
        ) -> np.ndarray:
            margin = np.zeros(n_rows)
            staged_margins = np.zeros((n_rows, len(last_tree_indices)))
            for tree_index, leaves in enumerate(leaves_by_tree):
                margin += leaf_values[tree_index].take(leaves)
                staged_margins[:, last_tree_indices == tree_index] = margin[:, None]
            return staged_margins

        return self.from_leaves(accumulate_margins, "double")

    def from_leaves(
        self,
        combine: Callable[[int, Iterator[np.ndarray]], np.ndarray],
        element_type: str,
    ) -> Column:
        """Return an array column computed from the leaf that each row reaches in each tree.

        `combine` takes the row count and, per tree, the node index of each row's leaf, and returns
        a matrix. If it uses nothing from this package, executors need only NumPy and Arrow.
        """
        lookups = [
            _build_leaf_lookup(trees)
            for trees in batched(self.trees, _TREES_PER_LOOKUP)
        ]

        def find_leaves(columns: list[np.ndarray]):
            for thresholds, reachable_masks, leaf_positions in lookups:
                leaf_mask = ~np.uint64(0)
                for column, bounds, masks in zip(columns, thresholds, reachable_masks):
                    leaf_mask &= masks.take(np.searchsorted(bounds, column), axis=0)
                yield from map(
                    np.take,
                    leaf_positions,
                    np.bitwise_count(~leaf_mask & (leaf_mask - 1)).T,
                )

        def evaluate(*features: pa.Array) -> pa.Array:
            columns = [feature.to_numpy(zero_copy_only=False) for feature in features]
            result = combine(len(columns[0]), find_leaves(columns))
            offsets = np.arange(len(result) + 1) * result.shape[1]
            return pa.ListArray.from_arrays(offsets, result.ravel())

        features = (F.col(name).cast("double") for name in FEATURES)
        return F.arrow_udf(evaluate, f"array<{element_type}>")(*features)

    def margin(self) -> Column:
        return self.margins([len(self)])[0] if self.trees else F.lit(0.0)

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.margin()))

    def score(self, df: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
        """Add `probability` and `will_be_invoked` to a batch or streaming DataFrame of features."""
        scored = df.withColumn("probability", self.probability())
        return scored.withColumn("will_be_invoked", F.col("probability") >= threshold)


@lru_cache(maxsize=MAX_TREES // _TREES_PER_LOOKUP + 1)
def _build_leaf_lookup(
    trees: Sequence[Tree],
) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Build lookup tables to evaluate many trees at once (Lucchese et al., "QuickScorer", 2015).

    A value above a threshold excludes the leaves in that split's left subtree. For each feature
    and each interval between its thresholds, one bitmask per tree marks the reachable leaves.
    A row's exit leaf is the leftmost one that no feature excludes.
    """
    leaf_positions = np.zeros((len(trees), MAX_LEAVES), int)
    splits = {name: [] for name in FEATURES}

    def index_leaves(tree_index: int, node_index: int, first_leaf: int) -> int:
        node = trees[tree_index][node_index]
        if node.feature is None:
            leaf_positions[tree_index, first_leaf] = node_index
            return first_leaf + 1
        first_right_leaf = index_leaves(tree_index, node.left_node, first_leaf)
        splits[node.feature].append(
            (node.threshold, tree_index, np.uint64(2**first_right_leaf - 2**first_leaf))
        )
        return index_leaves(tree_index, node.right_node, first_right_leaf)

    for tree_index in range(len(trees)):
        index_leaves(tree_index, 0, 0)

    thresholds, reachable_masks = [], []
    for feature_splits in map(sorted, splits.values()):
        excluded_masks = np.zeros((len(feature_splits) + 1, len(trees)), np.uint64)
        for interval, (_, tree_index, left_mask) in enumerate(feature_splits, start=1):
            excluded_masks[interval, tree_index] = left_mask
        thresholds.append(
            np.array([threshold for threshold, _, _ in feature_splits], float)
        )
        reachable_masks.append(~np.bitwise_or.accumulate(excluded_masks))
    return thresholds, reachable_masks, leaf_positions
