"""Feature attribution: decompose each function's predicted margin across the nine features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.shapes import explode_rows
from emberline.ml.trees import BoostedTrees, Tree
from emberline.session import checkpoint
from emberline.trace import FEATURES


def explain(df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return one row per function and feature, with the feature's `contribution` in log-odds.

    A node's expected value is the mean leaf value of the functions that reach it. Each split on a
    decision path attributes the change in expected value to its feature, so the `baseline` and a
    function's nine contributions sum to its margin. Only leaf sizes are collected to the driver.
    """
    df = checkpoint(df)
    leaves_col = model.from_leaves(
        lambda n_rows, leaf_ids: np.column_stack(list(leaf_ids)), "bigint"
    )
    sizes = [np.zeros(len(tree)) for tree in model.trees]
    leaves_df = df.select(F.posexplode_outer(leaves_col).alias("tree", "leaf"))
    for tree, leaf, size in leaves_df.groupBy("tree", "leaf").count().collect():
        sizes[tree][leaf] = size
    base_values, contributions = zip(*map(_path_contributions, model.trees, sizes))

    def sum_contributions(n_rows: int, leaf_ids: Iterator[np.ndarray]) -> np.ndarray:
        return sum(
            per_node.take(ids, axis=0) for per_node, ids in zip(contributions, leaf_ids)
        )

    feature_rows = (
        {
            "feature": F.lit(name),
            "feature_value": F.col(name).cast("double"),
            "contribution": F.col("contributions")[index],
        }
        for index, name in enumerate(FEATURES)
    )
    baseline = F.lit(sum(base_values)).alias("baseline")
    scored_df = model.score(df).withColumn(
        "contributions", model.from_leaves(sum_contributions, "double")
    )
    return scored_df.select(
        "hashfunction", explode_rows(*feature_rows), baseline, "probability"
    )


def _path_contributions(tree: Tree, sizes: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the root's expected value and the feature contributions along each node's path."""
    expected = np.zeros(len(tree))
    contributions = np.zeros((len(tree), len(FEATURES)))

    def aggregate_subtree(node_id: int) -> np.ndarray:
        node = tree[node_id]
        if node.feature:
            size, total = sums = aggregate_subtree(node.left_node) + aggregate_subtree(
                node.right_node
            )
        else:
            size, total = sums = sizes[node_id] * np.array([1, node.leaf_value])
        expected[node_id] = total / max(size, 1)
        return sums

    def propagate_contributions(node_id: int) -> None:
        node = tree[node_id]
        for child in (node.left_node, node.right_node) if node.feature else ():
            contributions[child] = contributions[node_id]
            contributions[child, FEATURES.index(node.feature)] += (
                expected[child] - expected[node_id]
            )
            propagate_contributions(child)

    aggregate_subtree(0)
    propagate_contributions(0)
    return float(expected[0]), contributions
