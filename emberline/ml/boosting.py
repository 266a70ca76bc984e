"""Gradient boosting with warm-start support.

MLlib's boosting does not support warm starts, early stopping on AUC or a leaf limit, and its
decision trees re-read and re-bin all rows on every fit. This module bins the rows once, and each
round fits one regression tree to the Newton step of the current ensemble's loss (Friedman,
Hastie and Tibshirani, "Additive Logistic Regression", 2000).

Training data stays on the executors as blocks of rows, whose margins are updated with each tree.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections.abc import Callable, Generator, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, pairwise, repeat
from typing import NamedTuple

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.ml import blocks
from emberline.ml.blocks import (
    MAX_BINS,
    CHUNK_ROWS,
    Block,
    Route,
    apply_route,
    make_split,
)
from emberline.ml.histograms import Branch, grow_tree
from emberline.ml.metrics import EARLY_STOPPING_ROUNDS, auc_per_tree, find_early_stop
from emberline.ml.trees import MAX_LEAVES, BoostedTrees, Node, Tree
from emberline.operators.sampling import SEED
from emberline.session import checkpoint
from emberline.trace import FEATURES

# Pickle this module by value so that executors only need NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MIN_HESSIAN = 1e-6
_MAX_PARTITION_ROWS = 500_000
_ROUNDS_PER_CACHE = 5
_ROUNDS_PER_CHECKPOINT = 25
_FEATURE_INDEX = {name: index for index, name in enumerate(FEATURES)}

_LN2_HIGH = 0.6931471803691238
_LN2_LOW = 1.9082149292705877e-10
_EXP_TERMS = (
    4.1381367970572385e-08,
    -1.6533902205465252e-06,
    6.613756321437934e-05,
    -0.0027777777777015593,
    0.16666666666666602,
)


@dataclass(frozen=True)
class Settings:
    """Boosting hyperparameters. `max_trees` and `patience` apply per call to `boost`.

    Each feature is discretised into up to `max_bins` quantile bins, estimated from about
    `bin_sample_rows` rows. With `refit_on_all_rows`, the row subsample only determines a tree's
    splits, and its leaf values are refitted on all rows.
    """

    learning_rate: float = 0.05
    max_leaves: int = 63
    max_depth: int = 6
    min_leaf_rows: int = 20
    feature_share: float = 0.8
    row_share: float = 0.8
    max_trees: int = 100
    patience: int = EARLY_STOPPING_ROUNDS
    max_bins: int = 64
    bin_sample_rows: int = 100_000
    refit_on_all_rows: bool = False
    seed: int = SEED

    def __post_init__(self):
        if not 2 <= self.max_leaves <= MAX_LEAVES:
            raise ValueError(f"max_leaves must lie between 2 and {MAX_LEAVES}.")
        if not 0 < self.learning_rate <= 1 or min(self.max_trees, self.max_depth) < 1:
            raise ValueError(
                "learning_rate must lie in (0, 1], and sizes must be positive."
            )
        if not 2 <= self.max_bins <= MAX_BINS:
            raise ValueError(f"max_bins must lie between 2 and {MAX_BINS}.")
        if not 0 < self.feature_share <= 1 or self.min_leaf_rows < 1:
            raise ValueError(
                "feature_share must lie in (0, 1], and a leaf needs at least one row."
            )


# Maps (label, margin) to (target, hessian). A leaf's hessian-weighted mean is its Newton step.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray | float]]

# A route that maps rows to leaf indices, and the leaf values by node index.
_Lookup = tuple[Route, np.ndarray]


def log_loss(label: np.ndarray, margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    p = 1 / (1 + _exp(-margin))
    hessian = np.maximum(p * (1 - p), _MIN_HESSIAN)
    return (label - p) / hessian, hessian


def squared_loss(label: np.ndarray, margin: np.ndarray) -> tuple[np.ndarray, float]:
    return label - margin, 1.0


def _exp(x: np.ndarray) -> np.ndarray:
    """Compute exp(x) with the same rounding as Spark's `exp`.

    The last bit of `np.exp` is CPU-dependent, which can change how ties between splits are broken.
    """
    # Outside this range the result already underflows to 0 or overflows to infinity.
    x = x.clip(-750, 750)
    exponent = np.rint(x / math.log(2))
    high = x - exponent * _LN2_HIGH
    low = exponent * _LN2_LOW
    reduced = high - low
    square = reduced * reduced
    series = reduced - square * reduce(
        lambda acc, term: acc * square + term, _EXP_TERMS
    )
    with np.errstate(over="ignore"):
        return np.ldexp(
            1 - (low - reduced * series / (2 - series) - high), exponent.astype(np.intc)
        )


class BoostingResult(NamedTuple):
    model: BoostedTrees
    aucs: list[float | None]


def boost(
    train_df: DataFrame,
    settings: Settings,
    start: BoostedTrees = BoostedTrees(),
    validation_df: DataFrame | None = None,
    loss: Loss = log_loss,
) -> BoostingResult:
    """Add up to `max_trees` trees to `start`, trained on a feature matrix with a `weight` column.

    If `validation_df` is given, stop `patience` trees after the best AUC, truncate the model to the
    best iteration, and return the AUCs up to the stopping point. `validation_df` should be backed
    by a table or a checkpoint.
    """
    n_rows = train_df.count()
    if not n_rows:
        return BoostingResult(BoostedTrees((*start.trees, (Node(leaf_value=0.0),))), [])
    with closing(_fit_trees(train_df, n_rows, settings, start, loss)) as trees:
        if validation_df is None:
            return BoostingResult(BoostedTrees((*start.trees, *trees)), [])

        model, aucs, max_trees = start, [], settings.max_trees
        # Defer AUC evaluation until there are enough trees for early stopping to trigger.
        while (
            stop_at := min(find_early_stop(aucs, settings.patience).due, max_trees)
        ) > len(aucs):
            model = BoostedTrees((*model.trees, *islice(trees, stop_at - len(aucs))))
            aucs += auc_per_tree(validation_df, model, skip=len(start) + len(aucs))
    best_round, stop_at = find_early_stop(aucs, settings.patience)
    return BoostingResult(
        BoostedTrees(model.trees[: len(start) + best_round]), aucs[:stop_at]
    )


def is_sampled(settings: Settings, tree_no: int) -> Column:
    """Flag the rows in a tree's subsample, based only on the seed, tree number and function ID."""
    hash_sql = f"xxhash64(array({settings.seed}L, {tree_no}L), hashfunction)"
    return F.expr(
        f"{hash_sql} * {2.0**-64!r}D + 0.5D <= {float(settings.row_share)!r}D"
    )


def _fit_trees(
    train_df: DataFrame,
    n_rows: int,
    settings: Settings,
    start: BoostedTrees,
    loss: Loss,
) -> Generator[Tree]:
    """Yield `max_trees` trees, each fitted to the residuals of `start` plus all previous trees."""
    spark = train_df.sparkSession
    bin_edges = _bin_bounds(train_df, n_rows, settings)
    tree_nos = range(len(start) + 1, len(start) + settings.max_trees + 1)
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = n_cores * math.ceil(n_rows / n_cores / _MAX_PARTITION_ROWS)
    binned_df = checkpoint(
        train_df.repartition(n_partitions, "hashfunction")
        .sortWithinPartitions("hashfunction")
        .select(
            F.col("label").cast("double"),
            F.col("weight").cast("double"),
            start.margin().alias("margin"),
            *blocks.pack_bins(bin_edges),
            *blocks.pack_flags([is_sampled(settings, tree_no) for tree_no in tree_nos]),
        )
    )
    cached = [blocks.cache_blocks(blocks.to_blocks(binned_df))]
    pending = ()
    try:
        for n_grown, tree_no in enumerate(tree_nos):
            if len(pending) == _ROUNDS_PER_CACHE:
                cached.append(
                    blocks.cache_blocks(
                        cached[-1].map(partial(_update_margins, pending))
                    )
                )
                pending = ()
                if n_grown % _ROUNDS_PER_CHECKPOINT == 0:
                    cached[-1].checkpoint()
            root = grow_tree(
                cached[-1].map(
                    partial(_build_examples, pending, loss, blocks.locate_flag(n_grown))
                ),
                feature_draws=_sample_feature_subsets(spark, settings, tree_no),
                n_bins=settings.max_bins,
                max_depth=min(settings.max_leaves - 1, settings.max_depth),
                min_leaf_rows=settings.min_leaf_rows,
            )
            if len(cached) > 1:
                cached.pop(0).unpersist()
            tree = _build_best_first_tree(root, bin_edges, settings)
            if settings.refit_on_all_rows:
                examples = cached[-1].map(partial(_build_examples, pending, loss, None))
                tree = _refit(tree, examples, bin_edges, settings)
            yield tree
            pending += (_build_lookup(tree, bin_edges),)
    finally:
        for rdd in cached:
            rdd.unpersist()


def _map_in_chunks(func: Callable[[Block], Block], block: Block) -> Block:
    """Apply `func` to a block in chunks small enough to fit in the CPU cache."""
    chunks = (
        slice(n, n + CHUNK_ROWS) for n in range(0, block["bins"].shape[1], CHUNK_ROWS)
    )
    parts = [
        func({name: values[..., chunk] for name, values in block.items()})
        for chunk in chunks
    ]
    return {
        name: np.concatenate([part[name] for part in parts], axis=-1)
        for name in parts[0]
    }


def _update_margins(trees: Sequence[_Lookup], block: Block) -> Block:
    """Return the block with the predictions of `trees` added to its margins."""
    predictions = (
        values.take(apply_route(route, block["bins"])) for route, values in trees
    )
    return block | {"margin": block["margin"] + sum(predictions)}


def _build_examples(
    trees: Sequence[_Lookup], loss: Loss, flag: tuple[str, int] | None, block: Block
) -> Block:
    """Compute targets and weighted hessians after applying `trees`, filtered by `flag` if given."""

    def compute_targets(chunk: Block) -> Block:
        if flag:
            sampled = np.flatnonzero((chunk[flag[0]] >> flag[1]) & 1 == 1)
            chunk = {
                n: chunk[n].take(sampled, -1)
                for n in ("bins", "label", "weight", "margin")
            }
        target, hessian = loss(chunk["label"], chunk["margin"])
        return {
            "bins": chunk["bins"],
            "target": target,
            "curvature": chunk["weight"] * hessian,
        }

    return _map_in_chunks(compute_targets, _update_margins(trees, block))


def _build_lookup(tree: Tree, bin_edges: dict[str, list[float]]) -> _Lookup:
    def build_route(node_id: int) -> Route:
        node = tree[node_id]
        if not node.feature:
            return np.uint8(node_id)
        split_bin = bin_edges[node.feature].index(node.threshold)
        child_routes = map(build_route, (node.left_node, node.right_node))
        return make_split(_FEATURE_INDEX[node.feature], split_bin, *child_routes)

    return build_route(0), np.array([node.leaf_value or 0.0 for node in tree])


def _bin_bounds(
    df: DataFrame, n_rows: int, settings: Settings
) -> dict[str, list[float]]:
    """Compute each feature's bin edges as midpoints between quantiles, sampling rows by ID hash."""
    hash_bucket = F.pmod(F.xxhash64(F.lit(settings.seed), "hashfunction"), n_rows)
    probs = ", ".join(
        f"{prob!r}D" for prob in np.linspace(0, 1, settings.max_bins).tolist()
    )
    sample_df = df.where(hash_bucket < settings.bin_sample_rows)
    quantiles = sample_df.selectExpr(
        *(f"percentile(float({n}), array({probs}))" for n in FEATURES)
    )
    return {
        name: [
            double_threshold((a + b) / 2)
            for a, b in pairwise(sorted(set(values or ())))
        ]
        for name, values in zip(FEATURES, quantiles.first())
    }


def _sample_feature_subsets(
    spark: SparkSession, settings: Settings, tree_no: int
) -> Iterator[list[int]]:
    """Yield a reservoir sample of candidate split features for each node.

    Random numbers come from the JVM, so a seed selects the same features as in an MLlib forest.
    """
    subset_size = math.ceil(settings.feature_share * len(FEATURES))
    remaining = ", ".join(map(str, range(subset_size, len(FEATURES))))
    if not remaining:
        yield from repeat(list(range(subset_size)))
    rng = getattr(spark._jvm, "java.util.Random")(
        hash((settings.seed, tree_no)) % 2**31
    )
    while True:
        rand_sql = ", ".join(f"rand({rng.nextLong()}L)" for _ in range(MAX_LEAVES))
        reservoirs = [list(range(subset_size)) for _ in range(MAX_LEAVES)]
        for feature, draws in spark.sql(
            f"SELECT *, array({rand_sql}) FROM VALUES {remaining}"
        ).collect():
            for reservoir, draw in zip(reservoirs, draws):
                if (slot := int(draw * (feature + 1))) < subset_size:
                    reservoir[slot] = feature
        yield from reservoirs


def _build_best_first_tree(
    root: Branch, bin_edges: dict[str, list[float]], settings: Settings
) -> Tree:
    """Build a tree with at most `max_leaves` leaves by expanding the highest-gain split first."""
    tree, candidates = [], []

    def add_leaf(node: Branch) -> int:
        if node.children:
            heapq.heappush(candidates, (-node.gain, len(tree), node))
        tree.append(Node(leaf_value=settings.learning_rate * node.mean))
        return len(tree) - 1

    add_leaf(root)
    while candidates and len(tree) < 2 * settings.max_leaves - 1:
        _, node_id, node = heapq.heappop(candidates)
        feature = FEATURES[node.feature]
        left, right = map(add_leaf, node.children)
        tree[node_id] = Node(
            feature, bin_edges[feature][node.cut], node.gain, left, right
        )
    return tuple(tree)


def _refit(
    tree: Tree, examples: RDD, bin_edges: dict[str, list[float]], settings: Settings
) -> Tree:
    """Recompute leaf values and gains on all rows, keeping the splits fixed."""
    (route, _), n_nodes = _build_lookup(tree, bin_edges), len(tree)

    def aggregate_partition(partition: Iterator[Block]) -> np.ndarray:
        gradients, hessians = np.zeros((2, n_nodes))
        for block in partition:
            leaf_ids = apply_route(route, block["bins"]).astype(np.intp)
            np.add.at(gradients, leaf_ids, block["target"] * block["curvature"])
            np.add.at(hessians, leaf_ids, block["curvature"])
        return np.column_stack([gradients, hessians])

    sums = blocks.sum_over_partitions(examples, aggregate_partition)

    def score(node_id: int) -> float:
        gradient, hessian = sums[node_id].tolist()
        return gradient**2 / hessian

    nodes = list(tree)
    for node_id, node in reversed(list(enumerate(tree))):
        if node.feature:
            sums[node_id] = sums[node.left_node] + sums[node.right_node]
            gain = score(node.left_node) + score(node.right_node) - score(node_id)
            nodes[node_id] = node._replace(gain=max(gain, 0.0))
        else:
            newton_step = float(np.divide(*sums[node_id]))
            nodes[node_id] = Node(leaf_value=settings.learning_rate * newton_step)
    return tuple(nodes)


def double_threshold(threshold: float) -> float:
    """Return the largest double that is at most `threshold` when cast to float32.

    Trees are trained on float32 values. With this bound, comparing a raw feature gives the same
    result as casting it first, which prevents training-serving skew.
    """
    lower = np.float32(threshold)
    if float(lower) > threshold:
        lower = np.nextafter(lower, -np.inf)
    midpoint = (float(lower) + float(np.nextafter(lower, np.inf))) / 2
    return (
        midpoint
        if np.float32(midpoint) == lower
        else math.nextafter(midpoint, -math.inf)
    )
