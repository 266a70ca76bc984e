"""Tests for tree inference, metrics and boosting against hand-computed or brute-force results."""

from __future__ import annotations

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emberline.ml import metrics
from emberline.ml.boosting import Settings, boost, double_threshold, is_sampled
from emberline.ml.explanations import explain
from emberline.ml.trees import BoostedTrees, Node, Tree
from emberline.operators.features import feature_matrix
from emberline.operators.sampling import with_permuted_features
from emberline.session import checkpoint, create_local_dataframe
from emberline.sources.dataset import Dataset
from emberline.trace import FEATURES
from tests.compare import auc, rows
from tests.made_up import random_tree

SMALL_MODEL_SETTINGS = Settings(max_trees=6, patience=3)


def find_leaf(tree: Tree, row) -> int:
    node_index = 0
    while (node := tree[node_index]).feature:
        node_index = (
            node.left_node if row[node.feature] <= node.threshold else node.right_node
        )
    return node_index


@pytest.fixture(scope="module")
def planted(spark):
    """Return random features labelled by `recent_invocations > 4`, with 10% label noise."""
    random_features = {
        name: F.floor(F.rand(seed) * 40) / 3 for seed, name in enumerate(FEATURES)
    }
    label = (F.col("recent_invocations") > 4) != (F.rand(99) < 0.1)
    matrix = spark.range(0, 6000, numPartitions=1).withColumns(random_features)
    matrix = matrix.withColumn("hashfunction", F.hex("id"))
    return checkpoint(
        matrix.withColumns({"label": label.cast("int"), "weight": F.lit(1.0)})
    )


def test_margins_match_reference_tree_traversal(spark, table):
    rng = random.Random(3)
    model = BoostedTrees(
        tuple(random_tree(rng, rng.choice([1, 2, 9, 64])) for _ in range(70))
    )
    values = [-1e300, 0.0, 0.001, 1.0, math.nextafter(1.0, 2), 2.0, 3.0, 50.0, 1e300]
    points = [[rng.choice(values) for _ in FEATURES] for _ in range(300)]
    matrix = create_local_dataframe(
        spark, points, ", ".join(f"{name} double" for name in FEATURES)
    )
    for row in matrix.withColumn("margins", model.margins([1, 33, 70])).collect():
        leaf_values = [tree[find_leaf(tree, row)].leaf_value for tree in model.trees]
        assert row.margins == [sum(leaf_values[:n_trees]) for n_trees in (1, 33, 70)]

    model.save(spark, table().path)
    assert BoostedTrees.load(spark, table().path) == model


def test_rejects_oversized_trees_and_invalid_settings():
    with pytest.raises(ValueError, match="64 leaves"):
        BoostedTrees((random_tree(random.Random(0), 65),))
    for invalid_kwargs in ({"max_leaves": 65}, {"learning_rate": 0}, {"max_trees": 0}):
        with pytest.raises(ValueError):
            Settings(**invalid_kwargs)


@given(st.floats(-1e30, 1e30))
def test_double_threshold_matches_float32_comparison(threshold):
    bound = double_threshold(threshold)
    above_bound = math.nextafter(bound, math.inf)
    assert float(np.float32(bound)) <= threshold < float(np.float32(above_bound))


def test_auc_and_classification_report_with_tied_scores(spark):
    records = [(0, 0.2, False), (0, 0.5, True), (1, 0.5, True), (1, 0.9, True)]
    scores = create_local_dataframe(
        spark, records, "label int, probability double, will_be_invoked boolean"
    )
    assert metrics.roc_auc(scores) == 0.875
    assert metrics.roc_auc(scores.where("label = 1")) is None
    report = {
        entry: values for entry, *values in rows(metrics.classification_report(scores))
    }
    assert report["Not invoked (0)"] == pytest.approx([1, 1 / 2, 2 / 3, 2])
    assert report["Invoked (1)"] == pytest.approx([2 / 3, 1, 4 / 5, 2])
    assert report["accuracy"] == [0.75, 0.75, 0.75, 4]


def test_threshold_sweep_boundaries_are_exact_and_inclusive(spark):
    thresholds = [percent / 100 for percent in range(101)]
    scores = [(1, p) for p in thresholds] + [
        (0, math.nextafter(p, 0)) for p in thresholds[1:]
    ]
    sweep = metrics.threshold_sweep(
        create_local_dataframe(spark, scores, "label int, probability double")
    )
    actual = rows(sweep, "threshold_pct", "true_positives", "false_positives")
    assert actual == [(percent, 101 - percent, 100 - percent) for percent in range(101)]


def test_early_stopping_ignores_improvements_after_patience_is_exhausted():
    assert metrics.find_early_stop([0.6, 0.7, 0.7, 0.65, 0.9], patience=2) == (2, 4)
    assert metrics.find_early_stop([0.6, 0.7, 0.7, 0.71, 0.9], patience=2) == (5, 7)
    assert metrics.find_early_stop([None, None], patience=2) == (1, 3)


def test_leaf_values_equal_newton_step_scaled_by_learning_rate(planted):
    initial_model = BoostedTrees(((Node(leaf_value=0.5),),))
    settings = Settings(max_trees=1, max_leaves=5, row_share=1.0, feature_share=1.0)
    tree = boost(planted, settings, initial_model).model.trees[1]
    labels_by_leaf = {}
    for row in planted.collect():
        labels_by_leaf.setdefault(find_leaf(tree, row), []).append(row.label)

    p = 1 / (1 + math.exp(-0.5))
    assert len(labels_by_leaf) == 5
    for leaf, labels in labels_by_leaf.items():
        assert len(labels) >= settings.min_leaf_rows
        assert tree[leaf].leaf_value == pytest.approx(
            0.05 * (np.mean(labels) - p) / (p * (1 - p))
        )


def test_informative_feature_is_learned_and_has_highest_importance(spark, planted):
    model = boost(planted.where("id % 5 > 0"), SMALL_MODEL_SETTINGS).model
    assert len(model) == SMALL_MODEL_SETTINGS.max_trees
    assert all(
        len(tree) <= 2 * SMALL_MODEL_SETTINGS.max_leaves - 1 for tree in model.trees
    )
    assert metrics.roc_auc(model.score(planted.where("id % 5 = 0"))) > 0.83
    top_ranked = (
        metrics.feature_importance(model.to_frame(spark)).where("rank = 1").first()
    )
    assert top_ranked.feature == "recent_invocations"


def test_last_tree_fits_residuals_of_previous_trees_on_its_subsample(planted):
    settings = Settings(max_trees=12, max_leaves=4)
    *previous_trees, last_tree = boost(planted, settings).model.trees
    sample = planted.where(is_sampled(settings, 12)).collect()
    assert len(sample) == pytest.approx(0.8 * planted.count(), rel=0.03)

    leaf_stats = {}
    for row in sample:
        p = 1 / (
            1
            + math.exp(
                -sum(tree[find_leaf(tree, row)].leaf_value for tree in previous_trees)
            )
        )
        leaf = find_leaf(last_tree, row)
        leaf_stats[leaf] = leaf_stats.get(leaf, 0) + np.array(
            [row.label - p, p * (1 - p)]
        )
    assert len(leaf_stats) == 4
    for leaf, (gradient, hessian) in leaf_stats.items():
        assert last_tree[leaf].leaf_value == pytest.approx(0.05 * gradient / hessian)


def test_samples_vary_by_tree_but_not_by_partitioning(planted):
    first, second = (
        rows(planted.where(is_sampled(SMALL_MODEL_SETTINGS, tree_no)), "id")
        for tree_no in (1, 2)
    )
    assert (
        rows(planted.repartition(7).where(is_sampled(SMALL_MODEL_SETTINGS, 1)), "id")
        == first
        != second
    )


def test_max_depth_controls_tree_depth(planted):
    def get_depth(tree: Tree, node_index: int = 0) -> int:
        node = tree[node_index]
        return node.feature and 1 + max(
            get_depth(tree, child) or 0 for child in node[3:5]
        )

    for max_depth in (2, 9):
        (tree,) = boost(planted, Settings(max_trees=1, max_depth=max_depth)).model.trees
        assert get_depth(tree) == max_depth


def test_early_stopping_keeps_initial_trees_and_truncates_to_best_iteration(planted):
    train = planted.where("id % 5 > 0")
    validation = planted.where("id % 5 = 0")
    initial_model = boost(train, replace(SMALL_MODEL_SETTINGS, max_trees=2)).model
    model, aucs = boost(
        train, replace(SMALL_MODEL_SETTINGS, max_trees=60), initial_model, validation
    )

    assert model.trees[:2] == initial_model.trees
    assert (
        len(model) - 2
        == aucs.index(max(aucs)) + 1
        == len(aucs) - SMALL_MODEL_SETTINGS.patience
    )
    scored = model.score(validation).toPandas()
    assert auc(scored.probability, scored.label) == pytest.approx(max(aucs))


def test_permutation_importance_matches_brute_force_auc_drop(spark, awkward_dir):
    matrix = checkpoint(feature_matrix(Dataset(spark, awkward_dir).series()))
    model = BoostedTrees(
        tuple(random_tree(random.Random(seed), 9) for seed in range(12))
    )
    paired_rows = [
        row.asDict(recursive=True) for row in with_permuted_features(matrix).collect()
    ]
    assert sorted(tuple(row["stranger"].values()) for row in paired_rows) == rows(
        matrix, *FEATURES
    )

    def compute_auc(records: list[dict]) -> float:
        margins = [
            sum(t[find_leaf(t, row)].leaf_value for t in model.trees) for row in records
        ]
        return auc(margins, [row["label"] for row in records])

    actual = rows(metrics.permutation_importance(matrix, model))
    assert [name for name, *_ in actual] == sorted(FEATURES)
    assert any(auc_drop for *_, auc_drop in actual)
    for name, *values in actual:
        permuted_auc = compute_auc(
            [row | {name: row["stranger"][name]} for row in paired_rows]
        )
        assert values == pytest.approx(
            [permuted_auc, compute_auc(paired_rows) - permuted_auc]
        )


def test_feature_contributions_match_brute_force_path_attribution(spark, awkward_dir):
    matrix = feature_matrix(Dataset(spark, awkward_dir).series())
    model = BoostedTrees(
        tuple(random_tree(random.Random(n), n) for n in (1, 2, 9, 40, 64))
    )
    features_pdf = matrix.toPandas().sort_values("hashfunction")
    contributions = {name: np.zeros(len(features_pdf)) for name in FEATURES}
    margins = 0

    def add_contributions(
        tree: Tree, node_index: int, mask: np.ndarray, leaf_values: np.ndarray
    ) -> None:
        if (node := tree[node_index]).feature:
            left_mask = features_pdf[node.feature].to_numpy() <= node.threshold
            for child, child_mask in (
                (node.left_node, mask & left_mask),
                (node.right_node, mask & ~left_mask),
            ):
                if child_mask.any():
                    contributions[node.feature][child_mask] += (
                        leaf_values[child_mask].mean() - leaf_values[mask].mean()
                    )
                    add_contributions(tree, child, child_mask, leaf_values)

    for tree in model.trees:
        leaf_values = np.array(
            [
                tree[find_leaf(tree, row)].leaf_value
                for _, row in features_pdf.iterrows()
            ]
        )
        add_contributions(tree, 0, np.ones(len(leaf_values), bool), leaf_values)
        margins += leaf_values

    by_feature = (
        explain(matrix, model).toPandas().sort_values("hashfunction").groupby("feature")
    )
    for name in FEATURES:
        actual = by_feature.get_group(name)
        np.testing.assert_allclose(actual.contribution, contributions[name], atol=1e-12)
        np.testing.assert_allclose(actual.feature_value, features_pdf[name])
        np.testing.assert_allclose(
            actual.baseline + sum(contributions.values()), margins, atol=1e-12
        )
        np.testing.assert_allclose(actual.probability, 1 / (1 + np.exp(-margins)))
    assert explain(matrix.limit(0), model).isEmpty()
