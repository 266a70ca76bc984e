"""Test boosting on synthetic data for MLlib parity, low job counts and small intermediate datasets."""

from __future__ import annotations

import re
import uuid
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from emberline.jobs import training
from emberline.ml import blocks, boosting, metrics
from emberline.ml.boosting import Settings, boost
from emberline.ml.trees import BoostedTrees
from emberline.session import checkpoint
from emberline.trace import FEATURES
from tests.compare import auc, physical_plan, rows
from tests.conftest import SimulatedJobFailure


@pytest.fixture(scope="module")
def functions(spark):
    feature_cols = {
        name: F.floor(F.rand(seed) * 20) for seed, name in enumerate(FEATURES)
    }
    label = ((F.col("recent_invocations") > 8) != (F.rand(99) < 0.3)).cast("int")
    extra_cols = {
        "hashfunction": F.sha2(F.hex("id"), 256),
        "label": label,
        "weight": 1 + F.rand(50),
    }
    return checkpoint(
        spark.range(20_000, numPartitions=1)
        .withColumns(feature_cols)
        .withColumns(extra_cols)
    )


def count_spark_jobs(spark, action) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_single_tree_predictions_match_mllib(functions):
    settings = Settings(max_trees=1, max_leaves=64, row_share=1.0, learning_rate=1.0)
    model = boost(functions, settings, loss=boosting.squared_loss).model
    vectors_df = functions.withColumn("features", array_to_vector(F.array(*FEATURES)))
    forest = RandomForestRegressor(
        weightCol="weight",
        numTrees=1,
        bootstrap=False,
        featureSubsetStrategy="0.8",
        maxDepth=settings.max_depth,
        maxBins=1024,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=hash((settings.seed, 1)) % 2**31,
    )
    actual, expected = zip(
        *rows(
            forest.fit(vectors_df).transform(vectors_df), model.margin(), "prediction"
        )
    )
    assert actual == pytest.approx(expected)


def test_training_runs_one_job_per_tree_level(spark, functions):
    one_tree_jobs, three_tree_jobs = (
        count_spark_jobs(
            spark, lambda n=n: boost(functions, Settings(max_trees=n, max_depth=3))
        )
        for n in (1, 3)
    )
    assert three_tree_jobs - one_tree_jobs <= 2 * 3 + 1


def test_sliced_auc_curve_is_exact_without_exploding_scores(functions, monkeypatch):
    model = boost(functions, Settings(max_trees=3, max_depth=3)).model
    subset_df = functions.where("id < 3000")
    tree_counts = [1, 2, 3]
    assert "posexplode" not in physical_plan(
        metrics.auc_by_tree_count(subset_df, model, tree_counts)
    )

    monkeypatch.setattr(metrics, "_SLICE_ROWS", 400)
    margins, labels = zip(*rows(subset_df, model.margins(tree_counts), "label"))
    expected = [auc(scores, labels) for scores in zip(*margins)]
    assert metrics.auc_per_tree(subset_df, model) == pytest.approx(expected, abs=1e-12)


def test_fold_checkpoints_have_narrow_numeric_schema(functions, monkeypatch):
    checkpoint_dtypes = []

    def spy_checkpoint(df):
        checkpoint_dtypes.append([dtype for _, dtype in df.dtypes])
        return checkpoint(df)

    monkeypatch.setattr(boosting, "checkpoint", spy_checkpoint)
    training.cross_validate(functions, Settings(max_trees=1, max_depth=1))
    assert len(checkpoint_dtypes) == 3
    assert all(
        len(dtypes) <= 7 and {*dtypes} <= {"int", "bigint", "double"}
        for dtypes in checkpoint_dtypes
    )


def test_refit_resolves_all_64_leaves_from_binned_features(functions):
    leaf_id = sum(
        (F.col(name) > 9).cast("int") * 2**n for n, name in enumerate(FEATURES[:6])
    )
    settings = Settings(max_trees=1, max_leaves=64, row_share=1.0, feature_share=1.0)
    baseline_tree, refitted_tree = (
        boost(
            functions.withColumn("label", leaf_id), config, loss=boosting.squared_loss
        ).model.trees[0]
        for config in (settings, replace(settings, refit_on_all_rows=True))
    )
    assert len(baseline_tree) == 127
    assert [node.leaf_value for node in refitted_tree] == pytest.approx(
        [n.leaf_value for n in baseline_tree]
    )


def test_converts_each_fold_to_numpy_once_without_leaking_cached_rdds(
    spark, functions, monkeypatch
):
    converted_dfs = []
    map_in_arrow = type(functions).mapInArrow

    def spy_map_in_arrow(df, *args):
        converted_dfs.append(df)
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(functions), "mapInArrow", spy_map_in_arrow)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    training.cross_validate(functions, Settings(max_trees=6, max_depth=1))
    assert len(converted_dfs) == 3
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_log_loss_matches_spark_exactly(functions):
    p = 1 / (1 + F.exp(-F.col("margin")))
    hessian = F.greatest(p * (1 - p), F.lit(1e-6))
    margins_df = functions.withColumn(
        "margin", F.randn(7) * F.pow(10, F.col("id") % 6 - 2)
    )
    columns = "label", "margin", (F.col("label") - p) / hessian, hessian
    labels, margins, *expected = np.array(rows(margins_df, *columns)).T
    np.testing.assert_array_equal(boosting.log_loss(labels, margins), expected)


def test_refit_adds_one_job_per_tree(spark, functions):
    settings = Settings(max_trees=2, max_depth=1)
    baseline_jobs, refit_jobs = (
        count_spark_jobs(spark, lambda config=config: boost(functions, config))
        for config in (settings, replace(settings, refit_on_all_rows=True))
    )
    assert refit_jobs - baseline_jobs == settings.max_trees


def test_preprocessing_codegen_for_100_trees_stays_within_jit_limit(
    functions, monkeypatch, capsys
):
    def explain_and_abort(df):
        checkpoint(df)
        df.explain("codegen")
        raise SimulatedJobFailure

    monkeypatch.setattr(boosting, "checkpoint", explain_and_abort)
    with pytest.raises(SimulatedJobFailure):
        boost(functions, Settings(max_trees=100))
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize("depth", [0, 1, 6, 10])
@pytest.mark.parametrize("n_bins", [64, 1024])
def test_apply_route_matches_row_by_row_traversal(depth, n_bins):
    rng = np.random.default_rng(depth)
    leaf_type = np.min_scalar_type(2**depth).type
    bins = rng.integers(n_bins, size=(len(FEATURES), 500)).astype(
        np.min_scalar_type(n_bins)
    )
    splits = rng.integers([len(FEATURES), n_bins], size=(2**depth, 2)).tolist()

    def build_route(node: int) -> blocks.Route:
        if node >= len(splits):
            return leaf_type(node - len(splits))
        return blocks.make_split(
            *splits[node], build_route(2 * node), build_route(2 * node + 1)
        )

    def find_leaf(row: list[int], node: int = 1) -> int:
        while node < len(splits):
            feature, threshold = splits[node]
            node = 2 * node + (row[feature] > threshold)
        return node - len(splits)

    assert blocks.apply_route(build_route(1), bins).tolist() == list(
        map(find_leaf, bins.T.tolist())
    )
    assert blocks.apply_route(build_route(1), bins[:, :0]).tolist() == []


def test_published_model_is_identical_with_small_blocks(functions, table, monkeypatch):
    block_sizes, to_blocks = [], blocks.to_blocks

    def spy_to_blocks(df):
        blocks_rdd = to_blocks(df)
        block_sizes.extend(blocks_rdd.map(lambda block: len(block["label"])).collect())
        return blocks_rdd

    settings = Settings(max_trees=7, max_depth=3)
    expected = sorted(
        training.publish_model(functions, table("whole").path, settings).collect()
    )
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 150, raising=False)
    monkeypatch.setattr(blocks, "to_blocks", spy_to_blocks)
    assert (
        sorted(training.publish_model(functions, table().path, settings).collect())
        == expected
    )
    assert (max(block_sizes), sum(block_sizes)) == (150, functions.count())


def test_single_fit_report_scores_each_holdout_row_once(
    spark, functions, table, monkeypatch
):
    n_scored = spark.sparkContext.accumulator(0)
    from_leaves = BoostedTrees.from_leaves

    def spy_from_leaves(model, combine, item_type):
        def count_and_combine(n_rows, exit_leaves):
            n_scored.add(n_rows)
            return combine(n_rows, exit_leaves)

        return from_leaves(model, count_and_combine, item_type)

    monkeypatch.setattr(BoostedTrees, "from_leaves", spy_from_leaves)
    training.train_at_once(functions, table().path, Settings(max_trees=1, max_depth=1))
    assert n_scored.value == functions.count() // 5
