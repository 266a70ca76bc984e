"""Tests for the model training queries, evaluated on held-out functions."""

from __future__ import annotations

import json
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.jobs import training
from emberline.ml.boosting import Settings, boost
from emberline.ml.logistic import LogisticModel
from emberline.ml.trees import BoostedTrees, ModelNotFoundError, Node
from emberline.operators.features import FeatureWindow, feature_matrix
from emberline.operators.sampling import stratified_split
from emberline.plans.training import queries
from emberline.session import checkpoint
from emberline.sources.dataset import Dataset
from emberline.trace import FEATURES
from tests.compare import auc, rows
from tests.made_up import make_input_df

FAST_SETTINGS = Settings(max_trees=3)


@pytest.fixture(scope="module")
def data(spark, data_dir):
    return Dataset(spark, data_dir)


@pytest.fixture(scope="module")
def matrix(data):
    return checkpoint(feature_matrix(data.series()))


@pytest.fixture
def run(spark, data_dir, table, monkeypatch):
    """Return a query runner whose saved outputs can be read through the `table` fixture."""
    monkeypatch.setattr(queries, "new_folder", lambda spark, name: table(name).path)
    monkeypatch.setattr(queries, "scratch_table", lambda spark, name: table(name))
    return lambda query: query(spark, data_dir)


@pytest.fixture
def fewer_trees(monkeypatch) -> int:
    """Cap the tree count for queries that repeat the fully tested `train_single_fit` fit."""

    def boost_with_tree_limit(examples, settings, *args, **kwargs):
        return boost(examples, replace(settings, max_trees=20), *args, **kwargs)

    monkeypatch.setattr(training, "boost", boost_with_tree_limit)
    return 20


def with_features(result, matrix):
    missing = [name for name in FEATURES if name not in result.columns]
    joined = result.join(
        matrix.select("hashfunction", *missing), "hashfunction"
    ).toPandas()
    assert len(joined) == matrix.count() == joined.hashfunction.nunique()
    return joined


def held_out(predictions):
    validation = predictions[predictions.split == "validation"]
    assert len(validation) == math.ceil(len(predictions) / 5)
    return validation


def beats_recent_calls_baseline(predictions) -> bool:
    baseline = auc(predictions.recent_invocations, predictions.label)
    return auc(predictions.probability, predictions.label) > baseline


def test_chunked_training(run, matrix, table):
    predictions = with_features(run(queries.train_invocation_model), matrix)
    validation = held_out(predictions)
    assert beats_recent_calls_baseline(validation)
    assert predictions.groupby(list(FEATURES)).probability.nunique().max() == 1
    assert (predictions.will_be_invoked == (predictions.probability >= 0.5)).all()

    report = table("model").notes["report"]
    assert report["n_functions"] == len(predictions)
    assert report["positive_rate"] == pytest.approx(predictions.label.mean())
    assert report["validation_auc"] == pytest.approx(
        auc(validation.probability, validation.label)
    )
    assert 5 <= report["n_trees"] == table("model").read().count() <= 500
    assert {point["chunk"] for point in report["curve"]} == {1, 2, 3, 4, 5}
    assert [entry["support"] for entry in report["classes"]][2] == len(validation)
    gains = [entry["total_gain"] for entry in report["importance"]]
    assert len(gains) == 9 and gains == sorted(gains, reverse=True)


def test_single_fit_training(run, matrix, table):
    assert beats_recent_calls_baseline(
        held_out(with_features(run(queries.train_single_fit), matrix))
    )
    assert table("model").notes["report"]["n_trees"] == 100


def test_published_trees_match_recomputed_gains_and_leaf_values(
    spark, run, matrix, table
):
    published = sorted(run(queries.publish_boosted_model).collect())
    features_pdf = matrix.toPandas()
    labels = features_pdf.label.to_numpy()
    weights = np.bincount(labels).max() / np.bincount(labels)[labels]
    margins = np.zeros(len(labels))

    def verify_subtree(
        tree: list[Node], node_index: int, mask: np.ndarray, p: np.ndarray
    ) -> float:
        node = tree[node_index]
        gradient, hessian = (weights * [labels - p, p * (1 - p)])[:, mask].sum(axis=1)
        assert mask.sum() >= 20
        if node.feature:
            left_mask = features_pdf[node.feature].to_numpy() <= node.threshold
            children_score = verify_subtree(tree, node.left_node, mask & left_mask, p)
            children_score += verify_subtree(
                tree, node.right_node, mask & ~left_mask, p
            )
            assert node.gain == pytest.approx(
                children_score - gradient**2 / hessian, abs=1e-8
            )
        else:
            assert node.leaf_value == pytest.approx(0.05 * gradient / hessian, abs=1e-8)
            margins[mask] += node.leaf_value
        return gradient**2 / hessian

    trees = [
        tuple(Node(**node) for node in json.loads(row.nodes_json)) for row in published
    ]
    for row, tree in zip(published, trees):
        assert (row.n_functions, 2 * row.n_leaves - 1) == (len(labels), len(tree))
        verify_subtree(tree, 0, np.ones(len(labels), bool), 1 / (1 + np.exp(-margins)))
    assert [row.tree_no for row in published] == list(range(1, 101))
    assert auc(margins, labels) > auc(features_pdf.recent_invocations, labels)
    assert BoostedTrees.load(spark, table("model").path).trees == tuple(trees)
    assert training.publish_model(matrix.where("label = 1"), table().path).isEmpty()


def test_validation_rows_do_not_leak_into_training(spark, matrix, table):
    is_held_out = F.col("split") == "validation"
    perturbed_df = stratified_split(matrix).withColumns(
        {
            name: F.when(is_held_out, F.col("label") * 7).otherwise(F.col(name))
            for name in FEATURES
        }
    )
    for name, source_df in (
        ("plain", matrix),
        ("scrambled", perturbed_df.drop("split")),
    ):
        training.train_at_once(source_df, table(name).path, FAST_SETTINGS)
    original_model, perturbed_model = (
        BoostedTrees.load(spark, table(n).path) for n in ("plain", "scrambled")
    )
    assert original_model == perturbed_model


def test_training_rejects_single_class_input(matrix, table):
    for train in (training.train_in_chunks, training.train_at_once):
        with pytest.raises(training.SingleClassError):
            train(matrix.where("label = 1"), table().path)
    assert training.train_logistic(matrix.where("label = 1"), table().path).isEmpty()
    assert not table().exists


def test_trains_on_four_functions_with_edge_case_rows(spark, table):
    calls = [
        ("a", 1),
        ("a", 1),
        ("a", 15000),
        ("é", 2),
        ("é", 20160),
        ("007", 14400),
        ("", 5),
    ]
    calls += [(None, 3), (None, 15000), ("only later", 14401)]
    columns = "hashfunction global_minute invocations"
    small_matrix = feature_matrix(
        make_input_df(spark, "minute_series", columns, [(*call, 1) for call in calls])
    )
    # The minimum leaf size prevents any split, so every function gets the same prediction.
    predictions = training.train_in_chunks(
        small_matrix, table().path, FAST_SETTINGS
    ).predictions.toPandas()
    assert sorted(predictions.hashfunction) == ["", "007", "a", "é"]
    assert len(held_out(predictions)) == predictions.probability.nunique() == 1
    assert 0 < predictions.probability[0] < 1


def test_continued_training_improves_stored_model(spark, run, data, matrix, table):
    validation = held_out(with_features(run(queries.continue_stored_model), matrix))
    auc_before = auc(validation.old_probability, validation.label)
    assert auc(validation.new_probability, validation.label) > auc_before
    assert table("model").notes["report"]["validation_auc_before"] == pytest.approx(
        auc_before
    )

    old = BoostedTrees.load(spark, data.path("model_trees"))
    new = BoostedTrees.load(spark, table("model").path)
    assert new.trees[: len(old)] == old.trees and len(old) < len(new) <= len(old) + 100
    with pytest.raises(ModelNotFoundError):
        training.continue_training(matrix, table("absent").path, table().path)


def test_recalibration_preserves_ranking_and_improves_brier_score(run, matrix, table):
    predictions = with_features(run(queries.recalibrate_stored_model), matrix)
    train = predictions[predictions.split == "train"]
    validation = held_out(predictions)
    assert train.new_probability.mean() == pytest.approx(train.label.mean(), abs=1e-3)
    assert (
        predictions.sort_values("old_probability").new_probability.diff().min() > -1e-12
    )

    errors = validation[["old_probability", "new_probability"]].sub(
        validation.label, axis=0
    )
    brier_before, brier_after = (errors**2).mean()
    report = table("model").notes["report"]
    assert (report["brier_score_before"], report["brier_score"]) == pytest.approx(
        (brier_before, brier_after)
    )
    assert brier_after < brier_before


def test_cross_validation(run, matrix, fewer_trees):
    predictions = with_features(run(queries.cross_validate_model), matrix)
    assert all(
        beats_recent_calls_baseline(fold) for _, fold in predictions.groupby("fold")
    )
    sizes = predictions.groupby(["label", "fold"]).size().unstack()
    assert (
        list(sizes) == [1, 2, 3] and (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    )


def test_tuning_saves_best_of_four_trials(run, matrix, table, fewer_trees):
    trials = run(queries.tune_model).toPandas()
    (best,) = trials[trials.is_best].itertuples()
    assert len(trials) == 4 and best.validation_auc == trials.validation_auc.max()
    assert best.n_train + best.n_validation == matrix.count()
    saved = table("model").notes["settings"]
    assert (saved["learning_rate"], saved["max_leaves"]) == (
        best.learning_rate,
        best.max_leaves,
    )

    by_trial = (
        table("predictions").read().toPandas().groupby(["learning_rate", "max_leaves"])
    )
    for trial in trials.itertuples():
        predictions = by_trial.get_group((trial.learning_rate, trial.max_leaves))
        assert auc(predictions.probability, predictions.label) == pytest.approx(
            trial.validation_auc
        )


def test_backtesting(run, fewer_trees):
    assert beats_recent_calls_baseline(run(queries.backtest_model).toPandas())


def test_backtest_does_not_leak_future_data(data):
    full_predictions, truncated_predictions = (
        rows(
            training.backtest(series, settings=FAST_SETTINGS).predictions,
            "hashfunction",
            "probability",
        )
        for series in (
            data.series(),
            data.series().where("global_minute <= 14400").repartition(3),
        )
    )
    assert full_predictions == truncated_predictions
    with pytest.raises(ValueError, match="must be known"):
        training.backtest(data.series(), past=FeatureWindow(2, 7, horizon_days=4))


def test_forecast_beats_naive_baseline(run, matrix, table, fewer_trees):
    forecasts = with_features(run(queries.forecast_call_volume), matrix)
    assert (
        np.isfinite(forecasts.predicted_calls).all()
        and forecasts.predicted_calls.min() >= 0
    )
    assert np.allclose(forecasts.naive_calls, forecasts.recent_invocations * 4 / 3)

    log_calls = np.log1p(
        held_out(forecasts)[["naive_calls", "predicted_calls", "horizon_calls"]]
    )
    naive_rmsle, model_rmsle, _ = np.sqrt(
        (log_calls.sub(log_calls.horizon_calls, axis=0) ** 2).mean()
    )
    assert model_rmsle < naive_rmsle
    report = table("model").notes["report"]
    assert report == pytest.approx(
        {"naive_error": naive_rmsle, "predicted_error": model_rmsle}
    )


def test_logistic_model_matches_newton_method_optimum(spark, run, matrix, table):
    actual = with_features(run(queries.logistic_baseline), matrix).sort_values(
        "hashfunction"
    )
    log_features = np.log1p(actual[list(FEATURES)].to_numpy(float))
    x = np.c_[
        np.ones(len(log_features)),
        (log_features - log_features.mean(0)) / log_features.std(0),
    ]
    ridge = np.diag([0] + [0.01] * 9)
    weights = np.zeros(10)
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - actual.label) / len(x) + ridge @ weights
        weights -= np.linalg.solve(x.T * (p * (1 - p)) @ x / len(x) + ridge, gradient)
    np.testing.assert_allclose(actual.probability, p, atol=1e-9)

    loaded_model = LogisticModel.load(spark, table("model").path)
    rescored = [
        value for _, value in rows(matrix, "hashfunction", loaded_model.probability())
    ]
    assert rescored == list(actual.probability)


def test_constant_feature_has_zero_coefficient(matrix):
    model = LogisticModel.fit(matrix.withColumn("days_active", F.lit(3)))
    assert model.terms[FEATURES.index("days_active")].coefficient == 0
