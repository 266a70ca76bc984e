"""Queries that train models on the trace, save them and return their predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.jobs import end_to_end, patterns, training
from emberline.plans import scratch_table
from emberline.plans.features.queries import build_feature_matrix
from emberline.session import new_folder
from emberline.sources.dataset import Dataset

_HOLDOUT_COLUMNS = ("hashfunction", "label", "split")


def train_invocation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees over five training chunks, with early stopping on AUC for each."""
    features_df = build_feature_matrix(spark, data_dir)
    result = training.train_in_chunks(features_df, new_folder(spark, "model"))
    return result.predictions.select(
        *_HOLDOUT_COLUMNS, "probability", "will_be_invoked"
    )


def trace_files_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files, build the series and train a model in one resumable job."""
    deliveries = Dataset(spark, data_dir).deliveries()
    return end_to_end.run_training_pipeline(
        deliveries, Dataset(spark, new_folder(spark, "end-to-end"))
    )


def train_single_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 100 boosted trees on the full training set in a single fit."""
    features_df = build_feature_matrix(spark, data_dir)
    result = training.train_at_once(features_df, new_folder(spark, "model"))
    return result.predictions.select(
        *_HOLDOUT_COLUMNS, "probability", "will_be_invoked"
    )


def publish_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new version of the boosted model on all functions and list its published trees."""
    features_df = build_feature_matrix(spark, data_dir)
    return training.publish_model(features_df, new_folder(spark, "model")).select(
        "tree_no",
        "n_functions",
        F.size(F.array_compact("nodes.leaf_value")).alias("n_leaves"),
        F.to_json("nodes", {"ignoreNullFields": "false"}).alias("nodes_json"),
    )


def continue_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue training the saved model on the current series, preserving its existing trees."""
    features_df = build_feature_matrix(spark, data_dir)
    model_path = Dataset(spark, data_dir).path("model_trees")
    result = training.continue_training(
        features_df, model_path, new_folder(spark, "model")
    )
    new_probability = F.col("probability").alias("new_probability")
    return result.predictions.select(
        *_HOLDOUT_COLUMNS, "old_probability", new_probability
    )


def recalibrate_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate the saved model's probabilities to match observed invocation rates."""
    features_df = build_feature_matrix(spark, data_dir)
    model_path = Dataset(spark, data_dir).path("model_trees")
    result = training.recalibrate(features_df, model_path, new_folder(spark, "model"))
    new_probability = F.col("probability").alias("new_probability")
    return result.predictions.select(
        *_HOLDOUT_COLUMNS, "old_probability", new_probability
    )


def cross_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold prediction for each function using three-fold cross-validation."""
    result = training.cross_validate(build_feature_matrix(spark, data_dir))
    return result.predictions.select("hashfunction", "label", "fold", "probability")


def tune_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search two learning rates and two tree sizes on one holdout and save the best model."""
    features_df = build_feature_matrix(spark, data_dir)
    return training.tune(
        features_df, new_folder(spark, "model"), scratch_table(spark, "predictions")
    )


def backtest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate production by training on features from days 1-6 and scoring on days 5-10."""
    result = training.backtest(Dataset(spark, data_dir).series())
    return result.predictions.select(
        "hashfunction", "recent_invocations", "label", "probability"
    )


def forecast_call_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each function's invocations over the next four days, alongside a naive baseline."""
    series_df = Dataset(spark, data_dir).series()
    result = training.train_call_forecast(series_df, new_folder(spark, "model"))
    return result.predictions.select(
        "hashfunction", "horizon_calls", "naive_calls", "split", "predicted_calls"
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each function with regularised logistic regression on log-transformed features."""
    features_df = build_feature_matrix(spark, data_dir)
    predictions_df = training.train_logistic(features_df, new_folder(spark, "model"))
    return predictions_df.select("hashfunction", "label", "probability")


def demand_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group functions into four clusters by hourly demand profile to guide workload co-location."""
    series_df = Dataset(spark, data_dir).series()
    return patterns.cluster_demand_shapes(series_df, scratch_table(spark, "centres"))


def detect_unusual_app_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily anomaly scores against each app's baseline demand, latency and memory."""
    dataset = Dataset(spark, data_dir)
    return patterns.detect_anomalous_days(
        dataset.invocations(),
        dataset.durations(),
        dataset.memory(),
        scratch_table(spark, "correlations"),
    )
