"""Queries for app memory allocation and right-sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.ml.trees import BoostedTrees
from emberline.operators import memory
from emberline.operators.features import DEFAULT_FEATURE_WINDOW, app_function_features
from emberline.sources.dataset import Dataset


def memory_audit(
    spark: SparkSession, data_dir: str, day: int | None = None
) -> DataFrame:
    """Return 50 memory readings for each day that has memory data, or for `day`."""
    return memory.memory_audit(Dataset(spark, data_dir).memory(), day)


def bursty_apps(spark: SparkSession, data_dir: str, day: int = 1) -> DataFrame:
    """Return the ten apps with the highest peak memory relative to their mean on `day`."""
    return memory.bursty_apps(Dataset(spark, data_dir).memory(), day)


def app_memory_burstiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's mean and peak memory, burst factor and growth over all collected days."""
    return memory.app_memory_burstiness(Dataset(spark, data_dir).memory())


def app_memory_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each app's daily memory allocation with its invocations and compute time."""
    dataset = Dataset(spark, data_dir)
    return memory.app_memory_efficiency(
        dataset.memory(), dataset.invocations(), dataset.durations()
    )


def app_memory_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each app's memory limit from days 1-10 and report how often it is later exceeded."""
    return memory.app_memory_limits(
        Dataset(spark, data_dir).memory(), DEFAULT_FEATURE_WINDOW.cutoff_day
    )


def reclaimable_app_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the apps that the saved model predicts will be idle, with their reclaimable memory."""
    dataset = Dataset(spark, data_dir)
    model = BoostedTrees.load(spark, dataset.path("model_trees"))
    scores_df = model.score(app_function_features(dataset.invocations()))
    return memory.reclaimable_app_memory(
        scores_df, dataset.memory(), DEFAULT_FEATURE_WINDOW.cutoff_day
    )
