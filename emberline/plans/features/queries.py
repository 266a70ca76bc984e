"""Queries that build, split and profile the feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.jobs import features as jobs
from emberline.operators import distributions, features, sampling, sketches
from emberline.plans import scratch_table
from emberline.session import checkpoint
from emberline.sources.dataset import Dataset


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build nine activity features per function from days 1-10, labelled by later invocation."""
    return features.feature_matrix(Dataset(spark, data_dir).series())


def app_function_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features and labels from wide daily rows, keyed by both app and function ID."""
    return features.app_function_features(Dataset(spark, data_dir).invocations())


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-function totals for batches up to the cutoff, then merge the remaining batches."""
    series_df = Dataset(spark, data_dir).series()
    state_table = scratch_table(spark, "totals")
    arrived_by_cutoff = (
        F.col("arrival_day") <= features.DEFAULT_FEATURE_WINDOW.cutoff_day
    )
    jobs.refresh_totals(series_df.where(arrived_by_cutoff), state_table)
    totals_df = jobs.refresh_totals(series_df, state_table)
    return totals_df.withColumn(
        "active_days", features.days_active()
    ).withColumnRenamed("active_days", "days_active")


def rolling_cutoff_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time features and labels for days 6-10 from data available at the time."""
    series_df = Dataset(spark, data_dir).series()
    return jobs.backfill_features(
        series_df, range(6, 11), scratch_table(spark, "backfill")
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of training functions and the fraction that are invoked again."""
    return features.class_balance(Dataset(spark, data_dir).series())


def _build_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        build_feature_matrix(spark, data_dir).select("hashfunction", "label")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of functions for validation using a seeded, stratified split."""
    return sampling.stratified_split(_build_labels(spark, data_dir))


def weighted_training_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split functions into five chunks and upweight the minority class within each."""
    return sampling.with_class_weights(
        sampling.assign_training_chunks(_build_labels(spark, data_dir))
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distribution of each feature by label."""
    return distributions.feature_profile(build_feature_matrix(spark, data_dir))


def feature_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank correlations among the features and label to identify redundant features."""
    return distributions.feature_rank_correlations(
        build_feature_matrix(spark, data_dir)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of all nine features as a compact monitoring baseline."""
    return sketches.feature_quantiles(build_feature_matrix(spark, data_dir))
