"""Queries for execution latency by function, app, owner and trigger type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import latency, sketches
from emberline.sources.dataset import Dataset


def latency_outliers(
    spark: SparkSession, data_dir: str, day: int | None = None
) -> DataFrame:
    """Return the top ten function rows by tail latency for each day, or for `day`."""
    return latency.latency_outliers(Dataset(spark, data_dir).durations(), day)


def demand_latency_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each function's daily demand with its mean and tail latency."""
    dataset = Dataset(spark, data_dir)
    return latency.demand_latency_join(dataset.invocations(), dataset.durations())


def owner_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up execution counts and compute time at the app, owner and fleet levels."""
    return latency.owner_usage_rollup(Dataset(spark, data_dir).durations())


def app_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's daily execution-weighted mean latency and top function by tail latency."""
    return latency.app_latency_summary(Dataset(spark, data_dir).durations())


def latency_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days where a function's tail latency is at least twice its prior-week baseline."""
    return latency.latency_regressions(Dataset(spark, data_dir).durations())


def trigger_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact execution-weighted p50, p90 and p99 of mean duration per trigger type."""
    dataset = Dataset(spark, data_dir)
    return latency.trigger_latency_percentiles(
        dataset.invocations(), dataset.durations()
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate tail latency quantiles per day; day 0 covers the whole trace."""
    return sketches.latency_quantiles(Dataset(spark, data_dir).durations())
