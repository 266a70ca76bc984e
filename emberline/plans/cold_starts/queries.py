"""Queries on cold start frequency, latency impact and keep-alive policies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import cold_starts
from emberline.sources.dataset import Dataset


def cold_start_candidates(
    spark: SparkSession, data_dir: str, day: int = 4
) -> DataFrame:
    """Return the top ten functions by tail latency called in four sampled minutes of `day`."""
    dataset = Dataset(spark, data_dir)
    return cold_starts.cold_start_candidates(
        dataset.invocations(), dataset.durations(), day
    )


def function_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure idle gaps between calls to identify scheduled or cold-start-prone functions."""
    return cold_starts.function_idle_gaps(Dataset(spark, data_dir).series())


def keep_alive_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cold starts with idle warm time for keep-alive periods of 5 to 120 minutes."""
    return cold_starts.keep_alive_tradeoff(Dataset(spark, data_dir).series())


def learned_keep_alive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-function warm windows on days 1-10; compare with a fixed keep-alive on later days."""
    return cold_starts.learned_keep_alive(Dataset(spark, data_dir).series())


def cold_start_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each function's daily latency and cold starts, estimated from its app's idle gaps."""
    dataset = Dataset(spark, data_dir)
    return cold_starts.cold_start_latency(dataset.invocations(), dataset.durations())
