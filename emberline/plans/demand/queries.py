"""Queries for invocation demand over time, by app, function and trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import demand, series, sketches
from emberline.sources.dataset import Dataset


def fleet_demand(
    spark: SparkSession, data_dir: str, day: int | None = None
) -> DataFrame:
    """Return per-minute counts for the demand chart: 20 function rows per day, or for `day`."""
    return demand.fleet_demand(Dataset(spark, data_dir).invocations(), day)


def fleet_minute_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fleet-wide invocations, active functions and active apps for every trace minute."""
    return demand.fleet_minute_demand(Dataset(spark, data_dir).invocations())


def app_demand_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each app's peak minute and compare it with the app's baseline load."""
    return demand.app_demand_peaks(Dataset(spark, data_dir).invocations())


def app_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate concurrent executions per app for instance pool sizing."""
    dataset = Dataset(spark, data_dir)
    return demand.app_concurrency(dataset.invocations(), dataset.durations())


def trigger_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of invocations by hour of day for each trigger type."""
    return demand.trigger_hourly_profile(Dataset(spark, data_dir).invocations())


def noisy_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the apps driving each day's 15 busiest minutes, with their memory burst factors."""
    dataset = Dataset(spark, data_dir)
    return demand.noisy_neighbours(dataset.invocations(), dataset.memory())


def demand_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all functions by invocation count to measure demand concentration."""
    return series.demand_concentration(Dataset(spark, data_dir).series())


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes where a function has at least 20 invocations and 5x its prior-hour peak."""
    return series.demand_spikes(Dataset(spark, data_dir).series())


def approx_heavy_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: functions that account for at least 1% of a day's invocations."""
    return sketches.heavy_hitter_functions(Dataset(spark, data_dir).series())
