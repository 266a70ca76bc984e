"""Queries that build and update the sparse series and track function activity over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.grid import day_of
from emberline.jobs import series as jobs
from emberline.operators import series, sketches
from emberline.operators.features import DEFAULT_FEATURE_WINDOW
from emberline.plans import scratch_table
from emberline.sources.dataset import Dataset


def combine_sparse_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all wide daily rows to one row per active minute, then write and return them."""
    invocations_df = Dataset(spark, data_dir).invocations()
    return jobs.combine_series(invocations_df, scratch_table(spark, "series")).drop(
        "day"
    )


def merge_late_series_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write on-time rows by function and minute, then merge late-arriving rows by event day."""
    series_df = Dataset(spark, data_dir).series()
    is_late = F.col("arrival_day") > day_of(F.col("global_minute"))
    totals_table = scratch_table(spark, "minute-totals")
    jobs.merge_series_rows(series_df.where(~is_late), "punctual", totals_table)
    jobs.merge_series_rows(series_df.where(is_late), "late", totals_table)
    return totals_table.read()


def downsample_aged_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the series partitioned by day, then downsample older days to hourly granularity."""
    spans_table = scratch_table(spark, "spans")
    jobs.store_spans(Dataset(spark, data_dir).series(), spans_table)
    return jobs.roll_up_old_days(spans_table, DEFAULT_FEATURE_WINDOW.cutoff_day)


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, invocations, functions and late rows per day; day 0 covers the whole series."""
    return series.series_stats(Dataset(spark, data_dir).series())


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily invocation completeness by arrival delay to help schedule feature builds."""
    return series.arrival_completeness(Dataset(spark, data_dir).series())


def function_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily invocations, cumulative active days and idle days per function."""
    return series.function_daily_activity(Dataset(spark, data_dir).series())


def function_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention rates for cohorts of functions grouped by first-seen day."""
    return series.function_retention(Dataset(spark, data_dir).series())


def approx_active_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct active functions per day range."""
    series_df = Dataset(spark, data_dir).series()
    daily_sketches = jobs.refresh_function_sketches(
        series_df, scratch_table(spark, "sketches")
    )
    return sketches.active_functions_by_range(daily_sketches)
