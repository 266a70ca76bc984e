"""Previews and data quality checks for the ingested daily tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import app_links, quality
from emberline.sources.dataset import Dataset


def table_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five full rows from each file family's first day as JSON."""
    dataset = Dataset(spark, data_dir)
    return quality.table_previews(
        {
            "daily_invocations": dataset.invocations(),
            "daily_durations": dataset.durations(),
            "daily_memory": dataset.memory(),
        }
    )


def trace_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing IDs, duplicate keys and rows, and invalid measures per table and day."""
    dataset = Dataset(spark, data_dir)
    invocations_df = dataset.invocations()
    return quality.trace_quality_report(
        invocations_df, dataset.durations(), dataset.memory()
    )


def reconcile_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each function's daily invocations with execution counts in its duration rows."""
    dataset = Dataset(spark, data_dir)
    return quality.reconcile_call_counts(dataset.invocations(), dataset.durations())


def linked_app_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group apps linked by shared function IDs, which conflate their invocations in features."""
    return app_links.linked_app_groups(Dataset(spark, data_dir).invocations())
