"""Unsupervised learning jobs for demand clustering and anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberline.ml import anomalies, clustering
from emberline.session import checkpoint, create_local_dataframe
from emberline.sources.table import Table


def cluster_demand_shapes(
    series_df: DataFrame, centroids_table: Table, k: int = 4
) -> DataFrame:
    """Store `k` daily demand profile centroids and return each function's cluster and distance."""
    clusters = clustering.cluster_profiles(
        checkpoint(clustering.hourly_profiles(series_df)), k
    )
    centroid_rows = enumerate(clusters.centres, start=1)
    schema = "cluster int, centre array<double>"
    centroids_table.replace(
        create_local_dataframe(series_df.sparkSession, centroid_rows, schema).coalesce(
            1
        )
    )
    return clusters.members.drop("profile")


def detect_anomalous_days(
    invocations_df: DataFrame,
    durations_df: DataFrame,
    memory_df: DataFrame,
    correlations_table: Table,
) -> DataFrame:
    """Fit and store a baseline of app metric correlations, then score each app-day against it."""
    app_days_df = checkpoint(
        anomalies.with_deviations(
            anomalies.aggregate_app_days(invocations_df, durations_df, memory_df)
        )
    )
    baseline = anomalies.CorrelationBaseline.fit(app_days_df)
    correlations_table.replace(baseline.to_frame(app_days_df.sparkSession).coalesce(1))
    return baseline.judge(app_days_df)
