"""Jobs that refresh feature tables by day or backfill them by cutoff."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.jobs.days import DayVersions, sync_changed_days
from emberline.operators import features
from emberline.operators.series import distinct_days, filter_identified_rows
from emberline.sources.table import Table

log = logging.getLogger(__name__)


def refresh_totals(
    series_df: DataFrame,
    totals_table: Table,
    source_versions: DayVersions | None = None,
) -> DataFrame:
    """Incrementally merge new batches of `series_df` into the stored per-function totals.

    A batch is all rows of one `arrival_day` and must be complete. The new-batch filter is pushed
    down to the scan, so a series partitioned by `arrival_day` is never read twice. Pass
    `source_versions` if days can be rewritten. A change to an already merged day triggers a full
    recompute, because a max aggregate cannot be retracted.
    """
    merged_days, has_totals = (
        totals_table.notes.get("arrival_days", []),
        totals_table.exists,
    )
    source_versions, synced_versions = source_versions or {}, dict(
        totals_table.notes.get("source_stamps", ())
    )
    if stale_days := [
        day
        for day in merged_days
        if source_versions.get(day) != synced_versions.get(day)
    ]:
        log.warning(
            "Days %s have changed since they were merged; starting over.", stale_days
        )
        merged_days, has_totals = [], False

    new_days = distinct_days(
        series_df.where(~F.col("arrival_day").isin(merged_days)), "arrival_day"
    )
    if new_days or not has_totals:
        partial_totals_df = filter_identified_rows(
            series_df.where(F.col("arrival_day").isin(new_days))
        ).select(
            "hashfunction",
            *features.row_total_columns(),
            F.col("arrival_day").alias("last_arrival_day"),
        )
        if has_totals:
            partial_totals_df = partial_totals_df.unionByName(totals_table.read())
        totals_df = partial_totals_df.groupBy("hashfunction").agg(
            *features.merge_total_columns(),
            F.max("last_arrival_day").alias("last_arrival_day"),
        )
        totals_table.replace(
            totals_df,
            arrival_days=merged_days + new_days,
            source_stamps=list(source_versions.items()),
        )
        log.info("Merged the batches of days %s into %s.", new_days, totals_table.path)
    return totals_table.read()


def refresh_feature_matrix(
    series_table: Table, daily_totals_table: Table, features_table: Table
) -> DataFrame:
    """Sync the feature matrix with a combined series whose day partitions may be overwritten.

    Per-function totals are stored by day, so only the changed partitions of the series are read.
    """

    def compute_daily_totals(is_changed: Column) -> DataFrame:
        changed_df = filter_identified_rows(series_table.read().where(is_changed))
        row_totals_df = changed_df.select(
            "hashfunction", "day", *features.row_total_columns()
        )
        return row_totals_df.groupBy("hashfunction", "day").agg(
            *features.merge_total_columns()
        )

    source_versions = {
        int(day): version for day, version in series_table.stamps("day").items()
    }
    daily_totals_df = sync_changed_days(
        source_versions, compute_daily_totals, daily_totals_table
    )
    if features_table.notes.get("totals_version") != daily_totals_table.version:
        totals_df = daily_totals_df.groupBy("hashfunction").agg(
            *features.merge_total_columns()
        )
        features_df = features.derive_features(totals_df, "hashfunction")
        features_table.replace(features_df, totals_version=daily_totals_table.version)
    return features_table.read()


def backfill_features(
    series_df: DataFrame, cutoff_days: Sequence[int], output: Table
) -> DataFrame:
    """Write point-in-time features for each of `cutoff_days`, leaving other partitions unchanged."""
    features_df = features.point_in_time_features(series_df, cutoff_days)
    output.replace_partitions(features_df, "cutoff_day", cutoff_days)
    return output.read()
