"""Nine activity features per function, and a label indicating whether it is invoked again.

Features are derived from partial aggregates that can be merged in any order. The batch matrix,
daily refresh and stream therefore share one definition, and each needs a single shuffle after
map-side aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions import bitsets
from emberline.functions.shapes import explode_rows
from emberline.operators.minutes import explode_active_minutes
from emberline.operators.series import filter_identified_rows
from emberline.trace import FEATURES, MINUTES_PER_DAY

# Aggregate function used to merge the partial results of each total.
_MERGE_AGGREGATES = {
    "total_invocations": F.sum,
    "active_minutes": F.sum,
    "active_days": F.bit_or,
    "max_invocations": F.max,
    "recent_invocations": F.sum,
    "early_invocations": F.sum,
    "horizon_invocations": F.sum,
}


@dataclass(frozen=True)
class FeatureWindow:
    """Day ranges for the feature history and the label horizon that follows it.

    The first `edge_days` of history form the early period, and the last `edge_days` the recent one.
    If `horizon_days` is None, the horizon includes every day after the cutoff.
    """

    first_day: int = 1
    cutoff_day: int = 10
    edge_days: int = 3
    horizon_days: int | None = None

    def __post_init__(self):
        if not 0 <= self.cutoff_day - self.first_day < bitsets.CAPACITY:
            raise ValueError(f"History must span 1 to {bitsets.CAPACITY} days.")


DEFAULT_FEATURE_WINDOW = FeatureWindow()


def _row_contributions(
    window: FeatureWindow, is_known: Column | bool = True
) -> dict[str, Column]:
    """Return a series row's contribution to each total. Only `is_known` rows count as history."""
    day, calls = F.col("day"), F.col("invocations")
    in_history = day.between(window.first_day, window.cutoff_day) & is_known
    in_horizon = day > window.cutoff_day
    if window.horizon_days is not None:
        in_horizon &= day <= window.cutoff_day + window.horizon_days
    contributions = {
        "total_invocations": (in_history, calls),
        "active_minutes": (in_history, 1),
        "active_days": (in_history, bitsets.singleton(day)),
        "max_invocations": (in_history, calls),
        "recent_invocations": (
            in_history & (day > window.cutoff_day - window.edge_days),
            calls,
        ),
        "early_invocations": (
            in_history & (day < window.first_day + window.edge_days),
            calls,
        ),
        "horizon_invocations": (in_horizon, calls),
    }
    return {
        name: F.when(condition, value).otherwise(0)
        for name, (condition, value) in contributions.items()
    }


def row_total_columns(window: FeatureWindow = DEFAULT_FEATURE_WINDOW) -> list[Column]:
    """Return the partial totals for one series row. Duplicate minutes each count as active."""
    return [value.alias(name) for name, value in _row_contributions(window).items()]


def merge_total_columns() -> list[Column]:
    """Return the aggregate expressions that merge partial totals."""
    return [agg_func(name).alias(name) for name, agg_func in _MERGE_AGGREGATES.items()]


def days_active() -> Column:
    return F.bit_count("active_days").cast("bigint").alias("days_active")


def function_totals(
    series: DataFrame, window: FeatureWindow = DEFAULT_FEATURE_WINDOW
) -> DataFrame:
    """Aggregate a batch or streaming series into totals per function."""
    row_totals = filter_identified_rows(series).select(
        "hashfunction", *row_total_columns(window)
    )
    return row_totals.groupBy("hashfunction").agg(*merge_total_columns())


def derive_features(totals: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `passthrough_cols`, the nine features and the label for rows with any history."""
    active_minutes = F.col("active_minutes")
    derived_cols = {
        "days_active": days_active(),
        "trend_ratio": F.col("recent_invocations") / (F.col("early_invocations") + 1),
        "avg_inv_per_min": F.col("total_invocations") / active_minutes,
        "activity_density": active_minutes / (days_active() * MINUTES_PER_DAY),
        "label": (F.col("horizon_invocations") > 0).cast("tinyint"),
    }
    return (
        totals.where(active_minutes > 0)
        .withColumns(derived_cols)
        .select(*passthrough_cols, *FEATURES, "label")
    )


def feature_matrix(
    series: DataFrame, window: FeatureWindow = DEFAULT_FEATURE_WINDOW
) -> DataFrame:
    """Compute features and the label per function ID, merging identical IDs across apps."""
    return derive_features(function_totals(series, window), "hashfunction")


def app_function_features(
    invocations: DataFrame, window: FeatureWindow = DEFAULT_FEATURE_WINDOW
) -> DataFrame:
    """Compute features and the label per app and function directly from daily invocation rows."""
    keys = ("hashapp", "hashfunction")
    totals = (
        explode_active_minutes(invocations, *keys)
        .dropna(subset=keys)
        .withColumnRenamed("calls", "invocations")
        .select(*keys, *row_total_columns(window))
        .groupBy(*keys)
        .agg(*merge_total_columns())
    )
    return derive_features(totals, *keys)


def point_in_time_features(
    series: DataFrame, cutoff_days: Sequence[int], horizon_days: int = 4
) -> DataFrame:
    """Build the feature matrix as of each cutoff day, using only history that had arrived by then.

    Totals for all cutoffs are aggregated into one row per function, so they share one scan and one
    shuffle.
    """

    def build_cutoff_totals(cutoff_day: int) -> dict[str, Column]:
        window = FeatureWindow(cutoff_day=cutoff_day, horizon_days=horizon_days)
        contributions = _row_contributions(
            window, is_known=F.col("arrival_day") <= cutoff_day
        )
        totals = {
            name: _MERGE_AGGREGATES[name](value)
            for name, value in contributions.items()
        }
        return {"cutoff_day": F.lit(cutoff_day), **totals}

    totals_by_cutoff = explode_rows(*map(build_cutoff_totals, sorted(set(cutoff_days))))
    totals = (
        filter_identified_rows(series).groupBy("hashfunction").agg(totals_by_cutoff)
    )
    return derive_features(totals, "cutoff_day", "hashfunction")


def class_balance(
    series: DataFrame, window: FeatureWindow = DEFAULT_FEATURE_WINDOW
) -> DataFrame:
    """Count training-set functions, positive labels and functions seen only in the horizon."""
    has_history = F.col("active_minutes") > 0
    has_horizon_calls = F.col("horizon_invocations") > 0
    n_functions = F.count_if(has_history)
    n_positive = F.count_if(has_history & has_horizon_calls)
    return function_totals(series, window).agg(
        n_functions.alias("n_functions"),
        n_positive.alias("n_positive"),
        F.try_divide(n_positive, n_functions).alias("positive_rate"),
        F.count_if(~has_history & has_horizon_calls).alias("n_horizon_only"),
    )
