"""Detect daily anomalies in each app's demand, latency and memory usage.

Each measure is log-transformed and compared with the app's median. That day's fleet-wide shift is
subtracted so that effects such as weekends are not flagged. Correlations between the deviations
are then estimated across the fleet. Each day is scored by its Mahalanobis distance over the
available measures: more calls with more memory is normal, while more memory alone may not be.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.operators.joins import union_tables
from emberline.operators.latency import TAIL_LATENCY_COLUMN, has_valid_duration
from emberline.operators.memory import ALLOCATED_MB_COLUMN, filter_valid_readings
from emberline.operators.minutes import explode_active_minutes
from emberline.session import checkpoint, create_local_dataframe

MEASURES = ("calls", "peak_calls", "mean_ms", "p99_ms", "avg_mem")
_COUNTS = ("calls", "peak_calls")

# Minimum days of data per app and measure for a deviation to be meaningful.
MIN_DAYS = 4
# Weight, in days, of the fleet-wide prior that is blended into each app's spread.
PRIOR_DAYS = 4
# Floor the spread at about 5%, however stable the fleet is.
MIN_SPREAD = 0.05
# Clip deviations to this magnitude during fitting so that outliers do not distort the baseline.
CLIP = 3.0
SHRINKAGE = 0.1
# Ratio of mean absolute deviation to standard deviation for a normal distribution.
_MEAN_ABS_DEVIATION = (2 / np.pi) ** 0.5


def aggregate_app_days(
    invocations: DataFrame, durations: DataFrame, memory: DataFrame
) -> DataFrame:
    """Aggregate `MEASURES` for each day and app in any input table. Unknown values are null."""
    calls = explode_active_minutes(invocations, "hashapp").select(
        "day", "hashapp", "calls"
    )
    latencies = durations.where(has_valid_duration()).select(
        "day", "hashapp", "count", "average", TAIL_LATENCY_COLUMN
    )
    allocations = (
        filter_valid_readings(memory)
        .where(F.col(ALLOCATED_MB_COLUMN) >= 0)
        .select("day", "hashapp", ALLOCATED_MB_COLUMN)
    )
    return (
        union_tables(calls, latencies, allocations)
        .where(F.col("hashapp").isNotNull())
        .groupBy("day", "hashapp")
        .agg(
            F.coalesce(F.sum("calls"), F.lit(0)).alias("calls"),
            F.coalesce(F.max("calls"), F.lit(0)).alias("peak_calls"),
            (F.sum(F.col("count") * F.col("average")) / F.sum("count")).alias(
                "mean_ms"
            ),
            F.max(
                F.when(F.col(TAIL_LATENCY_COLUMN) >= 0, F.col(TAIL_LATENCY_COLUMN))
            ).alias("p99_ms"),
            F.avg(ALLOCATED_MB_COLUMN).alias("avg_mem"),
        )
    )


def with_deviations(app_days: DataFrame) -> DataFrame:
    """Add `deviations`: each measure's deviation from baseline, scaled by the app's spread."""
    app_window = Window.partitionBy("hashapp")

    def app_median(measure: str) -> Column:
        return F.when(
            F.count(measure).over(app_window) >= MIN_DAYS,
            F.median(measure).over(app_window),
        )

    def log_ratio(index: int) -> Column:
        return F.log1p(MEASURES[index]) - F.log1p(F.col("usual")[index])

    def map_measures(expression: Callable[[int], Column]) -> Column:
        return F.array(*map(expression, range(len(MEASURES))))

    with_medians = checkpoint(
        app_days.withColumn("usual", F.array(*map(app_median, MEASURES)))
    )
    fleet_stats = with_medians.groupBy("day").agg(
        map_measures(lambda i: F.percentile_approx(log_ratio(i), 0.5)).alias(
            "fleet_shift"
        ),
        map_measures(lambda i: F.avg(F.abs(log_ratio(i)))).alias("fleet_spread"),
    )

    def compute_deviation(index: int) -> Column:
        residual = log_ratio(index) - F.col("fleet_shift")[index]
        # Use a leave-one-out estimate so that an outlier cannot mask itself by inflating the spread.
        other_days_sum = F.sum(F.abs(residual)).over(app_window) - F.abs(residual)
        smoothed_sum = other_days_sum + PRIOR_DAYS * F.col("fleet_spread")[index]
        spread = (
            smoothed_sum
            / (F.count(residual).over(app_window) - 1 + PRIOR_DAYS)
            / _MEAN_ABS_DEVIATION
        )
        # Allow for Poisson noise: a small count varies randomly by about its square root.
        noise = (
            1 / F.sqrt(1 + F.col("usual")[index])
            if MEASURES[index] in _COUNTS
            else F.lit(0)
        )
        return residual / F.greatest(spread, noise, F.lit(MIN_SPREAD))

    deviations = map_measures(compute_deviation).alias("deviations")
    return with_medians.join(F.broadcast(fleet_stats), "day").select(
        *with_medians.columns, deviations
    )


@dataclass(frozen=True)
class CorrelationBaseline:
    """Correlation matrix of the deviations of the `MEASURES`."""

    correlations: np.ndarray

    @classmethod
    def fit(cls, app_days: DataFrame) -> CorrelationBaseline:
        n = len(MEASURES)
        clipped = [
            f"greatest(least(nvl(deviations[{i}], 0), {CLIP}), -{CLIP})"
            for i in range(n)
        ]
        sums = app_days.selectExpr(
            *(f"nvl(sum({a} * {b}), 0)" for a, b in product(clipped, clipped))
        )
        moments = np.reshape(sums.first(), (n, n)) + np.eye(n)
        scale = np.sqrt(np.diag(moments))
        return cls(
            (1 - SHRINKAGE) * moments / np.outer(scale, scale) + SHRINKAGE * np.eye(n)
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = (
            (*pair, r)
            for pair, r in zip(product(MEASURES, MEASURES), self.correlations.flat)
        )
        return create_local_dataframe(
            spark, rows, "measure_a string, measure_b string, correlation double"
        )

    def judge(self, app_days: DataFrame, threshold: float = 4.0) -> DataFrame:
        """Add `score`, `is_unusual`, `main_measure` (largest deviation) and its `usual_value`.

        The score is a z-score, so days with different available measures are comparable. It is
        null for an app with too few days, which is never flagged.
        """
        is_observed = F.transform("deviations", lambda deviation: deviation.isNotNull())
        n = F.size(F.array_compact("deviations"))
        pairs = enumerate(product(range(len(MEASURES)), repeat=2))
        terms = (
            f"nvl(weights[{k}] * deviations[{i}] * deviations[{j}], 0)"
            for k, (i, j) in pairs
        )
        # Wilson and Hilferty (1931): the cube root of a chi-squared value is close to normal.
        variance = 2 / (9 * n)
        cube_root = F.cbrt(F.expr(" + ".join(terms)) / n)
        score = F.when(n > 0, (cube_root - 1 + variance) / F.sqrt(variance))
        magnitudes = F.transform("deviations", lambda deviation: F.abs(deviation))
        max_position = F.array_position(magnitudes, F.array_max(magnitudes)).cast("int")
        return (
            app_days.withColumn("known", is_observed)
            .join(F.broadcast(self._weights(app_days.sparkSession)), "known")
            .select(
                *app_days.drop("usual", "deviations").columns,
                score.alias("score"),
                F.coalesce(score > threshold, F.lit(False)).alias("is_unusual"),
                F.element_at(F.lit(list(MEASURES)), max_position).alias("main_measure"),
                F.element_at("usual", max_position).alias("usual_value"),
            )
        )

    def _weights(self, spark: SparkSession) -> DataFrame:
        """Return the inverse correlation matrix for each subset of observed measures."""
        rows = []
        for mask in product((False, True), repeat=len(MEASURES)):
            weights = np.zeros_like(self.correlations)
            indices = np.ix_(mask, mask)
            weights[indices] = np.linalg.inv(self.correlations[indices])
            rows.append((mask, weights.ravel()))
        return create_local_dataframe(
            spark, rows, "known array<boolean>, weights array<double>"
        )
