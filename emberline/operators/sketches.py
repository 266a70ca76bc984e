"""Bounded-size sketches for frequent queries: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.numbers import nearest_rank
from emberline.functions.shapes import melt
from emberline.operators.latency import TAIL_LATENCY_COLUMN
from emberline.operators.series import WHOLE_TRACE, filter_identified_rows
from emberline.session import create_local_dataframe
from emberline.trace import FEATURES, TRACE_DAYS

# 2**14 registers: about 8 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14
# A quantile's rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
CALL_COUNTERS = 4096


def daily_function_sketches(series: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of the active functions per day."""
    sketch = F.hll_sketch_agg("hashfunction", HLL_PRECISION)
    return filter_identified_rows(series).groupBy("day").agg(sketch.alias("sketch"))


def active_functions_by_range(
    sketches: DataFrame, last_day: int = TRACE_DAYS
) -> DataFrame:
    """Estimate the number of distinct active functions in every day range by merging sketches."""
    calendar = create_local_dataframe(
        sketches.sparkSession, zip(range(1, last_day + 1)), "day int"
    )
    return (
        sketches.where(F.col("day").between(1, last_day))
        .unionByName(calendar, allowMissingColumns=True)
        .withColumn("first_day", F.explode(F.sequence(F.lit(1), "day")))
        .withColumn("last_day", F.explode(F.sequence("day", F.lit(last_day))))
        .groupBy("first_day", "last_day")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_functions"))
    )


def _approx_quantiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    estimates = F.percentile_approx(
        value_col, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    percentile = F.lit(list(percentiles))[F.col("index")]
    return (
        df.groupBy(group_col)
        .agg(F.count(value_col).alias("n_values"), estimates.alias("estimates"))
        .select(
            group_col, "n_values", F.posexplode("estimates").alias("index", value_col)
        )
        .select(group_col, percentile.alias("percentile"), "n_values", value_col)
    )


def latency_quantiles(
    durations: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of function p99 latency per day, and across all days as day 0."""
    latencies = durations.where(F.col(TAIL_LATENCY_COLUMN).isNotNull()).select(
        F.explode(F.array("day", F.lit(WHOLE_TRACE))).alias("day"),
        F.col(TAIL_LATENCY_COLUMN).alias("latency_ms"),
    )
    return _approx_quantiles(latencies, "day", "latency_ms", percentiles)


def feature_quantiles(
    matrix: DataFrame, percentiles: Sequence[int] = range(1, 100)
) -> DataFrame:
    """Estimate percentiles of all nine features in one pass."""
    feature_values = matrix.select(melt(FEATURES, "feature", "value"))
    return _approx_quantiles(feature_values, "feature", "value", percentiles).drop(
        "n_values"
    )


def heavy_hitter_functions(series: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find the functions that account for at least `min_percent` percent of a day's calls.

    The first pass sums each day's calls into a fixed number of hashed counters. A heavy hitter must
    hash to a counter that meets the threshold, and a day has at most 100 / min_percent of those.
    The second pass aggregates only these candidates, so the long tail of ids is never shuffled.
    """
    bucketed = filter_identified_rows(series).withColumn(
        "counter", F.pmod(F.xxhash64("hashfunction"), CALL_COUNTERS).cast("int")
    )
    meets_threshold = F.col("estimated_calls") >= nearest_rank(
        F.col("day_calls"), min_percent
    )
    candidate_counters = (
        bucketed.groupBy("day", "counter")
        .agg(F.sum("invocations").alias("estimated_calls"))
        .withColumn(
            "day_calls", F.sum("estimated_calls").over(Window.partitionBy("day"))
        )
        .where(meets_threshold)
        .drop("estimated_calls")
    )
    return (
        bucketed.join(F.broadcast(candidate_counters), ["day", "counter"])
        .groupBy("day", "hashfunction")
        .agg(
            F.sum("invocations").alias("estimated_calls"),
            F.max("day_calls").alias("day_calls"),
        )
        .where(meets_threshold)
    )
