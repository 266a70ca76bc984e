"""Latency metrics: outliers, summaries, regressions and their relation to demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.grid import day_filter
from emberline.functions.numbers import sum_where
from emberline.functions.text import short_id
from emberline.operators.joins import skew_join
from emberline.operators.minutes import call_totals
from emberline.operators.ranking import (
    exact_percentile,
    with_running_totals,
    top_k_per_group,
)
from emberline.session import checkpoint
from emberline.trace import FUNCTION_DAY_KEY, TRACE_DAYS

TAIL_LATENCY_COLUMN = "percentile_average_99"


def has_valid_duration() -> Column:
    """Return a predicate for duration rows with a positive run count and a non-negative mean."""
    return (F.col("count") > 0) & (F.col("average") >= 0)


def compute_seconds() -> Column:
    return F.col("count") * F.col("average") / 1000


def select_latencies(durations: DataFrame) -> DataFrame:
    """Select `avg_latency` and `tail_latency` from duration rows with non-null keys."""
    return durations.dropna(subset=FUNCTION_DAY_KEY).select(
        *FUNCTION_DAY_KEY,
        F.col("average").alias("avg_latency"),
        F.col(TAIL_LATENCY_COLUMN).alias("tail_latency"),
    )


def tails(durations: DataFrame) -> DataFrame:
    """Select `avg_ms` and `p99_ms` from all duration rows."""
    return durations.select(
        *FUNCTION_DAY_KEY,
        F.col("average").alias("avg_ms"),
        F.col(TAIL_LATENCY_COLUMN).alias("p99_ms"),
    )


def top_tail_latencies(latencies: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top `k` rows of `tails` output by p99. An app can appear multiple times."""
    tiebreakers = map(F.asc_nulls_last, ("hashapp", "hashfunction", "avg_ms"))
    ranked = top_k_per_group(
        latencies, ["day"], [F.desc_nulls_last("p99_ms"), *tiebreakers], k
    )
    return ranked.select("day", "rank", "hashapp", "hashfunction", "avg_ms", "p99_ms")


def latency_outliers(
    durations: DataFrame, day: int | None = None, k: int = 10
) -> DataFrame:
    """Return outlier chart data: top `k` rows by p99 per day, or for `day`, with short app IDs."""
    daily_rows = durations.where(day_filter(day, TRACE_DAYS))
    return (
        top_tail_latencies(tails(daily_rows), k)
        .withColumn("hashapp", short_id(F.col("hashapp")))
        .drop("hashfunction")
    )


def demand_latency_join(invocations: DataFrame, durations: DataFrame) -> DataFrame:
    """Join each active daily row's call totals to all duration rows for that function and day."""
    demand = checkpoint(call_totals(invocations, *FUNCTION_DAY_KEY, "trigger"))
    return skew_join(
        demand, select_latencies(durations), FUNCTION_DAY_KEY, both_sides=True
    )


def owner_usage_rollup(durations: DataFrame) -> DataFrame:
    """Roll up function counts, runs and compute time to the app, owner and fleet levels."""
    function_usage = (
        durations.where(has_valid_duration())
        .dropna(subset=["hashowner", "hashapp"])
        .groupBy("hashowner", "hashapp", "hashfunction")
        .agg(
            F.sum("count").alias("runs"),
            F.sum(compute_seconds()).alias("compute_seconds"),
        )
    )
    level = (
        F.when(F.col("hashowner").isNull(), "fleet")
        .when(F.col("hashapp").isNull(), "owner")
        .otherwise("app")
    )
    return (
        function_usage.rollup("hashowner", "hashapp")
        .agg(
            F.count_distinct("hashapp", "hashfunction").alias("n_functions"),
            F.sum("runs").alias("runs"),
            F.sum("compute_seconds").alias("compute_seconds"),
        )
        .select(level.alias("level"), "*")
    )


def app_latency_summary(durations: DataFrame) -> DataFrame:
    """Return the run-weighted mean latency and the highest-p99 function per app and day."""
    function_id = F.col("hashfunction")
    sort_key = F.struct(-F.col(TAIL_LATENCY_COLUMN), function_id.isNull(), function_id)
    runs = sum_where(has_valid_duration(), "count")
    total_ms = sum_where(has_valid_duration(), F.col("count") * F.col("average"))
    max_p99_entry = F.min(F.when(F.col(TAIL_LATENCY_COLUMN).isNotNull(), sort_key))
    return (
        durations.where(F.col("hashapp").isNotNull())
        .groupBy("day", "hashapp")
        .agg(
            F.count_distinct(function_id).alias("n_functions"),
            runs.alias("runs"),
            F.try_divide(total_ms, runs).alias("mean_ms"),
            F.max(TAIL_LATENCY_COLUMN).alias("worst_p99_ms"),
            max_p99_entry["hashfunction"].alias("worst_function"),
        )
    )


def latency_regressions(
    durations: DataFrame, factor: float = 2, baseline_days: int = 7, min_days: int = 3
) -> DataFrame:
    """Find the days on which a function's p99 is at least `factor` times its trailing median.

    The baseline requires a p99 on at least `min_days` of the prior `baseline_days` calendar days.
    """
    baseline_window = (
        Window.partitionBy("hashapp", "hashfunction")
        .orderBy("day")
        .rangeBetween(-baseline_days, -1)
    )
    n = F.size("earlier")
    median_low, median_high = (
        F.get("earlier", (i / 2).cast("int")) for i in (n - 1, n)
    )
    return (
        durations.where(F.col(TAIL_LATENCY_COLUMN) > 0)
        .dropna(subset=FUNCTION_DAY_KEY)
        .groupBy("hashapp", "hashfunction", "day")
        .agg(F.max(TAIL_LATENCY_COLUMN).alias("p99_ms"))
        .withColumn(
            "earlier", F.sort_array(F.collect_list("p99_ms").over(baseline_window))
        )
        .withColumns(
            {"baseline_ms": (median_low + median_high) / 2, "n_baseline_days": n}
        )
        .where((n >= min_days) & (F.col("p99_ms") >= factor * F.col("baseline_ms")))
        .withColumn("ratio", F.col("p99_ms") / F.col("baseline_ms"))
        .drop("earlier")
    )


def trigger_latency_percentiles(
    invocations: DataFrame,
    durations: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute exact percentiles of mean duration per trigger type, weighted by run count."""
    triggers = invocations.select(*FUNCTION_DAY_KEY, "trigger").dropna().distinct()
    valid_durations = durations.where(has_valid_duration()).select(
        *FUNCTION_DAY_KEY, "average", "count"
    )
    histogram = (
        skew_join(valid_durations, triggers, FUNCTION_DAY_KEY)
        .groupBy("trigger", "average")
        .agg(F.count("*").alias("n_rows"), F.sum("count").alias("runs"))
    )
    return (
        with_running_totals(histogram, ["trigger"], ["average"], ["runs"])
        .groupBy("trigger")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("runs").alias("runs"),
            *(
                exact_percentile("average", "runs", p).alias(f"p{p}_ms")
                for p in percentiles
            ),
        )
    )
