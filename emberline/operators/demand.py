"""Invocation demand metrics by fleet, app and trigger type."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions import minute_sets
from emberline.functions.grid import hour_of_day, day_filter
from emberline.functions.numbers import sum_where
from emberline.functions.shapes import prevent_inlining
from emberline.functions.text import short_id
from emberline.operators.joins import shuffle_join, skew_join, union_tables
from emberline.operators.latency import compute_seconds, has_valid_duration
from emberline.operators.memory import daily_memory_use
from emberline.operators.minutes import (
    explode_active_minutes,
    cells,
    dense_counts,
    to_sparse_rows,
)
from emberline.operators.ranking import top_k_per_group
from emberline.session import checkpoint, stage
from emberline.trace import (
    FUNCTION_DAY_KEY,
    HOURS_PER_DAY,
    MINUTES_PER_HOUR,
    TRACE_DAYS,
    TRACE_MINUTES,
)


def fleet_demand(
    invocations: DataFrame, day: int | None = None, n_rows: int = 20
) -> DataFrame:
    """Return unaggregated, non-null per-minute counts for the demand chart.

    Uses the first `n_rows` rows of each day, or only of `day` if given. Rows are ordered by app,
    function and counts, with nulls last.
    """
    daily_rows = invocations.where(day_filter(day, TRACE_DAYS))
    id_order = [F.asc_nulls_last("hashapp"), F.asc_nulls_last("hashfunction")]
    candidates = (
        to_sparse_rows(
            daily_rows.where(_build_id_pushdown_filter(daily_rows, id_order, n_rows)),
            *FUNCTION_DAY_KEY,
        )
        .withColumn("counts", prevent_inlining(dense_counts()))
        .withColumn(
            "by_counts", F.transform("counts", lambda n: F.struct(n.isNull(), n))
        )
    )
    top_rows = top_k_per_group(candidates, ["day"], [*id_order, "by_counts"], n_rows)
    return (
        top_rows.select(
            "day", "hashapp", F.posexplode("counts").alias("index", "count")
        )
        .where(F.col("count").isNotNull())
        .select(
            "day",
            short_id(F.col("hashapp")).alias("hashapp"),
            (F.col("index") + 1).alias("minute"),
            "count",
        )
    )


def _build_id_pushdown_filter(
    daily_rows: DataFrame, id_order: list[Column], n_rows: int
) -> Column:
    """Build a predicate matching the IDs of each day's first `n_rows` rows, reading only the keys.

    The predicate is pushed down to the Parquet reader, which avoids reading counts from row groups
    with no matching rows.
    """
    top_keys = top_k_per_group(
        daily_rows.select(*FUNCTION_DAY_KEY), ["day"], id_order, n_rows
    ).collect()
    last_key_by_day = {
        row.day: row for row in sorted(top_keys, key=lambda row: row.rank)
    }

    def within_upper_bound(name: str, bound: str | None, tiebreaker: Column) -> Column:
        is_below_bound = (
            F.col(name).isNotNull() if bound is None else F.col(name) < bound
        )
        return is_below_bound | (F.col(name).eqNullSafe(bound) & tiebreaker)

    day_predicates = (
        (F.col("day") == day)
        & within_upper_bound(
            "hashapp",
            row.hashapp,
            within_upper_bound("hashfunction", row.hashfunction, F.lit(True)),
        )
        for day, row in last_key_by_day.items()
    )
    return reduce(operator.or_, day_predicates, F.lit(False))


def fleet_minute_demand(
    invocations: DataFrame, last_minute: int = TRACE_MINUTES
) -> DataFrame:
    """Count calls, active functions and active apps per minute, with a rolling hourly call sum."""
    minute = F.col("global_minute")
    # Grouping sets compute calls per minute and active minutes per function-day in a single scan.
    totals = checkpoint(
        explode_active_minutes(invocations, "hashapp", "hashfunction")
        .groupingSets([[minute], FUNCTION_DAY_KEY], minute, *FUNCTION_DAY_KEY)
        .agg(F.sum("calls").alias("calls"), minute_sets.collect("minute").alias("busy"))
    )
    function_activity = totals.dropna(subset=FUNCTION_DAY_KEY)
    app_activity = (
        totals.where(F.col("hashapp").isNotNull())
        .groupBy("day", "hashapp")
        .agg(minute_sets.union("busy").alias("busy"))
    )

    def explode_activity_flags(daily_activity: DataFrame, flag_name: str) -> DataFrame:
        return minute_sets.explode_minutes(daily_activity, "busy").withColumn(
            flag_name, F.lit(1)
        )

    measures = ("calls", "active_functions", "active_apps")
    time_spine = invocations.sparkSession.range(
        1, last_minute + 1, numPartitions=1
    ).select(
        F.col("id").cast("int").alias("global_minute"),
        *(F.lit(0).alias(m) for m in measures),
    )
    # An unpartitioned window is safe here because the time spine has a fixed number of rows.
    rolling_hour_window = Window.orderBy(minute).rowsBetween(
        1 - MINUTES_PER_HOUR, Window.currentRow
    )
    return (
        union_tables(
            time_spine,
            totals.select(minute, "calls"),
            explode_activity_flags(function_activity, "active_functions"),
            explode_activity_flags(app_activity, "active_apps"),
        )
        .where(minute.between(1, last_minute))
        .groupBy(minute)
        .agg(*(F.sum(m).alias(m) for m in measures))
        .withColumn("calls_last_hour", F.sum("calls").over(rolling_hour_window))
    )


def app_demand_peaks(invocations: DataFrame) -> DataFrame:
    """Return each app's peak minute and its peak-to-mean call ratio over active minutes."""
    minute_load = (
        explode_active_minutes(invocations, "hashapp")
        .where(F.col("hashapp").isNotNull())
        .groupBy("hashapp", "global_minute")
        .agg(F.sum("calls").alias("load"))
    )
    earliest_peak = F.min(F.struct(-F.col("load"), "global_minute"))
    return (
        minute_load.groupBy("hashapp")
        .agg(
            F.sum("load").alias("calls"),
            F.count("*").alias("busy_minutes"),
            F.max("load").alias("peak_calls"),
            earliest_peak["global_minute"].alias("peak_minute"),
        )
        .withColumn(
            "peak_to_mean",
            F.col("peak_calls") / (F.col("calls") / F.col("busy_minutes")),
        )
    )


def app_concurrency(invocations: DataFrame, durations: DataFrame) -> DataFrame:
    """Estimate each app's peak and mean concurrency over its active minutes.

    Each call is assumed to start at the beginning of its minute and run for its function's mean
    duration that day, capped at the trace length. It contributes the fraction of each minute it
    occupies. `measured_share` is the fraction of the app's calls with a known mean duration.
    """
    mean_durations = (
        durations.where(has_valid_duration())
        .groupBy(*FUNCTION_DAY_KEY)
        .agg((F.sum(compute_seconds()) / F.sum("count") / 60).alias("run_minutes"))
    )
    # Join at daily grain, before exploding to one row per minute.
    daily_rows = checkpoint(
        to_sparse_rows(invocations, *FUNCTION_DAY_KEY).where("hashapp IS NOT NULL")
    )
    calls = F.col("calls")
    run_minutes = F.col("run_minutes")
    # Subtract an epsilon so floating-point error cannot add a minute to a whole-minute duration.
    n_minutes = F.ceil(
        F.least(F.greatest(run_minutes - 1e-9, F.lit(1)), F.lit(TRACE_MINUTES))
    )
    remaining_minutes = run_minutes - F.col("elapsed")
    is_start = F.col("elapsed") == 0
    return (
        explode_active_minutes(
            skew_join(daily_rows, mean_durations, FUNCTION_DAY_KEY, "left"),
            "hashapp",
            "run_minutes",
        )
        .withColumn("elapsed", F.explode(F.sequence(F.lit(0), n_minutes - 1)))
        .groupBy("hashapp", F.col("global_minute") + F.col("elapsed"))
        .agg(
            F.sum(
                calls * F.when(remaining_minutes > 1, 1.0).otherwise(remaining_minutes)
            ).alias("running"),
            sum_where(is_start, calls).alias("called"),
            sum_where(is_start & run_minutes.isNotNull(), calls).alias("measured"),
        )
        .groupBy("hashapp")
        .agg(
            F.max("running").alias("peak_concurrency"),
            F.avg("running").alias("mean_concurrency"),
            (F.sum("measured") / F.sum("called")).alias("measured_share"),
        )
    )


def trigger_hourly_profile(invocations: DataFrame) -> DataFrame:
    """Return calls by trigger type and hour of day, with shares of the trigger and hour totals."""
    hourly_calls = checkpoint(
        cells(invocations, "trigger")
        .groupBy(
            F.coalesce("trigger", F.lit("unknown")).alias("trigger"),
            hour_of_day(F.col("minute")).alias("hour"),
        )
        .agg(sum_where(F.col("calls") > 0, "calls").alias("calls"))
    )
    hour_totals = hourly_calls.groupBy("hour").agg(F.sum("calls").alias("hour_calls"))
    calls = F.coalesce(F.try_element_at("by_hour", "hour"), F.lit(0))
    return (
        hourly_calls.groupBy("trigger")
        .agg(
            F.sum("calls").alias("trigger_calls"),
            F.map_from_entries(F.collect_list(F.struct("hour", "calls"))).alias(
                "by_hour"
            ),
        )
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))))
        .join(F.broadcast(hour_totals), "hour", "left")
        .select(
            "trigger",
            "hour",
            calls.alias("calls"),
            F.try_divide(calls, "trigger_calls").alias("share_of_trigger"),
            F.try_divide(calls, "hour_calls").alias("share_of_hour"),
        )
    )


def noisy_neighbours(
    invocations: DataFrame, memory: DataFrame, n_minutes: int = 15
) -> DataFrame:
    """Return apps active in each day's `n_minutes` peak minutes, with their memory burst factor."""
    active_minutes = stage(
        explode_active_minutes(invocations, "hashapp")
        .where(F.col("hashapp").isNotNull())
        .drop("global_minute")
    )
    # Each day has at most 1,440 rows in its window partition and one row in the broadcast table.
    rank_window = Window.partitionBy("day").orderBy(F.desc("calls"), "minute")
    is_peak = F.col("place") <= n_minutes
    daily_peaks = (
        active_minutes.groupBy("day", "minute")
        .agg(F.sum("calls").alias("calls"))
        .withColumn("place", F.row_number().over(rank_window))
        .groupBy("day")
        .agg(
            F.collect_list(F.when(is_peak, F.col("minute"))).alias("peak_minutes"),
            sum_where(is_peak, "calls").alias("fleet_peak_calls"),
            F.sum("calls").alias("fleet_calls"),
        )
    )
    peak_calls = sum_where(F.array_contains("peak_minutes", F.col("minute")), "calls")
    burst_factors = daily_memory_use(memory).select("day", "hashapp", "burst_factor")
    peak_apps = (
        active_minutes.join(F.broadcast(daily_peaks), "day")
        .groupBy("day", "hashapp")
        .agg(
            peak_calls.alias("peak_calls"),
            (peak_calls / F.max("fleet_peak_calls")).alias("peak_share"),
            (F.sum("calls") / F.max("fleet_calls")).alias("day_share"),
        )
        .where(F.col("peak_calls") > 0)
    )
    return shuffle_join(peak_apps, burst_factors, ["day", "hashapp"], "left")
