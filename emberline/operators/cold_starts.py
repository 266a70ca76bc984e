"""Idle gaps between invocations, the resulting cold starts, and keep-alive costs.

Collections aggregated per function or app are sets of minutes, so their size is bounded by the
time grid regardless of how many rows a key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions import bitsets, minute_sets
from emberline.functions.grid import period_of
from emberline.functions.numbers import nearest_rank
from emberline.functions.shapes import prevent_inlining
from emberline.operators.features import DEFAULT_FEATURE_WINDOW
from emberline.operators.joins import shuffle_join, skew_join
from emberline.operators.latency import select_latencies
from emberline.operators.minutes import explode_active_minutes, sum_of_minutes
from emberline.operators.packing import aggregate_by_function
from emberline.operators.ranking import top_k, top_k_per_group
from emberline.session import checkpoint, create_local_dataframe
from emberline.trace import FUNCTION_DAY_KEY, MINUTES_PER_DAY, TRACE_MINUTES

# Minutes sampled as a proxy for daily demand: the first two, noon and the last.
SAMPLED_MINUTES = (1, 2, 720, 1440)
KEEP_ALIVE_MINUTES = 10


def filter_sampled_demand(
    invocations: DataFrame, minutes: Sequence[int] = SAMPLED_MINUTES
) -> DataFrame:
    """Return daily rows with non-null keys and a positive invocation total over `minutes`."""
    sample_total = sum_of_minutes(invocations, minutes).alias("sample_invocations")
    return (
        invocations.select(*FUNCTION_DAY_KEY, sample_total)
        .dropna()
        .where("sample_invocations > 0")
    )


def cold_start_candidates(
    invocations: DataFrame,
    durations: DataFrame,
    day: int = 4,
    minutes: Sequence[int] = SAMPLED_MINUTES,
    k: int = 10,
) -> DataFrame:
    """Join sampled demand to durations for `day` and return the top `k` rows by tail latency."""
    tail_latency_desc = F.desc_nulls_last("tail_latency")
    avg_latency_asc = F.asc_nulls_last("avg_latency")
    day_filter = F.col("day") == day

    def select_candidates(df: DataFrame, *order: Column | str) -> DataFrame:
        # Only the top k rows per join key can appear in the result. Pruning the rest keeps
        # duplicate keys from causing unbounded join fan-out.
        return top_k_per_group(df.where(day_filter), FUNCTION_DAY_KEY, order, k).drop(
            "rank"
        )

    demand = select_candidates(
        filter_sampled_demand(invocations, minutes), "sample_invocations"
    )
    joined = shuffle_join(
        demand,
        select_candidates(
            select_latencies(durations), tail_latency_desc, avg_latency_asc
        ),
        FUNCTION_DAY_KEY,
    )
    order = [
        tail_latency_desc,
        "hashapp",
        "hashfunction",
        "sample_invocations",
        avg_latency_asc,
    ]
    return top_k(joined.drop("day"), order, k)


def _compute_idle_gaps(series: DataFrame) -> DataFrame:
    """Return each function's sorted distinct `minutes` and the `gaps` between them."""
    n_gaps = F.size("minutes") - 1
    gap_ends = F.slice("minutes", 2, n_gaps)
    gap_starts = F.slice("minutes", 1, n_gaps)
    return (
        series.where(F.col("hashfunction").isNotNull())
        .groupBy("hashfunction")
        .agg(F.sort_array(F.collect_set("global_minute")).alias("minutes"))
        .withColumn("gaps", F.zip_with(gap_ends, gap_starts, lambda a, b: a - b))
    )


def function_idle_gaps(series: DataFrame) -> DataFrame:
    """Compute the median, p99, max and mode of the gaps between each function's active minutes."""
    n_gaps = F.size("gaps").cast("bigint")

    def gap_at(position: Column) -> Column:
        return F.get("gaps", (position - 1).cast("int"))

    def percentile(percent: int) -> Column:
        return gap_at(n_gaps + 1 - nearest_rank(n_gaps, percent))

    def build_run(start: Column, end: Column) -> Column:
        return F.struct((end - start).alias("length"), start.alias("start"))

    # With gaps sorted descending, finding the runs of equal values takes at most sum(gaps) steps.
    run_starts = F.transform(
        F.array_distinct("gaps"), lambda gap: F.array_position("gaps", gap)
    )
    run_ends = F.array_append(F.slice("starts", 2, F.size("starts")), n_gaps + 1)
    return (
        _compute_idle_gaps(series)
        .withColumn("gaps", F.sort_array("gaps", asc=False))
        .withColumn("starts", run_starts)
        .withColumn("usual", F.array_max(F.zip_with("starts", run_ends, build_run)))
        .select(
            "hashfunction",
            n_gaps.alias("n_gaps"),
            percentile(50).alias("median_gap"),
            percentile(99).alias("p99_gap"),
            percentile(100).alias("max_gap"),
            gap_at(F.col("usual.start")).alias("usual_gap"),
            F.try_divide("usual.length", n_gaps).alias("regularity"),
        )
    )


def keep_alive_tradeoff(
    series: DataFrame,
    keep_alives: Sequence[int] = (5, 10, 20, 60, 120),
    last_minute: int = TRACE_MINUTES,
) -> DataFrame:
    """Compare cold starts with idle warm minutes for each keep-alive period."""
    keep_alive = F.col("keep_alive")
    trailing_idle = F.least(last_minute - F.col("last_minute"), keep_alive)
    per_function = (
        _compute_idle_gaps(series)
        .select(
            F.array_max("minutes").alias("last_minute"),
            (F.size("gaps") + 1).alias("busy"),
            F.array_remove("gaps", 1).alias("waits"),
        )
        .withColumn("keep_alive", F.explode(F.lit(list(keep_alives))))
        .select(
            keep_alive,
            "busy",
            (F.size(F.filter("waits", lambda gap: gap > keep_alive)) + 1).alias("cold"),
            F.aggregate(
                "waits",
                trailing_idle,
                lambda acc, gap: acc + F.least(gap - 1, keep_alive),
            ).alias("idle"),
        )
    )
    default_rows = [(minutes, 0, 0, 0) for minutes in keep_alives]
    is_always_cold = (F.col("busy") > 0) & (F.col("cold") == F.col("busy"))
    return (
        per_function.union(
            create_local_dataframe(
                series.sparkSession, default_rows, per_function.schema
            )
        )
        .groupBy(keep_alive)
        .agg(
            F.sum("cold").alias("cold_starts"),
            F.try_divide(F.sum("cold"), F.sum("busy")).alias("cold_share"),
            F.count_if(is_always_cold).alias("always_cold_functions"),
            F.sum("idle").alias("idle_warm_minutes"),
        )
    )


def learned_keep_alive(
    series: DataFrame,
    cutoff_day: int = DEFAULT_FEATURE_WINDOW.cutoff_day,
    min_gaps: int = 5,
    max_warm_minutes: int = 120,
    fixed_keep_alive: int = KEEP_ALIVE_MINUTES,
    last_minute: int = TRACE_MINUTES,
) -> DataFrame:
    """Learn a warm window per function from gaps up to the cutoff and evaluate it on later gaps.

    A function is kept warm from `warm_from` to `warm_until` minutes after an invocation: the 5th
    to 99th percentile of its gaps, lasting at most `max_warm_minutes`. Scheduled functions are
    therefore pre-warmed just before their next run. Functions with fewer than `min_gaps` gaps
    fall back to `fixed_keep_alive`, whose cold starts and idle minutes are also reported as a
    baseline. Idle minutes are warm minutes with no invocation, from the cutoff to `last_minute`.
    """
    cutoff = cutoff_day * MINUTES_PER_DAY
    n_train_minutes = F.size(F.filter("minutes", lambda minute: minute <= cutoff))
    n_train_gaps = F.col("n_known")

    def percentile(percent: int) -> Column:
        return F.get("known", (nearest_rank(n_train_gaps, percent) - 1).cast("int"))

    def evaluate_policy(
        prefix: str, start_offset: Column, end_offset: Column
    ) -> list[Column]:
        def add_idle_minutes(acc: Column, index: Column) -> Column:
            call_minute = F.get("minutes", index)
            next_call_minute = F.get("minutes", index + 1)
            warm_from = F.greatest(call_minute + start_offset, F.lit(cutoff + 1))
            warm_until = F.least(
                call_minute + end_offset, next_call_minute - 1, F.lit(last_minute)
            )
            return acc + F.greatest(warm_until - warm_from + 1, F.lit(0))

        cold_start_gaps = F.filter(
            "later", lambda gap: (gap > 1) & ~gap.between(start_offset, end_offset)
        )
        eval_indices = F.sequence(n_train_gaps, F.size("gaps"))
        return [
            F.size(cold_start_gaps).alias(f"{prefix}cold_starts"),
            F.aggregate(eval_indices, F.lit(0), add_idle_minutes).alias(
                f"{prefix}idle_minutes"
            ),
        ]

    learned_end = F.least(percentile(99), percentile(5) + (max_warm_minutes - 1))
    return (
        _compute_idle_gaps(series)
        .withColumn("n_known", prevent_inlining(n_train_minutes - 1))
        .where(n_train_gaps >= 0)
        .withColumn("known", F.sort_array(F.slice("gaps", 1, n_train_gaps)))
        .withColumn("later", F.slice("gaps", n_train_gaps + 1, F.size("gaps")))
        .withColumn(
            "warm_from", F.when(n_train_gaps >= min_gaps, percentile(5)).otherwise(1)
        )
        .withColumn(
            "warm_until",
            F.when(n_train_gaps >= min_gaps, learned_end).otherwise(fixed_keep_alive),
        )
        .select(
            "hashfunction",
            "warm_from",
            "warm_until",
            F.size("later").alias("busy_minutes"),
            *evaluate_policy("", F.col("warm_from"), F.col("warm_until")),
            *evaluate_policy("fixed_", F.lit(1), F.lit(fixed_keep_alive)),
        )
    )


def cold_start_latency(
    invocations: DataFrame, durations: DataFrame, keep_alive: int = KEEP_ALIVE_MINUTES
) -> DataFrame:
    """Count each function's cold-start minutes per day and join them to its latency.

    Functions in the same app share an instance, so a minute is cold if the whole app was idle for
    the preceding `keep_alive` minutes.
    """
    function_activity = checkpoint(
        explode_active_minutes(invocations, "hashapp", "hashfunction")
        .dropna(subset=FUNCTION_DAY_KEY)
        .groupBy(*FUNCTION_DAY_KEY)
        .agg(
            minute_sets.collect("minute").alias("busy"),
            F.max("global_minute").alias("last"),
        )
    )
    prev_active_minute = F.lag("last").over(
        Window.partitionBy("hashapp").orderBy("day")
    )
    app_cold_minutes = minute_sets.minutes_after_gaps(
        F.col("busy"), F.col("last_before"), keep_alive
    )
    app_cold_starts = (
        function_activity.groupBy("day", "hashapp")
        .agg(minute_sets.union("busy").alias("busy"), F.max("last").alias("last"))
        .withColumn(
            "last_before", prev_active_minute - (F.col("day") - 1) * MINUTES_PER_DAY
        )
        .select("day", "hashapp", app_cold_minutes.alias("wakeups"))
    )
    max_latencies = (
        select_latencies(durations)
        .groupBy(*FUNCTION_DAY_KEY)
        .agg(*(F.max(name).alias(name) for name in ("avg_latency", "tail_latency")))
    )
    function_cold_minutes = minute_sets.intersection(F.col("busy"), F.col("wakeups"))
    function_cold_starts = (
        skew_join(function_activity, app_cold_starts, ["day", "hashapp"])
        .select(
            *FUNCTION_DAY_KEY,
            minute_sets.size(F.col("busy")).alias("busy_minutes"),
            prevent_inlining(minute_sets.size(function_cold_minutes)).alias(
                "cold_minutes"
            ),
        )
        .where(F.col("cold_minutes") > 0)
        .withColumn("cold_share", F.col("cold_minutes") / F.col("busy_minutes"))
    )
    return shuffle_join(function_cold_starts, max_latencies, FUNCTION_DAY_KEY, "left")


def warm_sessions(
    series: DataFrame,
    existing_sessions: DataFrame | None = None,
    keep_alive: int = KEEP_ALIVE_MINUTES,
) -> DataFrame:
    """Sessionize each function's invocations into warm periods, merging in `existing_sessions`.

    Each session stores `slots`: short time buckets with an invocation count and a bitset of active
    minutes. These let later rows extend or merge sessions without double-counting active minutes.
    """
    minute = F.col("global_minute")
    slot_cols = {"first": minute, "last": minute, "busy": bitsets.singleton(minute)}
    slots_df = (
        series.withColumns(slot_cols)
        .select("hashfunction", *slot_cols, "invocations")
        .dropna()
    )
    if existing_sessions is not None:
        slots_df = slots_df.unionByName(
            existing_sessions.select("hashfunction", F.inline("slots"))
        )

    # Minutes within a slot are at most `keep_alive` apart, so a slot never spans two sessions.
    slot_width = min(keep_alive + 1, bitsets.CAPACITY)
    function_window = Window.partitionBy("hashfunction").orderBy("first")
    gap = F.col("first") - F.lag("last").over(function_window)
    return (
        aggregate_by_function(slots_df, list(slot_cols), {"invocations": "sum"})
        .groupBy("hashfunction", period_of(F.col("first"), slot_width))
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.bit_or("busy").alias("busy"),
            F.sum("invocations").alias("invocations"),
        )
        .withColumn(
            "opening", F.when(gap.isNull() | (gap > keep_alive), F.col("first"))
        )
        .withColumn("start_minute", F.max("opening").over(function_window))
        .groupBy("hashfunction", "start_minute")
        .agg(
            F.max("last").alias("end_minute"),
            F.sum(F.bit_count("busy")).cast("int").alias("busy_minutes"),
            F.sum("invocations").alias("calls"),
            F.collect_list(F.struct(*slot_cols, "invocations")).alias("slots"),
        )
    )
