"""The sparse per-minute time series and the function activity metrics derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions import bitsets, minute_sets
from emberline.functions.grid import day_of, minute_of_day, trace_hour_of
from emberline.operators.minutes import explode_active_minutes
from emberline.operators.packing import aggregate_by_function
from emberline.operators.ranking import with_running_totals
from emberline.session import collect_bounded, create_local_dataframe
from emberline.trace import MAX_DAYS, MINUTES_PER_HOUR, TRACE_DAYS

WHOLE_TRACE = 0
SPIKE_TASK_ROWS = 400_000


def sparse_series(invocations: DataFrame) -> DataFrame:
    """Return one row per positive count, without aggregating, deduplicating or shuffling."""
    return explode_active_minutes(invocations, "hashfunction").select(
        "hashfunction", F.col("calls").alias("invocations"), "global_minute", "day"
    )


def filter_identified_rows(series: DataFrame) -> DataFrame:
    """Keep rows with a non-null function id and derive `day` from `global_minute`."""
    identified = series.where(F.col("hashfunction").isNotNull())
    return identified.withColumn("day", day_of(F.col("global_minute")))


def distinct_days(df: DataFrame, column: str = "day") -> list[int]:
    """Collect the distinct days in `df` in ascending order."""
    rows = collect_bounded(
        df.select(column).distinct(), MAX_DAYS, f"values of {column}"
    )
    return sorted(day for (day,) in rows)


def function_days(series: DataFrame) -> DataFrame:
    """Aggregate total `calls` and the set of `busy` minutes per function and active day."""
    return (
        filter_identified_rows(series)
        .withColumn("minute", minute_of_day(F.col("global_minute")))
        .groupBy("hashfunction", "day")
        .agg(
            F.sum("invocations").alias("calls"),
            minute_sets.collect("minute").alias("busy"),
        )
    )


def minute_totals(
    series: DataFrame, previous_totals: DataFrame | None = None
) -> DataFrame:
    """Aggregate by function and minute, merging in any `previous_totals` with the same schema."""
    keys = ("hashfunction", "global_minute", "day")
    sum_cols = ("invocations", "n_rows", "n_late")
    is_late = F.col("arrival_day") > F.col("day")
    counts = filter_identified_rows(series).select(
        *keys,
        "invocations",
        F.lit(1).alias("n_rows"),
        is_late.cast("int").alias("n_late"),
    )
    if previous_totals is not None:
        counts = counts.unionByName(previous_totals)
    totals = aggregate_by_function(
        counts, ["global_minute"], dict.fromkeys(sum_cols, "sum"), per=["day"]
    )
    return totals.select(*keys, *sum_cols)


def to_minute_spans(series: DataFrame) -> DataFrame:
    """Convert each series row to a one-minute span, the input format of `roll_up_to_hours`."""
    minute = F.col("global_minute")
    return series.select(
        "hashfunction",
        day_of(minute).alias("day"),
        minute.alias("start_minute"),
        F.lit(1).alias("span_minutes"),
        "invocations",
        F.lit(1).cast("bigint").alias("n_rows"),
        F.col("invocations").alias("max_invocations"),
    )


def roll_up_to_hours(spans: DataFrame) -> DataFrame:
    """Aggregate spans by function and hour, preserving everything the features and label need."""
    hour_start = (trace_hour_of(F.col("start_minute")) - 1) * MINUTES_PER_HOUR + 1
    aggregations = {"invocations": "sum", "n_rows": "sum", "max_invocations": "max"}
    by_hour = spans.withColumn("start_minute", hour_start)
    return aggregate_by_function(
        by_hour, ["start_minute"], aggregations, per=["day"]
    ).select(
        "hashfunction",
        "day",
        "start_minute",
        F.lit(MINUTES_PER_HOUR).alias("span_minutes"),
        *aggregations,
    )


def series_stats(series: DataFrame, last_day: int = TRACE_DAYS) -> DataFrame:
    """Count rows, calls, functions and late rows per day, with overall totals as day 0."""
    day = F.col("day")
    has_function_id = F.col("hashfunction").isNotNull()
    is_first_day = day == F.min(day).over(Window.partitionBy("hashfunction"))
    per_function = (
        series.withColumn("day", day_of(F.col("global_minute")))
        .groupBy("hashfunction", day)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("invocations").alias("invocations"),
            F.count_if(F.col("arrival_day") > day).alias("n_late"),
        )
        .withColumn("n_functions", has_function_id.cast("int"))
        .withColumn("n_new", (has_function_id & is_first_day).cast("int"))
        .drop("hashfunction")
    )
    sum_cols = per_function.columns[1:]
    calendar = [(d, *[0] * len(sum_cols)) for d in range(WHOLE_TRACE, last_day + 1)]
    daily = (
        per_function.union(
            create_local_dataframe(series.sparkSession, calendar, per_function.schema)
        )
        .groupBy(day)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )

    # Unpartitioned windows are safe here because there is only one row per day.
    cumulative_window = Window.orderBy(day)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def daily_or_total(daily_value: Column, sum_col: str) -> Column:
        return F.when(day == WHOLE_TRACE, F.sum(sum_col).over(full_window)).otherwise(
            daily_value
        )

    return daily.select(
        day,
        daily_or_total(F.col("n_rows"), "n_rows").alias("n_rows"),
        daily_or_total(F.col("invocations"), "invocations").alias("invocations"),
        daily_or_total(F.col("n_functions"), "n_new").alias("n_functions"),
        daily_or_total(F.sum("n_new").over(cumulative_window), "n_new").alias(
            "functions_so_far"
        ),
        daily_or_total(F.col("n_late"), "n_late").alias("n_late"),
    )


def arrival_completeness(series: DataFrame) -> DataFrame:
    """Count rows and calls by day and arrival delay, with the cumulative share of calls received."""
    day = day_of(F.col("global_minute"))
    delay_window = Window.partitionBy("day").orderBy("delay_days")
    cumulative_share = F.sum("calls").over(delay_window) / F.sum("calls").over(
        Window.partitionBy("day")
    )
    return (
        series.groupBy(
            day.alias("day"), (F.col("arrival_day") - day).alias("delay_days")
        )
        .agg(F.count("*").alias("n_rows"), F.sum("invocations").alias("calls"))
        .withColumn("share_known", cumulative_share)
    )


def function_daily_activity(series: DataFrame, last_day: int = TRACE_DAYS) -> DataFrame:
    """Return each function's daily activity from its first active day, including idle days."""
    active_days = (
        function_days(series)
        .withColumn("busy_minutes", minute_sets.size(F.col("busy")).cast("bigint"))
        .groupBy("hashfunction")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("day", "calls", "busy_minutes"))
            ).alias("days")
        )
    )
    latest = F.element_at("so_far", -1)
    is_active = latest["day"] == F.col("day")
    return (
        active_days.withColumn(
            "day", F.explode(F.sequence(F.col("days")[0]["day"], F.lit(last_day)))
        )
        .withColumn(
            "so_far", F.filter("days", lambda entry: entry["day"] <= F.col("day"))
        )
        .select(
            "hashfunction",
            "day",
            F.when(is_active, latest["calls"]).otherwise(0).alias("calls"),
            F.when(is_active, latest["busy_minutes"])
            .otherwise(0)
            .alias("busy_minutes"),
            F.size("so_far").alias("days_active_so_far"),
            (F.col("day") - latest["day"]).alias("days_idle"),
        )
    )


def function_retention(series: DataFrame, last_day: int = TRACE_DAYS) -> DataFrame:
    """Compute daily retention for cohorts of functions grouped by their first active day."""
    if last_day > bitsets.CAPACITY:
        raise ValueError(
            f"Retention can be followed for up to {bitsets.CAPACITY} days."
        )
    day = F.col("day")
    return (
        filter_identified_rows(series)
        .groupBy("hashfunction")
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("final_day"),
            F.bit_or(F.when(day <= last_day, bitsets.singleton(day))).alias("days"),
        )
        .where(F.col("first_day") <= last_day)
        .withColumn("day", F.explode(F.sequence("first_day", F.lit(last_day))))
        .groupBy("first_day", day)
        .agg(
            F.count("*").alias("cohort_size"),
            F.count_if(bitsets.contains(F.col("days"), day)).alias("n_active"),
            F.count_if(F.col("final_day") >= day).alias("n_surviving"),
        )
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )


def demand_concentration(series: DataFrame) -> DataFrame:
    """Rank all functions by call count, with the cumulative share of calls at each rank."""
    function_totals = (
        filter_identified_rows(series)
        .groupBy("hashfunction")
        .agg(F.sum("invocations").alias("calls"), F.lit(1).alias("functions"))
    )
    ranked = with_running_totals(
        function_totals, [], [F.desc("calls"), "hashfunction"], ["calls", "functions"]
    )
    return ranked.select(
        "hashfunction",
        "calls",
        F.col("functions_so_far").alias("rank"),
        F.try_divide("calls_so_far", "calls_total").alias("cumulative_share"),
    )


def demand_spikes(
    series: DataFrame, min_calls: int = 20, factor: int = 5, lookback: int = 60
) -> DataFrame:
    """Find minutes with at least `factor` times the function's peak calls in the lookback window."""
    lookback_window = (
        Window.partitionBy("hashfunction")
        .orderBy("global_minute")
        .rangeBetween(-lookback, -1)
    )
    calls = F.col("calls")
    # Pre-aggregate so each function has at most one row per minute of the trace.
    per_minute = aggregate_by_function(
        filter_identified_rows(series),
        ["global_minute"],
        {"invocations": "sum"},
        task_rows=SPIKE_TASK_ROWS,
    )
    return (
        per_minute.withColumnRenamed("invocations", "calls")
        .withColumns(
            {
                "previous_peak": F.coalesce(
                    F.max(calls).over(lookback_window), F.lit(0)
                ),
                "previous_calls": F.coalesce(
                    F.sum(calls).over(lookback_window), F.lit(0)
                ),
            }
        )
        .where(F.col("global_minute") > lookback)
        .where((calls >= min_calls) & (calls >= factor * F.col("previous_peak")))
    )
