"""Streaming jobs for time series rows. There are no watermarks, so late data is never dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberline.functions.grid import day_of, hour_of_day, trace_hour_of
from emberline.operators.cold_starts import KEEP_ALIVE_MINUTES, warm_sessions
from emberline.operators.features import feature_matrix
from emberline.operators.joins import lookup_join, union_tables
from emberline.operators.packing import sort_for_storage
from emberline.sources.table import Table
from emberline.streaming.runner import Batch, compact_if_needed, start, start_upserts
from emberline.trace import HOURS_PER_DAY


def maintain_features(
    series: DataFrame, matrix: Table, every: str | None = None
) -> StreamingQuery:
    """Upsert the features and label of every function that appears in a batch.

    The state is one small row of aggregates per function, even if its history has not arrived yet.
    """
    return start_upserts(feature_matrix(series), matrix, ["hashfunction"], every)


def maintain_hourly_demand(
    series: DataFrame, hours: Table, every: str | None = None
) -> StreamingQuery:
    """Upsert total calls, peak-minute calls and the exact active function count per updated hour.

    Each hourly row stores its calls per minute. The state store tracks the hours already counted,
    keyed by function and day, so a batch looks up only the keys it contains.
    """

    def write_batch(batch: Batch) -> None:
        compact_if_needed(hours)
        existing_df = hours.read() if hours.exists else None
        hours.upsert(
            _merge_hourly_changes(batch.rows, existing_df), ["trace_hour"], **batch.note
        )

    df = series.withColumn("trace_hour", trace_hour_of(F.col("global_minute")))
    changes_df = union_tables(
        df.select("trace_hour", "global_minute", "invocations"),
        _deduplicate_function_hours(df),
    )
    return start(changes_df, hours, write_batch, "update", every)


def _deduplicate_function_hours(series: DataFrame) -> DataFrame:
    """Emit one row per function and `trace_hour`, in the first batch that contains the pair.

    The long function id dominates shuffle and state size, so the state has one row per function
    and day, holding the first-seen timestamp of each hour.
    """
    minute = F.col("global_minute")
    hour = F.col("hour")
    # `current_timestamp` is constant within a micro-batch, even when the batch is replayed.
    events_df = series.where(F.col("hashfunction").isNotNull()).select(
        "hashfunction",
        day_of(minute).alias("day"),
        # Rows with a null minute also have a null day, so they count towards a null `trace_hour`.
        F.coalesce(hour_of_day(minute), F.lit(0)).alias("hour"),
        F.current_timestamp().alias("seen_at"),
    )
    first_seen = (
        F.min(F.when(hour == h, F.col("seen_at"))) for h in range(HOURS_PER_DAY)
    )
    trace_hour = (F.col("day") - 1) * HOURS_PER_DAY + hour + 1
    return (
        events_df.groupBy("day", "hashfunction")
        .agg(F.array(*first_seen).alias("hours"), F.max("seen_at").alias("last_seen"))
        .select("day", "last_seen", F.posexplode("hours").alias("hour", "first_seen"))
        .where(F.col("first_seen") == F.col("last_seen"))
        .select(trace_hour.alias("trace_hour"), F.lit(1).alias("functions"))
    )


def _merge_hourly_changes(
    changes_df: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    """Merge per-minute calls and new function counts into the aggregates of the affected hours."""
    combined_df = changes_df.withColumn("is_changed", F.lit(True))
    if existing_df is not None:
        minute_calls = F.explode("minute_calls").alias("global_minute", "invocations")
        function_count = F.col("active_functions").alias("functions")
        combined_df = union_tables(
            combined_df,
            *(
                existing_df.select("trace_hour", column)
                for column in (minute_calls, function_count)
            ),
        )
    shared_aggs = (
        F.sum("functions").alias("functions"),
        F.bool_or("is_changed").alias("is_changed"),
    )
    map_entry = F.when(
        F.col("global_minute").isNotNull(), F.struct("global_minute", "invocations")
    )
    return (
        combined_df.groupBy("trace_hour", "global_minute")
        .agg(F.sum("invocations").alias("invocations"), *shared_aggs)
        .groupBy("trace_hour")
        .agg(
            F.sum("invocations").alias("calls"),
            F.max("invocations").alias("peak_minute_calls"),
            F.map_from_entries(F.collect_list(map_entry)).alias("minute_calls"),
            *shared_aggs,
        )
        .where("is_changed")
        .withColumn("active_functions", F.coalesce("functions", F.lit(0)))
        .drop("functions", "is_changed")
    )


def maintain_warm_sessions(
    series: DataFrame,
    sessions: Table,
    every: str | None = None,
    keep_alive: int = KEEP_ALIVE_MINUTES,
) -> StreamingQuery:
    """Incrementally update the warm sessions table, partitioned by session end day.

    A row can only affect sessions of the same function within `keep_alive` minutes of it.
    Only those sessions are shuffled, merged with the new rows and rewritten.
    """
    key = ["hashfunction", "start_minute", "end_minute"]

    def is_within_keep_alive(minute: Column) -> Column:
        return minute.between(
            F.col("start_minute") - keep_alive, F.col("end_minute") + keep_alive
        )

    def write_batch(batch: Batch) -> None:
        compact_if_needed(sessions)
        minutes = F.collect_set("global_minute").alias("minutes")
        new_minutes_df = batch.rows.groupBy("hashfunction").agg(minutes).persist()

        def filter_affected_sessions(sessions_df: DataFrame) -> DataFrame:
            first_day = day_of(F.min(F.array_min("minutes")) - keep_alive)
            recent_df = sessions_df.where(
                F.col("end_day") >= new_minutes_df.select(first_day).first()[0]
            )
            joined_df = lookup_join(recent_df, new_minutes_df, ["hashfunction"])
            return joined_df.where(F.exists("minutes", is_within_keep_alive))

        try:
            existing_df = (
                sessions.read(filter_affected_sessions) if sessions.exists else None
            )
            merged_df = warm_sessions(batch.rows, existing_df, keep_alive)
            merged_df = merged_df.withColumn("end_day", day_of(F.col("end_minute")))
            merged_df = sort_for_storage(merged_df, "end_day", "start_minute")
            stale_keys_df = existing_df and existing_df.select(*key, "end_day")
            sessions.upsert(merged_df, key, stale_keys_df, ["end_day"], **batch.note)
        finally:
            new_minutes_df.unpersist()

    df = series.select("hashfunction", "global_minute", "invocations").dropna()
    return start(df, sessions, write_batch, every=every)
