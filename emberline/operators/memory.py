"""App memory usage, burstiness, efficiency and limit recommendations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.grid import day_filter
from emberline.functions.numbers import sum_where
from emberline.functions.text import short_id
from emberline.operators.joins import shuffle_join, union_tables
from emberline.operators.latency import compute_seconds, has_valid_duration
from emberline.operators.minutes import explode_active_minutes
from emberline.operators.ranking import top_k, top_k_per_group
from emberline.trace import MEMORY_DAYS

log = logging.getLogger(__name__)

ALLOCATED_MB_COLUMN = "averageallocatedmb"
MB_PER_GB = 1024


def filter_valid_readings(memory: DataFrame, last_day: int = MEMORY_DAYS) -> DataFrame:
    """Keep non-null readings from day 1 to `last_day`, by default the last day of collection."""
    return memory.where(
        F.col("day").between(1, last_day) & F.col(ALLOCATED_MB_COLUMN).isNotNull()
    )


def memory_audit(
    memory: DataFrame, day: int | None = None, n_rows: int = 50
) -> DataFrame:
    """Return the first `n_rows` readings by app and allocation, for `day` or each collected day."""
    if day is not None and day > MEMORY_DAYS:
        log.warning(
            "Memory data is unavailable for day %d; it ends on day %d.",
            day,
            MEMORY_DAYS,
        )
    readings = memory.where(day_filter(day, MEMORY_DAYS))
    order = [F.asc_nulls_last("hashapp"), F.asc_nulls_last(ALLOCATED_MB_COLUMN)]
    return top_k_per_group(readings, ["day"], order, n_rows).select(
        "day", short_id(F.col("hashapp")).alias("hashapp"), ALLOCATED_MB_COLUMN
    )


def daily_memory_use(memory: DataFrame) -> DataFrame:
    """Compute mean memory, peak memory and burst factor (peak / mean) per day and app."""
    return (
        filter_valid_readings(memory)
        .groupBy("day", "hashapp")
        .agg(
            F.avg(ALLOCATED_MB_COLUMN).alias("avg_mem"),
            F.max(ALLOCATED_MB_COLUMN).alias("peak_mem"),
        )
        .withColumn("burst_factor", F.try_divide("peak_mem", "avg_mem"))
    )


def bursty_apps(
    memory: DataFrame, day: int = 1, threshold_mb: float = 5, k: int = 10
) -> DataFrame:
    """Return the top `k` apps by burst factor on `day` with mean memory above `threshold_mb`."""
    apps = daily_memory_use(memory.where(F.col("day") == day)).where(
        F.col("avg_mem") > threshold_mb
    )
    return top_k(
        apps.drop("day"), [F.desc("burst_factor"), F.asc_nulls_last("hashapp")], k
    )


def app_memory_burstiness(memory: DataFrame) -> DataFrame:
    """Compute each app's overall mean, peak, burst factor and growth from first to last day."""
    daily = (
        filter_valid_readings(memory)
        .where(F.col("hashapp").isNotNull())
        .groupBy("hashapp", "day")
        .agg(
            F.sum(ALLOCATED_MB_COLUMN).alias("total"),
            F.count("*").alias("n"),
            F.max(ALLOCATED_MB_COLUMN).alias("peak"),
        )
        .withColumn("mean", F.col("total") / F.col("n"))
    )
    mean = F.sum("total") / F.sum("n")
    return daily.groupBy("hashapp").agg(
        F.count("*").cast("int").alias("n_days"),
        mean.alias("avg_mem"),
        F.max("peak").alias("peak_mem"),
        F.min(F.struct(-F.col("peak"), "day"))["day"].alias("peak_day"),
        F.try_divide(F.max("peak"), mean).alias("burst_factor"),
        F.try_divide(F.max_by("mean", "day"), F.min_by("mean", "day")).alias("growth"),
    )


def app_memory_efficiency(
    memory: DataFrame, invocations: DataFrame, durations: DataFrame
) -> DataFrame:
    """Compute mean memory, call count and compute time per app and day."""
    calls = explode_active_minutes(invocations, "hashapp").select(
        "day", "hashapp", "calls"
    )
    compute_time = durations.where(has_valid_duration()).select(
        "day", "hashapp", compute_seconds().alias("work")
    )
    return (
        union_tables(
            filter_valid_readings(memory).select("day", "hashapp", ALLOCATED_MB_COLUMN),
            calls,
            compute_time,
        )
        .where((F.col("day") <= MEMORY_DAYS) & F.col("hashapp").isNotNull())
        .groupBy("day", "hashapp")
        .agg(
            F.avg(ALLOCATED_MB_COLUMN).alias("avg_mem"),
            F.coalesce(F.sum("calls"), F.lit(0)).alias("calls"),
            F.coalesce(F.sum("work"), F.lit(0.0)).alias("compute_seconds"),
        )
        .where(F.col("avg_mem").isNotNull())
        .withColumn(
            "gb_seconds", F.col("compute_seconds") * F.col("avg_mem") / MB_PER_GB
        )
        .withColumn("is_idle", F.col("calls") == 0)
    )


def app_memory_limits(
    memory: DataFrame, cutoff_day: int, headroom: float = 0.25, step_mb: int = 128
) -> DataFrame:
    """Derive each app's memory limit from readings up to `cutoff_day` and backtest on the rest.

    The limit is the app's highest 99th percentile plus `headroom`, rounded up to a multiple of
    `step_mb`. A later reading is a breach if its maximum exceeds the limit. Nulls are ignored per
    metric, so a partial reading still contributes its non-null values.
    """
    is_training = F.col("day") <= cutoff_day
    n_steps = F.greatest(F.ceil(F.col("p99_mem") * (1 + headroom) / step_mb), F.lit(1))
    readings = memory.where(
        day_filter(None, MEMORY_DAYS) & F.col("hashapp").isNotNull()
    )
    limits = (
        readings.where(is_training)
        .groupBy("hashapp")
        .agg(
            F.avg(ALLOCATED_MB_COLUMN).alias("avg_mem"),
            F.max(f"{ALLOCATED_MB_COLUMN}_pct99").alias("p99_mem"),
        )
        .where(F.col("p99_mem").isNotNull())
        .withColumn("limit_mb", n_steps * step_mb)
        .withColumn("utilisation", F.col("avg_mem") / F.col("limit_mb"))
    )
    # Pre-aggregate so the join sees one row per app and memory bucket instead of one per reading.
    required_mb = (
        F.ceil(F.col(f"{ALLOCATED_MB_COLUMN}_pct100") / step_mb) * step_mb
    ).alias("needed_mb")
    holdout_counts = (
        readings.where(~is_training).groupBy("hashapp", required_mb).count()
    )
    return (
        shuffle_join(limits, holdout_counts, ["hashapp"], "left")
        .groupBy(*limits.columns)
        .agg(
            sum_where(F.col("needed_mb").isNotNull(), "count").alias("later_readings"),
            sum_where(F.col("needed_mb") > F.col("limit_mb"), "count").alias(
                "later_breaches"
            ),
        )
    )


def reclaimable_app_memory(
    scores: DataFrame, memory: DataFrame, cutoff_day: int
) -> DataFrame:
    """Return apps whose scored functions are all predicted to be idle, with their mean memory."""
    app_memory = (
        filter_valid_readings(memory, cutoff_day)
        .groupBy("hashapp")
        .agg(F.avg(ALLOCATED_MB_COLUMN).alias("avg_mem"))
    )
    idle_apps = (
        scores.groupBy("hashapp")
        .agg(
            F.count("*").alias("n_functions"),
            F.max("probability").alias("max_probability"),
            F.sum("label").alias("n_called_again"),
            F.bool_or("will_be_invoked").alias("is_needed"),
        )
        .where(~F.col("is_needed"))
        .drop("is_needed")
    )
    return shuffle_join(idle_apps, app_memory, ["hashapp"], "left")
