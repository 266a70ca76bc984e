"""Jobs that build and maintain the stored per-minute series."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from emberline.jobs.days import DayVersions, sync_changed_days
from emberline.jobs.ingest import report_absent_days
from emberline.operators import sketches
from emberline.operators.packing import cluster_by_function, sort_for_storage
from emberline.operators.series import (
    distinct_days,
    roll_up_to_hours,
    filter_identified_rows,
    to_minute_spans,
    minute_totals,
    sparse_series,
)
from emberline.sources.store import TraceStore
from emberline.sources.table import Table
from emberline.trace import INVOCATIONS, TRACE_DAYS

log = logging.getLogger(__name__)


def combine_series(
    invocations: DataFrame, output: Table, last_day: int = TRACE_DAYS
) -> DataFrame:
    """Overwrite `output` with a sparse series for days 1 to `last_day`, partitioned by day.

    Days without rows are reported and skipped. If all days are missing, nothing is written.
    """
    in_range = invocations.where(F.col("day").between(1, last_day))
    days = _filter_days_in_range(distinct_days(invocations), last_day)
    absent_days = report_absent_days(INVOCATIONS, days)
    series = sparse_series(in_range)
    if not days:
        log.warning("No day could be read; nothing was written.")
        return series

    write_metrics = Observation()
    # Rebalance so the file count depends on each day's size rather than the size of the scan.
    observed = series.hint("rebalance", "day").observe(
        write_metrics, F.count("*").alias("rows")
    )
    output.replace(observed, ["day"], absent_days=absent_days, source_stamps=[])
    log.info("Stored %d series rows at %s.", write_metrics.get["rows"], output.path)
    return output.read()


def combine_store(
    store: TraceStore, output: Table, last_day: int = TRACE_DAYS
) -> DataFrame:
    """Build the `combine_series` output incrementally, reading only the store's changed days."""
    day_versions = store.day_stamps(INVOCATIONS)
    day_versions = {
        day: day_versions[day] for day in _filter_days_in_range(day_versions, last_day)
    }
    absent_days = report_absent_days(INVOCATIONS, day_versions)
    series = sparse_series(store.read(INVOCATIONS))
    if not day_versions and not output.exists:
        log.warning("No day could be read; nothing was written.")
        return series.limit(0)
    return sync_changed_days(
        day_versions, series.where, output, absent_days=absent_days
    )


def _filter_days_in_range(days: Collection[int], last_day: int) -> list[int]:
    if out_of_range := sorted(day for day in days if not 1 <= day <= last_day):
        log.warning(
            "Leaving out days %s, as the series covers days 1 to %d.",
            out_of_range,
            last_day,
        )
    return [day for day in days if day not in out_of_range]


def merge_series_rows(df: DataFrame, batch_id: str, totals: Table) -> None:
    """Merge a batch of series rows into the totals per function and minute.

    Idempotent per `batch_id`. Only the day partitions present in the batch are read and rewritten.
    """
    merged_batches = totals.notes.get("batches", [])
    if batch_id in merged_batches:
        log.info("Batch %r is already part of %s.", batch_id, totals.path)
        return
    days = distinct_days(filter_identified_rows(df)) if totals.exists else []
    existing_totals = totals.read().where(F.col("day").isin(days)) if days else None
    updated_totals = _build_sorted_totals(df, existing_totals)
    totals.replace_partitions(
        updated_totals, "day", days, batches=[*merged_batches, batch_id]
    )


def _build_sorted_totals(
    df: DataFrame, existing_totals: DataFrame | None = None
) -> DataFrame:
    return sort_for_storage(minute_totals(df, existing_totals), "day", "global_minute")


def merge_daily_batches(
    series: DataFrame, totals: Table, day_versions: DayVersions | None = None
) -> None:
    """Run `merge_series_rows` for each `arrival_day` in `series`. Each day must be complete.

    Pass `day_versions` if source days can be rewritten; totals for changed days are then replaced.
    """
    if day_versions is not None:
        by_day = series.withColumn("day", F.col("arrival_day"))
        sync_changed_days(
            day_versions,
            lambda is_changed: _build_sorted_totals(by_day.where(is_changed)),
            totals,
        )
        return
    for day in distinct_days(series, "arrival_day"):
        merge_series_rows(
            series.where(F.col("arrival_day") == day), f"day {day}", totals
        )


def store_spans(series: DataFrame, spans: Table) -> None:
    """Write a series as one-minute spans partitioned by day, ready for `roll_up_old_days`."""
    minute_spans = cluster_by_function(to_minute_spans(series), per=["day"])
    spans.replace(sort_for_storage(minute_spans, "day", "start_minute"), ["day"])


def roll_up_old_days(spans: Table, last_day: int) -> DataFrame:
    """Roll up stored minute spans to hourly spans through `last_day`, and return the full table.

    Later days and days that are already fully rolled up are not rewritten.
    """
    days = distinct_days(
        spans.read().where(F.col("day") <= last_day).where("span_minutes = 1")
    )
    if days:
        n_rows_before = spans.read().count()
        hourly_spans = roll_up_to_hours(spans.read().where(F.col("day").isin(days)))
        spans.replace_partitions(
            sort_for_storage(hourly_spans, "day", "start_minute"), "day", days
        )
        log.info(
            "Aged days %s: %d rows have become %d.",
            days,
            n_rows_before,
            spans.read().count(),
        )
    return spans.read()


def refresh_function_sketches(df: DataFrame, sketch_table: Table) -> DataFrame:
    """Merge series rows into the stored daily HyperLogLog sketches. Replayed rows have no effect."""
    daily_sketches = sketches.daily_function_sketches(df)
    if sketch_table.exists:
        combined = daily_sketches.unionByName(sketch_table.read())
        daily_sketches = combined.groupBy("day").agg(
            F.hll_union_agg("sketch").alias("sketch")
        )
    sketch_table.replace(daily_sketches)
    return sketch_table.read()
