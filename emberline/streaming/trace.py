"""Structured Streaming jobs for raw CSV lines and daily trace records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberline.operators.cold_starts import filter_sampled_demand
from emberline.operators.joins import skew_join, union_tables
from emberline.operators.latency import select_latencies, tails, top_tail_latencies
from emberline.operators.series import distinct_days, sparse_series
from emberline.sources.dataset import Dataset
from emberline.sources.store import TraceStore
from emberline.sources.table import Table
from emberline.streaming.runner import Batch, compact_if_needed, start, trigger
from emberline.trace import FUNCTION_DAY_KEY


def ingest_lines(
    landing: Dataset, store: TraceStore, every: str | None = None
) -> StreamingQuery:
    """Stream `trace_lines` into the store and its quarantine.

    Each micro-batch re-reads `trace_files`. Lines that arrive before their file entry are buffered
    in the store, and a new entry triggers its own micro-batch, so arrival order does not matter.
    """

    def write_batch(batch: Batch) -> None:
        store.add_or_hold(batch.rows.dropna(), landing.deliveries().files, **batch.note)

    if store.has_waiting_lines:
        store.add_or_hold(
            landing.read("trace_lines").limit(0), landing.deliveries().files
        )
    stream_df = union_tables(
        landing.stream("trace_lines"), landing.stream("trace_files").select("file_id")
    )
    return start(stream_df, store.table, write_batch, every=every)


def append_to_series(
    invocations: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Append the active minutes of incoming daily records to a Parquet series partitioned by day.

    Spark's file sink writes each batch exactly once, and its output can be read as a stream.
    """
    return (
        sparse_series(invocations)
        .writeStream.format("parquet")
        .partitionBy("day")
        .option("checkpointLocation", f"{path}/_stream")
        .trigger(**trigger(every))
        .start(path)
    )


def track_latency_outliers(
    durations: DataFrame, outliers: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain the top ten tail-latency outliers per day. The output table is the only state."""

    def write_batch(batch: Batch) -> None:
        candidates_df = batch.rows
        if outliers.exists:
            candidates_df = candidates_df.unionByName(outliers.read().drop("rank"))
        outliers.replace(top_tail_latencies(candidates_df), **batch.note)

    return start(tails(durations), outliers, write_batch, every=every)


def pair_demand_with_latency(
    invocations: DataFrame, durations: DataFrame, pairs: Table, every: str | None = None
) -> StreamingQuery:
    """Incrementally join sampled demand with latency, appending each pair once both rows arrive.

    A matching row can be arbitrarily late, so inputs are buffered in a table partitioned by day
    instead of in stream-stream join state. Each micro-batch reads only the partitions for its own
    days, and skewed join keys can be split.
    """
    demand_df = filter_sampled_demand(invocations)
    latency_df = select_latencies(durations)
    buffer_table = Table(pairs.spark, f"{pairs.path}/_arrivals")

    def write_batch(batch: Batch) -> None:
        if batch.is_new_to(buffer_table):
            compact_if_needed(buffer_table)
            batch_df = batch.rows.withColumn("batch", F.lit(batch.number))
            buffer_table.append(batch_df, ["day"], **batch.note)
        is_new = F.col("batch") == batch.number
        buffered_df = buffer_table.read()
        buffered_df = buffered_df.where(
            F.col("day").isin(distinct_days(buffered_df.where(is_new)))
        )
        new_df = buffered_df.where(is_new)
        old_df = buffered_df.where(~is_new)

        def join_pairs(demand_rows: DataFrame, latency_rows: DataFrame) -> DataFrame:
            is_demand = F.col("sample_invocations").isNotNull()
            left_df = demand_rows.where(is_demand).select(*demand_df.columns)
            right_df = latency_rows.where(~is_demand).select(*latency_df.columns)
            return skew_join(left_df, right_df, FUNCTION_DAY_KEY, both_sides=True)

        joined_df = join_pairs(new_df, buffered_df)
        pairs.append(
            joined_df.union(join_pairs(old_df, new_df)) if pairs.exists else joined_df,
            **batch.note,
        )

    return start(union_tables(demand_df, latency_df), pairs, write_batch, every=every)
