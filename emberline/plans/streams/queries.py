"""Streaming queries that process all available input and return their output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.file_reports import file_totals
from emberline.plans import scratch_table
from emberline.session import new_folder
from emberline.sources.dataset import Dataset
from emberline.sources.store import TraceStore
from emberline.streaming import requests, series, trace


def stream_trace_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV lines into a trace store and return control totals for each file."""
    store = TraceStore(spark, new_folder(spark, "store"))
    trace.ingest_lines(Dataset(spark, data_dir), store).awaitTermination()
    totals_df = file_totals(store.rows(), store.files)
    return totals_df.select(
        "file_id", "table_name", "n_rows", "n_rejected", "number_sum"
    )


def stream_sparse_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the stored sparse series as wide daily rows arrive."""
    invocations_stream = Dataset(spark, data_dir).stream("daily_invocations")
    output_path = new_folder(spark, "series")
    trace.append_to_series(invocations_stream, output_path).awaitTermination()
    schema = "hashfunction string, invocations bigint, global_minute int, day int"
    return spark.read.schema(schema).parquet(output_path)


def stream_latency_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each day's ten highest tail latencies as duration rows arrive."""
    durations_stream = Dataset(spark, data_dir).stream("daily_durations")
    table = scratch_table(spark, "tails")
    trace.track_latency_outliers(durations_stream, table).awaitTermination()
    return table.read()


def stream_cold_start_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the sampled demand stream with the latency stream, regardless of arrival order."""
    dataset = Dataset(spark, data_dir)
    table = scratch_table(spark, "pairs")
    streams = dataset.stream("daily_invocations"), dataset.stream("daily_durations")
    trace.pair_demand_with_latency(*streams, table).awaitTermination()
    return table.read()


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each function's features and label as series rows arrive, possibly out of order."""
    series_stream = Dataset(spark, data_dir).stream("minute_series")
    table = scratch_table(spark, "matrix")
    series.maintain_features(series_stream, table).awaitTermination()
    return table.read()


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain fleet-wide hourly invocation and active function counts as series rows arrive."""
    series_stream = Dataset(spark, data_dir).stream("minute_series")
    table = scratch_table(spark, "hours")
    series.maintain_hourly_demand(series_stream, table).awaitTermination()
    return table.read().drop("minute_calls")


def stream_warm_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each function's warm sessions using a ten-minute keep-alive."""
    series_stream = Dataset(spark, data_dir).stream("minute_series")
    table = scratch_table(spark, "sessions")
    series.maintain_warm_sessions(series_stream, table).awaitTermination()
    return table.read().drop("slots", "end_day")


def stream_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the prediction for each function's latest valid request."""
    dataset = Dataset(spark, data_dir)
    table = scratch_table(spark, "latest")
    requests_stream = dataset.stream("score_requests")
    requests.maintain_latest_predictions(
        requests_stream, dataset.path("model_trees"), table
    ).awaitTermination()
    return table.read()


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track prediction request volume and rejection rate over sliding one-hour windows."""
    requests_stream = Dataset(spark, data_dir).stream("score_requests")
    table = scratch_table(spark, "health")
    requests.monitor_health(requests_stream, table).awaitTermination()
    return table.read()
