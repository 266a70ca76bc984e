"""Tests for the stored output and partitioning of series jobs on interleaved input rows."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from emberline.jobs import series as jobs
from emberline.operators import packing, series
from emberline.operators.cold_starts import warm_sessions
from tests.compare import assert_same_rows, list_parquet_files, rows
from tests.test_scale import count_shuffles


@pytest.fixture
def interleaved(spark, monkeypatch):
    """Build a synthetic multi-batch series with a hot key, null IDs, duplicates and late rows."""
    monkeypatch.setattr(packing, "BATCH_ROWS", 1)
    return spark.range(0, 30_000, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, 'hot', string(nullif(id % 41, 0))) AS hashfunction",
        "IF(id % 1009 = 0, 500, id % 5 + 1) AS invocations",
        "int(id * 7919 % 2879 + 1) AS global_minute",
        "int(id % 2 + 2) AS arrival_day",
    )


def assert_clustered_by_function(path: str, minute_col: str) -> None:
    for file in list_parquet_files(path):
        records = pq.ParquetFile(file).read().to_pylist()
        keys = [(row["hashfunction"] or "", row[minute_col]) for row in records]
        assert keys == sorted(keys)


def test_aggregate_by_function_matches_group_by(interleaved):
    input_df = interleaved.withColumn("peak", F.expr("nullif(invocations, 2)"))
    aggs = {"invocations": "sum", "peak": "max"}
    result_df = packing.aggregate_by_function(
        input_df, ["global_minute"], aggs, per=["arrival_day"]
    )
    grouped = input_df.groupBy("arrival_day", "hashfunction", "global_minute")
    assert rows(result_df) == rows(grouped.agg(F.sum("invocations"), F.max("peak")))


def test_merged_minutes_are_clustered_by_function(interleaved, table):
    for day in (2, 3):
        jobs.merge_series_rows(
            interleaved.where(f"arrival_day = {day}"), str(day), table()
        )
        assert_clustered_by_function(table().path, "global_minute")


def test_stored_spans_are_clustered_by_function(interleaved, table):
    jobs.store_spans(interleaved, table())
    assert_same_rows(table().read(), series.to_minute_spans(interleaved))
    jobs.roll_up_old_days(table(), 1)
    assert_clustered_by_function(table().path, "start_minute")


def test_warm_sessions_need_one_shuffle(interleaved):
    sessions_df = warm_sessions(interleaved)
    assert count_shuffles(sessions_df) == 1
    assert rows(sessions_df, F.sum("calls")) == rows(
        interleaved.dropna(), F.sum("invocations")
    )


def test_demand_spikes_partition_count_scales_with_input_size(interleaved, monkeypatch):
    expected = rows(series.demand_spikes(interleaved))
    monkeypatch.setattr(series, "SPIKE_TASK_ROWS", 1000)
    spikes_df = series.demand_spikes(interleaved)
    assert count_shuffles(spikes_df) == 1 and spikes_df.rdd.getNumPartitions() == 30
    assert rows(spikes_df) == expected != []
