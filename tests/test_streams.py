"""Tests for streaming queries with out-of-order rows, multiple micro-batches and restarts."""

from __future__ import annotations

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from emberline.operators.features import feature_matrix
from emberline.plans import load_reference_sql
from emberline.plans.streams import queries
from emberline.sources.dataset import Dataset, read_stream
from emberline.streaming import runner, series, trace
from emberline.trace import MEMORY
from tests import made_up
from tests.compare import assert_same_rows, list_parquet_files, rows, run_sql


@pytest.fixture
def session(spark):
    """Return a session whose time zone has a DST change on the night of the synthetic requests."""
    dst_session = spark.newSession()
    dst_session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    dst_session.conf.set("spark.sql.shuffle.partitions", 2)
    return dst_session


def write_landing_batch(
    source_dir: str, landing_dir: Path, table_name: str, batch_id: int
) -> None:
    source_table = pq.read_table(Path(source_dir, f"{table_name}.parquet"))
    indices = random.Random(table_name).sample(
        range(len(source_table)), len(source_table)
    )
    (landing_dir / f"{table_name}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        source_table.take(indices[batch_id::3]),
        landing_dir / f"{table_name}.parquet/{batch_id}.parquet",
    )


def test_series_stream_is_idempotent_on_replay_and_feeds_feature_stream(
    session, awkward_dir, tmp_path, table, monkeypatch
):
    series_dir = tmp_path / "series"
    monkeypatch.setattr(queries, "new_folder", lambda spark, purpose: str(series_dir))
    for batch_id in range(3):
        write_landing_batch(awkward_dir, tmp_path, "daily_invocations", batch_id)
        result = queries.stream_sparse_series(session, str(tmp_path))
        # Simulate a crash after the batch is written but before the checkpoint commit.
        for marker in (str(batch_id), f".{batch_id}.crc"):
            (series_dir / "_stream" / "commits" / marker).unlink()
    assert_same_rows(
        result, run_sql(load_reference_sql("stream_sparse_series"), awkward_dir)
    )

    series_stream = read_stream(session, str(series_dir), result.schema.toDDL())
    series.maintain_features(series_stream, table()).awaitTermination()
    assert_same_rows(table().read(), feature_matrix(result))


def test_hourly_demand_keeps_one_state_row_per_function_and_day(
    session, tmp_path, table
):
    data = Dataset(session, str(tmp_path))
    two_days_df = made_up.series(session, f=[(60 * hour, 1) for hour in range(1, 49)])
    two_days_df.write.parquet(data.path("minute_series"))
    query = series.maintain_hourly_demand(data.stream("minute_series"), table())
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    actual = rows(table().read(), "trace_hour", "active_functions")
    assert actual == [(hour, 1) for hour in range(1, 49)]


def test_hourly_demand_counts_distinct_functions_across_batches(
    session, tmp_path, table
):
    data = Dataset(session, str(tmp_path))

    def process_batch(*records: tuple) -> list[tuple]:
        columns = "hashfunction global_minute invocations"
        batch_df = made_up.make_input_df(
            session, "minute_series", columns, list(records)
        )
        batch_df.write.mode("append").parquet(data.path("minute_series"))
        series.maintain_hourly_demand(
            data.stream("minute_series"), table()
        ).awaitTermination()
        return rows(
            table().read(),
            "trace_hour",
            "calls",
            "peak_minute_calls",
            "active_functions",
        )

    assert process_batch() == []
    first = process_batch(
        ("f", 61, 1), ("f", 61, 1), (None, 1440, 4), ("f", 0, 1), ("f", None, 0)
    )
    assert first == [(0, 1, 1, 1), (2, 2, 2, 1), (24, 4, 4, 0), (None, 0, 0, 1)]
    second = process_batch(("f", 60, 3), ("", 1440, 1), ("f", None, 0))
    assert second == [
        (0, 1, 1, 1),
        (1, 3, 3, 1),
        (2, 2, 2, 1),
        (24, 5, 5, 1),
        (None, 0, 0, 1),
    ]
    third = process_batch(("f", 1, 1), ("f", 120, 7), ("f", 1439, 1), ("f", -59, 1))
    assert third == [
        (0, 2, 1, 1),
        (1, 4, 3, 1),
        (2, 9, 7, 1),
        (24, 6, 5, 2),
        (None, 0, 0, 1),
    ]


def test_late_row_merges_sessions_without_rewriting_old_partitions(
    session, tmp_path, table
):
    data = Dataset(session, str(tmp_path))

    def process_batch(*minutes: int) -> list[tuple]:
        batch_df = made_up.series(session, f=[(minute, 1) for minute in minutes])
        batch_df.write.mode("append").parquet(data.path("minute_series"))
        series.maintain_warm_sessions(
            data.stream("minute_series"), table()
        ).awaitTermination()
        return rows(
            table().read(), "start_minute", "end_minute", "busy_minutes", "calls"
        )

    unmerged_sessions = [(5, 5, 1, 1), (2875, 2875, 1, 1), (2895, 2895, 1, 1)]
    assert process_batch(5, 2875, 2895) == unmerged_sessions
    day_1_files = list_parquet_files(table().path, "end_day=1")
    assert process_batch() == unmerged_sessions
    assert process_batch(2885, 2895, 2906) == [
        (5, 5, 1, 1),
        (2875, 2895, 3, 4),
        (2906, 2906, 1, 1),
    ]
    assert day_1_files == list_parquet_files(table().path, "end_day=1")


def test_late_row_writes_only_affected_session(session, tmp_path, table):
    data = Dataset(session, str(tmp_path))

    def process_batch(**calls_by_function: list[tuple]) -> set[Path]:
        batch_df = made_up.series(session, **calls_by_function)
        batch_df.write.mode("append").parquet(data.path("minute_series"))
        series.maintain_warm_sessions(
            data.stream("minute_series"), table()
        ).awaitTermination()
        return list_parquet_files(table().path)

    files_before = process_batch(f=[(5, 1), (100, 1), (3000, 1)], g=[(5, 1), (3000, 1)])
    files_after = process_batch(f=[(7, 1)])
    written = [
        row
        for file in files_after - files_before
        for row in pq.read_table(file).to_pylist()
    ]
    changed = sorted((row["hashfunction"], row["end_minute"]) for row in written)
    assert files_before < files_after and changed == [("f", 5), ("f", 7)]
    assert rows(table().read().where("hashfunction = 'f'"), "end_minute") == [
        (7,),
        (100,),
        (3000,),
    ]


def test_compaction_bounds_file_count_across_batches(
    session, tmp_path, table, monkeypatch
):
    monkeypatch.setattr(runner, "WRITES_BEFORE_COMPACTION", 2)
    data = Dataset(session, str(tmp_path))
    inputs = {
        "minute_series": made_up.series(session, f=[(1, 1)]),
        "daily_invocations": made_up.make_day_rows(session, [(1, "a", "f", {1: 1})]),
        "daily_durations": made_up.make_input_df(
            session, "daily_durations", "day hashapp hashfunction", [(1, "a", "f")]
        ),
    }
    for name, batch_df in [*inputs.items()] * 5:
        batch_df.write.mode("append").parquet(data.path(name))
    series_stream, *daily_streams = (
        read_stream(
            session, data.path(name), batch_df.schema.toDDL(), files_per_batch=1
        )
        for name, batch_df in inputs.items()
    )
    series.maintain_hourly_demand(series_stream, table("hours")).awaitTermination()
    trace.pair_demand_with_latency(*daily_streams, table("pairs")).awaitTermination()

    assert rows(table("hours").read(), "calls", "active_functions") == [(5, 1)]
    assert table("pairs").read().count() == 25
    for name in ("hours", "pairs/_arrivals"):
        assert (
            len(table(name).folders) == 1
            and len(list_parquet_files(table(name).path)) <= 3
        )


def test_file_registered_mid_stream_is_ingested_exactly_once(session, tmp_path):
    data = Dataset(session, str(tmp_path))
    files = [
        (made_up.csv_name(MEMORY, day), f"HashApp\napp{day}") for day in (1, 2, 3, 4)
    ]
    tables = made_up.make_delivery_tables(files)

    def write_input_files(name: str, *file_numbers: int) -> None:
        Path(data.path(name)).mkdir(exist_ok=True)
        for number in file_numbers:
            temp_file = tmp_path / "draft.parquet"
            pq.write_table(
                made_up.make_arrow_table(name, [tables[name][number - 1]]), temp_file
            )
            temp_file.rename(f"{data.path(name)}/{number}.parquet")

    def get_stored_days() -> list[int]:
        return [day for (day,) in rows(Dataset(session, data.folder).memory(), "day")]

    write_input_files("trace_files", 1)
    write_input_files("trace_lines", 1, 3, 4)
    query = trace.ingest_lines(data, data.store, every="0 seconds")
    try:
        query.processAllAvailable()
        write_input_files("trace_files", 2)
        write_input_files("trace_lines", 2)
        query.processAllAvailable()
        assert get_stored_days() == [1, 2]
        write_input_files("trace_files", 3)
        query.processAllAvailable()
        assert get_stored_days() == [1, 2, 3]
    finally:
        query.stop()
    write_input_files("trace_files", 4)
    trace.ingest_lines(data, Dataset(session, data.folder).store).awaitTermination()
    assert get_stored_days() == [1, 2, 3, 4]


def test_feature_stream_labels_function_when_horizon_rows_arrive_first(
    session, tmp_path, table
):
    data = Dataset(session, str(tmp_path))
    made_up.series(session, f=[(15000, 1)]).write.parquet(data.path("minute_series"))
    query = series.maintain_features(
        data.stream("minute_series"), table(), every="0 seconds"
    )
    try:
        query.processAllAvailable()
        assert table().read().isEmpty()
        made_up.series(session, f=[(7, 2)]).write.mode("append").parquet(
            data.path("minute_series")
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(table().read(), "total_invocations", "label") == [(2, 1)]
