from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from emberline.jobs import features, series
from emberline.operators.series import minute_totals
from emberline.session import create_local_dataframe
from emberline.sources.dataset import Dataset
from tests import made_up
from tests.compare import (
    assert_plain_parquet,
    assert_same_rows,
    list_parquet_files,
    physical_plan,
    rows,
)
from tests.conftest import SimulatedJobFailure


@pytest.fixture
def arrivals(spark, awkward_dir):
    return Dataset(spark, awkward_dir).series()


def test_combine_series_detects_numeric_column_names_and_overwrites_table(
    spark, table, caplog
):
    schema = "day int, hashfunction string, `1440` int, `1` bigint, `2` int, `3` int, minute_4 int"
    wide_df = create_local_dataframe(
        spark, [(2, "f", 6, 4, 0, None, -1), (15, "f", 1, 1, 1, 1, 1)], schema
    )
    series.combine_series(
        made_up.make_day_rows(spark, [(1, "a", "old", {1: 1})]), table()
    )
    with caplog.at_level("INFO", "emberline"):
        stored_df = series.combine_series(wide_df, table())
    assert rows(stored_df) == [("f", 4, 1441, 2), ("f", 6, 2880, 2)]
    assert table().notes["absent_days"] == [1, *range(3, 15)]
    assert "Stored 2 series rows" in caplog.text
    assert_plain_parquet(table().path, stored_df)
    assert len(list_parquet_files(table().path)) == 1


def test_combine_series_writes_nothing_for_empty_input(spark, table):
    assert series.combine_series(made_up.make_day_rows(spark, []), table()).count() == 0
    assert not os.path.exists(table().path)


def test_late_row_merge_is_idempotent_and_rewrites_only_affected_days(
    spark, table, stop_at_commit
):
    columns = "hashfunction invocations global_minute arrival_day"
    on_time_df = made_up.make_input_df(
        spark, "minute_series", columns, [("f", 1, 5, 1), ("f", 2, 1441, 2)]
    )
    late_df = made_up.make_input_df(
        spark, "minute_series", columns, [("f", 4, 5, 3), ("g", 8, 6, 3)]
    )
    series.merge_series_rows(on_time_df, "first", table())
    day_2_files = list_parquet_files(table().path, "day=2")

    stop_at_commit()
    with pytest.raises(SimulatedJobFailure):
        series.merge_series_rows(late_df, "second", table())
    for _ in range(2):
        series.merge_series_rows(late_df, "second", table())
    assert_same_rows(table().read(), minute_totals(on_time_df.union(late_df)))
    assert day_2_files == list_parquet_files(table().path, "day=2")


def test_out_of_order_incremental_refreshes_match_full_refresh(
    arrivals, table, stop_at_commit
):
    day = F.col("arrival_day")
    features.refresh_totals(arrivals.where(day > 9), table())
    stop_at_commit()
    with pytest.raises(SimulatedJobFailure):
        features.refresh_totals(arrivals, table())
    for predicate in (day % 2 == 0, day > 0, day > 0):
        totals = features.refresh_totals(arrivals.where(predicate), table())
    assert_same_rows(totals, features.refresh_totals(arrivals, table("at-once")))
    assert table().version == 3


def test_incremental_rollup_matches_single_rollup(arrivals, table, stop_at_commit):
    for name in ("table", "at-once"):
        series.store_spans(arrivals, table(name))
    day_11_files = list_parquet_files(table().path, "day=11")
    series.roll_up_old_days(table(), 2)
    stop_at_commit(after=True)
    with pytest.raises(SimulatedJobFailure):
        series.roll_up_old_days(table(), 10)
    rolled_up = series.roll_up_old_days(table(), 10)

    assert_same_rows(rolled_up, series.roll_up_old_days(table("at-once"), 10))
    assert_plain_parquet(table().path, rolled_up)
    assert (table().version, list_parquet_files(table().path, "day=11")) == (
        3,
        day_11_files,
    )


def test_backfill_leaves_other_cutoffs_unchanged(arrivals, table):
    before = features.backfill_features(arrivals, [6, 7], table())
    after = features.backfill_features(
        arrivals.where("hashfunction = 'hot'"), [7], table()
    )
    assert_same_rows(after.where("cutoff_day = 6"), before.where("cutoff_day = 6"))
    assert rows(after.where("cutoff_day = 7"), "hashfunction") == [("hot",)]


def test_sketches_handle_late_and_duplicate_rows(arrivals, table):
    series.refresh_function_sketches(arrivals.where("arrival_day < 8"), table())
    merged = series.refresh_function_sketches(
        arrivals.where("arrival_day > 3"), table()
    )
    expected = series.refresh_function_sketches(arrivals, table("at-once"))
    estimate_columns = ("day", F.hll_sketch_estimate("sketch"))
    assert rows(merged, *estimate_columns) == rows(expected, *estimate_columns)


def test_series_written_by_pandas_is_cast_to_schema_and_treated_as_on_time(
    spark, tmp_path
):
    data = Dataset(spark, str(tmp_path))
    pandas_df = pd.DataFrame(
        {"hashfunction": ["f"], "invocations": [2.0], "global_minute": [1441]}
    )
    pandas_df.to_parquet(data.path("minute_series"))
    assert data.series().dtypes == made_up.series(spark).dtypes
    assert rows(data.series()) == [("f", 2, 1441, 2)]

    fingerprints = data.series_stamps()
    pandas_df.assign(invocations=3.0).to_parquet(data.path("minute_series"))
    assert list(fingerprints) == [2] and data.series_stamps() != fingerprints


def test_arrival_day_filter_is_pushed_down(spark, awkward_dir):
    latest = (
        Dataset(spark, awkward_dir)
        .series()
        .where("arrival_day = 14 AND global_minute > 9")
    )
    assert "EqualTo(arrival_day,14), GreaterThan(global_minute,9)" in physical_plan(
        latest
    )
