"""Tests that a redelivered day propagates to every downstream table, using synthetic files."""

from __future__ import annotations

import pytest

from emberline.cli import main
from emberline.jobs.end_to_end import run_feature_pipeline
from emberline.jobs.features import refresh_totals
from emberline.operators.features import feature_matrix
from emberline.operators.series import minute_totals
from emberline.sources.dataset import Dataset
from emberline.sources.table import Table
from emberline.trace import INVOCATIONS
from tests.compare import (
    assert_plain_parquet,
    assert_same_rows,
    list_parquet_files,
    rows,
)
from tests.conftest import SimulatedJobFailure
from tests.made_up import csv_name, deliveries


@pytest.mark.parametrize(
    ("options", "calls"),
    [
        ([], [("f", 103), ("gone", 4), ("new", 7)]),
        (["--replace"], [("f", 102), ("new", 7)]),
    ],
)
def test_redelivery_updates_downstream_totals(spark, tmp_path, table, options, calls):
    def ingest_and_refresh(**lines_by_day: str) -> None:
        for day, lines in lines_by_day.items():
            (tmp_path / csv_name(INVOCATIONS, int(day[1:]))).write_text(
                f"HashFunction,1\n{lines}"
            )
        for command in (
            ["ingest", str(tmp_path), *options],
            ["combine"],
            ["refresh"],
            ["merge"],
        ):
            main([*command, "--data", str(tmp_path)])

    ingest_and_refresh(d1="f,1\ngone,4", d2="f,2")
    ingest_and_refresh(d1="f,100\nnew,7")

    data = Dataset(spark, str(tmp_path))
    function_table, minute_table = (
        Table(spark, data.path(f"{n}_totals")) for n in ("function", "minute")
    )
    assert rows(function_table.read(), "hashfunction", "total_invocations") == calls
    assert_same_rows(function_table.read(), refresh_totals(data.series(), table()))
    assert_same_rows(minute_table.read(), minute_totals(data.series()))


def test_superseded_rows_are_removed_despite_repeated_failures(
    spark, tmp_path, stop_at_commit
):
    daily_lines = [(1, "f,9\ngone,1"), (2, "f,2"), (3, "f,1"), (12, "f,1")]
    daily_lines += [(1, "f,1\nf,x"), (3, ""), (12, "")]
    files = [
        (csv_name(INVOCATIONS, day), f"HashFunction,1\n{lines}")
        for day, lines in daily_lines
    ]
    source = deliveries(spark, files)
    series_path, features_path = (
        str(tmp_path / f"{name}.parquet") for name in ("minute_series", "features")
    )

    def run_pipeline(batch) -> list[tuple]:
        features_df = run_feature_pipeline(batch, Dataset(spark, str(tmp_path)))
        return rows(
            features_df, "hashfunction", "max_invocations", "days_active", "label"
        )

    assert run_pipeline(source.first_of_each_table()) == [
        ("f", 9, 3, 1),
        ("gone", 1, 1, 0),
    ]
    day2_files = list_parquet_files(series_path, "day=2")
    for fail_after_commit in (False, True, True, True, True):
        stop_at_commit(after=fail_after_commit)
        with pytest.raises(SimulatedJobFailure):
            run_pipeline(source)
    assert run_pipeline(source) == run_pipeline(source) == [("f", 2, 2, 0)]

    assert list_parquet_files(series_path, "day=2") == day2_files
    assert [Table(spark, path).version for path in (series_path, features_path)] == [
        2,
        2,
    ]
    assert_plain_parquet(series_path, Table(spark, series_path).read())
    assert_plain_parquet(features_path, feature_matrix(spark.read.parquet(series_path)))
