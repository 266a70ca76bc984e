"""Tests for duplicate detection and shuffled columns in the data quality report."""

from __future__ import annotations

import math
import re
from datetime import datetime

from emberline.operators.quality import trace_quality_report
from emberline.session import create_local_dataframe
from emberline.sources.dataset import Dataset
from tests.compare import physical_plan, rows
from tests.made_up import make_day_rows, make_input_df


def report(spark, invocations=None, memory=None) -> list[tuple]:
    """Return the day and metrics of each report row, treating omitted tables as empty."""
    report_df = trace_quality_report(
        invocations or make_day_rows(spark, []),
        make_input_df(spark, "daily_durations", "day", []),
        memory or make_input_df(spark, "daily_memory", "day", []),
    )
    return rows(report_df.drop("table_name"))


def test_id_and_measure_columns_are_not_shuffled(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    plan = physical_plan(
        trace_quality_report(data.invocations(), data.durations(), data.memory())
    )
    exchanges = re.findall(r"^\(\d+\) Exchange\nInput.*", plan, re.MULTILINE)
    assert len(exchanges) == 6
    assert not re.search(r"\b(hash\w+|counts|average\w*)#", "".join(exchanges))


def test_empty_tables_produce_empty_report(spark):
    assert report(spark) == []


def test_key_comparison_is_exact_and_null_safe(spark):
    keys = [
        ("ab", "c"),
        ("a", "bc"),
        ("A", "bc"),
        ("a ", "bc"),
        ("", "a"),
        ("null", "a"),
    ]
    keys += [(None, "a"), ("a", None), (None, None)]
    invocations_df = make_day_rows(
        spark, [(day, *key, {}) for day in (1, 2, 2) for key in keys]
    )
    assert report(spark, invocations_df) == [
        (1, 9, 3, 0, 0, 0, 0, 6),
        (2, 18, 6, 6, 9, 0, 0, 12),
    ]


def test_rows_with_same_key_and_different_counts_are_distinct(spark):
    counts_per_row = [
        {},
        {1: None},
        {2: None},
        {1: 11},
        {11: 1},
        {1: -1},
        {1: None},
        {1: 11},
    ]
    invocations_df = make_day_rows(
        spark, [(1, "a", "f", counts) for counts in counts_per_row]
    )
    assert report(spark, invocations_df) == [(1, 8, 0, 7, 2, 3, 1, 5)]


def test_double_comparison_matches_group_by_semantics(spark):
    sizes = [
        0.0,
        -0.0,
        math.nan,
        -math.nan,
        None,
        None,
        0.3,
        0.1 + 0.2,
        math.inf,
        -math.inf,
    ]
    readings = [(1, "a", size) for size in sizes]
    memory_df = make_input_df(
        spark, "daily_memory", "day hashapp averageallocatedmb", readings
    )
    memory_df = memory_df.select("day", "hashapp", "averageallocatedmb")
    assert report(spark, memory=memory_df) == [(1, 10, 0, 9, 3, 2, 1, 8)]


def test_duplicate_detection_handles_invalid_utf8_and_extra_columns(spark):
    # These synthetic IDs are deliberately invalid UTF-8.
    readings = [(b"\xfe", 1), (b"\xff", 1), (b"\xff", 2), (b"\xff", 2)]
    records = [
        (1, app, 1.0, datetime(2025, 1, 1, microsecond=micros))
        for app, micros in readings
    ]
    memory_df = create_local_dataframe(
        spark, records, "day int, hashapp binary, mb double, at timestamp_ntz"
    )
    memory_df = memory_df.selectExpr(
        "day", "string(hashapp)", "mb", "at", "'x' AS `host.note`"
    )
    assert report(spark, memory=memory_df) == [(1, 4, 0, 2, 1, 0, 0, 4)]
