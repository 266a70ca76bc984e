"""Tests for daily table operators, including parity between the wide and sparse layouts."""

from __future__ import annotations

import random

import pytest

from emberline.operators import cold_starts, demand, latency, memory, minutes, quality
from emberline.operators.features import app_function_features
from emberline.operators.series import sparse_series
from emberline.session import checkpoint
from emberline.sources.dataset import Dataset
from tests.compare import assert_same_rows, rows
from tests.made_up import make_day_rows, make_input_df


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture(scope="module")
def sparse(data):
    wide_df = data.invocations()
    return checkpoint(
        minutes.to_sparse_rows(wide_df, *minutes.non_minute_columns(wide_df))
    )


DAY_ROW_OPERATORS = {
    "series": lambda df, data: sparse_series(df),
    "features": lambda df, data: app_function_features(df),
    "chart": lambda df, data: demand.fleet_demand(df, day=4),
    "minutes": lambda df, data: demand.fleet_minute_demand(df),
    "latency": lambda df, data: latency.demand_latency_join(df, data.durations()),
    "triggers": lambda df, data: demand.trigger_hourly_profile(df),
    "samples": lambda df, data: cold_starts.filter_sampled_demand(df),
    "reconcile": lambda df, data: quality.reconcile_call_counts(df, data.durations()),
    "quality": lambda df, data: quality.trace_quality_report(
        df, data.durations(), data.memory()
    ),
}


@pytest.mark.parametrize("operator", DAY_ROW_OPERATORS.values(), ids=DAY_ROW_OPERATORS)
def test_sparse_and_wide_layouts_produce_same_results(data, sparse, operator):
    assert_same_rows(operator(sparse, data), operator(data.invocations(), data))


def test_sparse_series_rejects_input_without_count_columns(data):
    with pytest.raises(ValueError, match="minute_N"):
        sparse_series(data.durations())


def test_fleet_demand_preserves_zeros_and_duplicate_keys(spark):
    invocations_df = make_day_rows(
        spark,
        [
            (1, "applicationA", "f", {2: None}),
            (1, "applicationB", "g", {1: -3}),
            (2, "b", "f", {}),
        ],
    )
    demand_rows = rows(demand.fleet_demand(invocations_df, day=1))
    assert len(demand_rows) == 2879
    assert demand_rows[:3] == [
        (1, "applicat", 1, -3),
        (1, "applicat", 1, 0),
        (1, "applicat", 2, 0),
    ]


def test_fleet_demand_breaks_ties_by_counts_with_nulls_last(spark):
    invocations_df = make_day_rows(
        spark, [(1, None, None, {700: n}) for n in (None, 9, 5)]
    )
    demand_df = demand.fleet_demand(invocations_df, n_rows=2).where("minute = 700")
    assert rows(demand_df, "count") == [(5,), (9,)]


def test_latency_outliers_filter_by_day_and_rank_null_p99_last(spark):
    records = [(1, "app", p99) for p99 in [*range(1, 12), None]] + [(2, "app", 99)]
    durations_df = make_input_df(
        spark, "daily_durations", "day hashapp percentile_average_99", records
    )
    actual = rows(latency.latency_outliers(durations_df, day=1), "rank", "p99_ms")
    assert actual == list(enumerate(range(11, 1, -1), start=1))


def test_memory_is_unavailable_after_collection_ended(data, caplog):
    assert set(rows(memory.memory_audit(data.memory(), day=4), "day")) == {(4,)}
    assert not caplog.text
    assert memory.memory_audit(data.memory(), day=13).isEmpty()
    assert "unavailable for day 13" in caplog.text


def test_bursty_apps_excludes_low_memory_apps(spark):
    readings = [("a", 10), ("a", 30), ("b", 8), ("b", None), ("c", 5), ("d", 0)]
    columns = "day hashapp averageallocatedmb"
    result_df = memory.bursty_apps(
        make_input_df(spark, "daily_memory", columns, [(1, *r) for r in readings])
    )
    assert rows(result_df) == [(1, "a", 20, 30, 1.5), (2, "b", 8, 8, 1)]


def test_cold_start_candidates_require_sampled_calls_and_duration(spark):
    counts = {"f1": {1: 1, 2: 2, 720: 3, 1440: 4}, "f2": {3: 1}}
    counts |= {"f3": {1: 1, 2: None}, "f4": {1: 1}}
    invocations_df = make_day_rows(spark, [(4, "a", *row) for row in counts.items()])
    duration_rows = [(4, "a", function) for function in ("f1", "f1", "f2", "f3")]
    durations_df = make_input_df(
        spark, "daily_durations", "day hashapp hashfunction", duration_rows
    )
    result_df = cold_starts.cold_start_candidates(invocations_df, durations_df)
    assert rows(result_df, "hashfunction", "sample_invocations") == [("f1", 10)] * 2


def test_another_function_keeps_app_warm_across_midnight(spark):
    invocations_df = make_day_rows(
        spark, [(1, "a", "f", {1435: 1}), (2, "a", "g", {5: 1, 16: 1})]
    )
    result_df = cold_starts.cold_start_latency(
        invocations_df, make_input_df(spark, "daily_durations", "day", [])
    )
    assert rows(result_df, "hashfunction", "busy_minutes", "cold_minutes") == [
        ("f", 1, 1),
        ("g", 2, 1),
    ]


@pytest.mark.parametrize("keep_alive", [0, 1, 10, 59, 60, 64, 200, 2000])
def test_cold_minutes_match_brute_force(spark, keep_alive):
    rng = random.Random(keep_alive)
    boundary_minutes = [1, 2, 59, 60, 61, 64, 65, 120, 121, 1380, 1381, 1439, 1440]
    active_by_key = {
        (day, app, function): {
            *rng.sample(boundary_minutes, 3),
            *rng.sample(range(1, 1441), size),
        }
        for day in (1, 2, 4, 7)
        for app, size in (("rare", 0), ("usual", 8), ("busy", 200))
        for function in "fg"
    }
    expected = []
    for (day, app, function), active in active_by_key.items():
        app_minutes = {
            (d - day) * 1440 + m
            for (d, a, _), mins in active_by_key.items()
            if a == app
            for m in mins
        }
        n_cold = sum(
            app_minutes.isdisjoint(range(minute - keep_alive, minute))
            for minute in active
        )
        expected += [(day, app, function, len(active), n_cold)] if n_cold else []

    invocations_df = make_day_rows(
        spark,
        [(*key, dict.fromkeys(active, 1)) for key, active in active_by_key.items()] * 2,
    )
    durations_df = make_input_df(spark, "daily_durations", "day", [])
    result_df = cold_starts.cold_start_latency(invocations_df, durations_df, keep_alive)
    assert rows(result_df, *result_df.columns[:5]) == sorted(expected)
