"""Edge-case tests for the analyses, using synthetic rows and hand-computed expected results."""

from __future__ import annotations

import pytest

from emberline.ml import metrics
from emberline.operators import (
    cold_starts,
    demand,
    distributions,
    file_reports,
    latency,
    memory,
)
from emberline.operators import series as activity
from emberline.operators.features import point_in_time_features
from emberline.session import create_local_dataframe
from emberline.sources.lines import parse_deliveries
from emberline.trace import FEATURES, MEMORY
from tests.compare import rows
from tests.made_up import csv_name, make_day_rows, deliveries, make_input_df, series


def single_calls_at(*minutes: int) -> list[tuple[int, int]]:
    return [(minute, 1) for minute in minutes]


def durations(spark, columns: str, data: list[tuple]):
    return make_input_df(spark, "daily_durations", columns, data)


def make_memory_df(spark, data: list[tuple]):
    return make_input_df(spark, "daily_memory", "day hashapp averageallocatedmb", data)


def make_features_df(spark, data: list[tuple]):
    """Build feature rows from (function, label, total_invocations); all other features are 1."""
    schema = (
        f"hashfunction string, label int, {', '.join(f'{n} double' for n in FEATURES)}"
    )
    return create_local_dataframe(spark, [(*row, *[1] * 8) for row in data], schema)


def test_concurrency_counts_long_call_once_per_active_minute(spark):
    calls = [
        (1, "one", "f", {1: 1}),
        (1, "two", "f", {1440: 2}),
        (2, "two", "f", {1: 1}),
    ]
    duration_rows = [
        (1, "one", "f", 1, 300_000),
        (1, "two", "f", 1, 90_000),
        (2, "two", "f", 1, 30_000),
    ]
    result_df = demand.app_concurrency(
        make_day_rows(spark, [*calls, (1, "two", "unmeasured", {9: 1})]),
        durations(spark, "day hashapp hashfunction count average", duration_rows),
    )
    assert rows(result_df) == [("one", 1, 1, 1), ("two", 2, (2 + 1.5) / 2, 3 / 4)]


def test_learned_keep_alive_counts_only_idle_minutes_after_cutoff(spark):
    calls = {
        "ends": single_calls_at(14400),
        "crosses": single_calls_at(14395, 14403),
        "last": single_calls_at(1, 20157),
        "hourly": single_calls_at(*range(14100, 14461, 60)),
    }
    result_df = cold_starts.learned_keep_alive(series(spark, **calls))
    metric_cols = (
        "cold_starts",
        "idle_minutes",
        "fixed_cold_starts",
        "fixed_idle_minutes",
    )
    assert rows(result_df, "hashfunction", *metric_cols) == [
        ("crosses", 0, 2 + 10, 0, 2 + 10),
        ("ends", 0, 10, 0, 10),
        ("hourly", 0, 1, 1, 10 + 10),
        ("last", 1, 3, 1, 3),
    ]


def test_memory_limits_include_readings_with_null_mean(spark):
    columns = "day hashapp averageallocatedmb averageallocatedmb_pct99 averageallocatedmb_pct100"
    data = [(1, "a", 64, 100, None), (2, "a", None, 200, None)]
    data += [(11, "a", None, None, 257), (12, "a", 1, None, 256), (13, "a", 1, 1, 999)]
    result_df = memory.app_memory_limits(
        make_input_df(spark, "daily_memory", columns, data), cutoff_day=10
    )
    assert rows(result_df) == [("a", 64, 200, 256, 0.25, 2, 1)]


def test_changed_passthrough_column_counts_as_correction(spark):
    old_csv = "HashApp,Host Note,Rack No\na,old,1\nb,same,2\nc,,\ngone,,"
    new_csv = "Rack No,HashApp,Unused,Host Note\n1,a,,new\n2,b,,same\n,c\n,added"
    source = deliveries(
        spark, [(csv_name(MEMORY, 1), text) for text in (old_csv, new_csv)]
    )
    result_df = file_reports.redelivery_changes(parse_deliveries(source), source.files)
    assert rows(result_df, "n_added", "n_withdrawn", "n_corrected", "n_unchanged") == [
        (1, 1, 1, 2)
    ]


def test_spike_requires_five_times_trailing_hour_peak(spark):
    calls = {
        "first_hour": [(60, 99)],
        "exactly": [(1, 4), (60, 3), (61, 12), (61, 8)],
        "short": [(100, 5), (160, 24)],
        "forgotten": [(1400, 5), (1461, 24)],
        "small": [(500, 19)],
    }
    result_df = activity.demand_spikes(series(spark, **calls))
    assert rows(result_df) == [("exactly", 61, 20, 4, 7), ("forgotten", 1461, 24, 0, 0)]


def test_idle_gap_ties_resolve_to_shortest_and_median_is_not_interpolated(spark):
    calls_df = series(
        spark,
        tied=single_calls_at(1430, 1437, 1437, 1444, 1446, 1448),
        once=single_calls_at(5),
    )
    result_df = cold_starts.function_idle_gaps(calls_df)
    assert rows(result_df) == [("once", 0, *[None] * 5), ("tied", 4, 2, 7, 7, 2, 0.5)]


def test_gap_equal_to_keep_alive_is_not_a_cold_start(spark):
    calls_df = series(
        spark, f=single_calls_at(1, 6, 12), end=single_calls_at(20158, 20158)
    )
    result_df = cold_starts.keep_alive_tradeoff(calls_df, keep_alives=(5, 10))
    assert rows(result_df) == [
        (5, 3, 3 / 4, 1, 4 + 5 + 5 + 2),
        (10, 2, 2 / 4, 1, 4 + 5 + 10 + 2),
    ]


def test_daily_activity_and_retention_include_inactive_days(spark):
    day_minutes = 1440
    calls_df = series(
        spark,
        f=single_calls_at(12 * day_minutes, 12 * day_minutes, 13 * day_minutes + 1),
        g=single_calls_at(11 * day_minutes + 1),
    )
    daily_activity = [
        row[1:]
        for row in rows(activity.function_daily_activity(calls_df))
        if row[0] == "f"
    ]
    assert daily_activity == [(12, 2, 1, 1, 0), (13, 0, 0, 1, 1), (14, 1, 1, 2, 0)]
    assert rows(activity.function_retention(calls_df)) == [
        (12, 12, 2, 2, 2, 1),
        (12, 13, 2, 0, 1, 0),
        (12, 14, 2, 1, 1, 0.5),
    ]


def test_features_include_late_rows_only_after_arrival(spark):
    data = [("f", 1, 1, 1), ("f", 3, 2, 7), ("f", 5, 10 * 1440 + 1, 99)]
    columns = "hashfunction invocations global_minute arrival_day"
    calls_df = make_input_df(spark, "minute_series", columns, data)
    features_df = point_in_time_features(calls_df, [6, 7])
    assert rows(features_df, "cutoff_day", "total_invocations", "label") == [
        (6, 1, 0),
        (7, 4, 1),
    ]
    completeness = rows(activity.arrival_completeness(calls_df))
    assert completeness == [(1, 0, 1, 1, 1 / 4), (1, 6, 1, 3, 1), (11, 88, 1, 5, 1)]


def test_peak_demand_ties_resolve_to_earliest_minute(spark):
    data = [(2, "a", "f", {3: 4, 5: 1, 9: 1, 10: -5}), (2, "a", None, {5: 3})]
    calls_df = make_day_rows(
        spark, [*data, (2, "b", "f", {3: 1, 5: 1, 7: 1}), (2, None, "f", {7: 99})]
    )
    peaks = rows(demand.app_demand_peaks(calls_df))
    assert peaks == [("a", 9, 3, 4, 1443, 4 / 3), ("b", 3, 3, 1, 1443, 1)]
    memory_df = make_memory_df(spark, [(2, "a", 10), (2, "a", 30)])
    noisy_apps_df = demand.noisy_neighbours(calls_df, memory_df, n_minutes=3)
    assert rows(noisy_apps_df) == [
        (2, "a", 8, 8 / 11, 9 / 12, 1.5),
        (2, "b", 3, 3 / 11, 3 / 12, None),
    ]


def test_latency_regression_requires_twice_trailing_seven_day_median(spark):
    p99_by_function = {
        "even": [(1, 900), (2, 10), (3, 20), (3, 5), (4, 30), (5, 35), (9, 50)],
        "short": [(1, 10), (2, 20), (3, 30), (4, 39.9)],
        "young": [(1, 1), (2, 1), (3, 0), (4, 99)],
    }
    data = [
        (day, "a", name, p99)
        for name, readings in p99_by_function.items()
        for day, p99 in readings
    ]
    durations_df = durations(
        spark, "day hashapp hashfunction percentile_average_99", data
    )
    assert rows(latency.latency_regressions(durations_df)) == [
        ("a", "even", 9, 50, 25, 4, 2)
    ]


def test_latency_and_usage_are_weighted_by_execution_count(spark):
    columns = "day hashowner hashapp hashfunction count average percentile_average_99"
    data = [("a", None, 3, 1000, 7), ("a", "g", 1, 5000, 7), ("a", "f", 9, -1, 7)]
    data += [("b", "g", 2, 500, None)]
    durations_df = durations(spark, columns, [(1, "o", *row) for row in data])
    summary = rows(latency.app_latency_summary(durations_df))
    assert summary == [(1, "a", 2, 4, 2000, 7, "f"), (1, "b", 1, 2, 500, None, None)]
    assert rows(latency.owner_usage_rollup(durations_df)) == [
        ("app", "o", "a", 1, 4, 8),
        ("app", "o", "b", 1, 2, 1),
        ("fleet", None, None, 2, 6, 9),
        ("owner", "o", None, 2, 6, 9),
    ]


def test_percentile_is_first_value_reaching_cumulative_execution_share(spark):
    data = [
        (1, "a", "f", count, ms)
        for count, ms in [(50, 1), (39, 2), (10, 3), (1, 4), (0, 5)]
    ]
    durations_df = durations(spark, "day hashapp hashfunction count average", data)
    result_df = latency.trigger_latency_percentiles(
        make_day_rows(spark, [(1, "a", "f", {})] * 2), durations_df
    )
    assert rows(result_df) == [("http", 4, 100, 1, 3, 3)]


def test_memory_burstiness_efficiency_and_reclaimable_memory(spark):
    readings = [
        (1, "a", 512),
        (1, "a", 1536),
        (3, "a", 1536),
        (3, "a", 2560),
        (12, "a", 2560),
    ]
    memory_df = make_memory_df(spark, [*readings, (13, "a", 9999), (1, "zero", 0)])
    assert rows(memory.app_memory_burstiness(memory_df)) == [
        ("a", 3, 1740.8, 2560, 3, 2560 / 1740.8, 2.5),
        ("zero", 1, 0, 0, 1, None, None),
    ]
    calls_df = make_day_rows(spark, [(1, "a", "f", {1: 2, 2: -9})] * 2)
    durations_df = durations(
        spark, "day hashapp count average", [(1, "a", 2, 1500)] * 3
    )
    efficiency_df = memory.app_memory_efficiency(
        memory_df, calls_df, durations_df
    ).where("day = 1")
    assert rows(efficiency_df) == [
        (1, "a", 1024, 4, 9, 9, False),
        (1, "zero", 0, 0, 0, 0, True),
    ]

    predictions = [
        ("a", 0.1, 0),
        ("a", 0.4, 1),
        ("zero", 0.1, 0),
        ("zero", 0.5, 0),
        ("new", 0.2, 0),
    ]
    scores_df = create_local_dataframe(
        spark, predictions, "hashapp string, probability double, label int"
    )
    scores_df = scores_df.selectExpr("*", "probability >= 0.5 AS will_be_invoked")
    reclaimable = rows(
        memory.reclaimable_app_memory(scores_df, memory_df, cutoff_day=10)
    )
    assert reclaimable == [("a", 2, 0.4, 1, 1536), ("new", 1, 0.2, 0, None)]


def test_rank_correlation_uses_average_rank_for_ties(spark):
    features_df = make_features_df(
        spark, [("a", 0, 1), ("b", 0, 5), ("c", 1, 5), ("d", 1, 900)]
    )
    result_df = distributions.feature_rank_correlations(features_df).dropna()
    # Correlation of feature ranks (1, 2.5, 2.5, 4) with label ranks (1.5, 1.5, 3.5, 3.5).
    assert rows(result_df) == [
        ("label", "total_invocations", pytest.approx(3 / (4.5 * 4) ** 0.5))
    ]


def test_feature_drift_and_mismatch_between_requests_and_training_data(spark):
    training_df = make_features_df(
        spark, [("a", 0, 1), ("b", 0, 2), ("c", 0, 2), ("d", 0, 3)]
    )
    requests_df = make_features_df(
        spark, [("b", 0, 2), ("c", 0, 3), ("d", 0, 3), ("stranger", 0, 4)]
    )
    drift = {
        name: stats
        for name, *stats in rows(distributions.feature_drift(training_df, requests_df))
    }
    assert (drift["total_invocations"], drift["days_active"]) == (
        [4, 4, 0.5, 1],
        [4, 4, 0, 0],
    )
    mismatches = {
        name: stats
        for name, *stats in rows(
            distributions.feature_mismatch(training_df, requests_df)
        )
    }
    assert (mismatches["total_invocations"], mismatches["days_active"]) == (
        [3, 0, 1, 1 / 3],
        [3, 0, 0, 0],
    )


def test_calibration_bins_include_lower_bound(spark):
    predictions = [
        ("f", 0.5),
        ("f", 0.5),
        ("stranger", 0.5),
        ("f", 1.0),
        ("stranger", 0.25),
        (None, 0.0),
    ]
    scores_df = create_local_dataframe(
        spark, predictions, "hashfunction string, probability double"
    )
    actual = rows(
        metrics.calibration(scores_df, series(spark, f=single_calls_at(15000, 15000)))
    )
    assert actual == [
        (2, 1, 0.25, 0, 0.0625),
        (5, 3, 0.5, 2 / 3, 0.25),
        (9, 1, 1, 1, 0),
    ]


def test_metrics_are_computed_per_segment(spark):
    data = [(1, 1, 0.75), (1, 1, 0.25), (1, 0, 0.25), (1, 0, 0.25), (2, 1, 0.125)]
    scores_df = create_local_dataframe(
        spark, data, "days_active int, label int, probability double"
    )
    scores_df = scores_df.selectExpr("*", "probability >= 0.5 AS will_be_invoked")
    result_df = metrics.metrics_by_segment(scores_df, "days_active")
    assert rows(result_df) == [
        (1, 4, 0.5, 0.375, 1, 0.5, 2 / 3, 0.75),
        (2, 1, 1, 0.125, 0, 0, 0, None),
    ]


def test_infers_column_types_from_values_only(spark):
    csv_text = 'Count,Big,Some Text,Unused\n"1",9223372036854775808,1,\n-2,1,NaN\n3\nx,x,x,x,surplus'
    source = deliveries(spark, [("any.csv", csv_text)])
    result_df = file_reports.infer_schemas(source.lines(source.files), source.files)
    assert rows(result_df.drop("file_id")) == [
        (1, "count", "bigint", 3),
        (2, "big", "double", 2),
        (3, "some_text", "string", 2),
        (4, "unused", "empty", 0),
    ]
