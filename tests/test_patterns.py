"""Tests for clustering, anomaly detection and sketches, using brute force or synthetic cases."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from emberline.jobs import patterns
from emberline.plans import all_queries
from emberline.sources.dataset import Dataset
from emberline.trace import FEATURES
from tests import made_up
from tests.compare import rows

QUERIES = all_queries()


@pytest.fixture(scope="module", params=["awkward_dir", "data_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def series(spark, folder):
    series_pdf = Dataset(spark, folder).series().toArrow().to_pandas().dropna()
    minute_offset = series_pdf.global_minute - 1
    return series_pdf.assign(
        day=minute_offset // 1440 + 1, hour=minute_offset % 1440 // 60
    )


def test_clusters_converge_to_k_means_local_optimum(spark, folder, series):
    result_pdf = (
        QUERIES["demand_shape_clusters"](spark, folder)
        .toPandas()
        .set_index("hashfunction")
    )
    hourly_calls = series.pivot_table(
        "invocations", "hashfunction", "hour", "sum", fill_value=0
    )
    result_pdf = result_pdf.loc[hourly_calls.index]
    profiles = hourly_calls.div(hourly_calls.sum(axis=1), axis=0)
    centroids = profiles.groupby(result_pdf.cluster).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert list(centroids.index) == [1, 2, 3, 4]
    assert (result_pdf.peak_hour == hourly_calls.idxmax(axis=1)).all()
    np.testing.assert_allclose(
        result_pdf.distance, distances[range(len(result_pdf)), result_pdf.cluster - 1]
    )
    assert (result_pdf.distance <= distances.min(axis=1) + 1e-12).mean() >= 0.99


@pytest.mark.parametrize("n_shapes", [0, 1, 4])
def test_distinct_demand_shapes_get_separate_clusters_despite_skew(
    spark, table, n_shapes
):
    shapes = [[(1, 10**6), (61 + 60 * n, 1)] for n in range(n_shapes)]
    functions = {f"f{n}": shape for n, shape in enumerate(shapes + shapes[:1] * 200)}
    clusters_df = patterns.cluster_demand_shapes(
        made_up.series(spark, **functions), table()
    )
    assert sorted(set(rows(clusters_df, "cluster"))) == rows(table().read(), "cluster")
    assert table().read().count() == n_shapes
    assert all(distance < 1e-20 for (distance,) in rows(clusters_df, "distance"))


def test_detects_injected_anomalies_and_ignores_fleet_wide_dip(spark, table):
    rng = random.Random(5)
    anomalies = {(5, "app1"): "p99_ms", (9, "app2"): "avg_mem", (13, "app3"): "p99_ms"}
    invocations, durations, memory = [], [], []
    for app, day in [(f"app{n}", d) for n in range(40) for d in range(1, 15)] + [
        ("brief", 3)
    ]:
        baseline = 10 ** (2 + len(app) % 3) * (0.2 if day in (6, 7) else 1)
        load_factor = rng.lognormvariate(0, 0.2)
        latency_factor = rng.lognormvariate(0, 0.1)
        multipliers = {anomalies.get((day, app)): 8}
        invocations.append(
            (
                day,
                app,
                "f",
                {
                    1: round(baseline * load_factor),
                    2: round(baseline * load_factor / 2),
                },
            )
        )
        durations.append(
            (
                day,
                app,
                5,
                100 * latency_factor,
                300 * latency_factor * multipliers.get("p99_ms", 1),
            )
        )
        memory.append(
            (day, app, 128 * load_factor**0.5 * multipliers.get("avg_mem", 1))
        )

    duration_columns = "day hashapp count average percentile_average_99"
    scored_rows = patterns.detect_anomalous_days(
        made_up.make_day_rows(spark, invocations),
        made_up.make_input_df(spark, "daily_durations", duration_columns, durations),
        made_up.make_input_df(
            spark, "daily_memory", "day hashapp averageallocatedmb", memory
        ),
        table(),
    ).collect()
    assert {
        (r.day, r.hashapp): r.main_measure for r in scored_rows if r.is_unusual
    } == anomalies
    assert len(scored_rows) == len(invocations)
    assert [row.hashapp for row in scored_rows if row.score is None] == ["brief"]
    correlations = {(a, b): r for a, b, r in rows(table().read())}
    assert (
        correlations["calls", "avg_mem"] > 0.5 > abs(correlations["calls", "mean_ms"])
    )


def test_anomaly_rate_is_low_on_full_trace(spark, data_dir):
    scored_pdf = QUERIES["detect_unusual_app_days"](spark, data_dir).toPandas()
    assert not scored_pdf.duplicated(["day", "hashapp"]).any()
    assert 0 < scored_pdf.is_unusual.mean() < 0.06


def test_active_functions_are_estimated_within_five_percent(spark, folder, series):
    estimates = rows(QUERIES["approx_active_functions"](spark, folder))
    assert len(estimates) == 105
    for first_day, last_day, estimate in estimates:
        exact_count = series.hashfunction[
            series.day.between(first_day, last_day)
        ].nunique()
        assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def assert_near_percentile(
    values: np.ndarray, estimate: float, percentile: int
) -> None:
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    assert min_rank <= max_rank
    assert min_rank <= math.ceil((percentile / 100 + 0.002) * len(values))
    assert max_rank >= math.floor((percentile / 100 - 0.002) * len(values))


def test_latency_quantiles_are_within_rank_tolerance(spark, folder):
    p99_df = (
        Dataset(spark, folder)
        .durations()
        .select("day", "percentile_average_99")
        .dropna()
    )
    days, values = np.array(rows(p99_df)).T
    estimates = rows(QUERIES["approx_latency_quantiles"](spark, folder))
    assert len(estimates) == 6 * (len(set(days)) + 1)
    for day, percentile, n_values, estimate in estimates:
        group = values[days == day] if day else values
        assert n_values == len(group)
        assert_near_percentile(group, estimate, percentile)


def test_feature_quantiles_are_within_rank_tolerance(spark, folder):
    features_pdf = QUERIES["build_feature_matrix"](spark, folder).toPandas()
    estimates = rows(QUERIES["approx_feature_quantiles"](spark, folder))
    assert len(estimates) == 99 * len(FEATURES)
    for feature, percentile, estimate in estimates:
        assert_near_percentile(
            features_pdf[feature].to_numpy(float), estimate, percentile
        )
