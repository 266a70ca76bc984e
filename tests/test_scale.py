"""Tests for query plans and for large-data and skew code paths, forced on small inputs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from emberline import plans
from emberline.operators import joins, ranking
from emberline.operators.app_links import linked_app_groups
from emberline.operators.minutes import call_totals
from emberline.operators.series import sparse_series
from emberline.session import create_local_dataframe
from emberline.sources.dataset import Dataset
from tests.compare import assert_same_rows, physical_plan, rows, run_sql
from tests.made_up import make_day_rows

QUERIES = plans.all_queries()


@pytest.fixture
def large(spark, monkeypatch):
    """Return a session with no partition coalescing, no auto-broadcast and a low hot-key limit."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 2)
    return session


@pytest.mark.parametrize(
    "name",
    [
        "cold_start_latency",
        "demand_concentration",
        "demand_latency_join",
        "early_stopping",
        "feature_profile",
        "feature_rank_correlations",
        "linked_app_groups",
        "model_roc_auc",
        "stream_cold_start_feed",
        "trigger_latency_percentiles",
    ],
)
def test_slicing_and_salting_do_not_change_results(large, awkward_dir, name):
    assert_same_rows(
        QUERIES[name](large, awkward_dir),
        run_sql(plans.load_reference_sql(name), awkward_dir),
    )


def test_running_totals_split_skewed_group_into_slices(large):
    df = large.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, id % 7, 0) AS g", "id % 5 AS w"
    )
    slice_counts = (
        ranking.assign_slices(df, ["g"], ["id"]).groupBy(ranking.SLICE_COLUMN).count()
    )
    assert max(size for _, size in rows(slice_counts)) < 600

    window = Window.partitionBy("g")
    expected = df.select(
        "id", F.sum("w").over(window.orderBy(F.desc("id"))), F.sum("w").over(window)
    )
    actual = ranking.with_running_totals(df, ["g"], [F.desc("id")], ["w"])
    assert rows(actual, "id", "w_so_far", "w_total") == rows(expected)
    by_task = actual.withColumn("task", F.spark_partition_id()).groupBy("task")
    assert max(size for _, size in rows(by_task.agg(F.count("w_so_far")))) < 600


@pytest.mark.parametrize(("how", "both_sides"), [("inner", True), ("left", False)])
def test_salted_join_matches_unsalted_join(large, how, both_sides):
    left = large.range(90).selectExpr(
        "IF(id < 40, 0, nullif(id % 9, 8)) AS k", "id % 2 AS a"
    )
    right = large.range(60).selectExpr(
        "IF(id < 24, id % 2, nullif(id % 5, 4)) AS k", "id AS b"
    )
    salted = joins.skew_join(left, right, ["k"], how, both_sides)
    assert "_salt" in physical_plan(salted)
    assert rows(salted) == rows(left.join(right, "k", how))


def test_skew_join_raises_when_hot_keys_exceed_broadcast_limit(large, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    left = large.range(90).selectExpr("id % 3 AS k")
    with pytest.raises(ValueError, match="hot keys"):
        joins.skew_join(left, left.distinct(), ["k"])


def test_lookup_join_broadcasts_only_within_size_limit(large, monkeypatch):
    left = large.range(90).selectExpr("nullif(id % 5, 4) AS k", "id AS `a.b`")
    right = large.range(3).selectExpr("int(id) AS k", "id * 2 AS b")
    broadcast_df = joins.lookup_join(left, right, ["k"])
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    shuffled_df = joins.lookup_join(left, right, ["k"])
    assert "SortMergeJoin" in physical_plan(
        shuffled_df
    ) and "SortMergeJoin" not in physical_plan(broadcast_df)
    assert (
        rows(broadcast_df) == rows(shuffled_df) == rows(left.join(right, "k", "left"))
    )


@pytest.mark.parametrize(
    ("key", "how"), [("0", "inner"), ("NULL", "left"), ("7", "left")]
)
def test_skew_join_spreads_duplicate_rows_across_partitions(large, key, how):
    duplicates = large.range(0, 640, numPartitions=32).selectExpr(
        f"IF(id < 0, 1, {key}) AS k"
    )
    joined = joins.skew_join(
        duplicates, large.range(3).selectExpr("int(id) AS k"), ["k"], how
    )
    sizes = [size for _, size in rows(joined.groupBy(F.spark_partition_id()).count())]
    assert sum(sizes) == 640 and max(sizes) < 320


def test_chain_and_star_graphs_each_form_one_connected_component(spark):
    chain = random.Random(1).sample([f"c{n:03d}" for n in range(300)], 300)
    edges = [(app, f"link{n + step}") for n, app in enumerate(chain) for step in (0, 1)]
    edges += [(f"h{n:03d}", "template") for n in range(200)] + [
        ("lone", None),
        (None, "template"),
    ]
    groups = linked_app_groups(
        create_local_dataframe(spark, edges, "hashapp string, hashfunction string")
    )
    assert rows(groups.groupBy("group_id", "group_size").count()) == [
        ("c000", 300, 300),
        ("h000", 200, 200),
        ("lone", 1, 1),
    ]


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", physical_plan(df), re.MULTILINE))


def test_series_has_no_shuffle_and_feature_queries_have_one(spark, data_dir):
    assert count_shuffles(sparse_series(Dataset(spark, data_dir).invocations())) == 0
    for name in (
        "build_feature_matrix",
        "app_function_features",
        "app_memory_efficiency",
    ):
        assert count_shuffles(QUERIES[name](spark, data_dir)) == 1


def test_call_totals_need_no_shuffle_or_join(spark, data_dir):
    for daily_df in (
        make_day_rows(spark, [(1, "a", "f", {1: 2})]),
        Dataset(spark, data_dir).invocations(),
    ):
        totals = call_totals(daily_df, "hashapp")
        assert count_shuffles(totals) == 0 and "Join" not in physical_plan(totals)


def test_cold_start_candidates_prunes_columns_and_pushes_down_day_filter(
    spark, data_dir
):
    plan = physical_plan(QUERIES["cold_start_candidates"](spark, data_dir))
    assert set(re.findall(r"minute_(\d+)", plan)) == {"1", "2", "720", "1440"}
    assert plan.count("EqualTo(day,4)") == 2


def test_wide_table_ids_are_never_broadcast(spark, data_dir):
    for name in ("cold_start_candidates", "demand_latency_join", "cold_start_latency"):
        assert "Broadcast" not in physical_plan(QUERIES[name](spark, data_dir))


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir):
    plan = physical_plan(QUERIES["latency_outliers"](spark, data_dir))
    assert "row_number(), 10, Partial" in plan
