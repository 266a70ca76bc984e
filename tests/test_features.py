from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from emberline.functions.grid import day_of, global_minute
from emberline.operators import sampling
from emberline.operators.features import FeatureWindow, class_balance, feature_matrix
from tests import made_up
from tests.compare import rows


def test_feature_matrix_at_window_boundaries(spark):
    boundary_minutes = [1, 1440, 1441, 4320, 4321, 10080, 10081, 14400, 14401]
    series_df = made_up.series(
        spark,
        edges=list(zip(boundary_minutes, [2, 3, 5, 7, 11, 13, 17, 19, 23])),
        quiet=[(100, 4)],
        twice=[(12000, 3), (12000, 5), (20160, 1)],
        beyond=[(5000, 6), (20161, 1)],
        newcomer=[(15000, 9)],
    )
    assert rows(feature_matrix(series_df)) == [
        ("beyond", 6, 1, 1, 6, 0, 0, 0, 6, 1 / 1440, 1),
        ("edges", 77, 8, 7, 19, 36, 17, 2, 77 / 8, 8 / 10080, 1),
        ("quiet", 4, 1, 1, 4, 0, 4, 0, 4, 1 / 1440, 0),
        ("twice", 8, 2, 1, 5, 8, 0, 8, 4, 2 / 1440, 1),
    ]
    assert rows(class_balance(series_df)) == [(4, 3, 0.75, 1)]


def test_custom_window_shifts_history_and_limits_label_horizon(spark):
    active_days = {"inside": [4, 5, 7, 8, 12], "outside": [10, 13], "before": [4, 11]}
    series_df = made_up.series(
        spark, **{f: [(d * 1440, d) for d in days] for f, days in active_days.items()}
    )
    features_df = feature_matrix(
        series_df, FeatureWindow(first_day=5, cutoff_day=10, horizon_days=2)
    )
    assert rows(
        features_df, "hashfunction", "early_invocations", "recent_invocations", "label"
    ) == [
        ("inside", 12, 8, 1),
        ("outside", 0, 10, 0),
    ]


def test_max_history_window_counts_every_active_day(spark):
    series_df = made_up.series(spark, daily=[(day * 1440, 1) for day in range(1, 200)])
    assert (
        feature_matrix(series_df, FeatureWindow(first_day=40, cutoff_day=103))
        .first()
        .days_active
        == 64
    )
    with pytest.raises(ValueError):
        FeatureWindow(first_day=39, cutoff_day=103)


def test_day_round_trips_through_global_minute(spark):
    day = F.floor(F.col("id") / 1440) + 1
    minute = F.col("id") % 1440 + 1
    assert spark.range(20160).where(day_of(global_minute(day, minute)) != day).isEmpty()


def make_labels_df(spark, n_positive: int, n_negative: int):
    return spark.range(n_positive + n_negative).select(
        F.format_string("f%04d", "id").alias("hashfunction"),
        (F.col("id") < n_positive).cast("tinyint").alias("label"),
    )


@pytest.mark.parametrize(
    ("sizes", "held_out"),
    [
        ((80, 20), (16, 4)),
        ((7, 4), (2, 1)),
        ((10, 5), (2, 1)),
        ((0, 6), (0, 2)),
        ((0, 0), (0, 0)),
    ],
)
def test_stratified_split_preserves_class_proportions(spark, sizes, held_out):
    counts = Counter(
        rows(sampling.stratified_split(make_labels_df(spark, *sizes)), "split", "label")
    )
    assert (counts["validation", 1], counts["validation", 0]) == held_out
    assert counts.total() == sum(sizes)


def test_stratified_split_depends_on_seed_but_not_row_order(spark):
    labels_df = make_labels_df(spark, 9000, 1000)
    split_rows = rows(sampling.stratified_split(labels_df))
    reordered_df = labels_df.repartition(3).sortWithinPartitions(F.desc("hashfunction"))
    assert rows(sampling.stratified_split(reordered_df)) == split_rows
    assert rows(sampling.stratified_split(labels_df, seed=1)) != split_rows
    assert sum(
        split == "validation" for _, _, split in split_rows[:4500]
    ) == pytest.approx(900, abs=80)


@pytest.mark.parametrize(
    ("n", "sizes"), [(23, [4, 4, 4, 4, 7]), (3, [1, 1, 1]), (9, [1, 1, 1, 1, 5])]
)
def test_remainder_rows_are_assigned_to_last_chunk(spark, n, sizes):
    chunk_counts_df = (
        sampling.assign_training_chunks(make_labels_df(spark, n, 0))
        .groupBy("chunk")
        .count()
    )
    assert rows(chunk_counts_df) == list(enumerate(sizes, start=1))


def test_minority_class_is_upweighted_per_chunk(spark):
    def get_class_weights(*class_sizes):
        chunks_df = sampling.assign_training_chunks(
            make_labels_df(spark, *class_sizes), n_chunks=1
        )
        return set(rows(sampling.with_class_weights(chunks_df), "label", "weight"))

    assert get_class_weights(80, 20) == {(1, 1.0), (0, 4.0)}
    assert get_class_weights(0, 5) == {(0, 1.0)}

    weighted_df = sampling.with_class_weights(
        sampling.assign_training_chunks(make_labels_df(spark, 150, 50))
    )
    totals_df = weighted_df.groupBy("chunk").pivot("label", [0, 1]).sum("weight")
    assert all(
        neg_total == pytest.approx(pos_total)
        for _, neg_total, pos_total in rows(totals_df)
    )


def test_stratified_folds_are_balanced_per_label(spark):
    fold_counts_df = (
        sampling.stratified_folds(make_labels_df(spark, 10, 5))
        .groupBy("label", "fold")
        .count()
    )
    assert rows(fold_counts_df) == [
        (0, 1, 2),
        (0, 2, 2),
        (0, 3, 1),
        (1, 1, 4),
        (1, 2, 3),
        (1, 3, 3),
    ]
