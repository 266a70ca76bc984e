"""Exact classification metrics, computed with distributed aggregations."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.numbers import ratio_or_zero, sum_where
from emberline.functions.shapes import melt, explode_rows
from emberline.ml.trees import BoostedTrees
from emberline.operators.joins import shuffle_join
from emberline.operators.ranking import (
    SLICE_COLUMN,
    assign_slices,
    repartition_by_slice,
)
from emberline.operators.sampling import with_permuted_features
from emberline.session import checkpoint, create_local_dataframe
from emberline.trace import FEATURES

# Display names for labels 0 and 1 in reports.
CLASS_NAMES = ("Not invoked (0)", "Invoked (1)")

# Validation curve interval and early stopping patience, both in number of trees.
CURVE_PERIOD = 25
EARLY_STOPPING_ROUNDS = 50

# AUC curves sort scores in slices of about this many rows, with boundaries at sample quantiles.
_SLICE_ROWS = 250_000
_SAMPLE_ROWS_PER_SLICE = 50


def label_counts(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Count `positives` and `negatives`, grouped by `keys`."""
    return df.groupBy(*keys).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )


def _auc_from_counts(counts: DataFrame, group_col: str) -> DataFrame:
    """Compute the AUC per `group_col` from rows of `score`, `positives` and `negatives`.

    Concordant pairs are first counted within each slice of the sorted scores. Pairs that span
    slices are then derived from the slice totals.
    """

    def aggregate_pairs(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
        preceding = (
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        negatives_below = F.coalesce(F.sum("negatives").over(preceding), F.lit(0.0))
        pair_counts = df.withColumn(
            "wins", F.col("wins") + F.col("positives") * negatives_below
        )
        return pair_counts.groupBy(*keys).agg(
            *(F.sum(c).alias(c) for c in (*count_cols, "wins"))
        )

    count_cols = ("positives", "negatives")
    n_pairs = F.col("positives").cast("double") * F.col("negatives")
    scores = counts.groupBy(group_col, "score").agg(
        *(F.sum(c).alias(c) for c in count_cols)
    )
    sliced = repartition_by_slice(
        assign_slices(scores, [group_col], ["score"])
    ).withColumn("wins", n_pairs / 2)
    return aggregate_pairs(
        aggregate_pairs(sliced, [group_col, SLICE_COLUMN], "score"),
        [group_col],
        SLICE_COLUMN,
    ).select(
        group_col,
        F.try_divide("wins", n_pairs).alias("auc"),
        F.col("positives").alias("n_positive"),
        F.col("negatives").alias("n_negative"),
    )


def roc_auc_by(df: DataFrame, group_col: str, score: str = "probability") -> DataFrame:
    """Compute the ROC AUC of `score` per `group_col`, counting tied pairs as half."""
    return _auc_from_counts(
        label_counts(df, group_col, F.col(score).alias("score")), group_col
    )


def roc_auc(df: DataFrame, score: str = "probability") -> float | None:
    """Return the ROC AUC over all rows, or None if either class is missing."""
    rows = roc_auc_by(df.withColumn("all", F.lit(0)), "all", score).collect()
    return rows[0].auc if rows else None


def compare_auc_with_features(matrix: DataFrame, model: BoostedTrees) -> DataFrame:
    """Compare the model's AUC with the AUC of each feature used alone as a score."""
    scorers = ("model", *FEATURES)
    counts = (
        label_counts(matrix, *FEATURES)
        .withColumn("model", model.probability())
        .select(melt(scorers, "scorer", "score"), "positives", "negatives")
    )
    scorers_df = create_local_dataframe(
        matrix.sparkSession, zip(scorers), "scorer string"
    )
    auc_df = F.broadcast(_auc_from_counts(counts, "scorer"))
    return scorers_df.join(auc_df, "scorer", "left").fillna(
        0, ["n_positive", "n_negative"]
    )


def auc_by_tree_count(
    matrix: DataFrame, model: BoostedTrees, tree_counts: Sequence[int]
) -> DataFrame:
    """Compute the `auc` of the first `round` trees for each of `tree_counts`, in a single pass."""
    slices = _concordant_pairs_by_slice(
        checkpoint(label_counts(matrix, *FEATURES)), model.margins(tree_counts)
    )
    preceding = (
        Window.partitionBy("index")
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = F.coalesce(F.sum("negatives").over(preceding), F.lit(0.0))
    auc_df = (
        slices.withColumn("wins", F.col("wins") + F.col("positives") * negatives_below)
        .groupBy("index")
        .agg(
            F.try_divide(F.sum("wins"), F.sum("positives") * F.sum("negatives")).alias(
                "auc"
            )
        )
    )
    rounds_df = create_local_dataframe(
        matrix.sparkSession, enumerate(tree_counts), "index int, round int"
    )
    return rounds_df.join(F.broadcast(auc_df), "index", "left").select("round", "auc")


def _concordant_pairs_by_slice(counts: DataFrame, scores: Column) -> DataFrame:
    """Count labels and concordant pairs per `index` of the `scores` array and per score slice.

    Each batch is shuffled as one array per index and slice rather than one row per score.
    Sampling only balances the slices; the result is exact regardless of the boundaries.
    """
    n_rows = counts.count()
    n_slices, boundaries = math.ceil(n_rows / _SLICE_ROWS), None
    if n_slices > 1:
        is_sampled = (
            F.pmod(F.xxhash64(*FEATURES), n_rows) < n_slices * _SAMPLE_ROWS_PER_SLICE
        )
        if sample := [
            row_scores
            for (row_scores,) in counts.where(is_sampled).select(scores).collect()
        ]:
            boundaries = np.sort(sample, axis=0)[
                np.arange(1, n_slices) * len(sample) // n_slices
            ].T
    count_cols = ("positives", "negatives")

    def pack_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            class_counts = {name: batch[name].to_numpy() for name in count_cols}
            scores_by_index = (
                batch["scores"].flatten().to_numpy().reshape(len(batch), -1).T
            )
            for index, batch_scores in enumerate(scores_by_index):
                order = batch_scores.argsort()
                split_offsets = (
                    []
                    if boundaries is None
                    else batch_scores[order].searchsorted(boundaries[index])
                )
                offsets = np.array([0, *split_offsets, len(batch_scores)], np.int32)
                slice_ids = np.arange(len(offsets) - 1, dtype=np.int32)
                arrays = {
                    name: pa.ListArray.from_arrays(offsets, values[order])
                    for name, values in (
                        {"scores": batch_scores} | class_counts
                    ).items()
                }
                keys = {
                    "index": np.full_like(slice_ids, index),
                    SLICE_COLUMN: slice_ids,
                }
                yield pa.record_batch(keys | arrays).filter(np.diff(offsets) > 0)

    def count_concordant_pairs(packed: pa.Table) -> pa.Table:
        slice_scores, *class_counts = (
            packed[n].combine_chunks().flatten().to_numpy()
            for n in ("scores", *count_cols)
        )
        ranks = np.unique(slice_scores, return_inverse=True)[1]
        positives, negatives = (np.bincount(ranks, weights) for weights in class_counts)
        concordant = positives * (negatives.cumsum() - negatives / 2)
        sums = dict(
            zip(
                (*count_cols, "wins"),
                ([v.sum()] for v in (positives, negatives, concordant)),
            )
        )
        return pa.table(
            {key: packed[key][:1] for key in ("index", SLICE_COLUMN)} | sums
        )

    key_schema = f"index int, {SLICE_COLUMN} int"
    array_schema = (
        "scores array<double>, positives array<bigint>, negatives array<bigint>"
    )
    n_partitions = max(n_slices, counts.sparkSession.sparkContext.defaultParallelism)
    return (
        counts.repartition(n_partitions, *FEATURES)
        .select(scores.alias("scores"), *count_cols)
        .mapInArrow(pack_slices, f"{key_schema}, {array_schema}")
        .groupBy("index", SLICE_COLUMN)
        .applyInArrow(
            count_concordant_pairs,
            f"{key_schema}, positives double, negatives double, wins double",
        )
    )


def validation_curve(
    matrix: DataFrame, model: BoostedTrees, period: int = CURVE_PERIOD
) -> DataFrame:
    """Compute the AUC after every `period` trees and after the final tree."""
    return auc_by_tree_count(
        matrix, model, [*range(period, len(model), period), len(model)]
    )


def auc_per_tree(
    matrix: DataFrame, model: BoostedTrees, skip: int = 0
) -> list[float | None]:
    """Return the AUC after each boosting round, omitting the first `skip` rounds."""
    curve = auc_by_tree_count(matrix, model, range(skip + 1, len(model) + 1))
    return [point.auc for point in sorted(curve.collect())]


class EarlyStop(NamedTuple):
    best: int
    due: int


def find_early_stop(
    aucs: Sequence[float | None], patience: int = EARLY_STOPPING_ROUNDS
) -> EarlyStop:
    """Return the round with the best AUC and the round at which early stopping triggers.

    A tie does not count as an improvement, and AUCs after the stopping round are ignored.
    """
    best_round = 1
    for n_trees, auc in enumerate(aucs, start=1):
        if (
            n_trees <= best_round + patience
            and auc is not None
            and auc > aucs[best_round - 1]
        ):
            best_round = n_trees
    return EarlyStop(best_round, best_round + patience)


def early_stopping(
    matrix: DataFrame, model: BoostedTrees, patience: int = EARLY_STOPPING_ROUNDS
) -> DataFrame:
    """Return a one-row early stopping summary, or no rows if either class is missing."""
    aucs = auc_per_tree(matrix, model)
    best_round, stop_round = find_early_stop(aucs, patience)
    row = (
        best_round,
        aucs[best_round - 1],
        min(stop_round, len(model)),
        len(model),
        stop_round < len(model),
    )
    schema = "best_round int, best_auc double, stop_round int, n_trees int, stopped_early boolean"
    return create_local_dataframe(
        matrix.sparkSession, [] if aucs[0] is None else [row], schema
    )


def _precision_recall_f1(
    true_positives: Column, n_predicted: Column, n_actual: Column
) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(true_positives, n_predicted),
        "recall": ratio_or_zero(true_positives, n_actual),
        "f1": ratio_or_zero(2 * true_positives, n_predicted + n_actual),
    }


def classification_report(scores: DataFrame) -> DataFrame:
    """Report per-class precision, recall, F1 and support, accuracy, and macro/weighted averages."""
    label = F.col("label")
    prediction = F.col("will_be_invoked").cast("int")

    def compute_class_metrics(class_label: int) -> Column:
        actual = label == class_label
        predicted = prediction == class_label
        rates = _precision_recall_f1(
            F.count_if(actual & predicted), F.count_if(predicted), F.count_if(actual)
        )
        metrics = rates | {"support": F.count_if(actual)}
        return F.struct(*(metric.alias(name) for name, metric in metrics.items()))

    totals = scores.agg(
        compute_class_metrics(0).alias("no"),
        compute_class_metrics(1).alias("yes"),
        F.count("*").alias("n"),
        F.count_if(label == prediction).alias("right"),
    )
    negative = F.col("no")
    positive = F.col("yes")
    n = F.col("n")

    def build_row(name: str, metric_fn, support: Column = n) -> dict[str, Column]:
        rates = {metric: metric_fn(metric) for metric in ("precision", "recall", "f1")}
        return {"entry": F.lit(name), **rates, "support": support}

    def weighted_average(metric: str) -> Column:
        return ratio_or_zero(
            negative[metric] * negative["support"]
            + positive[metric] * positive["support"],
            n,
        )

    return totals.select(
        explode_rows(
            build_row(CLASS_NAMES[0], negative.getField, negative["support"]),
            build_row(CLASS_NAMES[1], positive.getField, positive["support"]),
            build_row("accuracy", lambda metric: ratio_or_zero(F.col("right"), n)),
            build_row(
                "macro avg", lambda metric: (negative[metric] + positive[metric]) / 2
            ),
            build_row("weighted avg", weighted_average),
        )
    )


def metrics_by_segment(scores: DataFrame, segment_col: str) -> DataFrame:
    """Compute the positive rate, mean probability, precision, recall, F1 and AUC per segment."""
    scores = checkpoint(
        scores.select(segment_col, "label", "probability", "will_be_invoked")
    )
    actual = F.col("label") == 1
    predicted = F.col("will_be_invoked")
    rates = _precision_recall_f1(
        F.count_if(actual & predicted), F.count_if(predicted), F.count_if(actual)
    )
    totals = scores.groupBy(segment_col).agg(
        F.count("*").alias("n_functions"),
        F.avg("label").alias("positive_rate"),
        F.avg("probability").alias("mean_probability"),
        *(rate.alias(name) for name, rate in rates.items()),
    )
    return totals.join(
        roc_auc_by(scores, segment_col).select(segment_col, "auc"), segment_col
    )


def threshold_sweep(scores: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 at each threshold from 0 to 100%."""
    # Bucket each row by the highest threshold it meets, which reduces the data to at most 101 rows.
    rounded_pct = F.rint(F.col("probability") * 100)
    bucket = (
        rounded_pct - (F.col("probability") < rounded_pct / 100).cast("int")
    ).cast("int")
    counts = label_counts(scores, bucket.alias("threshold_pct"))
    thresholds = create_local_dataframe(
        scores.sparkSession, ((p, 0, 0) for p in range(101)), counts.schema
    )

    at_or_above = Window.orderBy(F.desc("threshold_pct"))
    full_window = at_or_above.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_positives, false_positives = (
        F.sum(c).over(at_or_above) for c in ("positives", "negatives")
    )
    positives, negatives = (
        F.sum(c).over(full_window) for c in ("positives", "negatives")
    )
    return (
        counts.union(thresholds)
        .withColumns(
            {
                "true_positives": true_positives,
                "false_positives": false_positives,
                "false_negatives": positives - true_positives,
                "true_negatives": negatives - false_positives,
                **_precision_recall_f1(
                    true_positives, true_positives + false_positives, positives
                ),
            }
        )
        .drop("positives", "negatives")
        .distinct()
    )


def feature_importance(trees: DataFrame) -> DataFrame:
    """Rank all features, including unused ones, by their total split gain in `trees`."""
    splits = (
        trees.select(F.inline("nodes"))
        .where(F.col("feature").isin(*FEATURES))
        .select("feature", F.lit(1).alias("n"), "gain")
    )
    defaults_df = create_local_dataframe(
        trees.sparkSession, ((name, 0, 0.0) for name in FEATURES), splits.schema
    )
    feature_position = F.array_position(F.lit(list(FEATURES)), F.col("feature"))
    by_gain = Window.orderBy(F.desc("total_gain"), feature_position)
    full_window = by_gain.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        splits.union(defaults_df)
        .groupBy("feature")
        .agg(F.sum("n").alias("n_splits"), F.sum("gain").alias("total_gain"))
        .select(
            "feature",
            F.row_number().over(by_gain).alias("rank"),
            "n_splits",
            "total_gain",
            ratio_or_zero(
                F.col("total_gain"), F.sum("total_gain").over(full_window)
            ).alias("gain_share"),
        )
    )


def permutation_importance(matrix: DataFrame, model: BoostedTrees) -> DataFrame:
    """Compute the model's `auc` with each feature permuted in turn, and the resulting `auc_lost`.

    Split gain reflects importance at training time; this measures importance on current data.
    """

    def build_variant(permuted_feature: str | None) -> dict[str, Column]:
        values = {
            n: F.col("stranger")[n] if n == permuted_feature else F.col(n)
            for n in FEATURES
        }
        return {"feature": F.lit(permuted_feature), **values}

    variants = explode_rows(*map(build_variant, (*FEATURES, None)))
    scores = model.score(
        with_permuted_features(checkpoint(matrix)).select("label", variants)
    )
    # The unpartitioned window has only ten rows. The baseline (null feature) sorts first.
    baseline_auc = F.first("auc").over(Window.orderBy("feature"))
    return (
        roc_auc_by(scores, "feature")
        .select("feature", "auc", (baseline_auc - F.col("auc")).alias("auc_lost"))
        .where(F.col("feature").isNotNull())
    )


def calibration(
    answers: DataFrame, invoked_functions: DataFrame, n_bins: int = 10
) -> DataFrame:
    """Compute the mean prediction, observed invocation rate and Brier score per probability bin."""
    p = F.col("probability")
    bin_index = F.least(F.floor(n_bins * p), F.lit(n_bins - 1)).cast("int")
    # Pre-aggregate to one row per function and bin so that hot keys cannot skew the join.
    request_totals = (
        answers.where(F.col("hashfunction").isNotNull())
        .groupBy("hashfunction", bin_index.alias("bin"))
        .agg(
            F.count("*").alias("n"),
            F.sum(p).alias("expected"),
            F.sum(p * p).alias("error_if_silent"),
            F.sum((1 - p) * (1 - p)).alias("error_if_called"),
        )
    )
    outcomes = (
        invoked_functions.select("hashfunction")
        .distinct()
        .withColumn("called", F.lit(True))
    )
    squared_error = F.when(F.col("called"), F.col("error_if_called")).otherwise(
        F.col("error_if_silent")
    )
    n = F.sum("n")
    return (
        shuffle_join(request_totals, outcomes, ["hashfunction"], "left")
        .groupBy("bin")
        .agg(
            n.alias("n_requests"),
            (F.sum("expected") / n).alias("mean_probability"),
            (sum_where(F.col("called"), "n") / n).alias("observed_rate"),
            (F.sum(squared_error) / n).alias("brier_score"),
        )
    )
