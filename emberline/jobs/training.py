"""Jobs that train, compare and save models predicting whether a function is called again.

Each job's metrics are logged and saved under `report` in the model table's metadata (`notes`).
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import reduce
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.shapes import explode_rows
from emberline.ml import metrics
from emberline.ml.boosting import Settings, boost, squared_loss
from emberline.ml.logistic import LogisticModel, fit_platt_scaling
from emberline.ml.trees import BoostedTrees
from emberline.operators import sampling
from emberline.operators.features import (
    DEFAULT_FEATURE_WINDOW,
    FeatureWindow,
    feature_matrix,
    derive_features,
    function_totals,
)
from emberline.operators.sampling import TRAIN, VALIDATION
from emberline.session import checkpoint, run_in_parallel, create_local_dataframe
from emberline.sources.table import Table
from emberline.trace import TRACE_DAYS

log = logging.getLogger(__name__)

DEFAULT_SETTINGS = Settings()
FORECAST_DAYS = TRACE_DAYS - DEFAULT_FEATURE_WINDOW.cutoff_day


class SingleClassError(ValueError):
    """Raised when the training data does not contain both classes."""


class TrainingResult(NamedTuple):
    predictions: DataFrame
    report: dict


class ClassBalance(NamedTuple):
    positives: int
    negatives: int

    @classmethod
    def of(cls, df: DataFrame) -> ClassBalance:
        return cls(*metrics.label_counts(df).first())

    def require_both(self) -> ClassBalance:
        if not all(self):
            raise SingleClassError(
                f"Training needs both classes, but {self.positives} functions are called again "
                f"and {self.negatives} are not."
            )
        return self


class _Holdout(NamedTuple):
    rows: DataFrame
    train: DataFrame
    validation: DataFrame


def _split_holdout(matrix: DataFrame, seed: int) -> _Holdout:
    split_df = checkpoint(sampling.stratified_split(matrix, seed=seed))
    return _Holdout(
        split_df,
        *(split_df.where(F.col("split") == split) for split in (TRAIN, VALIDATION)),
    )


def _split_labelled_holdout(matrix: DataFrame, seed: int) -> tuple[_Holdout, dict]:
    matrix = checkpoint(matrix)
    balance = ClassBalance.of(matrix).require_both()
    report = {
        "n_functions": sum(balance),
        "positive_rate": balance.positives / sum(balance),
    }
    return _split_holdout(matrix, seed), report


def _with_class_weights(
    df: DataFrame, balance: ClassBalance | None = None
) -> DataFrame:
    class_counts = map(F.lit, balance or ClassBalance.of(df))
    return df.withColumn("weight", sampling.class_weight(*class_counts))


def _evaluate(model: BoostedTrees, df: DataFrame) -> dict:
    spark = df.sparkSession
    scored = checkpoint(
        model.score(df).select("label", "probability", "will_be_invoked")
    )
    importance = metrics.feature_importance(model.to_frame(spark))
    metric_fns = {
        "validation_auc": lambda: metrics.roc_auc(scored),
        "classes": lambda: [
            r.asDict() for r in metrics.classification_report(scored).collect()
        ],
        "importance": lambda: [
            r.asDict() for r in importance.orderBy("rank").collect()
        ],
    }
    metric_values = run_in_parallel(
        spark, lambda metric_fn: metric_fn(), metric_fns.values()
    )
    return {"n_trees": len(model), **dict(zip(metric_fns, metric_values))}


def _save_and_reload(
    spark: SparkSession,
    model: BoostedTrees,
    path: str,
    settings: Settings,
    report: dict,
    **notes,
) -> BoostedTrees:
    """Save and reload the model so that predictions come from the persisted version."""
    model.save(spark, path, settings=asdict(settings), report=report, **notes)
    log.info(
        "Saved a model of %d trees at %s: %s", len(model), path, json.dumps(report)
    )
    return BoostedTrees.load(spark, path)


def train_in_chunks(
    matrix: DataFrame,
    model_path: str,
    settings: Settings = DEFAULT_SETTINGS,
    n_chunks: int = 5,
    **notes,
) -> TrainingResult:
    """Train incrementally on chunks of the training set, warm-starting from the previous chunk.

    The same holdout set is used for early stopping and final evaluation, so the metrics are
    slightly optimistic. Use `cross_validate` to avoid this bias.
    """
    holdout, report = _split_labelled_holdout(matrix, settings.seed)
    chunks = checkpoint(
        sampling.assign_training_chunks(holdout.train, n_chunks, settings.seed)
    )
    model, learning_curve = BoostedTrees(), []
    for chunk, *class_counts in sorted(metrics.label_counts(chunks, "chunk").collect()):
        chunk_df = _with_class_weights(
            chunks.where(F.col("chunk") == chunk), ClassBalance(*class_counts)
        )
        n_trees_before = len(model)
        model, aucs = boost(chunk_df, settings, model, holdout.validation)
        learning_curve += [
            {"chunk": chunk, "round": n_trees, "auc": auc}
            for n_trees, auc in enumerate(aucs, start=n_trees_before + 1)
            if n_trees % metrics.CURVE_PERIOD == 0
        ]
        log.info(
            "Chunk %d kept %d of %d trees.",
            chunk,
            len(model) - n_trees_before,
            len(aucs),
        )
    report |= {"curve": learning_curve, **_evaluate(model, holdout.validation)}
    saved_model = _save_and_reload(
        matrix.sparkSession, model, model_path, settings, report, **notes
    )
    return TrainingResult(saved_model.score(holdout.rows), report)


def train_at_once(
    matrix: DataFrame, model_path: str, settings: Settings = DEFAULT_SETTINGS
) -> TrainingResult:
    """Train on the full training set, using the holdout set only for evaluation."""
    holdout, report = _split_labelled_holdout(matrix, settings.seed)
    model = boost(_with_class_weights(holdout.train), settings).model
    report |= _evaluate(model, holdout.validation)
    saved_model = _save_and_reload(
        matrix.sparkSession, model, model_path, settings, report
    )
    return TrainingResult(saved_model.score(holdout.rows), report)


def publish_model(
    matrix: DataFrame, model_path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on all functions, save the model, and return its persisted trees.

    If either class is missing, nothing is saved and the result is empty. Leaf values and gains are
    computed on all rows, so they can be verified from the features alone.
    """
    spark = matrix.sparkSession
    matrix = checkpoint(matrix)
    balance = ClassBalance.of(matrix)
    if all(balance):
        settings = replace(settings, refit_on_all_rows=True)
        model = boost(_with_class_weights(matrix, balance), settings).model
        saved_model = _save_and_reload(
            spark, model, model_path, settings, {"n_functions": sum(balance)}
        )
    else:
        log.warning("A label is absent; no model was published.")
        saved_model = BoostedTrees()
    return saved_model.to_frame(spark).withColumn(
        "n_functions", F.lit(sum(balance)).cast("bigint")
    )


def continue_training(
    matrix: DataFrame,
    old_path: str,
    new_path: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> TrainingResult:
    """Add trees to a saved model. Predictions include both `old_probability` and `probability`."""
    old_model = BoostedTrees.load(matrix.sparkSession, old_path)
    holdout, report = _split_labelled_holdout(matrix, settings.seed)
    model = boost(
        _with_class_weights(holdout.train), settings, old_model, holdout.validation
    ).model
    report |= {
        "n_trees_before": len(old_model),
        "validation_auc_before": metrics.roc_auc(old_model.score(holdout.validation)),
        **_evaluate(model, holdout.validation),
    }
    saved_model = _save_and_reload(
        matrix.sparkSession, model, new_path, settings, report
    )
    with_old_scores = holdout.rows.withColumn(
        "old_probability", old_model.probability()
    )
    return TrainingResult(saved_model.score(with_old_scores), report)


def recalibrate(
    matrix: DataFrame,
    old_path: str,
    new_path: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> TrainingResult:
    """Calibrate a saved model's probabilities to the observed labels using Platt scaling.

    Class weights and drift distort probabilities even when ranking stays accurate. The result is
    served like any other model. Predictions include both `old_probability` and `probability`.
    """
    old_model = BoostedTrees.load(matrix.sparkSession, old_path)
    holdout, report = _split_labelled_holdout(matrix, settings.seed)
    slope, intercept = fit_platt_scaling(holdout.train, old_model.margin())
    model = old_model.rescaled(slope, intercept)
    squared_errors = holdout.validation.select(
        *(
            (ensemble.probability() - F.col("label")) ** 2
            for ensemble in (old_model, model)
        )
    )
    brier_before, brier_after = (
        squared_errors.toDF("old", "new").agg(F.avg("old"), F.avg("new")).first()
    )
    report |= {"slope": slope, "intercept": intercept}
    report |= {"brier_score_before": brier_before, "brier_score": brier_after}
    saved_model = _save_and_reload(
        matrix.sparkSession, model, new_path, settings, report
    )
    with_old_scores = holdout.rows.withColumn(
        "old_probability", old_model.probability()
    )
    return TrainingResult(saved_model.score(with_old_scores), report)


def cross_validate(
    matrix: DataFrame, settings: Settings = DEFAULT_SETTINGS, n_folds: int = 3
) -> TrainingResult:
    """Predict an out-of-fold `probability` for each function using stratified k-fold splits."""
    matrix = checkpoint(matrix)
    ClassBalance.of(matrix).require_both()
    folds_df = checkpoint(sampling.stratified_folds(matrix, n_folds, settings.seed))

    def predict_fold(fold: int) -> DataFrame:
        model = boost(
            _with_class_weights(folds_df.where(F.col("fold") != fold)), settings
        ).model
        return model.score(folds_df.where(F.col("fold") == fold))

    fold_predictions = run_in_parallel(
        matrix.sparkSession, predict_fold, range(1, n_folds + 1)
    )
    predictions = reduce(DataFrame.union, fold_predictions)
    aucs = {
        row.fold: row.auc
        for row in sorted(metrics.roc_auc_by(predictions, "fold").collect())
    }
    valid_aucs = [auc for auc in aucs.values() if auc is not None]
    report = {"fold_aucs": aucs, "mean_auc": fmean(valid_aucs) if valid_aucs else None}
    log.info("Cross-validation: %s", json.dumps(report))
    return TrainingResult(predictions, report)


def tune(
    matrix: DataFrame,
    model_path: str,
    predictions: Table,
    learning_rates: Sequence[float] = (0.05, 0.2),
    leaf_limits: Sequence[int] = (8, 63),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run a grid search on one holdout set, write all predictions, and save the best model.

    Ties are broken by fewer leaves, then by lower learning rate.
    """
    spark = matrix.sparkSession
    holdout, report = _split_labelled_holdout(matrix, settings.seed)
    balance = ClassBalance.of(holdout.train)
    train_df = _with_class_weights(holdout.train, balance)
    trials = [
        replace(settings, max_leaves=leaves, learning_rate=rate)
        for leaves, rate in product(sorted(leaf_limits), sorted(learning_rates))
    ]
    models = run_in_parallel(spark, lambda trial: boost(train_df, trial).model, trials)

    trial_columns = (
        {
            "trial": F.lit(trial_idx),
            "learning_rate": F.lit(trial.learning_rate),
            "max_leaves": F.lit(trial.max_leaves),
            "probability": model.probability(),
        }
        for trial_idx, (trial, model) in enumerate(zip(trials, models))
    )
    predictions.replace(
        holdout.validation.select("hashfunction", "label", explode_rows(*trial_columns))
    )
    aucs = [
        row.auc
        for row in sorted(metrics.roc_auc_by(predictions.read(), "trial").collect())
    ]

    best_idx = max(range(len(trials)), key=lambda trial_idx: aucs[trial_idx] or 0)
    report |= {"n_trees": len(models[best_idx]), "validation_auc": aucs[best_idx]}
    _save_and_reload(spark, models[best_idx], model_path, trials[best_idx], report)
    split_sizes = (sum(balance), report["n_functions"] - sum(balance))
    return create_local_dataframe(
        spark,
        (
            (t.learning_rate, t.max_leaves, *split_sizes, aucs[i], i == best_idx)
            for i, t in enumerate(trials)
        ),
        "learning_rate double, max_leaves int, n_train bigint, n_validation bigint,"
        " validation_auc double, is_best boolean",
    )


def backtest(
    series: DataFrame,
    past: FeatureWindow = FeatureWindow(first_day=1, cutoff_day=6, horizon_days=4),
    present: FeatureWindow = FeatureWindow(first_day=5, cutoff_day=10, horizon_days=4),
    settings: Settings = DEFAULT_SETTINGS,
) -> TrainingResult:
    """Train on all functions in the `past` window and evaluate on the `present` window."""
    if (
        past.horizon_days is None
        or past.cutoff_day + past.horizon_days > present.cutoff_day
    ):
        raise ValueError(
            "The labels of the past period must be known by the present cutoff."
        )
    train_df, test_df = run_in_parallel(
        series.sparkSession,
        lambda window: checkpoint(feature_matrix(series, window)),
        (past, present),
    )
    model = boost(
        _with_class_weights(train_df, ClassBalance.of(train_df).require_both()),
        settings,
    ).model
    report = _evaluate(model, test_df)
    log.info("Backtest: %s", json.dumps(report))
    return TrainingResult(model.score(test_df), report)


def train_logistic(matrix: DataFrame, model_path: str) -> DataFrame:
    """Fit and save the logistic regression baseline, and add its `probability` column.

    Returns an empty DataFrame if either class is missing.
    """
    matrix = checkpoint(matrix)
    model = LogisticModel.fit(matrix)
    if model is None:
        log.warning("A label is absent; no model was trained.")
        return matrix.withColumn("probability", F.lit(0.0)).where(F.lit(False))
    model.save(matrix.sparkSession, model_path)
    return matrix.withColumn("probability", model.probability())


def forecast_calls(matrix: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add `naive_calls` (the extrapolated recent rate) and `predicted_calls` (the model forecast).

    The model corrects the naive forecast on a log scale, as trees alone cannot extrapolate.
    """
    naive = (
        F.col("recent_invocations") * FORECAST_DAYS / DEFAULT_FEATURE_WINDOW.edge_days
    )
    predicted = F.greatest(F.expm1(F.log1p(naive) + model.margin()), F.lit(0.0))
    return matrix.withColumns({"naive_calls": naive, "predicted_calls": predicted})


def train_call_forecast(
    series: DataFrame, model_path: str, settings: Settings = DEFAULT_SETTINGS
) -> TrainingResult:
    """Train a model to forecast `horizon_calls`, each function's call count after the cutoff."""
    totals = function_totals(series).withColumn(
        "horizon_calls", F.col("horizon_invocations")
    )
    matrix = checkpoint(derive_features(totals, "hashfunction", "horizon_calls"))
    holdout = _split_holdout(matrix, settings.seed)

    def log_residual(forecast_col: str) -> Column:
        return F.log1p("horizon_calls") - F.log1p(forecast_col)

    train_df = forecast_calls(holdout.train, BoostedTrees()).withColumns(
        {"label": log_residual("naive_calls"), "weight": F.lit(1.0)}
    )
    model = boost(train_df, settings, loss=squared_loss).model
    rmsle_df = forecast_calls(holdout.validation, model).agg(
        F.sqrt(F.avg(log_residual("naive_calls") ** 2)).alias("naive_error"),
        F.sqrt(F.avg(log_residual("predicted_calls") ** 2)).alias("predicted_error"),
    )
    report = rmsle_df.first().asDict()
    saved_model = _save_and_reload(
        series.sparkSession, model, model_path, settings, report
    )
    return TrainingResult(forecast_calls(holdout.rows, saved_model), report)
