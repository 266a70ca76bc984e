"""Scoring and evaluation queries for the model in `model_trees`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from emberline.ml import metrics
from emberline.ml.explanations import explain
from emberline.ml.trees import BoostedTrees
from emberline.operators.distributions import feature_drift, feature_mismatch
from emberline.operators.features import DEFAULT_FEATURE_WINDOW
from emberline.plans import scratch_table
from emberline.plans.features.queries import build_feature_matrix
from emberline.sources.dataset import Dataset
from emberline.trace import FEATURES, MINUTES_PER_DAY


def _load_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    return BoostedTrees.load(spark, Dataset(spark, data_dir).path("model_trees"))


def _score_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_model(spark, data_dir).score(build_feature_matrix(spark, data_dir))


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each function's score into contributions from its nine features."""
    return explain(build_feature_matrix(spark, data_dir), _load_model(spark, data_dir))


def model_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's exact ROC AUC with the univariate AUC of each feature."""
    features_df = build_feature_matrix(spark, data_dir)
    return metrics.compare_auc_with_features(features_df, _load_model(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the model's precision, recall, F1 and support, per class and averaged."""
    return metrics.classification_report(_score_functions(spark, data_dir))


def model_quality_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model by active-day count to expose weak segments that overall AUC can hide."""
    return metrics.metrics_by_segment(_score_functions(spark, data_dir), "days_active")


def validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's AUC after every 25 trees."""
    return metrics.validation_curve(
        build_feature_matrix(spark, data_dir), _load_model(spark, data_dir)
    )


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best tree count by early stopping on AUC with a patience of 50 trees."""
    return metrics.early_stopping(
        build_feature_matrix(spark, data_dir), _load_model(spark, data_dir)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model's nine features by total split gain."""
    return metrics.feature_importance(Dataset(spark, data_dir).read("model_trees"))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in AUC on the current data when each feature is permuted in turn."""
    features_df = build_feature_matrix(spark, data_dir)
    return metrics.permutation_importance(features_df, _load_model(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost of each decision threshold in false negatives and false positives."""
    return metrics.threshold_sweep(_score_functions(spark, data_dir))
