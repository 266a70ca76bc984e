"""Resumable pipelines that turn delivered CSV files into features or a saved model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.jobs.features import refresh_feature_matrix
from emberline.jobs.ingest import ingest, reload_days
from emberline.jobs.series import combine_store
from emberline.jobs.training import DEFAULT_SETTINGS, ClassBalance, train_in_chunks
from emberline.ml.boosting import Settings
from emberline.ml.trees import BoostedTrees
from emberline.operators.features import feature_matrix
from emberline.operators.sampling import stratified_split
from emberline.session import checkpoint
from emberline.sources.dataset import Dataset
from emberline.sources.deliveries import Deliveries
from emberline.sources.table import Table

log = logging.getLogger(__name__)

MIN_CLASS_SIZE = 2


def run_feature_pipeline(deliveries: Deliveries, output: Dataset) -> DataFrame:
    """Overwrite each delivered day in the store, series and features of `output`.

    Each stage compares its recorded input versions with the current ones and recomputes only the
    changed days. Out-of-order and duplicate deliveries are safe, as is rerunning an interrupted job.
    """
    reload_days(deliveries, output.store)
    table_names = ("minute_series", "function_day_totals", "features")
    series_table, daily_totals_table, features_table = (
        Table(output.spark, output.path(name)) for name in table_names
    )
    series_df = combine_store(output.store, series_table)
    return (
        refresh_feature_matrix(series_table, daily_totals_table, features_table)
        if series_table.exists
        else feature_matrix(series_df)
    )


def run_training_pipeline(
    deliveries: Deliveries, output: Dataset, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Ingest, combine and train, writing a store, a series and a model to `output`.

    Each stage reads the previous stage's stored output and records its version. Stages with
    unchanged input are skipped. The result has each function's features, label, `split` and
    `probability`; the last two are null if a class is too small to train on.
    """
    spark, store = output.spark, output.store
    ingest(deliveries, store)

    series_table = Table(spark, output.path("minute_series"))
    features_df = checkpoint(feature_matrix(combine_store(store, series_table)))
    if min(ClassBalance.of(features_df)) < MIN_CLASS_SIZE:
        log.warning(
            "A class has fewer than %d functions; no model was trained.", MIN_CLASS_SIZE
        )
        null_cols = {
            "split": F.lit(None).cast("string"),
            "probability": F.lit(None).cast("double"),
        }
        return features_df.withColumns(null_cols)

    model_table = Table(spark, output.path("model_trees"))
    is_current = model_table.notes.get("series_version") == series_table.version
    if is_current and Settings(**model_table.notes["settings"]) == settings:
        split_df = stratified_split(features_df, seed=settings.seed)
        scored_df = BoostedTrees.load(spark, model_table.path).score(split_df)
    else:
        scored_df, _ = train_in_chunks(
            features_df, model_table.path, settings, series_version=series_table.version
        )
    return scored_df.drop("will_be_invoked")
