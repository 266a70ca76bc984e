"""Streaming jobs for prediction requests. Duplicates are detected however late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberline.ml.trees import BoostedTrees
from emberline.operators.requests import (
    MALFORMED,
    accepted,
    check_bodies,
    is_valid,
    refused,
)
from emberline.sources.table import Table
from emberline.streaming.runner import Batch, start, start_upserts
from emberline.trace import FEATURES

_SALT_BUCKETS = 64


def _deduplicate_requests(validated_df: DataFrame) -> DataFrame:
    """Deduplicate by `request_id`, keeping the first occurrence.

    Streaming deduplication does no partial aggregation before its shuffle. A salted pass runs
    first to avoid skew, spreading a heavily duplicated request across many tasks.
    """
    salted_df = validated_df.withColumn("salt", F.spark_partition_id() % _SALT_BUCKETS)
    return (
        salted_df.dropDuplicates(["request_id", "salt"])
        .drop("salt")
        .dropDuplicates(["request_id"])
    )


def answer_requests(
    requests: DataFrame,
    model_path: str,
    answers: Table,
    rejects: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Append each request exactly once, either scored to `answers` or with its error to `rejects`."""
    model = BoostedTrees.load(requests.sparkSession, model_path)

    def write_batch(batch: Batch) -> None:
        validated_df = batch.rows.persist()
        try:
            if batch.is_new_to(rejects):
                rejects.append(refused(validated_df), **batch.note)
            answers.append(
                model.score(accepted(validated_df)).drop(*FEATURES), **batch.note
            )
        finally:
            validated_df.unpersist()

    return start(
        _deduplicate_requests(check_bodies(requests)), answers, write_batch, every=every
    )


def maintain_latest_predictions(
    requests: DataFrame, model_path: str, latest: Table, every: str | None = None
) -> StreamingQuery:
    """Score only the latest valid request for each function and upsert its prediction."""
    model = BoostedTrees.load(requests.sparkSession, model_path)
    latest_requests_df = (
        accepted(check_bodies(requests.where(F.col("hashfunction").isNotNull())))
        .groupBy("hashfunction")
        .agg(F.max(F.struct("received_at", "request_id", *FEATURES)).alias("request"))
        .select("hashfunction", "request.*")
    )
    predictions_df = model.score(latest_requests_df).select(
        "hashfunction", "request_id", "received_at", "probability", "will_be_invoked"
    )
    return start_upserts(predictions_df, latest, ["hashfunction"], every)


def monitor_health(
    requests: DataFrame, health: Table, every: str | None = None
) -> StreamingQuery:
    """Upsert request and rejection metrics over one-hour windows that slide every 15 minutes."""
    statuses_df = _deduplicate_requests(
        check_bodies(requests).select("request_id", "received_at", "status")
    )
    metrics_df = (
        statuses_df.groupBy(F.window("received_at", "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(~is_valid()).alias("n_rejected"),
            F.count_if(F.col("status") == MALFORMED).alias("n_malformed"),
        )
        .select(F.col("window.start").alias("window_start"), "*")
        .withColumn("reject_rate", F.col("n_rejected") / F.col("n_requests"))
        .drop("window")
    )
    return start_upserts(metrics_df, health, ["window_start"], every)
