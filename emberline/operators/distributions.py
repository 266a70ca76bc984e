"""Exact statistics of the feature matrix: profiles, rank correlations and drift.

Each is computed from counts per distinct value, so the many functions that share a value are
aggregated into one row before sorting.
"""

from __future__ import annotations

from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.numbers import sum_where
from emberline.functions.shapes import melt, explode_rows
from emberline.operators.joins import skew_join
from emberline.operators.ranking import exact_percentile, with_running_totals
from emberline.session import checkpoint, create_local_dataframe
from emberline.trace import FEATURES


def feature_profile(matrix: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation, min, max, median and p99 per feature and label."""
    group_cols = ["feature", "label"]
    values = checkpoint(matrix.select(*FEATURES, "label")).select(
        "label", melt(FEATURES, "feature", "value")
    )
    moments = values.groupBy(*group_cols).agg(
        F.count("*").alias("n_functions"),
        F.avg("value").alias("mean_value"),
        F.stddev_pop("value").alias("std_value"),
    )
    quantiles = (
        with_running_totals(
            values.groupBy(*group_cols, "value").count(),
            group_cols,
            ["value"],
            ["count"],
        )
        .groupBy(*group_cols)
        .agg(
            F.min("value").alias("min_value"),
            exact_percentile("value", "count", 50).alias("median_value"),
            exact_percentile("value", "count", 99).alias("p99_value"),
            F.max("value").alias("max_value"),
        )
    )
    return moments.join(quantiles, group_cols)


def feature_rank_correlations(matrix: DataFrame) -> DataFrame:
    """Compute pairwise Spearman correlations across the features and the label."""
    columns = sorted([*FEATURES, "label"])
    distinct_rows = checkpoint(
        matrix.groupBy(*columns)
        .agg(F.count("*").alias("n"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    values = distinct_rows.select("row", "n", melt(columns, "column", "value"))
    histogram = values.groupBy("column", "value").agg(F.sum("n").alias("n"))

    # Assign ties their average rank, then centre by subtracting the overall mean rank.
    centred_rank = F.col("n_so_far") - (F.col("n") + F.col("n_total")) / 2
    ranks = with_running_totals(histogram, ["column"], ["value"], ["n"]).select(
        "column", "value", centred_rank.alias("rank")
    )
    ranked_rows = (
        skew_join(values, ranks, ["column", "value"])
        .groupBy("row", "n")
        .agg(
            *(
                F.max(F.when(F.col("column") == c, F.col("rank"))).alias(c)
                for c in columns
            )
        )
    )
    product_sums = ranked_rows.selectExpr(
        *(
            f"sum(n * {a} * {b}) AS `{a}*{b}`"
            for a, b in combinations_with_replacement(columns, 2)
        )
    )

    def build_correlation_row(a: str, b: str) -> dict:
        correlation = F.expr(f"try_divide(`{a}*{b}`, sqrt(`{a}*{a}` * `{b}*{b}`))")
        return {"column_a": F.lit(a), "column_b": F.lit(b), "correlation": correlation}

    return product_sums.select(
        explode_rows(
            *(build_correlation_row(a, b) for a, b in combinations(columns, 2))
        )
    )


def feature_drift(matrix: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance per feature between training rows and valid requests.

    Also counts the request values outside the range seen in training.
    """

    def unpivot_features(df: DataFrame, is_request: bool) -> DataFrame:
        request_flag = F.lit(is_request).alias("is_request")
        return df.select(melt(FEATURES, "feature", "value"), request_flag)

    histogram = (
        unpivot_features(matrix, False)
        .union(unpivot_features(requests, True))
        .groupBy("feature", "value")
        .agg(
            F.count_if(~F.col("is_request")).alias("trained"),
            F.count_if("is_request").alias("asked"),
        )
    )
    cdf_diff = F.try_divide("trained_so_far", "trained_total") - F.try_divide(
        "asked_so_far", "asked_total"
    )
    is_below_min = F.col("trained_so_far") == 0
    is_above_max = F.col("trained_so_far") - F.col("trained") == F.col("trained_total")
    drift = (
        with_running_totals(histogram, ["feature"], ["value"], ["trained", "asked"])
        .groupBy("feature")
        .agg(
            F.sum("trained").alias("n_training"),
            F.sum("asked").alias("n_requests"),
            F.max(F.abs(cdf_diff)).alias("ks_distance"),
            F.when(
                F.count(cdf_diff) > 0, sum_where(is_below_min | is_above_max, "asked")
            ).alias("n_out_of_range"),
        )
    )
    feature_names = create_local_dataframe(
        matrix.sparkSession, zip(FEATURES), "feature string"
    )
    return feature_names.join(F.broadcast(drift), "feature", "left").fillna(
        0, ["n_training", "n_requests"]
    )


def feature_mismatch(
    matrix: DataFrame, requests: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Compute per-feature mismatch rates between requests and their functions' stored values.

    `tolerance` is relative to the value stored in `matrix`. Values within it count as equal.
    """
    request_features = checkpoint(requests.select("hashfunction", *FEATURES))
    stored_features = matrix.select("hashfunction", F.struct(*FEATURES).alias("stored"))
    comparisons = (
        {
            "feature": F.lit(name),
            "sent": F.col(name),
            "own": F.col("stored")[name].cast("double"),
        }
        for name in FEATURES
    )
    n_lower = F.count_if(F.col("sent") < F.col("own") * (1 - tolerance))
    n_higher = F.count_if(F.col("sent") > F.col("own") * (1 + tolerance))
    return (
        skew_join(request_features, stored_features, ["hashfunction"])
        .select(explode_rows(*comparisons))
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_compared"),
            n_lower.alias("n_lower"),
            n_higher.alias("n_higher"),
            ((n_lower + n_higher) / F.count("*")).alias("mismatch_rate"),
        )
    )
