"""Seeded permutations and exact-size holdout splits, chunks and folds.

Functions are ordered by a hash of the seed and id, so results do not depend on row order or
partitioning. The input is read twice; pass a table or a checkpoint.
"""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.operators.joins import shuffle_join
from emberline.session import collect_bounded, create_local_dataframe
from emberline.trace import FEATURES

SEED = 42
TRAIN, VALIDATION = "train", "validation"

_HASH_BUCKETS = 4096
_MAX_STRATA = 16


def _assign_random_positions(
    df: DataFrame, stratum: Column, salt: str
) -> tuple[DataFrame, Counter]:
    """Add a random zero-based position `_place` per stratum, and return the stratum sizes too.

    Rows are numbered within evenly sized hash buckets, then offset by the sizes of the preceding
    buckets. A task therefore processes only about 1/4,096 of a stratum at a time.
    """
    bucket = F.pmod(F.xxhash64(F.lit(salt), "hashfunction"), _HASH_BUCKETS)
    keys = ["_stratum", "_bucket"]
    bucketed = df.withColumns({"_stratum": stratum, "_bucket": bucket})
    bucket_sizes = bucketed.groupBy(*keys).agg(F.count("*").alias("_place"))

    totals, offsets = Counter(), []
    for stratum_id, bucket_id, size in sorted(
        collect_bounded(bucket_sizes, _HASH_BUCKETS * _MAX_STRATA, "buckets")
    ):
        offsets.append((stratum_id, bucket_id, totals[stratum_id]))
        totals[stratum_id] += size

    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*keys).orderBy("hashfunction")
    )
    indexed = (
        bucketed.join(
            F.broadcast(
                create_local_dataframe(df.sparkSession, offsets, bucket_sizes.schema)
            ),
            keys,
        )
        .withColumn("_place", F.col("_place") + rank_in_bucket - 1)
        .drop(*keys)
    )
    return indexed, totals


def stratified_split(
    matrix: DataFrame, holdout_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add `split`, holding out ceil(holdout_fraction * n) functions stratified by label."""
    indexed, sizes = _assign_random_positions(matrix, F.col("label"), f"split {seed}")
    n_holdout = math.ceil(Fraction(str(holdout_fraction)) * sizes.total())
    n_positives = round(Fraction(n_holdout * sizes[1], sizes.total() or 1))
    quota = F.when(F.col("label") == 1, n_positives).otherwise(n_holdout - n_positives)
    split = F.when(F.col("_place") < quota, VALIDATION).otherwise(TRAIN)
    return indexed.withColumn("split", split).drop("_place")


def stratified_folds(
    matrix: DataFrame, n_folds: int = 3, seed: int = SEED
) -> DataFrame:
    """Add a one-based `fold`. Within each label, fold sizes differ by at most 1."""
    indexed, _ = _assign_random_positions(matrix, F.col("label"), f"folds {seed}")
    return indexed.withColumn("fold", (F.col("_place") % n_folds + 1).cast("int")).drop(
        "_place"
    )


def assign_training_chunks(
    matrix: DataFrame, n_chunks: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a one-based `chunk` of max(1, n // n_chunks) functions; the last takes the remainder."""
    indexed, sizes = _assign_random_positions(matrix, F.lit(0), f"chunks {seed}")
    chunk_size = max(1, sizes.total() // n_chunks)
    chunk = F.least(F.floor(F.col("_place") / chunk_size) + 1, F.lit(n_chunks)).cast(
        "int"
    )
    return indexed.withColumn("chunk", chunk).drop("_place")


def with_permuted_features(matrix: DataFrame, seed: int = SEED) -> DataFrame:
    """Add `stranger`, a struct of another function's features, using a one-to-one permutation."""
    indexed, sizes = _assign_random_positions(matrix, F.lit(0), f"strangers {seed}")
    next_position = ((F.col("_place") + 1) % max(sizes.total(), 1)).alias("_place")
    permuted = indexed.select(next_position, F.struct(*FEATURES).alias("stranger"))
    return shuffle_join(indexed, permuted, ["_place"]).drop("_place")


def class_weight(n_positives: Column, n_negatives: Column) -> Column:
    """Return 1 for the majority class and the majority-to-minority ratio for the minority class."""
    class_size = F.when(F.col("label") == 1, n_positives).otherwise(n_negatives)
    return F.try_divide(F.greatest(n_positives, n_negatives), class_size)


def with_class_weights(chunks: DataFrame) -> DataFrame:
    """Add each row's `class_weight` within its chunk, as `weight`."""
    label = F.col("label")
    class_sizes = chunks.groupBy("chunk").agg(
        F.count_if(label == 1).alias("_positives"),
        F.count_if(label == 0).alias("_negatives"),
    )
    weight = class_weight(F.col("_positives"), F.col("_negatives"))
    return chunks.join(F.broadcast(class_sizes), "chunk").select(
        *chunks.columns, weight.alias("weight")
    )
