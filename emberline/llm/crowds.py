"""Pre-cluster very large groups of near-duplicates without comparing all pairs.

When only connected components are needed, links between already connected sets are redundant. Sets
in large hash buckets are first compared with a few pivots from the same bucket. The resulting
clusters are stored in `crowd`, and the subsequent join can skip pairs within a cluster.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.ragged import Ragged
from emberline.llm.shingles import is_similar
from emberline.llm.steps import materialise, use_small_batches
from emberline.operators.components import find_connected_components
from emberline.operators.joins import lookup_join

# Up to this many distinct sets, an all-pairs comparison fits in about one tile.
CROWD_SIZE = 1000


def with_pivot_clusters(
    candidates: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add `crowd` to distinct `candidates`: the smallest id in their cluster, or null if unclustered.

    `shingle_sets` is the corresponding output of `build_ordered_sets`. Clusters use only verified
    links, so the choice of pivots affects performance but never the final groups.
    """
    sets_with_shared = shingle_sets.where(F.col("shared").isNotNull())
    pivots = _select_pivots(candidates, sets_with_shared)
    keyed_sets = sets_with_shared.select(
        "id", "n_shingles", "shared", F.explode("least_hashes").alias("key")
    )
    links = (
        lookup_join(keyed_sets, pivots, ["key"])
        .where("id != pivot.id")
        .where(_is_similar_to_pivot(threshold))
        .selectExpr("greatest(id, pivot.id) AS high", "least(id, pivot.id) AS low")
    )
    use_small_batches(shingle_sets.sparkSession)
    roots = find_connected_components(links)
    clusters = roots.union(roots.select("low", "low").distinct()).toDF("id", "crowd")
    return materialise(lookup_join(candidates, clusters, ["id"]))


def _select_pivots(candidates: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Select up to two `pivot` sets for each min-hash `key` shared by more than `CROWD_SIZE` sets.

    The first is the set whose rarest shingles are the most frequent, which tends to be the original
    document. It could also be just an excerpt, so the second is sampled by hash.
    """
    typicality = F.struct(F.col("list_entries") / F.size("prefix"), "n_shared", "id")
    pivot_ids = F.array(F.max(typicality).id, F.min_by("id", F.xxhash64("key", "id")))
    pivots_by_key = materialise(
        candidates.withColumn("key", F.explode("least_hashes"))
        .groupBy("key")
        .agg(F.count("*").alias("n_sets"), F.array_distinct(pivot_ids).alias("ids"))
        .where(F.col("n_sets") > CROWD_SIZE)
        .select("key", F.explode("ids").alias("id"))
    )
    return materialise(
        lookup_join(shingle_sets, pivots_by_key, ["id"])
        .where(F.col("key").isNotNull())
        .select("key", F.struct("id", "n_shingles", "shared").alias("pivot"))
    )


def _is_similar_to_pivot(threshold: Fraction) -> Column:
    @F.arrow_udf("boolean")
    def is_similar_udf(
        shingles: pa.Array, pivot_shingles: pa.Array, size_sums: pa.Array
    ) -> pa.Array:
        left, right = (
            Ragged.from_bytes(encoded, np.int64)
            for encoded in (shingles, pivot_shingles)
        )
        intersection_sizes = [
            np.intersect1d(left.row(i), right.row(i), assume_unique=True).size
            for i in range(len(shingles))
        ]
        return pa.array(
            is_similar(np.array(intersection_sizes), size_sums.to_numpy(), threshold)
        )

    return is_similar_udf(
        "shared", "pivot.shared", F.col("n_shingles") + F.col("pivot.n_shingles")
    )
