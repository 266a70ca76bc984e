"""Count links in very large clusters of near-duplicate vectors without pairwise comparisons.

A cone contains vectors within half the threshold angle of its axis. Any two of them are within the
threshold angle of each other, so they all link and only need comparing with vectors outside it.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.joins import lookup_join
from emberline.session import checkpoint

NO_CONE = -1

_AXIS_TRIALS = 500
_MIN_SAMPLED = 20

# Safety margin that narrows each cone by far more than the floating-point error of a cosine.
_MARGIN = 1e-9


def _min_axis_cosine(threshold: float) -> float:
    return math.sqrt((1 + threshold) / 2) + _MARGIN


def find_axes(sample: np.ndarray, threshold: float, min_fraction: float) -> np.ndarray:
    """Find the axes of cones that each contain at least `min_fraction` of the sampled unit vectors.

    The choice of axes affects only the number of comparisons, not the resulting links.
    """
    axes = []
    is_unassigned = np.ones(len(sample), bool)
    min_cone_size = max(min_fraction * len(sample), _MIN_SAMPLED)
    for trial in range(min(_AXIS_TRIALS, len(sample))):
        neighbours = sample[is_unassigned & (sample @ sample[trial] >= threshold)]
        if len(neighbours) < min_cone_size:
            continue
        vector_sum = neighbours.sum(axis=0)
        axis = vector_sum / np.linalg.norm(vector_sum)
        is_inside = is_unassigned & (sample @ axis >= _min_axis_cosine(threshold))
        if is_inside.sum() >= min_cone_size:
            axes.append(axis)
            is_unassigned &= ~is_inside
    return np.reshape(axes, (-1, sample.shape[1]))


def assign_cones(
    unit_vectors: np.ndarray, axes: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the index of the first cone containing each unit vector, or `NO_CONE` if none does."""
    cone_ids = np.full(len(unit_vectors), NO_CONE, np.int32)
    for cone_id in reversed(range(len(axes))):
        cone_ids[unit_vectors @ axes[cone_id] >= _min_axis_cosine(threshold)] = cone_id
    return cone_ids


def summarise_cone_links(vectors: DataFrame) -> DataFrame:
    """Summarise the links between all distinct vectors with the same `label` and `cone`.

    The result follows `LINK_SUMMARY_SCHEMA`.
    """
    cone_members = vectors.where(F.col("cone") != NO_CONE).select(
        "label", "cone", "id", "n_copies"
    )
    cone_totals = cone_members.groupBy("label", "cone").agg(
        F.min("id").alias("root"), F.sum("n_copies").alias("n_inside")
    )
    with_totals = lookup_join(cone_members, checkpoint(cone_totals), ["label", "cone"])
    return with_totals.selectExpr("id", "root", "n_inside - n_copies AS n_links")


def replicate_across_cones(slab_rows: DataFrame) -> DataFrame:
    """Replicate the probe rows from `assign_slabs` to every other cone in their slab.

    Member rows keep their `cone`. Every probe is also sent to `NO_CONE`, since the links of its
    members cannot be inferred.
    """
    cone = F.col("cone")
    is_member = F.col("is_member")
    cones_per_slab = (
        slab_rows.where(is_member & (cone != NO_CONE))
        .groupBy("label", "slab")
        .agg(F.collect_set("cone").alias("cones"))
    )
    probe_cones = F.array_append(
        F.array_remove(F.coalesce("cones", F.array(cone)), cone), NO_CONE
    )
    return (
        lookup_join(slab_rows, checkpoint(cones_per_slab), ["label", "slab"])
        .withColumn(
            "cone", F.explode(F.when(is_member, F.array(cone)).otherwise(probe_cones))
        )
        .drop("cones")
    )
