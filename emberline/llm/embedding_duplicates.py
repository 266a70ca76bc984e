"""Group near-duplicate embeddings by cosine similarity using an inverted multi-index."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice
from operator import indexOf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm import cones, multi_index
from emberline.llm.duplicates import (
    LINK_SUMMARY_SCHEMA,
    group_exact_duplicates,
    summarise_links,
    with_duplicate_groups,
)
from emberline.llm.multi_index import Grid, matrix_of, iter_cell_groups
from emberline.llm.steps import materialise
from emberline.session import create_local_dataframe

_TRIAL_PAIRS = 4000


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    target_recall: float = 0.99,
    sample_size: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Link and group `embedding`s with the same `label` and cosine similarity >= `threshold`.

    Returns one row per vector: `vec_id`, `n_links` (number of directly linked vectors),
    `component_id` (smallest id in its connected component) and `kept` (whether it has that id).
    The codebooks are fitted on at most `sample_size` vectors, but every vector is indexed. Each
    vector probes enough of its nearest cells to reach `target_recall` for pairs at the threshold;
    recall is higher for more similar pairs. Exact duplicates always link. All other links are
    verified in double precision, either pairwise or, for very large, tight clusters, by each
    vector's angle to the cluster axis.

    A vector gets no links if it is null or zero, has a null or non-finite component, has no label,
    or does not have the most common dimension. Rows with a null id are dropped, and rows with the
    same id are deduplicated by keeping the one that sorts last. Other columns are ignored, and
    empty input gives an empty result.
    """
    if not 0 < threshold <= 1 or not 0 < target_recall <= 1:
        raise ValueError("The threshold and the target recall must lie in (0, 1].")
    is_valid = (
        multi_index.is_valid_vector(F.col("embedding")) & F.col("label").isNotNull()
    )
    content = F.when(is_valid, F.struct("label", F.col("embedding").alias("vector")))
    vectors = materialise(
        embeddings.where("vec_id IS NOT NULL")
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.max(content).alias("content"))
        .select("id", "content.*")
    )
    dimension, _ = multi_index.most_common_dimension(
        vectors.where("vector IS NOT NULL")
    )
    fingerprint = F.array(
        *(F.xxhash64(F.lit(salt), "label", "vector") for salt in (0, 1))
    )
    vectors = vectors.withColumn(
        "fingerprint", F.when(F.size("vector") == dimension, fingerprint)
    )
    representatives = materialise(group_exact_duplicates(vectors, "label", "vector"))

    label_counts = representatives.groupBy("label").count()
    n_rows, max_label_count = label_counts.select(
        F.sum("count"), F.max("count")
    ).first()
    if n_rows:
        sample = _normalise_vectors(
            multi_index.draw_sample(representatives, n_rows, sample_size, seed)[
                "vector"
            ]
        )
        grid = multi_index.fit_grid(sample, max_label_count, seed)
        n_probes = cells_for_recall(grid, sample, threshold, target_recall, seed)
        axes = cones.find_axes(sample, threshold, multi_index.TILE_ROWS / n_rows)
        summaries = _link_similar_vectors(
            representatives.drop("fingerprint"), grid, n_probes, axes, threshold
        )
    else:
        summaries = create_local_dataframe(
            embeddings.sparkSession, [], LINK_SUMMARY_SCHEMA
        )
    groups = with_duplicate_groups(
        vectors.select("id", "fingerprint"), representatives, summaries
    )
    return groups.withColumnRenamed("id", "vec_id")


def cells_for_recall(
    grid: Grid, sample: np.ndarray, threshold: float, target_recall: float, seed: int
) -> int:
    """Estimate how many cells to probe to reach `target_recall` for pairs at the threshold.

    Each sampled vector is paired with a synthetic neighbour, made by rotating it towards another
    sampled vector so that the offset follows a direction in which the data varies.
    """
    rng = np.random.default_rng(seed)
    vectors, tangents = sample[rng.integers(len(sample), size=(2, _TRIAL_PAIRS))]
    tangents = tangents + rng.normal(scale=1e-3, size=tangents.shape)
    tangents -= (tangents * vectors).sum(axis=1, keepdims=True) * vectors
    tangents /= np.linalg.norm(tangents, axis=1, keepdims=True).clip(min=1e-12)
    neighbours = threshold * vectors + math.sqrt(1 - threshold**2) * tangents

    vector_cells = grid.cells(vectors)
    neighbour_cells = grid.cells(neighbours)
    queries = np.where((vector_cells <= neighbour_cells)[:, None], vectors, neighbours)
    probe_ranks = list(
        map(
            indexOf,
            grid.walks(queries),
            np.maximum(vector_cells, neighbour_cells).tolist(),
        )
    )
    return int(np.quantile(probe_ranks, target_recall, method="higher")) + 1


def _normalise_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = matrix_of(vectors)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _link_similar_vectors(
    vectors: DataFrame, grid: Grid, n_probes: int, axes: np.ndarray, threshold: float
) -> DataFrame:
    """Find similar vectors and return their link summaries.

    For a pair in different cells, only the vector in the lower-numbered cell probes for the other.
    """

    def select_own_and_higher_cells(probe_sequence: Iterator[int]) -> list[int]:
        nearest_cells = list(islice(probe_sequence, n_probes))
        return [cell for cell in nearest_cells if cell >= nearest_cells[0]]

    def verify_candidates(tile: pa.Table) -> pa.Table:
        unit_vectors = _normalise_vectors(tile["vector"])
        ids = tile["id"].to_numpy()
        cells = tile["cell"].to_numpy()
        left, right = [], []
        for probes, members in iter_cell_groups(tile):
            is_similar = unit_vectors[probes] @ unit_vectors[members].T >= threshold
            is_canonical_pair = (cells[probes, None] < cells[members]) | (
                ids[probes, None] < ids[members]
            )
            probe_idx, member_idx = np.nonzero(is_similar & is_canonical_pair)
            left.append(probes[probe_idx])
            right.append(members[member_idx])
        return summarise_links(tile, left, right)

    @F.arrow_udf("int")
    def assign_cones_udf(batch: pa.Array) -> pa.Array:
        return pa.array(cones.assign_cones(_normalise_vectors(batch), axes, threshold))

    probe_cells = multi_index.select_probe_cells(
        grid, select_own_and_higher_cells, _normalise_vectors
    )
    with_probes = vectors.withColumns(
        {"visits": probe_cells, "cone": assign_cones_udf("vector")}
    )
    indexed = materialise(with_probes.withColumn("cell", F.col("visits")[0][0]))
    replicated = cones.replicate_across_cones(
        multi_index.assign_slabs(grid, indexed.drop("visits"), indexed)
    )
    tile_summaries = multi_index.slab_tiles(replicated, "label", "cone").applyInArrow(
        verify_candidates, LINK_SUMMARY_SCHEMA
    )
    return tile_summaries.union(cones.summarise_cone_links(indexed))
