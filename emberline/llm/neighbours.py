"""Approximate nearest neighbour search by Euclidean distance, using an inverted multi-index."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm import multi_index
from emberline.llm.multi_index import Grid, matrix_of, iter_cell_groups
from emberline.llm.steps import materialise
from emberline.llm.tiles import split_tile_rows
from emberline.operators.ranking import top_k_per_group
from emberline.session import create_local_dataframe

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_MATCH_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class VectorIndex(NamedTuple):
    """Materialised `entries` with their cells, per-cell counts, and a recall calibration sample."""

    grid: Grid
    entries: DataFrame
    cell_sizes: np.ndarray
    trials: pa.Table


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 10, target_recall: float = 0.98
) -> DataFrame:
    """Find each query's approximate `k` nearest neighbours: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding` columns and may be of any size. A query never matches
    its own id. `score` is the exact distance in double precision, and ties go to the smaller id. A
    query returns fewer than `k` rows only if there are not enough vectors.

    A vector is excluded if it is null or zero, has a null or non-finite component, has a null id,
    or does not have the most common dimension. Rows that share an id are deduplicated to the vector
    that sorts last. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or not 0 < target_recall <= 1:
        raise ValueError("Ask for at least one neighbour, and for a recall in (0, 1].")
    index = build_index(embeddings)
    if index is None:
        return _rank_top_k(
            create_local_dataframe(embeddings.sparkSession, [], _MATCH_SCHEMA), k
        )
    return search(index, queries, k, cells_for_recall(index, k, target_recall))


def build_index(
    embeddings: DataFrame,
    sample_size: int = 20_000,
    calibration_size: int = 200,
    seed: int = 0,
) -> VectorIndex | None:
    """Index all valid vectors, fitting the codebooks on `sample_size` of them.

    Returns None if there are no valid vectors.
    """
    vectors = materialise(_select_valid_vectors(embeddings))
    dimension, n_rows = multi_index.most_common_dimension(vectors)
    if not n_rows:
        return None
    vectors = vectors.where(F.size("vector") == dimension)
    sample = multi_index.draw_sample(vectors, n_rows, sample_size, seed)
    grid = multi_index.fit_grid(matrix_of(sample["vector"]), n_rows, seed)

    @F.arrow_udf("int")
    def assign_cells(batch: pa.Array) -> pa.Array:
        return pa.array(grid.cells(matrix_of(batch)), pa.int32())

    entries = materialise(vectors.withColumn("cell", assign_cells("vector")))
    counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.bincount(counts["cell"], counts["count"], grid.side**2)
    return VectorIndex(grid, entries, cell_sizes, sample[:calibration_size])


def cells_for_recall(index: VectorIndex, k: int, target_recall: float) -> int:
    """Estimate how many cells a search must probe to reach `target_recall`.

    Ground truth comes from a brute-force search for the index's calibration vectors (`trials`).
    """
    query_ids = index.trials["id"].to_numpy()
    query_vectors = matrix_of(index.trials["vector"])

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch["id"].to_numpy(), matrix_of(batch["vector"])
            sq_distances = _squared_distances(query_vectors, entries[1])
            yield from _rerank(
                (query_ids, query_vectors), entries, sq_distances, k
            ).to_batches()

    ground_truth = _rank_top_k(
        index.entries.mapInArrow(search_brute_force, _MATCH_SCHEMA), k
    )
    true_cells = dict(
        index.entries.join(F.broadcast(ground_truth), F.col("id") == F.col("vec_id"))
        .groupBy("query_id")
        .agg(F.collect_list("cell"))
        .collect()
    )
    probe_ranks = [0]
    for query_id, probe_sequence in zip(
        query_ids.tolist(), index.grid.walks(query_vectors)
    ):
        rank_by_cell, target_cells = {}, true_cells.get(query_id, [])
        for cell in target_cells:
            while cell not in rank_by_cell:
                rank_by_cell[next(probe_sequence)] = len(rank_by_cell)
        probe_ranks += [rank_by_cell[cell] for cell in target_cells]
    return int(np.quantile(probe_ranks, target_recall, method="higher")) + 1


def search(index: VectorIndex, queries: DataFrame, k: int, n_cells: int) -> DataFrame:
    """Rerank entries in each query's `n_cells` nearest cells, probing more if needed to get `k`."""
    grid, cell_sizes = index.grid, index.cell_sizes

    def select_nonempty_cells(probe_sequence: Iterator[int]) -> Iterator[int]:
        n_entries = 0
        for probe_rank, cell in enumerate(probe_sequence):
            if probe_rank >= n_cells and n_entries > k:
                return
            if cell_sizes[cell]:
                n_entries += cell_sizes[cell]
                yield cell

    def rerank_tile(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        vectors = matrix_of(tile["vector"])
        entry_rows, query_rows = split_tile_rows(tile)
        sq_distances = np.full((len(query_rows), len(entry_rows)), np.inf)
        for probes, members in iter_cell_groups(tile):
            block = np.ix_(
                np.searchsorted(query_rows, probes),
                np.searchsorted(entry_rows, members),
            )
            sq_distances[block] = _squared_distances(vectors[probes], vectors[members])
        return _rerank(
            (ids[query_rows], vectors[query_rows]),
            (ids[entry_rows], vectors[entry_rows]),
            sq_distances,
            k,
        )

    valid_queries = _select_valid_vectors(queries).where(
        F.size("vector") == grid.dimension
    )
    routed_queries = materialise(
        valid_queries.withColumn(
            "visits", multi_index.select_probe_cells(grid, select_nonempty_cells)
        )
    )
    tiles = multi_index.slab_tiles(
        multi_index.assign_slabs(grid, index.entries, routed_queries)
    )
    return _rank_top_k(tiles.applyInArrow(rerank_tile, _MATCH_SCHEMA), k)


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    return (
        df.where(
            F.col("vec_id").isNotNull()
            & multi_index.is_valid_vector(F.col("embedding"))
        )
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.max("embedding").alias("vector"))
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def _rerank(
    queries: tuple, entries: tuple, sq_distances: np.ndarray, k: int
) -> pa.Table:
    """Return the `k` nearest entries per query. `queries` and `entries` are (ids, vectors) tuples.

    Infinite values in `sq_distances` mark pairs that were not compared. The matrix product has
    rounding error, so distances in or near the top `k` are recomputed from vector differences.
    """
    ids, vectors = entries
    max_sq_norm = (vectors**2).sum(axis=1).max(initial=0)
    matches = [_MATCH_ARROW_SCHEMA.empty_table()]
    for query_id, query, distance_row in zip(*queries, sq_distances):
        candidates = np.flatnonzero((distance_row != np.inf) & (ids != query_id))
        if len(candidates) > k:
            cutoff = np.partition(distance_row[candidates], k - 1)[k - 1] + 1e-12 * (
                query @ query + max_sq_norm
            )
            candidates = candidates[~(distance_row[candidates] > cutoff)]
        scores = np.linalg.norm(vectors[candidates] - query, axis=1)
        top_k = np.lexsort((ids[candidates], scores))[:k]
        columns = [np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k]]
        matches.append(pa.table(columns, schema=_MATCH_ARROW_SCHEMA))
    return pa.concat_tables(matches).combine_chunks()


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    top_matches = top_k_per_group(matches, ["query_id"], ["score", "vec_id"], k)
    return top_matches.select("query_id", "rank", "vec_id", "score")
