"""A distributed implementation of the inverted multi-index of Babenko and Lempitsky (2012).

Each half of a vector is quantised with a separate codebook, and each pair of centroids is a cell of
a product grid. Consecutive cells form a slab, the unit of shuffling: a vector that probes many
cells is shuffled once per slab rather than once per cell.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from emberline.llm.ragged import Ragged
from emberline.llm.tiles import split_tile_rows, with_tiles

ROWS_PER_CELL = 32
MAX_CENTROIDS = 1024
TILE_ROWS = 1024

_LLOYD_STEPS = 12
_BATCH_ROWS = 2048


class Grid(NamedTuple):
    """A product grid of two equal-length codebooks. Cell `i * side + j` pairs centroids i and j."""

    first: np.ndarray
    second: np.ndarray
    cells_per_slab: int

    @property
    def side(self) -> int:
        return len(self.first)

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the nearest cell for each vector."""
        first_half, second_half = np.hsplit(vectors, [self.first.shape[1]])
        return _nearest_centroids(
            first_half, self.first
        ) * self.side + _nearest_centroids(second_half, self.second)

    def walks(self, vectors: np.ndarray) -> Iterator[Iterator[int]]:
        """Yield each vector's probe sequence: a lazy iterator over all cells, nearest first."""
        for start in range(0, len(vectors), _BATCH_ROWS):
            first_half, second_half = np.hsplit(
                vectors[start : start + _BATCH_ROWS], [self.first.shape[1]]
            )
            distances = _distances(first_half, self.first), _distances(
                second_half, self.second
            )
            centroid_orders = [
                np.argsort(matrix, axis=1, kind="stable") for matrix in distances
            ]
            for rankings in zip(
                *centroid_orders, *(np.sort(matrix, axis=1) for matrix in distances)
            ):
                yield _multi_sequence(*(values.tolist() for values in rankings))


def _multi_sequence(
    rows: list[int],
    columns: list[int],
    row_distances: list[float],
    column_distances: list[float],
) -> Iterator[int]:
    """Yield cells in order of summed distance by heap-merging two sorted centroid lists."""
    n_centroids = len(rows)
    frontier = [(row_distances[0] + column_distances[0], 0, 0)]
    while frontier:
        _, i, j = heapq.heappop(frontier)
        yield rows[i] * n_centroids + columns[j]
        if j + 1 < n_centroids:
            heapq.heappush(
                frontier, (row_distances[i] + column_distances[j + 1], i, j + 1)
            )
        if j == 0 and i + 1 < n_centroids:
            heapq.heappush(
                frontier, (row_distances[i + 1] + column_distances[0], i + 1, 0)
            )


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, len(points) // _BATCH_ROWS + 1)
    return np.concatenate(
        [_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def fit_grid(sample: np.ndarray, n_rows: int, seed: int) -> Grid:
    """Fit both codebooks with k-means on a sample, sized for an index of `n_rows` vectors."""
    n_centroids = min(
        max(round(math.sqrt(n_rows / ROWS_PER_CELL)), 4), MAX_CENTROIDS, len(sample)
    )
    rng = np.random.default_rng(seed)
    codebooks = []
    for points in np.hsplit(sample, [sample.shape[1] // 2]):
        centroids = points[rng.choice(len(points), n_centroids, replace=False)]
        for _ in range(_LLOYD_STEPS):
            assignments = _nearest_centroids(points, centroids)
            sums = np.zeros_like(centroids)
            counts = np.bincount(assignments, minlength=n_centroids)[:, None]
            np.add.at(sums, assignments, points)
            np.divide(sums, counts, out=centroids, where=counts > 0)
        codebooks.append(centroids)
    return Grid(
        *codebooks,
        cells_per_slab=max(
            1, min(n_centroids**2 * TILE_ROWS // (2 * n_rows), n_centroids)
        ),
    )


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def most_common_dimension(rows: DataFrame) -> tuple[int, int]:
    """Return the most common `vector` dimension and its row count. Ties go to the smallest."""
    dimension_counts = rows.groupBy(F.size("vector").alias("length")).count()
    return dimension_counts.orderBy(F.desc("count"), "length").first() or (0, 0)


def draw_sample(rows: DataFrame, n_rows: int, size: int, seed: int) -> pa.Table:
    """Sample at most `size` of the `n_rows` rows by a hash of `id`, sorted by that hash."""
    id_hash = F.xxhash64(F.lit(seed), "id")
    candidates = rows.where((id_hash / 2.0**64 + 0.5) * n_rows <= 2 * size + 20)
    return candidates.select("id", "vector").orderBy(id_hash).limit(size).toArrow()


def matrix_of(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return Ragged.from_lists(vectors).values.astype(float).reshape(len(vectors), -1)


def select_probe_cells(
    grid: Grid,
    select_cells: Callable[[Iterator[int]], Iterable[int]],
    preprocess: Callable[[pa.Array], np.ndarray] = matrix_of,
) -> Column:
    """Apply `select_cells` to each `vector`'s probe sequence; sort the cells and group by slab."""

    def group_by_slab(cells: Iterable[int]) -> list[list[int]]:
        return [
            list(slab_cells)
            for _, slab_cells in groupby(
                sorted(cells), lambda c: c // grid.cells_per_slab
            )
        ]

    @F.arrow_udf("array<array<int>>")
    def find_probe_cells(vectors: pa.Array) -> pa.Array:
        probe_cells = [
            group_by_slab(select_cells(sequence))
            for sequence in grid.walks(preprocess(vectors))
        ]
        return pa.array(probe_cells, pa.list_(pa.list_(pa.int32())))

    return find_probe_cells("vector")


def assign_slabs(grid: Grid, members: DataFrame, probes: DataFrame) -> DataFrame:
    """Assign members to the `slab` of their `cell`; replicate probes once per slab in `visits`."""
    exploded_probes = probes.withColumn("cells", F.explode("visits")).drop("visits")
    rows = members.withColumn("is_member", F.lit(True)).unionByName(
        exploded_probes.withColumn("is_member", F.lit(False)), allowMissingColumns=True
    )
    cell = F.when(F.col("is_member"), F.col("cell")).otherwise(F.col("cells")[0])
    return rows.withColumn("slab", F.floor(cell / grid.cells_per_slab))


def slab_tiles(rows: DataFrame, *keys: str) -> GroupedData:
    """Group member and probe rows from `assign_slabs` by `keys` and slab into bounded tiles."""
    return with_tiles(rows, [*keys, "slab"], F.lit(1), TILE_ROWS).groupBy(
        *keys, "slab", "tile"
    )


def iter_cell_groups(tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the probe and member row indices for each cell in a tile that has both."""
    member_rows, _ = split_tile_rows(tile)
    member_cells = tile["cell"].take(member_rows).to_numpy()
    probe_cells = Ragged.from_lists(tile["cells"])
    probe_rows = probe_cells.owners
    for cell in np.intersect1d(member_cells, probe_cells.values):
        yield probe_rows[probe_cells.values == cell], member_rows[member_cells == cell]
