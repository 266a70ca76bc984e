"""Binned training rows, cached on the executors as blocks of flat arrays.

Converting Spark rows to NumPy costs many times more than a boosting round, so it is done once.
All later steps operate on whole blocks.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions import bitsets
from emberline.trace import FEATURES

# Pickle this module by value so that executors only need NumPy and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bin indices are bit-packed into a few bigints per row to reduce storage.
_BIN_BITS, _BINS_PER_WORD = 10, 6
MAX_BINS = 2**_BIN_BITS

# Sized so that a chunk's working arrays fit in the CPU cache.
CHUNK_ROWS = 8000
# Tasks process blocks sequentially, so each block reuses the memory of earlier ones.
BLOCK_ROWS = 64_000

# Up to this many splits, evaluating every split on all rows is faster than partitioning the rows.
_SMALL_ROUTE_SPLITS = 255

# One array per column. The `bins` array has shape (n_features, n_rows).
Block = dict[str, np.ndarray]

# A split node from `make_split` or a leaf index. Narrower leaf dtypes are faster to evaluate.
Route = tuple | np.unsignedinteger


def pack_bins(bin_edges: dict[str, list[float]]) -> Iterator[Column]:
    """Yield `bins_N` columns of packed bin indices: the count of `bin_edges` below each value."""

    def pack_word(names: Sequence[str]) -> Column:
        def pack(*features: pa.Array) -> pa.Array:
            values = (feature.to_numpy(zero_copy_only=False) for feature in features)
            return _pack_bit_fields(
                map(np.searchsorted, map(bin_edges.get, names), values), _BIN_BITS
            )

        return F.arrow_udf(pack, "bigint")(
            *(F.col(name).cast("double") for name in names)
        )

    for word, names in enumerate(batched(FEATURES, _BINS_PER_WORD)):
        yield pack_word(names).alias(f"bins_{word}")


def pack_flags(predicates: Sequence[Column]) -> Iterator[Column]:
    """Yield `flags_N` columns with one bit per predicate.

    Combining the predicates in one expression would generate a method too large for the JVM to
    compile.
    """

    @F.arrow_udf("bigint")
    def pack(*flags: pa.Array) -> pa.Array:
        return _pack_bit_fields(
            (flag.to_numpy(zero_copy_only=False) for flag in flags), 1
        )

    for word, word_predicates in enumerate(batched(predicates, bitsets.CAPACITY)):
        yield pack(*word_predicates).alias(f"flags_{word}")


def _pack_bit_fields(fields: Iterator[np.ndarray], width: int) -> pa.Array:
    return pa.array(
        sum(field.astype(np.int64) << i * width for i, field in enumerate(fields))
    )


def locate_flag(index: int) -> tuple[str, int]:
    """Return the `pack_flags` column name and bit position for the predicate at `index`."""
    word, bit = divmod(index, bitsets.CAPACITY)
    return f"flags_{word}", bit


def to_blocks(rows: DataFrame) -> RDD:
    """Convert `pack_bins` and other numeric columns to blocks of up to `BLOCK_ROWS` rows, in order."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = list(batches)
        for offset in range(0, sum(map(len, buffered)), BLOCK_ROWS):
            table = pa.Table.from_batches(buffered).slice(offset, BLOCK_ROWS)
            block = {name: table[name].to_numpy() for name in table.column_names}
            bins = []
            for word, names in enumerate(batched(FEATURES, _BINS_PER_WORD)):
                packed = block.pop(f"bins_{word}")
                bins += [
                    (packed >> i * _BIN_BITS) & (MAX_BINS - 1)
                    for i in range(len(names))
                ]
            block["bins"] = np.array(bins, np.min_scalar_type(max(map(np.max, bins))))
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    return rows.mapInArrow(pack, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def make_split(feature: int, threshold: int, left: Route, right: Route) -> Route:
    """Build a split node that sends `feature` bins <= `threshold` left and the rest right."""
    n_splits = 1 + sum(child[-1] for child in (left, right) if isinstance(child, tuple))
    return feature, threshold, left, right, n_splits


def apply_route(route: Route, bins: np.ndarray) -> np.ndarray:
    """Return the index of the leaf of `route` that each row reaches.

    Each split is a vectorised comparison over all of a feature's bin values, which the CPU handles
    dozens at a time. This is much faster than looking up bins one at a time for each row.
    """
    return np.broadcast_to(_evaluate_route(route, bins), bins.shape[1])


def _evaluate_route(route: Route, bins: np.ndarray) -> np.ndarray | np.unsignedinteger:
    if not isinstance(route, tuple):
        return route
    feature, threshold, *children, n_splits = route
    goes_right = bins[feature] > threshold
    if n_splits <= _SMALL_ROUTE_SPLITS:
        left, right = [_evaluate_route(child, bins) for child in children]
        # Branchless select; `np.where` would branch on every row.
        return left ^ (goes_right.view(np.uint8) * (left ^ right))
    leaves = np.empty(len(goes_right), np.uint32)
    for child, mask in zip(children, (~goes_right, goes_right)):
        row_indices = np.flatnonzero(mask)
        leaves[row_indices] = _evaluate_route(child, bins.take(row_indices, axis=1))
    return leaves


def cache_blocks(blocks: RDD) -> RDD:
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def sum_over_partitions(
    blocks: RDD, partition_fn: Callable[[Iterator[Block]], np.ndarray]
) -> np.ndarray | float:
    """Apply `partition_fn` to each partition and sum the results, or return 0 if there are none."""
    depth = 1 + int(math.log(blocks.getNumPartitions() or 1, 128))
    partial_sums = blocks.mapPartitions(lambda partition: [partition_fn(partition)])
    total = partial_sums.treeAggregate(0.0, np.add, np.add, depth)
    if not np.isfinite(total).all():
        raise ValueError("Labels and weights must be finite numbers.")
    return total
