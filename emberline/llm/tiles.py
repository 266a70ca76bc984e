"""Compare rows that share a key without materialising pairs or sending a hot key to one task.

Each key has member rows, which are indexed under it, and probe rows, which are compared with them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.operators.joins import lookup_join
from emberline.session import checkpoint


def with_tiles(
    rows: DataFrame, keys: Sequence[str], weight: Column, limit: int
) -> DataFrame:
    """Add a `tile` column so that each member/probe pair of a key falls in exactly one tile.

    `rows` must have `id` and `is_member`, and is read twice. Each side of a key is salted into
    parts with a total weight of about `limit`. Each row is replicated once per part of the other
    side.
    """

    def count_parts(side_filter: Column) -> Column:
        return F.greatest(F.ceil(F.sum(F.when(side_filter, weight)) / limit), F.lit(1))

    is_member = F.col("is_member")
    part_counts = rows.groupBy(*keys).agg(
        count_parts(is_member).alias("member_parts"),
        count_parts(~is_member).alias("visitor_parts"),
    )
    hot_keys = checkpoint(part_counts.where("member_parts > 1 OR visitor_parts > 1"))

    height, width = (
        F.coalesce(side, F.lit(1)) for side in ("member_parts", "visitor_parts")
    )
    grid_row = F.pmod(F.xxhash64("id"), height)
    grid_col = F.pmod(F.xxhash64("id"), width)
    member_tiles = F.sequence(grid_row * width, grid_row * width + width - 1)
    probe_tiles = F.sequence(grid_col, height * width - 1, width)
    return (
        lookup_join(rows, hot_keys, keys)
        .withColumn(
            "tile", F.explode(F.when(is_member, member_tiles).otherwise(probe_tiles))
        )
        .drop("member_parts", "visitor_parts")
    )


def split_tile_rows(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a tile's member rows and of its probe rows."""
    is_member = tile["is_member"].to_numpy()
    return np.flatnonzero(is_member), np.flatnonzero(~is_member)
