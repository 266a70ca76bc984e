from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product

from pyspark.sql import functions as F

from emberline.llm.tiles import with_tiles


def test_splits_hot_key_into_small_tiles_covering_each_pair_once(large):
    input_df = large.range(900).selectExpr(
        "id", "IF(id < 600, -1, id % 7) k", "id % 3 = 0 is_member"
    )
    tiles = defaultdict(lambda: ([], []))
    for row in with_tiles(input_df, ["k"], F.lit(1), 50).collect():
        tiles[row.k, row.tile][row.is_member].append(row.id)

    pair_counts = Counter(pair for sides in tiles.values() for pair in product(*sides))
    all_pairs = product(
        input_df.where("NOT is_member").collect(), input_df.where("is_member").collect()
    )
    assert pair_counts == Counter((a.id, b.id) for a, b in all_pairs if a.k == b.k)
    assert max(len(side) for sides in tiles.values() for side in sides) < 75
