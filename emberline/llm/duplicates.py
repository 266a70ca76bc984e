"""Build duplicate groups from the similarity links found in each tile.

Items with the same fingerprint are exact duplicates: they link to each other and have the same
neighbours. Only their representative, the item with the smallest id, is compared with other items.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.steps import materialise
from emberline.operators.components import find_connected_components
from emberline.operators.joins import skew_join, union_tables

LINK_SUMMARY_SCHEMA = "id long, root long, n_links long"


def group_exact_duplicates(items: DataFrame, *shared_cols: str) -> DataFrame:
    """Group by non-null `fingerprint` and `shared_cols`, returning the smallest `id` and `n_copies`."""
    return (
        items.where(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint", *shared_cols)
        .agg(F.min("id").alias("id"), F.count("*").alias("n_copies"))
    )


def summarise_links(
    tile: pa.Table, left: list[np.ndarray], right: list[np.ndarray]
) -> pa.Table:
    """Aggregate the links between a tile's rows into one `LINK_SUMMARY_SCHEMA` row per linked item.

    `root` is the smallest id reachable from the item within the tile, which preserves connectivity.
    """
    ids, first_indices, nodes = np.unique(
        tile["id"], return_index=True, return_inverse=True
    )
    n_copies = tile["n_copies"].to_numpy()[first_indices]
    src, dst = (
        nodes[np.concatenate([np.empty(0, int), *indices])] for indices in (left, right)
    )
    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, src, n_copies[dst])
    np.add.at(n_links, dst, n_copies[src])
    summary = {
        "id": ids,
        "root": ids[_find_component_roots(len(ids), src, dst)],
        "n_links": n_links,
    }
    return pa.table(summary).filter(n_links > 0)


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def with_duplicate_groups(
    items: DataFrame, representatives: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to every item, and drop `fingerprint`."""
    summaries = materialise(summaries)
    roots = find_connected_components(
        summaries.where("id > root").selectExpr("id AS high", "root AS low")
    )
    duplicate_groups = (
        union_tables(
            representatives.selectExpr(
                "id", "fingerprint", "id AS root", "n_copies - 1 AS n_links"
            ),
            summaries,
            roots.selectExpr("high AS id", "low AS root"),
        )
        .groupBy("id")
        .agg(
            F.max("fingerprint").alias("fingerprint"),
            F.sum("n_links").alias("n_links"),
            F.min("root").alias("component_id"),
        )
        .where("n_links > 0")
        .drop("id")
    )
    return (
        skew_join(items, duplicate_groups, ["fingerprint"], "left")
        .withColumn("n_links", F.zeroifnull("n_links"))
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .withColumn("kept", F.col("id") == F.col("component_id"))
        .drop("fingerprint")
    )
