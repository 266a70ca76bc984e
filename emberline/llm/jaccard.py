"""An exact, size-aware Jaccard similarity self-join on word shingles.

Two similar sets share at least two values in their prefixes (their rarest shingles). Candidate
pairs are generated as in Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical
Guarantees" (2018). Small sets enumerate the two-element subsets of their prefix, which are few and
highly selective. Large sets scan the inverted list of each prefix value and count the hits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from emberline.llm.crowds import with_pivot_clusters
from emberline.llm.duplicates import (
    LINK_SUMMARY_SCHEMA,
    group_exact_duplicates,
    summarise_links,
    with_duplicate_groups,
)
from emberline.llm.ragged import Ragged, joined_ranges, offsets_of
from emberline.llm.shingles import is_similar, build_ordered_sets
from emberline.llm.steps import choose_partition_count, materialise
from emberline.llm.tiles import split_tile_rows, with_tiles
from emberline.operators.joins import shuffle_join, skew_join

TILE_SHINGLES = 400_000

# Shuffling one signature costs about as much as scanning this many inverted list entries.
SIGNATURE_COST = 100

# Fixed weight added per set when sizing tiles. Caps a tile of tiny sets at 1,600 sets per side.
_SET_OVERHEAD = 250


def group_similar_documents(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    size_boundary: int | None = None,
    count_links: bool = True,
) -> DataFrame:
    """Group documents whose `width`-word shingle sets have a Jaccard similarity >= `threshold`.

    Returns one row per document: `doc_id`, `n_shingles`, `n_links` (number of direct matches),
    `component_id` (the smallest id in its connected component) and `kept` (whether it has that id).
    There are no false negatives; shingles are compared by 64-bit hash. Sets of up to
    `size_boundary` shingles are treated as small. The boundary only affects performance and
    defaults to the value with the lowest estimated cost.

    Counting links requires comparing every pair of distinct near-duplicates. With
    `count_links=False`, `n_links` is omitted and pairs within a large group are skipped; the
    resulting groups are the same.

    A text shorter than `width` words is a single shingle. A null or wordless text has an empty set
    and matches nothing. Long texts are not truncated. Rows with a null id are dropped, and rows
    that share an id are deduplicated to the text that sorts last. Other columns are ignored, and
    empty input produces an empty result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must lie in (0, 1]."
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    sets = build_ordered_sets(documents, width, exact_threshold)
    set_columns = (
        "n_shingles",
        "n_shared",
        "least_hashes",
        "list_entries",
        "subset_entries",
    )
    distinct_sets = materialise(group_exact_duplicates(sets, "prefix", *set_columns))

    candidates = distinct_sets.where(F.col("prefix").isNotNull())
    if count_links:
        candidates = candidates.withColumn("crowd", F.lit(None).cast("long"))
    else:
        candidates = with_pivot_clusters(candidates, sets, exact_threshold)
    size_classes = _estimate_costs_by_size(candidates)
    size_boundary = (
        find_optimal_boundary(size_classes) if size_boundary is None else size_boundary
    )
    total_weight = sum(size_class.weight for size_class in size_classes)
    n_blocks = choose_partition_count(
        documents.sparkSession, total_weight, TILE_SHINGLES // 2
    )
    # Similar sets usually share their minimum hash, so a set's matches fall into few blocks.
    min_hash_block = F.pmod(F.xxhash64(F.col("least_hashes")[0]), n_blocks)
    signatures_df = _with_signatures(
        candidates, exact_threshold, max(size_boundary, math.floor(1 / exact_threshold))
    ).withColumn("block", F.coalesce(_pivot_cluster_block(), min_hash_block))

    def find_links(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, exact_threshold)

    tiles = _build_tiles(signatures_df, sets, exact_threshold).groupBy("block", "tile")
    link_summaries = tiles.applyInArrow(find_links, LINK_SUMMARY_SCHEMA)
    cluster_links = candidates.selectExpr(
        "id", "crowd AS root", "1L AS n_links"
    ).dropna()
    items = sets.select("id", "n_shingles", "fingerprint")
    groups = with_duplicate_groups(
        items, distinct_sets, link_summaries.union(cluster_links)
    )
    return (groups if count_links else groups.drop("n_links")).withColumnRenamed(
        "id", "doc_id"
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one unchanged row per `group_similar_documents` group: the one with the smallest id."""
    groups = group_similar_documents(documents, width, threshold, count_links=False)
    canonical_ids = groups.where("kept").select("doc_id")
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("row.text"))
    )
    ranked = shuffle_join(rows, canonical_ids, ["doc_id"], "left_semi").withColumn(
        "copy_no", row_number
    )
    return ranked.where("copy_no = 1").select("row.*")


def _estimate_costs_by_size(sets: DataFrame) -> list[Row]:
    """Estimate subset enumeration and list scan costs per size class (at most 128 classes)."""
    prefix_size = F.size("prefix").cast("double")
    subset_cost = SIGNATURE_COST * prefix_size * (prefix_size - 1) / 2 + F.col(
        "subset_entries"
    )
    list_cost = (SIGNATURE_COST + 1 - F.col("n_copies")) * prefix_size + F.col(
        "list_entries"
    )
    return (
        sets.groupBy(F.ceil(2 * F.log2("n_shingles")))
        .agg(
            F.max("n_shingles").alias("largest"),
            F.sum(subset_cost).alias("subset_cost"),
            F.sum(list_cost).alias("list_cost"),
            F.sum(F.col("n_shared") + _SET_OVERHEAD).alias("weight"),
        )
        .collect()
    )


def find_optimal_boundary(size_classes: Sequence[Row]) -> int:
    """Return the size cutoff at which subset enumeration saves the most over list scans."""
    ascending = sorted(size_classes, key=lambda size_class: size_class.largest)
    cost_deltas = accumulate(
        size_class.subset_cost - size_class.list_cost for size_class in ascending
    )
    return min(
        [(0, 0), *zip(cost_deltas, (size_class.largest for size_class in ascending))]
    )[1]


def _with_signatures(
    sets: DataFrame, threshold: Fraction, size_boundary: int
) -> DataFrame:
    """Add each set's probe signatures (`sought`) and index signatures (`posted`).

    The larger set of a pair probes for the smaller one. The overlap must cover a greater fraction
    of the smaller set, so a shorter prefix is indexed. Small sets that could match a large set are
    also indexed by single values.
    """
    size = F.col("n_shingles")
    numerator = threshold.numerator
    denominator = threshold.denominator
    is_small = size <= size_boundary
    min_overlap = F.expr(
        f"(n_shingles * {2 * numerator} + {numerator + denominator - 1}) div {numerator + denominator}"
    )
    index_prefix = F.slice(
        "prefix", 1, F.greatest(F.col("n_shared") - min_overlap + 2, F.lit(0))
    )
    empty_array = F.array().cast("array<long>")
    return sets.withColumns(
        {
            "sought": F.when(is_small, _enumerate_subsets(F.col("prefix"))).otherwise(
                F.col("prefix")
            ),
            "hits_needed": F.when(is_small, 1).otherwise(2),
            "posted": F.concat(
                F.when(is_small, _enumerate_subsets(index_prefix)).otherwise(
                    empty_array
                ),
                F.when(
                    (size * denominator > size_boundary * numerator)
                    & (F.size(index_prefix) > 1),
                    index_prefix,
                ).otherwise(empty_array),
            ),
        }
    )


def _enumerate_subsets(values: Column) -> Column:
    def hash_with_preceding(value: Column, position: Column) -> Column:
        return F.transform(
            F.slice(values, 1, position), lambda other: F.xxhash64(other, value)
        )

    return F.flatten(F.transform(values, hash_with_preceding))


def _pivot_cluster_block() -> Column:
    """Return the dedicated block of a set's pivot cluster, or null if the set is unclustered.

    Sets do not need to probe their own cluster's block.
    """
    return F.when(F.col("crowd").isNotNull(), F.xxhash64("crowd"))


def _build_tiles(
    signatures_df: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Emit each set as a member of its block, and as one probe row per block with a candidate."""
    rank = F.struct("n_shingles", "id")
    block_index = (
        signatures_df.select(
            F.explode("posted").alias("signature"), "block", rank.alias("rank")
        )
        .groupBy("signature", "block")
        .agg(F.min("rank").alias("smallest"), F.max("rank.n_shingles").alias("largest"))
    )
    probe_signatures = signatures_df.select(
        F.explode("sought").alias("signature"),
        _pivot_cluster_block().alias("own_block"),
        *("id", "n_shingles", "n_shared", "hits_needed"),
    )
    probes = (
        skew_join(probe_signatures, block_index, ["signature"])
        .where(
            (F.col("smallest") < rank) & ~F.col("block").eqNullSafe(F.col("own_block"))
        )
        .where(
            f"largest * {threshold.denominator} >= n_shingles * {threshold.numerator}"
        )
        .groupBy("block", "id", "n_shared", "hits_needed")
        .count()
        .where("count >= hits_needed")
        .selectExpr("block", "id", "n_shared", "false AS is_member")
    )
    members = signatures_df.where("size(posted) > 0").selectExpr(
        "block", "id", "n_shared", "true"
    )
    weight = F.col("n_shared") + _SET_OVERHEAD
    tile_assignments = with_tiles(
        materialise(probes.union(members)), ["block"], weight, TILE_SHINGLES
    )

    payloads = shuffle_join(
        signatures_df.select(
            "id", "n_shingles", "n_copies", "sought", "hits_needed", "posted"
        ),
        sets.select("id", "shared").where(F.col("shared").isNotNull()),
        ["id"],
    )
    return (
        shuffle_join(tile_assignments, payloads, ["id"])
        .withColumn("signatures", F.expr("IF(is_member, posted, sought)"))
        .drop("posted", "sought")
    )


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Look up each probe row in the members' inverted index and verify the candidate pairs."""
    ids, sizes, hits_needed = (
        tile[c].to_numpy() for c in ("id", "n_shingles", "hits_needed")
    )
    signatures = Ragged.from_lists(tile["signatures"])
    postings = signatures.where(tile["is_member"].to_numpy()[signatures.owners])
    order = np.argsort(postings.values)
    index_keys = postings.values[order]
    index_rows = postings.owners[order]

    hashes = Ragged.from_bytes(tile["shared"], np.int64)
    codes, vocabulary = pd.factorize(hashes.values)
    diffs = _diff_from_majority(Ragged(codes, hashes.offsets))
    n_shared = hashes.lengths
    diff_sizes = diffs.lengths
    in_probe_diff = np.zeros(len(vocabulary), bool)

    left, right = [], []
    for probe in split_tile_rows(tile)[1]:
        probe_keys, size = signatures.row(probe), sizes[probe]
        starts, ends = (
            np.searchsorted(index_keys, probe_keys, side) for side in ("left", "right")
        )
        hits = np.bincount(index_rows[joined_ranges(starts, ends - starts)])
        candidates = np.flatnonzero(hits >= hits_needed[probe])
        is_smaller = (sizes[candidates] < size) | (
            (sizes[candidates] == size) & (ids[candidates] < ids[probe])
        )
        candidates = candidates[is_smaller]
        max_overlaps = np.minimum(n_shared[candidates], n_shared[probe])
        candidates = candidates[
            is_similar(max_overlaps, size + sizes[candidates], threshold)
        ]

        in_probe_diff[diffs.row(probe)] = True
        is_common = in_probe_diff[
            diffs.values[
                joined_ranges(diffs.offsets[candidates], diff_sizes[candidates])
            ]
        ]
        in_probe_diff[diffs.row(probe)] = False
        n_common = np.diff(
            np.searchsorted(
                np.flatnonzero(is_common), offsets_of(diff_sizes[candidates])
            )
        )
        n_different = diff_sizes[probe] + diff_sizes[candidates] - 2 * n_common
        overlaps = (n_shared[probe] + n_shared[candidates] - n_different) // 2
        right.append(
            candidates[is_similar(overlaps, size + sizes[candidates], threshold)]
        )
        left.append(np.full(len(right[-1]), probe))
    return summarise_links(tile, left, right)


def _diff_from_majority(sets: Ragged) -> Ragged:
    """Encode each set of small integers as its symmetric difference from the majority set.

    The majority set holds the values present in more than half of the sets. Two sets differ exactly
    where their diffs do. Near-duplicates have small diffs regardless of length, and the total size
    of the diffs never exceeds that of the input.
    """
    n_sets = len(sets.lengths)
    set_indices = sets.owners
    is_majority = 2 * np.bincount(sets.values) > n_sets
    majority_values = np.flatnonzero(is_majority)
    in_majority = is_majority[sets.values]
    is_missing = np.ones((n_sets, len(majority_values)), bool)
    is_missing[
        set_indices[in_majority],
        np.searchsorted(majority_values, sets.values[in_majority]),
    ] = False
    missing_rows, missing_columns = np.nonzero(is_missing)

    diff_set_indices = np.concatenate([set_indices[~in_majority], missing_rows])
    diff_values = np.concatenate(
        [sets.values[~in_majority], majority_values[missing_columns]]
    )
    lengths = np.bincount(diff_set_indices, minlength=n_sets)
    return Ragged(
        diff_values[np.argsort(diff_set_indices, kind="stable")], offsets_of(lengths)
    )
