"""Build hashed word shingle sets, ordered by document frequency across the corpus."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from emberline.llm.ragged import Ragged, in_one_piece, joined_ranges, offsets_of
from emberline.llm.steps import (
    group_round_robin,
    choose_partition_count,
    release_memory,
    materialise,
)

BATCH_BYTES = 6 << 20

# An edit may remove the minimum hash, but near-duplicates almost always share one of the lowest few.
N_MIN_HASHES = 3

_ROW_OVERHEAD_BYTES = 64
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C13)

_COUNTS_SCHEMA = "batch int, bucket int, keys binary, counts binary"
_SETS_SCHEMA = """id long, n_shingles long, fingerprint binary, n_shared long, shared binary,
    prefix array<long>, least_hashes array<long>, list_entries double, subset_entries double"""


def shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return each text's distinct shingles of `shingle_size` words as sorted 64-bit hashes.

    Text is lowercased (ASCII only) and split on ASCII whitespace. A text with fewer than
    `shingle_size` words produces a single shingle.
    """
    words = _word_hashes(texts)
    release_memory()
    # Zero-pad each text so that short texts still fill one shingle.
    padding = shingle_size - 1
    starts = offsets_of(words.lengths + padding)
    padded = np.zeros(starts[-1] + padding, np.uint64)
    padded[joined_ranges(starts[:-1], words.lengths)] = words.values
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_size):
        hashes *= _MULTIPLIER
        hashes += padded[shift : shift + len(hashes)]

    lengths = np.maximum(words.lengths - padding, words.lengths > 0)
    shingles = Ragged(
        hashes[joined_ranges(starts[:-1], lengths)].view(np.int64), offsets_of(lengths)
    )
    for i in range(len(lengths)):
        shingles.row(i).sort()
    is_first = np.diff(shingles.values, prepend=0) != 0
    is_first[shingles.offsets[:-1][lengths > 0]] = True
    return shingles.where(is_first)


def _word_hashes(texts: pa.Array) -> Ragged:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().dictionary_encode()
    unique_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    word_hashes = Ragged(
        hashes[words.indices.to_numpy()], word_lists.offsets.to_numpy()
    )
    # Drop the empty tokens produced by leading or trailing whitespace.
    return word_hashes.where(word_hashes.values != xxhash.xxh3_64_intdigest(b""))


def is_similar(
    overlaps: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether each pair's Jaccard similarity meets `threshold`, using integer arithmetic."""
    return (
        overlaps * threshold.denominator >= (size_sums - overlaps) * threshold.numerator
    )


def build_ordered_sets(
    documents: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Materialise one row per `doc_id` with its set size, fingerprint and similarity join inputs.

    A shingle unique to one document cannot contribute to an overlap. `shared` lists the others,
    rarest first, and is null when there are too few to reach `threshold`, as for most documents.
    Any sufficiently similar set contains two values of `prefix`, the start of that list.

    Similar sets of equal size that differ only in unshared shingles, such as a template filled with
    serial numbers, match exactly the same sets. Like exact duplicates, they share a fingerprint.

    Texts are hash-partitioned into batches. Shingle counts are pre-aggregated per batch and then
    summed per bucket, so even a shingle that occurs in every document does not create a hot key.
    """
    texts = documents.selectExpr("bigint(doc_id) AS id", "text").where("id IS NOT NULL")
    (n_bytes,) = texts.select(
        F.sum(F.zeroifnull(F.octet_length("text")) + _ROW_OVERHEAD_BYTES)
    ).first()
    n_batches = choose_partition_count(texts.sparkSession, n_bytes, BATCH_BYTES)
    # Counts use 32-bit keys within each bucket. Collisions only overestimate a shingle's frequency.
    key_mask = (1 << 31 + n_batches.bit_length()) - 1

    def group_by_batch() -> GroupedData:
        batch_id = F.pmod(F.xxhash64("id"), n_batches).cast("int")
        return group_round_robin(texts.withColumn("batch", batch_id), "batch")

    def count_shingles(batch: pa.Table) -> pa.Table:
        sets = shingle_sets(_deduplicate_by_id(batch)[1], shingle_size)
        return _counts_by_bucket(sets.values & key_mask, batch["batch"][0].as_py())

    def order_shingles(batch: pa.Table, totals: pa.Table) -> pa.Table:
        ids, batch_texts = _deduplicate_by_id(batch)
        sets = shingle_sets(batch_texts, shingle_size)
        return _order_by_frequency(
            ids, sets, _look_up_counts(sets.values & key_mask, totals), threshold
        )

    buckets = group_round_robin(
        group_by_batch().applyInArrow(count_shingles, _COUNTS_SCHEMA), "bucket"
    )
    totals = group_round_robin(
        buckets.applyInArrow(_sum_bucket_counts, _COUNTS_SCHEMA), "batch"
    )
    return materialise(
        group_by_batch().cogroup(totals).applyInArrow(order_shingles, _SETS_SCHEMA)
    )


def _deduplicate_by_id(batch: pa.Table) -> tuple[pa.Array, pa.Array]:
    order = pc.sort_indices(
        batch, [("id", "ascending"), ("text", "descending")]
    ).to_numpy()
    _, first_indices = np.unique(batch["id"].to_numpy()[order], return_index=True)
    return tuple(
        in_one_piece(batch[name].take(order[first_indices])) for name in ("id", "text")
    )


def _counts_by_bucket(keys: np.ndarray, batch_id: int) -> pa.Table:
    keys, counts = np.unique(keys, return_counts=True)
    starts = np.flatnonzero(np.diff(keys >> 32, prepend=-1))
    offsets = np.append(starts, len(keys))
    return pa.table(
        {
            "batch": np.full(len(starts), batch_id, np.int32),
            "bucket": (keys[starts] >> 32).astype(np.int32),
            "keys": Ragged(keys.astype(np.uint32), offsets).to_bytes(),
            "counts": Ragged(counts.astype(np.float32), offsets).to_bytes(),
        }
    )


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Return the corpus-wide counts of each batch's shared shingles."""
    keys = Ragged.from_bytes(bucket["keys"], np.uint32)
    codes, _ = pd.factorize(keys.values)
    sums = np.bincount(codes, Ragged.from_bytes(bucket["counts"], np.float32).values)
    totals = sums.astype(np.float32)[codes]
    shared = keys.where(totals > 1)
    columns = {
        "batch": bucket["batch"],
        "bucket": bucket["bucket"],
        "keys": shared.to_bytes(),
        "counts": Ragged(totals[totals > 1], shared.offsets).to_bytes(),
    }
    return pa.table(columns).filter(shared.lengths > 0)


def _look_up_counts(keys: np.ndarray, totals: pa.Table) -> np.ndarray:
    low_bits = Ragged.from_bytes(totals["keys"], np.uint32)
    high_bits = totals["bucket"].to_numpy().astype(np.int64) << 32
    shared_keys = np.repeat(high_bits, low_bits.lengths) | low_bits.values
    counts = np.append(
        Ragged.from_bytes(totals["counts"], np.float32).values, np.float32(1)
    )
    return counts[pd.Index(shared_keys).get_indexer(keys)]


def _order_by_frequency(
    ids: pa.Array, sets: Ragged, counts: np.ndarray, threshold: Fraction
) -> pa.Table:
    shared = sets.where(counts > 1)
    shared_counts = Ragged(counts[counts > 1].astype(float), shared.offsets)
    min_overlap = -(-sets.lengths * threshold.numerator // threshold.denominator)
    slack = shared.lengths - min_overlap

    shared_lists, prefixes, min_hashes = ([None] * len(ids) for _ in range(3))
    list_entries, subset_entries = np.zeros((2, len(ids)))
    for i in np.flatnonzero((slack >= 0) & (sets.lengths > 0)):
        order = np.argsort(shared_counts.row(i), kind="stable")
        hashes = shared.row(i)[order]
        frequencies = shared_counts.row(i)[order]
        shared_lists[i], min_hashes[i] = hashes.tobytes(), shared.row(i)[:N_MIN_HASHES]
        # Append a 0 sentinel so that single-shingle sets also have two values in common.
        prefixes[i] = np.append(hashes, 0)[: slack[i] + 2]
        prefix_freqs = frequencies[: slack[i] + 2]
        list_entries[i] = prefix_freqs.sum()
        # Assumes shingles are independent among the documents containing the most frequent one.
        subset_entries[i] = (
            (prefix_freqs.sum() ** 2 - prefix_freqs @ prefix_freqs)
            / 2
            / frequencies[-1]
        )

    use_shared = is_similar(shared.lengths, 2 * sets.lengths, threshold)
    fingerprints = [
        xxhash.xxh3_128_digest(
            (shared if use_shared[i] else sets).row(i).tobytes(), size
        )
        for i, size in enumerate(sets.lengths.tolist())
    ]
    return pa.table(
        {
            "id": ids,
            "n_shingles": sets.lengths,
            "fingerprint": pa.array(fingerprints, pa.binary(), mask=sets.lengths == 0),
            "n_shared": shared.lengths,
            "shared": pa.array(shared_lists, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "least_hashes": pa.array(min_hashes, pa.list_(pa.int64())),
            "list_entries": list_entries,
            "subset_entries": subset_entries,
        }
    )
