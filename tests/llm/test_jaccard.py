from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Row

from emberline.llm import crowds, jaccard, queries
from emberline.llm.shingles import build_ordered_sets
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    documents,
    reference_components,
    keeps_clashes,
    run_sql,
    with_conflicting_columns,
    random_words,
)


def compare_all_pairs(
    texts: dict[int, str | None], width: int, threshold: float
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = {tuple(words[n : n + width]) for n in starts}
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2)
        if set_a & set_b
        and Fraction(len(set_a & set_b), len(set_a | set_b)) >= Fraction(str(threshold))
    ]
    return sorted(
        (n, len(shingle_sets[n]), *group)
        for n, group in reference_components(shingle_sets, edges).items()
    )


def make_near_duplicate_texts(seed: int) -> dict[int, str | None]:
    """Generate mixed-length texts with duplicates, chained edits, boilerplate and edge cases."""
    rng = random.Random(seed)
    boilerplate, texts = random_words(rng, 50), []
    for size in (1, 2, 3, 5, 6, 9, 12, 14, 22, 40, 90, 200, 600):
        variants = [random_words(rng, size) + rng.choice([[], [], boilerplate])]
        for _ in range(70 if size == 200 else 12):
            edited = list(rng.choice(variants))
            pos = rng.choice([0, len(edited), rng.randrange(len(edited) + 1)])
            edited[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 2))
            variants.append(edited)
        texts += [" ".join(variant) for variant in variants]
    texts += [
        None,
        None,
        "",
        " \t\r\n",
        "A  b\x0bC",
        "a b c ",
        "É x",
        "é x",
        "a\xa0b c",
        "z " * 9,
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "threshold", "boundary"),
    [(3, 0.9, None), (5, 0.8, 0), (3, 0.9, 10**6), (1, 0.5, 11), (2, 1.0, None)],
)
def test_groups_match_brute_force_for_any_boundary(
    spark, monkeypatch, width, threshold, boundary
):
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", 8000)
    texts = make_near_duplicate_texts(width)
    groups_df = jaccard.group_similar_documents(
        documents(spark, texts.items()), width, threshold, boundary
    )
    actual = rows(groups_df, "doc_id", "n_shingles", "n_links", "component_id")
    assert actual == compare_all_pairs(texts, width, threshold)


def test_templated_documents_share_a_fingerprint_and_keep_exact_link_counts(spark):
    template = " ".join(f"w{n}" for n in range(40))
    texts = {n: f"{template} serial{n}" for n in range(60)}
    # These match the bare template but not each other, so they cannot share a representative.
    texts |= {n: f"{template} a{n} b{n} c{n}" for n in range(60, 65)} | {65: template}
    docs_df = documents(spark, texts.items())
    assert (
        build_ordered_sets(docs_df, 3, Fraction(9, 10))
        .select("fingerprint")
        .distinct()
        .count()
        == 7
    )
    groups_df = jaccard.group_similar_documents(docs_df, 3, 0.9)
    actual = rows(groups_df, "doc_id", "n_shingles", "n_links", "component_id")
    assert actual == compare_all_pairs(texts, 3, 0.9)


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (1, 0.5)])
def test_skipping_pairs_within_dense_clusters_preserves_components(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(crowds, "CROWD_SIZE", 2)
    texts = make_near_duplicate_texts(width + 10)
    docs_df = documents(spark, texts.items())
    groups_df = jaccard.group_similar_documents(
        docs_df, width, threshold, count_links=False
    )
    expected = [
        (n, size, root)
        for n, size, _, root in compare_all_pairs(texts, width, threshold)
    ]
    assert "n_links" not in groups_df.columns
    assert rows(groups_df, "doc_id", "n_shingles", "component_id") == expected


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(4)
    original = [f"w{n}" for n in range(200)]
    texts = {}
    for doc_id in range(3000):
        edited = list(original)
        for pos in rng.sample(range(len(edited)), 2):
            edited[pos] = rng.choice("abc")
        texts[doc_id] = " ".join(edited)
    # Below the similarity threshold for most of the cluster, but connected through document 7.
    texts[3000] = " ".join([texts[7], *(f"tail{n}" for n in range(48))])
    texts[3001] = " ".join(original[:100])

    probe_counts = []
    original_with_tiles = jaccard.with_tiles

    def spy_with_tiles(assignments_df, *args):
        probe_counts.append(assignments_df.where("NOT is_member").count())
        return original_with_tiles(assignments_df, *args)

    monkeypatch.setattr(jaccard, "with_tiles", spy_with_tiles)
    deduplicated_df = jaccard.drop_near_duplicates(documents(spark, texts.items()))
    assert rows(deduplicated_df, "doc_id") == [(0,), (3001,)]
    assert 0 < sum(probe_counts) < 30


def test_optimal_boundary_minimises_total_cost():
    size_class = Row("largest", "subset_cost", "list_cost")
    costs = [
        size_class(4, 1, 5),
        size_class(8, 6, 5),
        size_class(16, 1, 9),
        size_class(32, 50, 9),
    ]
    assert jaccard.find_optimal_boundary(costs[::-1]) == 16
    assert (
        jaccard.find_optimal_boundary(costs[3:])
        == jaccard.find_optimal_boundary([])
        == 0
    )


def test_deduplication_handles_long_texts_duplicate_ids_and_conflicting_columns(spark):
    words = [f"w{n}" for n in range(300_000)]
    input_rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, "early"),
        (3, "late"),
        (4, "late"),
        (5, None),
    ]
    input_rows += [
        (None, "no id"),
        (6, " ".join(words)),
        (7, " ".join(words[:-30_000])),
    ]
    input_rows += [(8, " ".join(words[:200_000]))]
    docs_df = with_conflicting_columns(
        documents(spark, input_rows), "kept", "copy_no", "component_id"
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    actual = sorted(deduplicated_df.collect(), key=lambda row: row.doc_id)
    assert [row.doc_id for row in actual] == [1, 3, 5, 6, 8]
    assert actual[1].text == "late"
    assert deduplicated_df.columns == docs_df.columns and all(
        map(keeps_clashes, actual)
    )


def test_empty_input_has_no_groups_and_zero_threshold_raises(spark):
    assert jaccard.group_similar_documents(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        jaccard.group_similar_documents(documents(spark, []), threshold=0)


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql("similar_documents", "documents", data_dir)
    assert_same_rows(queries.similar_documents(spark, data_dir), expected)
