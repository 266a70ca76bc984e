from __future__ import annotations

import math

import numpy as np
import pytest

from emberline.llm import embedding_duplicates, multi_index, neighbours, queries
from emberline.llm.embedding_duplicates import group_similar_embeddings
from emberline.llm.neighbours import nearest_neighbours
from emberline.session import create_local_dataframe
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    reference_components,
    run_sql,
    with_conflicting_columns,
)

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
    [1.0, 0.0, 0.0],
]


def make_embeddings_df(spark, vectors: np.ndarray, labels):
    return create_local_dataframe(
        spark, zip(range(len(vectors)), vectors.tolist(), labels), EMBEDDINGS_SCHEMA
    )


def test_probe_order_covers_all_cells_by_ascending_distance():
    sample = np.random.default_rng(1).normal(size=(2000, 7))
    grid = multi_index.fit_grid(sample, len(sample), seed=0)
    centroids = np.array(
        [[*first, *second] for first in grid.first for second in grid.second]
    )
    for vector, cell, probe_order in zip(
        sample[:20], grid.cells(sample), grid.walks(sample)
    ):
        by_distance = np.argsort(np.linalg.norm(centroids - vector, axis=1)).tolist()
        assert list(probe_order) == by_distance and cell == by_distance[0]


@pytest.mark.parametrize(("n_hot", "noise"), [(0, 0.37), (700, 0.1)])
def test_links_have_no_false_positives_and_high_recall(
    spark, monkeypatch, n_hot, noise
):
    monkeypatch.setattr(multi_index, "TILE_ROWS", 200)
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(700, 32))
    source_ids = np.r_[np.arange(700), np.zeros(n_hot, int)]
    near_duplicates = originals[source_ids] + rng.normal(
        scale=noise, size=(len(source_ids), 32)
    )
    vectors = np.r_[originals, near_duplicates * 3, near_duplicates[:30] * 3]
    labels = np.r_[np.arange(700), source_ids, source_ids[:30]] % 2
    labels[690:700] = 5

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_link = np.triu(
        (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels), 1
    )
    expected = np.array(
        [
            *reference_components(
                range(len(vectors)), np.argwhere(is_link).tolist()
            ).values()
        ]
    )
    groups_df = group_similar_embeddings(
        make_embeddings_df(spark, vectors, labels.tolist())
    )
    actual = np.array(rows(groups_df, "vec_id", "n_links", "component_id"))[:, 1:]
    assert (actual[:, 0] <= expected[:, 0]).all() and actual[
        :, 0
    ].sum() > 0.97 * expected[:, 0].sum() > 500
    assert (actual[:, 1] == expected[:, 1]).mean() > 0.98
    assert (expected[actual[:, 1], 1] == expected[:, 1]).all()


def test_dense_clusters_get_exact_link_counts_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(multi_index, "TILE_ROWS", 200)
    rng = np.random.default_rng(5)
    # Two clusters spaced so that only some cross-cluster pairs match, plus a few nearby outliers.
    centroids = np.zeros((2, 16))
    centroids[:, :2] = [[1, 0], [0.93, math.sqrt(1 - 0.93**2)]]
    clustered = centroids[np.arange(1500) % 10 // 8] + rng.normal(
        scale=0.005, size=(1500, 16)
    )
    vectors = np.r_[
        clustered, clustered[:40], centroids[0] + rng.normal(scale=0.1, size=(20, 16))
    ]
    labels = rng.integers(2, size=len(vectors))

    monkeypatch.setattr(
        embedding_duplicates, "cells_for_recall", lambda grid, *_: grid.side**2
    )
    assignments = []
    original_slab_tiles = multi_index.slab_tiles

    def spy_slab_tiles(assignments_df, *keys):
        assignments.extend(
            assignments_df.where("id < 1500")
            .select("id", "cone", "is_member")
            .distinct()
            .collect()
        )
        return original_slab_tiles(assignments_df, *keys)

    monkeypatch.setattr(multi_index, "slab_tiles", spy_slab_tiles)
    groups_df = group_similar_embeddings(
        make_embeddings_df(spark, vectors, labels.tolist())
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_link = np.triu(
        (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels), 1
    )
    expected = reference_components(range(len(vectors)), np.argwhere(is_link).tolist())
    assert rows(groups_df, "vec_id", "n_links", "component_id") == [
        (n, *expected[n]) for n in expected
    ]
    members, probes = (
        {row[:2] for row in assignments if row.is_member == is_member}
        for is_member in (True, False)
    )
    assert len(members) == 1500 and not members & probes


def test_invalid_vectors_are_singletons_and_transitive_links_form_one_component(spark):
    chain = [(n, [math.cos(n / 3), math.sin(n / 3)], 1) for n in range(4)]
    invalid_rows = [(n, vector, 1) for n, vector in enumerate(INVALID_VECTORS * 2, 10)]
    edge_cases = [
        chain[0],
        (4, [1e300, 0.0], 1),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
    ]
    embeddings_df = create_local_dataframe(
        spark,
        [*chain, *invalid_rows, *edge_cases, (None, [1.0, 0.0], 1)],
        EMBEDDINGS_SCHEMA,
    )
    actual = rows(
        group_similar_embeddings(
            with_conflicting_columns(embeddings_df, "kept", "n_links")
        )
    )
    assert actual[:5] == [
        (n, n_links, 0, n == 0) for n, n_links in enumerate([2, 3, 2, 1, 2])
    ]
    assert actual[5:] == [(n, 0, n, True) for n in (5, 6, *range(10, 24))]


def test_search_has_high_recall_when_probing_a_subset_of_cells(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(40, 24))[rng.integers(40, size=6000)] + rng.normal(
        size=(6000, 24)
    )
    embeddings_df = make_embeddings_df(spark, vectors, [None] * len(vectors))
    index = neighbours.build_index(embeddings_df, sample_size=2000)
    n_cells = neighbours.cells_for_recall(index, 10, 0.95)
    assert index.cell_sizes.sum() == len(vectors) and n_cells < index.grid.side**2 / 3

    actual = neighbours.search(
        index, embeddings_df.where("vec_id % 20 = 0"), 10, n_cells
    ).toPandas()
    hits = 0
    for query_id, top_k in actual.sort_values("rank").groupby("query_id"):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        np.testing.assert_allclose(top_k.score, distances[top_k.vec_id], rtol=1e-14)
        assert (
            list(top_k["rank"]) == list(range(1, 11))
            and top_k.score.is_monotonic_increasing
        )
        hits += len({*top_k.vec_id} & {*np.argsort(distances)[1:11]})
    assert len(actual) == 3000 and hits / len(actual) > 0.92


def test_ties_among_duplicate_vectors_are_broken_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "TILE_ROWS", 40)
    vectors = np.random.default_rng(4).normal(size=(900, 5)) + 1e6
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, vectors, [0] * 900)
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id = 3"), k=3
    )
    assert rows(neighbours_df) == [(3, 1, 0, 0), (3, 2, 6, 0), (3, 3, 9, 0)]


def test_search_excludes_invalid_vectors(spark):
    valid_rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [4.0, 4.0]), (3, [1.0, -1.0])]
    input_rows = [
        (*row, None)
        for row in (*valid_rows, (None, [1.0, 0.0]), *enumerate(INVALID_VECTORS, 10))
    ]
    embeddings_df = with_conflicting_columns(
        create_local_dataframe(spark, input_rows, EMBEDDINGS_SCHEMA),
        "rank",
        "score",
        "query_id",
    )
    actual = rows(nearest_neighbours(embeddings_df, embeddings_df))
    assert actual[:2] == [(1, 1, 3, 1), (1, 2, 2, 5)]
    assert [row[0] for row in actual] == [1, 1, 2, 2, 3, 3]
    assert nearest_neighbours(embeddings_df, embeddings_df.limit(0)).collect() == []


@pytest.mark.parametrize("given", [[], [(7, [2.0], 1)]])
def test_handles_empty_or_single_vector_input(spark, given):
    embeddings_df = create_local_dataframe(spark, given, EMBEDDINGS_SCHEMA)
    assert nearest_neighbours(embeddings_df, embeddings_df).collect() == []
    assert rows(group_similar_embeddings(embeddings_df)) == [(7, 0, 7, True)] * len(
        given
    )


def test_queries_agree_with_reference_sql(spark, data_dir):
    expected = run_sql("exact_neighbours", "embeddings", data_dir)
    actual = queries.embedding_neighbours(spark, data_dir).toArrow()
    assert actual.schema.types == expected.schema.types and len(actual) == len(expected)
    join_keys = ["query_id", "vec_id"]
    assert len(actual.join(expected, join_keys, join_type="left semi")) >= 0.9 * len(
        expected
    )

    expected_groups = run_sql("exact_embedding_groups", "embeddings", data_dir)
    assert_same_rows(queries.embedding_duplicates(spark, data_dir), expected_groups)
