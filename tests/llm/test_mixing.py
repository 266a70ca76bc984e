from __future__ import annotations

import random

import numpy as np
import pytest

from emberline.llm import queries
from emberline.llm.mixing import Mixture, sample_mix, resample
from tests.compare import physical_plan, rows
from tests.llm.corpus import documents, keeps_clashes, with_conflicting_columns


@pytest.fixture(scope="module")
def corpus(large):
    rng = random.Random(5)
    sources = rng.choices(["hot", "middle", "small", None], [40, 8, 1, 3], k=4000)
    input_rows = [
        (n, "w\t" * rng.randint(1, 20), None, source)
        for n, source in enumerate(sources)
    ]
    return documents(large, input_rows)


def token_counts(df):
    pandas_df = df.toPandas().fillna({"source": "none"})
    return pandas_df.assign(n_tokens=pandas_df.text.str.len() // 2)


def entropy(weights) -> float:
    return -(weights * np.log(weights)).sum() / np.log(len(weights))


def test_weights_reach_target_entropy_and_samples_meet_token_quotas(corpus):
    mixture = Mixture(target_entropy=0.9, max_epochs=50, budget=1.5, block_tokens=300)
    sampled_df = sample_mix(corpus, mixture)
    assert "Python" not in physical_plan(
        sampled_df
    ) and "hashpartitioning" not in physical_plan(sampled_df)
    sampled = token_counts(sampled_df)
    source_tokens = token_counts(corpus).groupby("source").n_tokens.sum()
    by_source = sampled.groupby("source")

    weights = (
        source_tokens ** sampled.exponent[0]
        / (source_tokens ** sampled.exponent[0]).sum()
    )
    np.testing.assert_allclose(by_source.weight.first(), weights)
    assert entropy(weights) == pytest.approx(0.9, abs=1e-6)
    assert (
        ((weights * 1.5 * source_tokens.sum()).round() - by_source.n_tokens.sum())
        .between(0, 19)
        .all()
    )

    repeats = by_source.doc_id.value_counts().groupby("source")
    assert (repeats.max() - repeats.min()).max() <= 1 and repeats.max()["small"] > 3
    first_half_tokens = sampled[sampled.position < 0.5].groupby("source").n_tokens.sum()
    assert (first_half_tokens / by_source.n_tokens.sum()).between(0.35, 0.65).all()
    null_source_rows = sampled[sampled.source == "none"]
    ids_by_epoch = (
        null_source_rows.sort_values(["position", "doc_id"]).groupby("epoch").doc_id
    )
    assert list(ids_by_epoch.get_group(0)) != list(ids_by_epoch.get_group(1))


def test_max_epochs_caps_upsampling_regardless_of_partitioning(corpus):
    mixture = Mixture(target_entropy=1.0, max_epochs=2)
    sampled = token_counts(sample_mix(corpus, mixture))
    assert sampled.doc_id.value_counts().max() == 2
    assert (sampled.source == "small").sum() == 2 * corpus.where(
        "source = 'small'"
    ).count()
    assert [
        n for (n,) in rows(resample(corpus.repartition(3), mixture), "doc_id")
    ] == sorted(sampled.doc_id)


def test_mix_already_meeting_target_entropy_keeps_all_non_blank_rows(spark):
    non_blank_rows = [
        (1, "a b", None, "s"),
        (1, "a b", None, "s"),
        (2, "x " * 500_000),
        (None, "c"),
    ]
    blank_rows = [(3, None, None, "s"), (4, ""), (5, " \n", None, "mute")]
    docs_df = with_conflicting_columns(
        documents(spark, non_blank_rows + blank_rows), "epoch", "weight", "quota"
    )
    sampled = sample_mix(docs_df, Mixture(target_entropy=0)).collect()
    assert sorted(row.doc_id or 0 for row in sampled) == [0, 1, 1, 2]
    assert all(
        keeps_clashes(row) and (row.exponent, row.epoch) == (1, 0) for row in sampled
    )


@pytest.mark.parametrize("sources", ["", "a", "ab"])
def test_resample_handles_zero_one_or_equally_sized_sources(spark, sources):
    docs_df = documents(
        spark, [(n, "w", None, source) for n, source in enumerate(sources * 10)]
    )
    sampled_df = resample(docs_df, Mixture(budget=0.5))
    assert sampled_df.columns == docs_df.columns
    assert rows(sampled_df.groupBy("source").count()) == [
        (source, 5) for source in sources
    ]


def test_budget_exceeding_max_epochs_raises():
    with pytest.raises(ValueError, match="max_epochs"):
        Mixture(budget=3, max_epochs=2)


def test_query_samples_from_every_source(spark, data_dir):
    weights = (
        queries.temperature_mix(spark, data_dir)
        .toPandas()
        .groupby("source")
        .weight.first()
    )
    assert weights.sum() == pytest.approx(1) and entropy(weights) > 0.999 - 1e-6
