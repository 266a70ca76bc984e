from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from emberline.llm import language, queries
from emberline.llm.language import (
    SuffixAutomaton,
    identify_languages,
    train_language_models,
)
from tests.compare import physical_plan, rows
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    keeps_clashes,
    random_text,
    with_conflicting_columns,
)


def make_labelled_documents() -> list[tuple]:
    rng = random.Random(1)
    return [
        (n, random_text(rng, 80, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]


@pytest.fixture(scope="module")
def languages(spark):
    edge_cases = [
        (None, None, "void"),
        (90, "12 34", "digits"),
        (91, "unlabelled words", None),
    ]
    return train_language_models(
        with_conflicting_columns(
            documents(spark, make_labelled_documents() + edge_cases), "passage", "rank"
        )
    )


@given(
    st.text("abc ", min_size=1, max_size=60), st.text("abcd ", min_size=1, max_size=60)
)
def test_automaton_phrase_count_matches_greedy_parse(reference_text, text):
    n_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference_text:
            end += 1
        n_phrases, start = n_phrases + 1, end
    padded_bytes = np.frombuffer(text.encode() + bytes(3), np.uint8)[:, None]
    assert SuffixAutomaton.of(reference_text.encode()).count_phrases(padded_bytes) == [
        n_phrases
    ]


def test_identify_languages_handles_edge_case_texts(spark, languages):
    rng = random.Random(2)
    mostly_south = random_text(rng, 20_000) + "\n" + random_text(rng, 400_000, "south")
    texts = [None, "", "123 -- !?", random_text(rng, 9, "east").upper(), mostly_south]
    docs_df = documents(spark, [*enumerate(texts), (3, texts[3]), (None, "skvin")])
    predictions_df = identify_languages(
        with_conflicting_columns(docs_df, "score"), languages
    )
    actual = rows(predictions_df, "doc_id", "lang_pred", "score")
    assert sorted(languages) == sorted(SYLLABLES)
    assert [row[1] for row in actual] == ["und"] * 3 + [
        "east",
        "east",
        "south",
        "north",
    ]
    assert [row[2] for row in actual[:3]] == [0, 0, 0] and all(
        0.5 < r[2] <= 1 for r in actual[3:]
    )
    assert keeps_clashes(predictions_df.first()) and "Exchange" not in physical_plan(
        predictions_df
    )


def test_ties_are_broken_alphabetically(spark):
    docs_df = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    predictions_df = identify_languages(docs_df, train_language_models(docs_df))
    assert rows(predictions_df, "lang_pred", "score") == [("a", 0.5)] * 2


def test_training_sample_is_bounded_and_ignores_order_ids_and_duplicates(spark):
    duplicated_rows = [
        (7, *row[1:])
        for row in make_labelled_documents()[::-1] + make_labelled_documents()[:1] * 200
    ]
    baseline_models, variant_models = (
        train_language_models(documents(spark, t), 5, 1000)
        for t in (make_labelled_documents(), duplicated_rows)
    )
    assert all(automaton.n_bytes == 1000 for automaton in baseline_models.values())
    assert all(
        np.array_equal(baseline_models[lang].edges, variant_models[lang].edges)
        for lang in SYLLABLES
    )


def test_filter_drops_unknown_languages_and_fills_missing_labels(spark, languages):
    rng = random.Random(3)
    input_rows = [
        (1, random_text(rng, 30)),
        (2, "ξένη γλώσσα"),
        (3, "404"),
        (4, None),
        (5, "skor", "own"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, input_rows), "score", "lang_pred"
    )
    filtered_df = language.filter_known_languages(docs_df, languages)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "doc_id", "lang", "score") == [
        (1, "north", "score"),
        (5, "own", "score"),
    ]


def test_handles_empty_input_and_no_models(spark, languages):
    assert train_language_models(documents(spark, [])) == {}
    assert identify_languages(documents(spark, []), languages).collect() == []
    assert (
        identify_languages(documents(spark, [(1, "word")]), {}).first().lang_pred
        == "und"
    )


def test_held_out_accuracy(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "lang"
    )
    predictions = (
        queries.document_languages(spark, data_dir).join(labels_df, "doc_id").toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == labels_df.count()
        and 0.2 < len(held_out) / len(predictions) < 0.3
    )
    assert (held_out.lang == held_out.lang_pred).mean() > 0.98
