from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm import pieces, queries
from emberline.llm.pieces import Encoder, decode, encode
from emberline.session import create_local_dataframe
from tests.compare import physical_plan, rows
from tests.llm.corpus import (
    documents,
    keeps_clashes,
    random_text,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces \t\r\n",
    "<s> <0x41> \x00",
    "🙂𒀀 ﬁ 漢字",
    "a" * 5000,
    " " * 300,
]
FRAGMENTS = st.sampled_from(
    ["the", "ing", "a", "aa", " ", "   ", "=", "é", "\n", "漢", "𒀀", "1"]
)


@pytest.fixture(scope="module")
def model():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def plain(vocabulary):
    return Encoder(vocabulary, 0)


def encoded(encoder: Encoder, texts: list[str], key: int = 0) -> list[list[int]]:
    keys = np.full(len(texts), key, np.uint64)
    return encoder.encode(pa.array(texts, pa.string()), keys).to_pylist()


@settings(deadline=None)
@given(
    st.lists(
        st.lists(FRAGMENTS, max_size=80).map("".join) | st.text(max_size=30), max_size=5
    )
)
def test_token_ids_match_sentencepiece_without_dropout(plain, model, texts):
    texts = [text.replace("▁", "") for text in texts]
    assert encoded(plain, texts) == [model.encode(text) for text in texts]


def test_chunking_long_texts_and_words_preserves_merges(plain, model):
    texts = [
        random_text(random.Random(1), 60_000).replace("sk ", "sk    "),
        *EDGE_CASE_TEXTS,
    ]
    assert encoded(plain, texts) == model.encode(texts)


@pytest.mark.parametrize("short_run", [1, 48, 1000])
def test_bpe_dropout_matches_reference_implementation(
    vocabulary, model, monkeypatch, short_run
):
    monkeypatch.setattr(pieces, "SHORT_RUN", short_run)
    encoder, key = Encoder(vocabulary, 0.3), 2**64 - 9
    text = "internationalisation    understanding " + "misunderstand" * 5 + " aaaaaaaaa"
    symbols = list(enumerate(f" {text}".replace(" ", "▁")))
    skipped = set()
    while merge_candidates := [
        (-model.get_score(piece_id), offset, n, piece_id)
        for n, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:]))
        if (piece_id := model.piece_to_id(left + right))
        and (offset, piece_id) not in skipped
    ]:
        _, offset, n, piece_id = min(merge_candidates)
        if encoder.is_skipped(key + offset, piece_id):
            skipped.add((offset, piece_id))
        else:
            symbols[n : n + 2] = [(offset, model.id_to_piece(piece_id))]
    assert skipped
    assert encoded(encoder, ["before", text], key)[1] == [
        model.piece_to_id(s) for _, s in symbols
    ]


def test_merge_skip_rate_matches_dropout_probability(vocabulary):
    positions = np.arange(100_000, dtype=np.uint64)
    assert Encoder(vocabulary, 0.1).is_skipped(positions, 300).mean() == pytest.approx(
        0.1, abs=0.005
    )
    assert len(encoded(Encoder(vocabulary, 1), ["unmerged"])[0]) == len(" unmerged")


def test_segmentations_vary_only_by_seed_and_id_and_decode_losslessly(
    spark, vocabulary
):
    text = random_text(random.Random(2), 200)
    input_rows = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        (3, None),
        (4, "a▁b ▁"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*input_rows, *enumerate(EDGE_CASE_TEXTS, 5)]), "token_ids"
    )
    tokens_df = encode(docs_df, vocabulary, 0.2)
    baseline = rows(tokens_df, "doc_id", "token_ids")
    assert baseline[0] == baseline[1] and baseline[1][1] != baseline[2][1]
    assert (baseline[3], baseline[5]) == ((3, None), (5, []))
    assert (
        rows(encode(docs_df.repartition(3), vocabulary, 0.2), "doc_id", "token_ids")
        == baseline
    )
    assert (
        rows(encode(docs_df, vocabulary, 0.2, seed=1), "doc_id", "token_ids")[0]
        != baseline[0]
    )

    decoded_df = tokens_df.withColumn("again", decode("token_ids", vocabulary))
    assert all(
        row.again == row.text and keeps_clashes(row) for row in decoded_df.collect()
    )
    assert "Exchange" not in physical_plan(decoded_df)


def test_decode_handles_special_and_invalid_token_ids(spark, vocabulary):
    token_id_lists = [[1, 264, 2], [3 + 0xE2], [264, None], [32_000], [-1], None]
    tokens_df = create_local_dataframe(
        spark, enumerate(token_id_lists), "n int, ids array<int>"
    )
    decoded = [text for _, text in rows(tokens_df, "n", decode("ids", vocabulary))]
    assert decoded == ["a", "\ufffd"] + [None] * 4
    assert encode(documents(spark, []), vocabulary).collect() == []


def test_corpus_round_trips_through_sentencepiece_decoder(spark, data_dir, model):
    texts = dict(
        rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    actual = queries.dropout_tokens(spark, data_dir).toArrow().to_pylist()
    assert {row["doc_id"]: model.decode(row["token_ids"]) for row in actual} == texts
    assert all(row["is_lossless"] for row in actual)
    n_tokens_without_dropout = sum(map(len, model.encode(list(texts.values()))))
    assert (
        1.02 < sum(row["n_tokens"] for row in actual) / n_tokens_without_dropout < 1.4
    )
