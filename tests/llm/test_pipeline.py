"""End-to-end corpus pipeline tests. The corpus and the credential in it are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from emberline.llm.pieces import decode
from emberline.llm.steps import materialise
from tests.compare import rows
from tests.llm.corpus import (
    documents,
    keeps_clashes,
    random_text,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark, vocabulary):
    rng = random.Random(8)
    lang_source_pairs = [
        ("north", "big"),
        ("north", "big"),
        ("south", "big"),
        ("south", "small"),
    ] * 30
    clean_rows = [
        (n, random_text(rng, 100, lang), lang, source)
        for n, (lang, source) in enumerate(lang_source_pairs)
    ]
    text_with_secret = random_text(rng, 50) + " token=0123456789madeup"
    edge_cases = [
        (200, None, "north", "big"),
        (201, "", None, None),
        (202, "1 2 3", "north", "big"),
        (203, *clean_rows[0][1:]),
        (204, clean_rows[1][1] + " skor", "north", "big"),
        (205, text_with_secret, None, None),
        (206, random_text(rng, 100_000), "north", "big"),
        (None, random_text(rng, 50), "north", "big"),
        clean_rows[2],
    ]
    docs_df = documents(spark, clean_rows + edge_cases).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df = with_conflicting_columns(docs_df, "score", "kept", "epoch", "token_ids")
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialise(run_stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_dtypes
        stage_outputs.append(rows(docs_df, "doc_id", "text"))
    language_filtered, deduplicated, redacted, mixed = stage_outputs

    assert {n for n, _ in language_filtered} == {*range(120), 203, 204, 205, 206, None}
    assert [n for n, _ in deduplicated] == [*range(120), 205, 206]
    assert set(redacted) - set(deduplicated) == {
        (205, text_with_secret.split("=")[0] + "=<REDACTED>")
    }
    n_words_before, n_words_after = (
        sum(len(text.split()) for _, text in output) for output in (redacted, mixed)
    )
    assert set(mixed) < set(redacted) and len(set(mixed)) == len(mixed)
    assert n_words_after <= 0.9 * n_words_before and 205 in dict(mixed)

    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "")
    assert rows(tokens_df, "doc_id", decode("token_ids", vocabulary)) == mixed
    assert all(row.is_lossless and keeps_clashes(row) for row in tokens_df.collect())


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    empty_df = documents(spark, []).withColumn("n_chars", F.length("text"))
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
