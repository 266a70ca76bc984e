"""Five-stage pipeline that turns raw documents into training tokens, persisting each stage.

Each stage takes a session, the previous stage's output and the input table directory. All but the
last preserve the input columns. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import jaccard, language, mixing, pieces, secrets
from emberline.llm.queries import load_default_vocabulary, read_table
from emberline.llm.steps import materialise

# Mixing runs after deduplication, so it never upsamples. It balances the sources by dropping
# 10% of the tokens, mostly from the largest sources.
MIXTURE = mixing.Mixture(target_entropy=0.999, max_epochs=1.0, budget=0.9)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language models on the labelled documents and drop documents in unknown languages.

    Texts that are null, empty or have no letters are also dropped. If no row is labelled, all rows
    are dropped. A null `lang` is filled in.
    """
    return language.filter_known_languages(docs, language.train_language_models(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on five-word shingles, keeping the smallest id.

    Texts with no words never match and are kept. Duplicate ids are kept once; null ids are dropped.
    """
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update `n_chars`. All rows are kept, including those with null text."""
    n_chars = F.when(F.col("text").contains(secrets.MASK), F.length("text"))
    return secrets.redact_secrets(docs).withColumn(
        "n_chars", F.coalesce(n_chars, "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to the `MIXTURE` weights.

    A null source is treated as its own source. Texts with no words are dropped.
    """
    return mixing.resample(docs, MIXTURE)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its tokens, using merge dropout, and flag whether they round-trip.

    Null text yields null tokens. The three output columns overwrite any with the same names.
    """
    return pieces.encode(docs, load_default_vocabulary(), dropout=0.1).drop("text")


STAGES = [
    ("identify_language", identify_language),
    ("remove_near_duplicates", remove_near_duplicates),
    ("redact_secrets", redact_secrets),
    ("mix_sources", mix_sources),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
