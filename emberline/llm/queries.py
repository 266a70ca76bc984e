"""Predefined corpus queries. Each takes a SparkSession and a directory of input tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import language, mixing, pieces, secrets, sharding, url_filter
from emberline.llm.embedding_duplicates import group_similar_embeddings
from emberline.llm.jaccard import group_similar_documents
from emberline.llm.neighbours import nearest_neighbours
from emberline.llm.vocabulary import Vocabulary, load_vocabulary
from emberline.operators.joins import shuffle_join
from emberline.session import create_local_dataframe, new_folder

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 32,000-piece model from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return load_vocabulary(os.path.join(model_dir, "piece_bpe_32k.model"))


def read_reference_sql(name: str) -> str:
    """Read the DuckDB statement in `<name>.sql`, which gives a query's expected result in tests."""
    return Path(__file__).with_name(f"{name}.sql").read_text("utf-8")


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise the secrets detected in each document.

    The result includes counts of strong secrets by kind, a digest of their spans, and all reported
    spans. A strong secret's span is its full match, so for an assignment it starts at the name.
    """
    documents = read_table(spark, input_dir, "documents")
    kind_order = F.array_position(
        F.lit([kind.name for kind in secrets.SECRET_KINDS]), F.col("kind")
    )
    label = F.concat_ws(":", "kind", "start", "end").alias("label")

    def concat_span_labels(condition: Column) -> Column:
        spans = F.collect_list(F.when(condition, F.struct("start", kind_order, label)))
        return F.array_join(F.sort_array(spans).label, ",")

    strong_kinds = [kind.name for kind in secrets.SECRET_KINDS if not kind.is_weak]
    summary = (
        secrets.find_secrets(documents)
        .withColumn("start", F.expr("IF(is_weak, start, match_start)"))
        .groupBy("doc_id")
        .agg(
            *(F.count_if(F.col("kind") == name).alias(name) for name in strong_kinds),
            concat_span_labels(~F.col("is_weak")).alias("strong_spans"),
            concat_span_labels(F.lit(True)).alias("spans"),
            F.count_if(F.size("linked_kinds") > 0).alias("linked"),
        )
    )
    return shuffle_join(documents.select("doc_id"), summary, ["doc_id"], "left").select(
        "doc_id",
        *(F.zeroifnull(name).alias(f"n_{name}") for name in strong_kinds),
        F.sha2(F.coalesce("strong_spans", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
        F.zeroifnull("linked").alias("n_linked"),
    )


def temperature_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sample a near-uniform mixture the size of the corpus, with at most four epochs per source."""
    mixture = mixing.Mixture(target_entropy=0.999, max_epochs=4.0, budget=1.0)
    samples = mixing.sample_mix(read_table(spark, input_dir, "documents"), mixture)
    return samples.select("doc_id", "source", "epoch", "position", "weight", "exponent")


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = read_table(spark, input_dir, "documents").withColumn(
        "held_out", held_out
    )
    models = language.train_language_models(documents.where("NOT held_out"))
    predictions = language.identify_languages(documents, models)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the documents to eight shards, ordered by text hash, and return their assignments."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    size = F.octet_length(content).cast("long") + 1
    documents = read_table(spark, input_dir, "documents")
    sharded = sharding.assign_shards(
        documents, 8, F.xxhash64("text"), F.col("doc_id"), size
    )
    return sharding.write_shards(
        sharded, f"{new_folder(spark, 'shards')}/documents"
    ).select(
        "doc_id",
        size.alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def dropout_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tokenize each document with 10% BPE-dropout and flag whether it round-trips losslessly."""
    encoded = pieces.encode(
        read_table(spark, input_dir, "documents"), load_default_vocabulary(), 0.1
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "is_lossless")


def embedding_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group vectors with the same label and a cosine similarity of at least 0.93."""
    return group_similar_embeddings(
        read_table(spark, input_dir, "embeddings"), threshold=0.93
    )


def similar_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    groups = group_similar_documents(
        read_table(spark, input_dir, "documents"), width=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links", "kept")


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using `URL_RULES` and the aliases pages declare."""
    rules = create_local_dataframe(spark, URL_RULES, url_filter.RULES_SCHEMA)
    return url_filter.classify_urls(read_table(spark, input_dir, "pages"), rules)


def embedding_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each one with an id divisible by 100."""
    embeddings = read_table(spark, input_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"), k=10)
