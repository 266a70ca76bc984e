from __future__ import annotations

import random
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from emberline.llm import queries, sharding
from tests.compare import physical_plan, rows
from tests.llm.corpus import (
    documents,
    keeps_clashes,
    random_text,
    with_conflicting_columns,
)


def shard_by_text(df, n_shards: int):
    size = F.octet_length("text")
    return sharding.assign_shards(df, n_shards, F.col("text"), F.col("doc_id"), size)


def has_contiguous_slots(pdf) -> bool:
    return all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in pdf.groupby("shard").slot
    )


def test_splits_only_hot_keys_across_shards(large, monkeypatch, tmp_path):
    monkeypatch.setattr(sharding, "SAMPLES_PER_RANGE", 2)
    rng = random.Random(6)
    texts = [random_text(rng, rng.randint(1, 12)) for _ in range(4000)] * 3 + [
        "hot " * 10
    ] * 6000
    docs_df = documents(large, enumerate(texts))
    sharded_df = shard_by_text(docs_df, 6)
    assert "Python" not in physical_plan(sharded_df)
    result_pdf = sharded_df.withColumn("task", F.spark_partition_id()).toPandas()

    sorted_pdf = result_pdf.sort_values(["shard", "slot"])
    assert list(zip(sorted_pdf.text, sorted_pdf.doc_id)) == sorted(
        zip(texts, range(len(texts)))
    )
    assert has_contiguous_slots(result_pdf)
    for group_col, expected_count in (("shard", 6), ("task", 8)):
        sizes = result_pdf.text.str.len().groupby(result_pdf[group_col]).sum()
        assert len(sizes) == expected_count and sizes.max() < 1.08 * sizes.mean()
    shards_per_key = result_pdf.groupby("text").shard.nunique()
    assert list(shards_per_key[shards_per_key > 1].index) == ["hot " * 10]

    written_df = sharding.write_shards(
        shard_by_text(docs_df.repartition(5), 6), str(tmp_path / "shards")
    )
    assert [
        doc_id for _, _, doc_id in rows(written_df, "shard", "slot", "doc_id")
    ] == list(sorted_pdf.doc_id)
    files = sorted((tmp_path / "shards/shard=2").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == sorted(slots)


def test_assigns_slots_to_all_edge_case_rows(spark):
    data = [
        (1, None),
        (2, ""),
        (3, 'é"\\' * 300_000),
        (None, None),
        (None, "a"),
        *[(4, "a")] * 9,
    ]
    docs_df = with_conflicting_columns(documents(spark, data), "shard", "slot")
    sharded_df = shard_by_text(docs_df, 4)
    result_pdf = sharded_df.toPandas()
    assert sharded_df.columns == docs_df.columns and keeps_clashes(result_pdf.iloc[0])
    assert (
        len(result_pdf) == len(data)
        and has_contiguous_slots(result_pdf)
        and result_pdf.shard.between(0, 3).all()
    )
    assert result_pdf[result_pdf.doc_id == 4].shard.nunique() == 1


def test_handles_empty_input_and_rejects_unsupported_key_type(spark, tmp_path):
    empty_df = documents(spark, [])
    assert (
        sharding.write_shards(
            shard_by_text(empty_df, 3), str(tmp_path / "none")
        ).collect()
        == []
    )
    with pytest.raises(TypeError, match="double"):
        sharding.assign_shards(empty_df, 2, F.rand(), F.col("doc_id"), F.lit(1))


def test_query_writes_all_documents_to_size_balanced_shards(spark, data_dir):
    texts = rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    result_pdf = (
        queries.document_shards(spark, data_dir).toPandas().sort_values("doc_id")
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert (
        list(zip(result_pdf.doc_id, result_pdf["size"], result_pdf.text_crc32))
        == expected
    )
    sizes = result_pdf.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(8)) and has_contiguous_slots(result_pdf)
    assert (sizes / sizes.mean()).between(0.92, 1.08).all()
