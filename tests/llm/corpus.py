"""Helpers for small test corpora. All words, languages and vectors are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.queries import read_reference_sql
from emberline.session import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
SYLLABLES = {
    "north": ["sk", "or", "vin", "gr", "ul", "dag", "st", "en"],
    "south": ["la", "mi", "só", "ta", "ne", "ri", "po", "en"],
    "east": ["ко", "ми", "на", "ту", "ре", "ши"],
}

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = """id row key size point range place task batch block tile cell vector fingerprint
    prediction document start end kind draw tokens host path node best suffix capture a.b"""


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) tuples, null-padding shorter ones."""
    return create_local_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column for each internal or extra name, with that name as its value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*_INTERNAL_COLUMN_NAMES.split(), *extra_names)}
    )


def keeps_clashes(row) -> bool:
    return all(row[name] == name for name in _INTERNAL_COLUMN_NAMES.split())


def random_words(
    rng: random.Random, n_words: int, language: str = "north"
) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int, language: str = "north") -> str:
    return " ".join(random_words(rng, n_words, language))


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node to its degree and the smallest ID in its connected component, using DFS."""
    neighbours = {node_id: set() for node_id in ids}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {
        node_id: (len(adjacent), component_ids[node_id])
        for node_id, adjacent in neighbours.items()
    }


def run_sql(query_name: str, table_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(Path(data_dir, f"{table_name}.parquet"))
        ).create_view(table_name)
        return connection.sql(read_reference_sql(query_name)).to_arrow_table()
