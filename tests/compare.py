"""Independent reference implementations and assertion helpers."""

from __future__ import annotations

import io
from collections.abc import Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberline.sources.dataset import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'"
                )
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_rows(actual), _sort_rows(expected)
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(value is None, value) for value in row]
    )


def assert_plain_parquet(path: str, expected: DataFrame) -> None:
    """Assert that a plain Parquet read gives the expected rows in Spark and row count in DuckDB."""
    assert_same_rows(
        expected.sparkSession.read.parquet(path).select(expected.columns), expected
    )
    assert sorted(expected.sparkSession.read.parquet(path).columns) == sorted(
        expected.columns
    )
    [(n_rows,)] = duckdb.sql(f"SELECT count(*) FROM '{path}/**/*.parquet'").fetchall()
    assert n_rows == expected.count()


def list_parquet_files(path: str, partition: str = ".") -> set[Path]:
    """Return the Parquet files in a table partition, asserting that there is at least one."""
    parquet_files = set(Path(path, partition).rglob("*.parquet"))
    assert parquet_files
    return parquet_files


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute ROC AUC by comparing every positive example with every negative one."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
