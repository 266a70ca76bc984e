"""Predefined queries, each taking a Spark session and a directory of input tables.

A query passes the tables to an operator or a job. Queries that write data use a temporary directory
on shared storage that lasts until the application ends; call the job directly to keep its tables.
Most queries have an accompanying reference SQL file that the tests use to verify the result.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from emberline.session import new_folder
from emberline.sources.table import Table


def scratch_table(spark: SparkSession, purpose: str) -> Table:
    return Table(spark, new_folder(spark, purpose))


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover all predefined queries and return them keyed by name."""
    queries = {}
    for subpackage in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{subpackage.name}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def load_reference_sql(name: str) -> str:
    """Load the DuckDB query in `<name>.sql`, expanding `${other}` to `other.sql` as a subquery."""
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return re.sub(
        r"\$\{(\w+)}",
        lambda match: f"(\n{load_reference_sql(match[1])})",
        path.read_text("utf-8"),
    )
