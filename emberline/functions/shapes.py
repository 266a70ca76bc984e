"""Column expressions for reshaping rows and avoiding repeated evaluation."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(value: Column) -> Column:
    """Wrap `value` so that Spark does not inline it into downstream filters and lambdas.

    Spark inlines plain column expressions, which would re-parse the same text on every reference.
    It does not inline the output of a generator.
    """
    return F.explode_outer(F.array(value))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def explode_rows(*rows: dict[str, Column]) -> Column:
    """Explode one input row into the given output rows, each mapping column names to values."""
    structs = [
        F.struct(*(value.alias(name) for name, value in row.items())) for row in rows
    ]
    return F.inline(F.array(*structs))


def melt(columns: Sequence[str], name_col: str, value_col: str) -> Column:
    """Unpivot `columns` into one row each, with the column name and its value as a double."""
    return explode_rows(
        *({name_col: F.lit(c), value_col: F.col(c).cast("double")} for c in columns)
    )
