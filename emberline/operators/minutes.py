"""Reshape and aggregate the 1,440 per-minute counts in a daily invocation row.

Daily rows come in two layouts, and this module supports both. Wide rows have a column per minute,
named `minute_N` or `N`. Sparse rows, used by the trace store, have one ordered array `counts` with
the `minute` and `calls` of each non-zero count; a missing count is null.

Wide rows are unpivoted as eight blocks of columns, each with its own pruned scan, because the code
Spark generates for 1,440 columns at once is too large to run efficiently. The blocks share the same
small generated code, which reads a count in about a third of the time. All-zero blocks, the common
case, are never exploded into minutes. Row-level results are computed without exploding the row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.grid import global_minute
from emberline.functions.shapes import prevent_inlining
from emberline.trace import MINUTES_PER_DAY, parse_minute_column

BLOCK_MINUTES = 180

_UNPIVOT_FILTER = "NOT calls <=> 0 OR minute = 1"


def _minute_columns(invocations: DataFrame) -> dict[int, str]:
    """Map each minute to its quoted column name. The result is empty for sparse rows."""
    names = invocations.columns
    minute_cols = {
        minute: f"`{name}`" for name in names if (minute := parse_minute_column(name))
    }
    if not minute_cols and "counts" not in names:
        raise ValueError(
            "Day rows need columns named minute_N or N, or a `counts` array."
        )
    return minute_cols


def non_minute_columns(invocations: DataFrame) -> list[str]:
    """Return the metadata column names: day, ids, trigger and any pass-through columns."""
    names = invocations.columns
    return [
        name for name in names if name != "counts" and not parse_minute_column(name)
    ]


def _minute_block_exprs(invocations: DataFrame) -> dict[int, str]:
    """Build a SQL array expression for each block of minute columns, keyed by its start minute."""
    minute_cols = _minute_columns(invocations)

    def block_columns_sql(start: int) -> str:
        return ", ".join(
            minute_cols.get(start + offset, "NULL") for offset in range(BLOCK_MINUTES)
        )

    block_starts = range(1, MINUTES_PER_DAY + 1, BLOCK_MINUTES)
    return {
        start: f"CAST(array({block_columns_sql(start)}) AS array<bigint>)"
        for start in block_starts
    }


def _is_all_zero(block: Column) -> Column:
    return block == F.array_repeat(F.lit(0).cast("bigint"), BLOCK_MINUTES)


def _unpivot(invocations: DataFrame, id_exprs: Sequence[str]) -> DataFrame:
    """Unpivot wide rows to `id_exprs`, `minute` and `calls`. An all-zero block yields one row."""
    # Wrap `start` in an array: codegen would inline a scalar and compile each block separately.
    blocks = (
        invocations.selectExpr(
            *id_exprs, f"array({start}) AS _first", f"{counts} AS _counts"
        )
        for start, counts in _minute_block_exprs(invocations).items()
    )
    counts = F.when(_is_all_zero(F.col("_counts")), F.array(F.lit(0))).otherwise(
        F.col("_counts")
    )
    return (
        reduce(DataFrame.union, blocks)
        .select("*", F.posexplode_outer(counts).alias("minute", "calls"))
        .withColumn("minute", F.col("_first")[0] + F.col("minute"))
        .drop("_first", "_counts")
    )


def _explode_minute_counts(invocations: DataFrame, columns: Sequence[str]) -> DataFrame:
    quoted_cols = [f"`{name}`" for name in columns]
    if _minute_columns(invocations):
        return _unpivot(invocations, quoted_cols)
    return invocations.selectExpr(*quoted_cols, "inline_outer(counts)").fillna(
        {"minute": 1}
    )


def cells(invocations: DataFrame, *columns: str) -> DataFrame:
    """Return `columns`, `minute` and `calls` for each non-zero or null count.

    Zeros at minute 1 are also kept, so every daily row yields at least one output row even if it
    has no calls.
    """
    return _explode_minute_counts(invocations, columns).where(_UNPIVOT_FILTER)


def explode_active_minutes(invocations: DataFrame, *columns: str) -> DataFrame:
    """Return `day`, `columns`, `minute`, `calls` and `global_minute` for each positive count."""
    active_minutes = _explode_minute_counts(invocations, ["day", *columns]).where(
        F.col("calls") > 0
    )
    return active_minutes.withColumn(
        "global_minute", global_minute(F.col("day"), F.col("minute"))
    )


def to_sparse_rows(invocations: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` and the sparse `counts` array for each daily row."""
    quoted_cols = [f"`{name}`" for name in columns]
    if not _minute_columns(invocations):
        return invocations.select(*quoted_cols, "counts")

    def to_sparse_block(block: Column, block_index: Column) -> Column:
        def to_entry(calls: Column, index: Column) -> Column:
            minute = (block_index * BLOCK_MINUTES + index + 1).alias("minute")
            return F.when(~calls.eqNullSafe(0), F.struct(minute, calls.alias("calls")))

        nonzero_entries = F.array_compact(F.transform(block, to_entry))
        return F.when(_is_all_zero(block), F.array()).otherwise(nonzero_entries)

    blocks = F.expr(f"array({', '.join(_minute_block_exprs(invocations).values())})")
    counts = F.flatten(F.transform(blocks, to_sparse_block))
    return invocations.select(*quoted_cols, prevent_inlining(counts).alias("counts"))


def call_totals(invocations: DataFrame, *columns: str) -> DataFrame:
    """Return `columns`, `calls`, `busy_minutes` and `peak_calls` for each daily row with calls."""
    positive_counts = F.filter("counts.calls", lambda calls: calls > 0)
    totals = {
        "calls": F.aggregate(
            positive_counts, F.lit(0).cast("bigint"), lambda acc, calls: acc + calls
        ),
        "busy_minutes": F.array_size(positive_counts),
        "peak_calls": F.array_max(positive_counts),
    }
    sparse_df = to_sparse_rows(invocations, *columns)
    return sparse_df.withColumns(totals).drop("counts").where(F.col("busy_minutes") > 0)


def dense_counts() -> Column:
    """Expand sparse `counts` into a dense, zero-filled array of 1,440 values."""

    def zeros_after(index: Column, end_minute: Column) -> Column:
        previous_minute = F.coalesce(F.get("counts", index).minute, F.lit(0))
        return F.array_repeat(F.lit(0).cast("bigint"), end_minute - previous_minute)

    segments = F.transform(
        "counts",
        lambda entry, i: F.array_append(
            zeros_after(i - 1, entry.minute - 1), entry.calls
        ),
    )
    return F.concat(
        F.flatten(segments), zeros_after(F.size("counts") - 1, F.lit(MINUTES_PER_DAY))
    )


def sum_of_minutes(invocations: DataFrame, minutes: Sequence[int]) -> Column:
    """Sum the counts for `minutes`, or return null if any is null. Reads no other minute column."""
    if minute_cols := _minute_columns(invocations):
        return F.expr(
            " + ".join(
                f"bigint({minute_cols.get(minute, 'NULL')})" for minute in minutes
            )
        )
    selected = F.filter("counts", lambda entry: entry.minute.isin(*minutes))
    return F.aggregate(
        selected, F.lit(0).cast("bigint"), lambda acc, entry: acc + entry.calls
    )
