"""Data quality checks and cross-table reconciliation for the loaded daily tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from emberline.functions.numbers import sum_where
from emberline.functions.text import quoted
from emberline.operators.joins import union_tables
from emberline.operators.minutes import cells, non_minute_columns, to_sparse_rows
from emberline.session import create_local_dataframe
from emberline.trace import FUNCTION_DAY_KEY


def table_previews(
    tables: Mapping[str, DataFrame], day: int = 1, n_rows: int = 5
) -> DataFrame:
    """Return up to `n_rows` arbitrary rows per table for `day` as JSON, stopping the scan early."""
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    previews = [
        (name, row_number, row[0])
        for name, df in tables.items()
        for row_number, row in enumerate(
            df.where(F.col("day") == day).select(row_json).take(n_rows), start=1
        )
    ]
    spark = next(iter(tables.values())).sparkSession
    return create_local_dataframe(
        spark, previews, "table_name string, row_no int, row_json string"
    )


def _any_null(columns: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def _with_measure_flags(df: DataFrame) -> DataFrame:
    measures = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name != "day"
    ]
    is_negative = F.array_min(F.array(*measures)) < 0
    return df.withColumns(
        {"null_measure": _any_null(measures), "negative": is_negative}
    )


def _sparse_with_measure_flags(invocations: DataFrame) -> DataFrame:
    """Flag null and negative counts using the sparse layout, which suffices to compare rows."""
    calls = F.col("counts.calls")
    return to_sparse_rows(invocations, *non_minute_columns(invocations)).withColumns(
        {
            "null_measure": calls.isNull()
            | F.exists(calls, lambda count: count.isNull()),
            "negative": F.array_min(calls) < 0,
        }
    )


def _fingerprint(df: DataFrame) -> Column:
    """Build a compact row fingerprint from the SHA-256 of the columns serialized as JSON.

    As in `groupBy`, nulls compare equal, as do 0.0 and -0.0. Strings are cast to binary because JSON
    would replace invalid UTF-8. Types not used in the trace stay unhashed, as JSON might round them.
    """
    hashed_cols, unhashed_cols = [], []
    for name, dtype in df.dtypes:
        column = F.col(quoted(name))
        if dtype == "string":
            hashed_cols.append(column.cast("binary").alias(name))
        elif dtype == "double":
            hashed_cols.append(F.when(column == 0, 0.0).otherwise(column).alias(name))
        elif dtype in ("int", "bigint", "array<struct<minute:int,calls:bigint>>"):
            hashed_cols.append(column)
        else:
            unhashed_cols.append(column)
    digest = F.unhex(F.sha2(F.to_json(F.struct(*hashed_cols)), 256))
    return F.struct(digest, *unhashed_cols) if unhashed_cols else digest


def _quality(table_name: str, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute daily quality metrics, checking rows map-side and shuffling only fingerprints."""
    is_complete = ~F.col("null_measure") & ~_any_null(df.drop("negative").columns)
    has_null_key, one = _any_null(key_cols), F.lit(1)
    n_keys = F.count_distinct(F.when(~has_null_key, _fingerprint(df.select(*key_cols))))
    n_distinct = F.count_distinct(_fingerprint(df.drop("null_measure", "negative")))
    return df.groupBy(F.lit(table_name).alias("table_name"), "day").agg(
        F.count("*").alias("n_rows"),
        sum_where(has_null_key, one).alias("n_null_key"),
        (sum_where(~has_null_key, one) - n_keys).alias("n_repeated_keys"),
        (F.count("*") - n_distinct).alias("n_repeated_rows"),
        sum_where(F.col("null_measure"), one).alias("n_null_measure"),
        sum_where(F.col("negative"), one).alias("n_negative"),
        sum_where(is_complete, one).alias("n_complete"),
    )


def trace_quality_report(
    invocations: DataFrame, durations: DataFrame, memory: DataFrame
) -> DataFrame:
    """Count null keys, duplicate keys and rows, and invalid measures per table and day."""
    function_key = ("hashapp", "hashfunction")
    return union_tables(
        _quality(
            "daily_invocations", _sparse_with_measure_flags(invocations), function_key
        ),
        _quality("daily_durations", _with_measure_flags(durations), function_key),
        _quality("daily_memory", _with_measure_flags(memory), ["hashapp"]),
    )


def reconcile_call_counts(invocations: DataFrame, durations: DataFrame) -> DataFrame:
    """Compare each function's daily call count with its execution count in `durations`."""
    call_counts = cells(invocations, *FUNCTION_DAY_KEY).select(
        *FUNCTION_DAY_KEY, F.greatest("calls", F.lit(0)).alias("calls")
    )
    run_counts = durations.select(
        *FUNCTION_DAY_KEY, F.coalesce("count", F.lit(0)).alias("runs")
    )
    status = (
        F.when(F.col("calls").isNull(), "no_invocations")
        .when(F.col("runs").isNull(), "no_durations")
        .when(F.col("calls") == F.col("runs"), "equal")
        .otherwise("different")
    )
    return (
        union_tables(call_counts, run_counts)
        .dropna(subset=FUNCTION_DAY_KEY)
        .groupBy(*FUNCTION_DAY_KEY)
        .agg(F.sum("calls").alias("calls"), F.sum("runs").alias("runs"))
        .withColumn("status", status)
    )
