"""Group rows by function without repeating the function id in every shuffled row.

An id is several times larger than the rest of a series row. To reduce shuffle size, each task packs
a function's rows into arrays, one bounded batch at a time, and only the packed rows are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.trace import MINUTES_PER_DAY

# Series data compresses so well that Spark's size-based partitioning gives tasks too many rows.
TASK_ROWS = 1_000_000
MIN_TASK_ROWS = 50_000
BATCH_ROWS = 400_000

_FUNCTION_ID_COLUMN = "hashfunction"


def aggregate_by_function(
    df: DataFrame,
    time_cols: Sequence[str],
    aggregations: Mapping[str, str],
    per: Sequence[str] = (),
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Group by function, `per` and `time_cols`, applying each "sum" or "max" in `aggregations`.

    The result is partitioned by function and `per`, so downstream aggregations and windows on those
    keys need no shuffle. The input is counted first to target about `task_rows` rows per partition.
    """
    keys = [*per, _FUNCTION_ID_COLUMN]
    counts = df.select(
        *keys, *time_cols, *(F.col(name).cast("bigint") for name in aggregations)
    )
    packed = _pack(counts, keys, aggregations).repartition(
        _n_tasks(df, task_rows), *keys
    )
    agg_exprs = (
        F.call_function(func, F.col(name)).alias(name)
        for name, func in aggregations.items()
    )
    return _unpack(packed, keys).groupBy(*keys, *time_cols).agg(*agg_exprs)


def cluster_by_function(df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Cluster rows by function and `per`, salting large groups to avoid skew."""
    keys = [*per, _FUNCTION_ID_COLUMN]
    packed = _pack(df, keys, {})
    array_cols = packed.columns[len(keys) :]
    salt = F.when(F.size(array_cols[0]) > MINUTES_PER_DAY, F.xxhash64(*array_cols))
    repartitioned = packed.repartition(_n_tasks(df, TASK_ROWS), *keys, salt)
    return _unpack(repartitioned, keys).select(df.columns)


def sort_for_storage(df: DataFrame, day: str, minute: str) -> DataFrame:
    """Sort rows for a table partitioned by `day`, so Parquet can run-length encode function ids."""
    return df.sortWithinPartitions(day, _FUNCTION_ID_COLUMN, minute)


def _n_tasks(df: DataFrame, task_rows: int) -> int:
    n_rows = df.count()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(n_rows / task_rows), min(n_rows // MIN_TASK_ROWS + 1, n_cores))


def _pack(df: DataFrame, keys: list[str], aggregations: Mapping[str, str]) -> DataFrame:
    """Pack each batch into one row per key, collecting each non-key column into an array."""
    dtypes = dict(df.dtypes)
    value_cols = [name for name in df.columns if name not in keys]
    group_cols = [name for name in value_cols if name not in aggregations]
    batch_rows = BATCH_ROWS

    def pack_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        ids = table[_FUNCTION_ID_COLUMN].combine_chunks().dictionary_encode()
        table = table.drop_columns(_FUNCTION_ID_COLUMN).append_column(
            _FUNCTION_ID_COLUMN, ids.indices
        )
        if aggregations:
            table = table.group_by([*keys, *group_cols], use_threads=False).aggregate(
                [*aggregations.items()]
            )
            table = table.rename_columns(
                {f"{name}_{func}": name for name, func in aggregations.items()}
            )
        table = table.group_by(keys, use_threads=False).aggregate(
            [(n, "list") for n in value_cols]
        )
        table = table.drop_columns(_FUNCTION_ID_COLUMN).append_column(
            _FUNCTION_ID_COLUMN, ids.dictionary.take(table[_FUNCTION_ID_COLUMN])
        )
        table = table.rename_columns({f"{name}_list": name for name in value_cols})
        return table.select([*keys, *value_cols]).combine_chunks().to_batches()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered_rows += len(batch)
            if n_buffered_rows >= batch_rows:
                yield from pack_batches(buffer)
                buffer, n_buffered_rows = [], 0
        if n_buffered_rows:
            yield from pack_batches(buffer)

    fields = [
        *(f"{n} {dtypes[n]}" for n in keys),
        *(f"{n} array<{dtypes[n]}>" for n in value_cols),
    ]
    return df.mapInArrow(pack_partition, ", ".join(fields))


def _unpack(packed: DataFrame, keys: list[str]) -> DataFrame:
    first_col, *other_cols = packed.columns[len(keys) :]
    if len(keys) > 1:
        # Presorting the packed rows makes a downstream sort of the exploded rows cheaper.
        packed = packed.sortWithinPartitions(*keys)
    exploded = packed.select(
        *keys, *other_cols, F.posexplode(first_col).alias("_place", first_col)
    )
    return exploded.select(
        *keys, first_col, *(F.col(n)[F.col("_place")].alias(n) for n in other_cols)
    )
