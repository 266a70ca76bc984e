"""Join and union helpers for tables that all scale with the input data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.text import quoted
from emberline.session import collect_bounded, create_local_dataframe

# A key is hot if its row count exceeds the per-task target or the mean shuffle partition size.
ROWS_PER_TASK = 200_000
MIN_HOT_KEY_ROWS = 100

MAX_BROADCAST_BYTES = 32 << 20

# Each hot key takes 17 bytes to broadcast. Above this limit, fail rather than leave keys unsalted.
MAX_HOT_KEYS = 1_000_000


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls.

    Aggregating the result by key can replace a join: map-side aggregation avoids skew from hot
    keys, and duplicate keys cannot cause fan-out.
    """
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with a sort-merge hint to prevent broadcasting.

    Spark estimates each side's size from its file sizes and the fraction of columns read. For the
    ID columns of a wide daily table, this is over 100x too low and would broadcast gigabytes.
    """
    return left.join(right.hint("merge"), list(keys), how)


def lookup_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join to `lookup`, broadcasting it if small enough and otherwise using `skew_join`.

    Measuring its size requires an extra scan of `lookup`, so pass a table or a checkpoint.
    """
    (n_bytes,) = lookup.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    if (n_bytes or 0) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup), list(keys), "left")
    return skew_join(df, lookup, keys, "left")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    both_sides: bool = False,
    one_partner: bool = False,
) -> DataFrame:
    """Run an inner or left `shuffle_join`, salting hot keys to spread them across tasks.

    A hot key's rows are distributed across salts, and matching rows are replicated to every salt.
    Skew is detected in `left` or, with `both_sides`, in either side or in the join fan-out.
    Adaptive query execution would miss most of these cases: it relies on input size and does not
    split a join adjacent to an aggregate. Detection adds two scans of the keys, so pass tables or
    checkpoints. With `one_partner`, rows of `right` that share a join key are assumed to be
    identical and are deduplicated.
    """
    if how not in ("inner", "left") or (both_sides and how != "inner"):
        raise ValueError(
            "Only an inner join, or the left side of a left join, can be split."
        )

    def join(
        left_df: DataFrame, right_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        return shuffle_join(
            left_df,
            right_df.dropDuplicates(join_keys) if one_partner else right_df,
            join_keys,
            how,
        )

    hot_keys = _find_hot_keys(left, right if both_sides else None, keys)
    if hot_keys is None:
        return join(left, right, list(keys))

    def add_salt(df: DataFrame, is_skewed_side: Column) -> DataFrame:
        n_salts = F.coalesce("_salts", F.lit(1))
        # Include the input partition ID in the hash so duplicate rows also spread across salts.
        row_salt = F.pmod(
            F.xxhash64(F.spark_partition_id(), *_hashable_columns(df)), n_salts
        )
        salts = F.when(is_skewed_side, F.array(row_salt)).otherwise(
            F.sequence(F.lit(0), n_salts - 1)
        )
        with_skew_info = df.join(
            F.broadcast(hot_keys), _key_hash(keys) == F.col("_key"), "left"
        )
        return with_skew_info.withColumn("_salt", F.explode(salts)).drop(
            *hot_keys.columns
        )

    salted_sides = add_salt(left, F.col("_split_left")), add_salt(
        right, ~F.col("_split_left")
    )
    return join(*salted_sides, [*keys, "_salt"]).drop("_salt")


def _hashable_columns(df: DataFrame) -> list[str]:
    return [quoted(name) for name, dtype in df.dtypes if "map<" not in dtype]


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the join key as a string, since the two sides may use different integer widths."""
    return F.xxhash64(F.struct(*keys).cast("string"))


def _find_hot_keys(
    left: DataFrame, right: DataFrame | None, keys: Sequence[str]
) -> DataFrame | None:
    """Find join keys with too many input or output rows for one task.

    Returns each key's hash, salt count and side to split, or None if there are no hot keys.
    Unmatched keys, such as nulls, are included because their rows still shuffle to a single task.
    """
    hashed_key = _key_hash(keys).alias("_key")
    key_rows = left.select(hashed_key, F.lit(True).alias("_is_left"))
    n_left, n_right = F.count_if("_is_left"), F.lit(1)
    if right is not None:
        key_rows = key_rows.union(right.select(hashed_key, F.lit(False)))
        n_right = F.count("*") - n_left
    n_tasks = (
        F.greatest(n_left, F.lit(1)) / ROWS_PER_TASK * F.greatest(n_right, F.lit(1))
    )
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = F.greatest(
        n_tasks, F.count("*") / max(key_rows.count() / n_partitions, MIN_HOT_KEY_ROWS)
    )
    hot_keys = (
        key_rows.groupBy("_key")
        .agg(F.ceil(n_tasks).alias("_salts"), (n_left >= n_right).alias("_split_left"))
        .where(F.col("_salts") > 1)
    )
    collected_keys = collect_bounded(hot_keys, MAX_HOT_KEYS, "hot keys")
    return (
        create_local_dataframe(left.sparkSession, collected_keys, hot_keys.schema)
        if collected_keys
        else None
    )
