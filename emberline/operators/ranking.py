"""Exact ranks, running totals and quantiles that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.numbers import nearest_rank
from emberline.operators.joins import union_tables
from emberline.session import checkpoint

SLICE_COLUMN = "_slice"

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top `k` rows with their `rank`. Each task emits only its local top `k`."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(rank.alias("rank"), "*")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their `rank`.

    Spark applies the limit in every task before the shuffle, so a large group costs no more to
    shuffle than a small one.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def assign_slices(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition rows into ordered slices and store the partition id in `SLICE_COLUMN`."""
    return df.repartitionByRange(*group_cols, *order).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def repartition_by_slice(df: DataFrame) -> DataFrame:
    """Repartition by slice id for a window over `SLICE_COLUMN`.

    Hash partitioning would assign several slices to some tasks and leave many others empty.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(n_partitions, SLICE_COLUMN)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running total `W_so_far` and group total `W_total` for each weight W.

    Each slice is summed in its own task, starting from an offset row that holds the totals of the
    preceding slices. `order` must be unique within a group.
    """
    # Range boundaries are sampled, so checkpoint to give both consumers below the same slices.
    sliced = checkpoint(assign_slices(df, group_cols, order))
    slice_keys = [SLICE_COLUMN, *group_cols]

    cumulative_window = Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(*(F.sum(w).alias(w) for w in weight_cols))
        .select(
            *slice_keys,
            F.lit(True).alias("_opening"),
            *(
                (F.sum(w).over(cumulative_window) - F.col(w)).alias(w)
                for w in weight_cols
            ),
            *(F.sum(w).over(group_window).alias(f"{w}_total") for w in weight_cols),
        )
    )

    slice_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(F.asc_nulls_last("_opening"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {f"{w}_so_far": F.sum(w).over(slice_window) for w in weight_cols}
    group_totals = {
        f"{w}_total": F.max(f"{w}_total").over(slice_window) for w in weight_cols
    }
    return (
        repartition_by_slice(union_tables(sliced, offsets))
        .withColumns(running_totals | group_totals)
        .where(F.col("_opening").isNull())
        .drop(SLICE_COLUMN, "_opening")
    )


def exact_percentile(value_col: str, weight_col: str, percent: int) -> Column:
    """Build an aggregate for the weighted nearest-rank percentile of `value_col`.

    Apply it to the output of `with_running_totals` ordered by `value_col`.
    """
    reaches_rank = F.col(f"{weight_col}_so_far") >= nearest_rank(
        F.col(f"{weight_col}_total"), percent
    )
    return F.min(F.when(reaches_rank, F.col(value_col)))
