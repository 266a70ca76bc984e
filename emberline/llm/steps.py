"""Partitioning, materialisation and cleanup helpers shared by the operators."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from emberline.session import stage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and let Spark clean up its upstream shuffle files.

    Otherwise the shuffle files of every step stay on the executors' disks until the job ends.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return stage(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already configures a size."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def release_memory() -> None:
    """Release unused Arrow memory within a task. Reused Python workers would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(
    spark: SparkSession, total_size: int | None, max_size: int
) -> int:
    """Return enough partitions to cap each at `max_size`, and at least the shuffle partition count."""
    return max(get_shuffle_partitions(spark), math.ceil((total_size or 0) / max_size))


def group_round_robin(df: DataFrame, id_col: str) -> GroupedData:
    """Group by a column of consecutive integers, partitioned round-robin to avoid hash skew."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), id_col).groupBy(
        id_col
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing = {name.lower() for name in df.columns}
    while candidate in existing:
        candidate += "_"
    return candidate
