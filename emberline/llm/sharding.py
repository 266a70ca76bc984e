"""Range-partition a table into ordered shards of near-equal byte size, using sampled splitters.

Sampling is only used to split the key space into many small ranges. Their sizes are then measured
exactly, oversized ranges are resampled and split again, and whole ranges are assigned to shards.
The implementation uses only the DataFrame API.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StringType

from emberline.functions.shapes import prevent_inlining
from emberline.llm.steps import materialise, get_shuffle_partitions, unique_column_name
from emberline.session import checkpoint, collect_bounded
from emberline.sources.files import escape_glob

RANGES_PER_SHARD = 128
SAMPLES_PER_RANGE = 32
RANGE_BYTES, RANGE_ROWS = 1 << 30, 5_000_000

# A key is split only if its rows exceed the size of this many ranges (under a tenth of a shard).
RANGES_PER_KEY = 12

# Caps the splitters and ranges sent to every task. 100 TB of input yields about 200,000 of each.
MAX_SPLITTERS = 2_000_000


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: Column,
    tiebreaker: Column,
    size: Column,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based `shard` and a consecutive `slot` within it, ordered by `key`, `tiebreaker`.

    Both sort columns must be strings or integers. Shards have near-equal sums of `size`, and rows
    with the same key share a shard unless the key is heavily skewed. Rows are shuffled once, into
    tasks of equal byte size regardless of the shard count. The result is independent of the input
    partitioning.

    Null keys and tiebreakers sort first, and a size that is null or below 1 counts as 1. Rows with
    the same key and tiebreaker get adjacent slots in one shard. Rows are never split, so a row
    larger than a shard may leave another shard empty. Existing `shard` and `slot` columns are
    overwritten and all others preserved. Empty input produces an empty result.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    for field in df.select(key, tiebreaker).schema:
        if not isinstance(field.dataType, IntegralType | StringType):
            raise TypeError(f"Cannot shard by {field.dataType.simpleString()} values.")

    point = _sort_position(key, 0, tiebreaker, 0)
    weight = F.greatest(size.cast("long"), F.lit(1))
    points = materialise(df.select(point.alias("point"), weight.alias("size")))
    splitters, ranges = _split_into_ranges(points, n_shards, seed)
    n_tasks = get_shuffle_partitions(df.sparkSession)

    point_col, range_col, assignment_col = (
        unique_column_name(df, name) for name in ("point", "range", "place")
    )
    assignments = _assign_ranges(ranges, n_shards, n_tasks).toDF(
        range_col, assignment_col
    )
    task_col = unique_column_name(df, "task")
    range_window = Window.partitionBy("shard", task_col, range_col).orderBy(point_col)
    # The generator keeps Spark from searching in-memory rows before it has parsed the splitters.
    return (
        df.withColumn(point_col, prevent_inlining(point))
        .withColumn(range_col, _range_index(F.col(point_col), splitters, points))
        .join(F.broadcast(assignments), range_col)
        .withColumns(
            {"shard": F.col(assignment_col).shard, task_col: F.col(assignment_col).task}
        )
        .repartitionById(n_tasks, task_col)
        .withColumn(
            "slot",
            F.col(assignment_col).first_slot + F.row_number().over(range_window) - 1,
        )
        .drop(point_col, range_col, assignment_col, task_col)
    )


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write the output of `assign_shards` to a new directory as Parquet and read it back.

    The data is partitioned as `shard=N`, with rows in slot order.
    """
    sharded.write.partitionBy("shard").parquet(output_dir)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(
        escape_glob(output_dir)
    )


def _sort_position(
    key: Column, key_side: int, tiebreaker: Column, tie_side: int
) -> Column:
    """Build a composite sort key. Sides -1 and 1 sort just before and after a value's rows."""
    sides = F.lit(key_side).alias("key_side"), F.lit(tie_side).alias("tie_side")
    return F.struct(key.alias("key"), sides[0], tiebreaker.alias("tie"), sides[1])


def _range_index(point: Column, splitters: set[str], points: DataFrame) -> Column:
    """Count the splitters that sort before `point`, using binary search."""
    schema = ArrayType(points.schema["point"].dataType)
    sorted_splitters = F.sort_array(
        F.from_json(F.lit(f"[{','.join(sorted(splitters))}]"), schema)
    )
    strides = [1 << bit for bit in reversed(range(len(splitters).bit_length() + 1))]

    def advance(index: Column, stride: Column) -> Column:
        is_before = F.try_element_at(sorted_splitters, index + stride) < point
        return F.when(is_before, index + stride).otherwise(index)

    return F.aggregate(F.lit(strides), F.lit(0), advance)


def _split_into_ranges(
    points: DataFrame, n_shards: int, seed: int
) -> tuple[set[str], DataFrame]:
    """Split oversized ranges until none can be split, and return the JSON splitters and ranges."""
    total_size = points.select(F.sum("size")).first()[0] or 1
    target = min(total_size / (n_shards * RANGES_PER_SHARD), RANGE_BYTES)
    points = points.withColumn("load", F.greatest("size", F.lit(target / RANGE_ROWS)))

    splitters = set()
    for iteration in itertools.count():
        bucketed = points.withColumn(
            "range", _range_index(F.col("point"), splitters, points)
        )
        ranges = checkpoint(
            bucketed.groupBy("range").agg(
                F.sum("size").alias("size"),
                F.sum("load").alias("load"),
                F.count("*").alias("n_rows"),
                F.min("point").key.eqNullSafe(F.max("point").key).alias("has_one_key"),
                (F.min("point") < F.max("point")).alias("can_be_cut"),
            )
        )
        max_load = F.when(F.col("has_one_key"), RANGES_PER_KEY).otherwise(2) * target
        oversized = ranges.where(F.col("can_be_cut") & (F.col("load") > max_load))
        if not oversized.count():
            return splitters, ranges
        to_resample = bucketed.join(
            F.broadcast(oversized.select("range", "has_one_key")), "range"
        )
        new_splitters = _quantile_splitters(
            to_resample, target, F.xxhash64(F.lit([seed, iteration]), "point")
        )
        splitter_rows = collect_bounded(
            new_splitters, MAX_SPLITTERS - len(splitters), "more splitters"
        )
        splitters.update(row.splitter for row in splitter_rows)


def _quantile_splitters(
    points: DataFrame, target: float, sample_hash: Column
) -> DataFrame:
    """Sample rows weighted by load, and split at each multiple of `target` in cumulative weight.

    Splitters are placed on both sides of the boundary row's key, so a hot key gets its own range.
    Within a single-key range, they are placed on both sides of the row instead.
    """
    sample_interval = target / SAMPLES_PER_RANGE
    sample = (
        points.where((sample_hash / 2.0**64 + 0.5) * sample_interval < F.col("load"))
        .groupBy("range", "has_one_key", "point")
        .agg(F.sum(F.greatest("load", F.lit(sample_interval))).alias("weight"))
    )
    cum_weight = F.sum("weight").over(Window.partitionBy("range").orderBy("point"))
    is_quantile = F.floor(cum_weight / target) > F.floor(
        (cum_weight - F.col("weight")) / target
    )
    key = F.col("point.key")
    tiebreaker = F.col("point.tie")
    boundaries = [
        F.when(
            F.col("has_one_key"), _sort_position(key, 0, tiebreaker, side)
        ).otherwise(_sort_position(key, side, tiebreaker, 0))
        for side in (-1, 1)
    ]
    return (
        sample.withColumn("is_quantile", is_quantile)
        .where("is_quantile")
        .select(F.explode(F.array(*map(F.to_json, boundaries))).alias("splitter"))
    )


def _assign_ranges(ranges: DataFrame, n_shards: int, n_tasks: int) -> DataFrame:
    """Assign each range to a shard and task by its midpoint, and compute its first row's slot."""
    running_window = Window.orderBy("range")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def assign_bucket(weight_col: str, n_buckets: int) -> Column:
        midpoint = F.sum(weight_col).over(running_window) - F.col(weight_col) / 2
        return F.floor(midpoint * n_buckets / F.sum(weight_col).over(full_window)).cast(
            "int"
        )

    running_count = F.sum("n_rows").over(Window.partitionBy("shard").orderBy("range"))
    return (
        ranges.withColumns(
            {
                "shard": assign_bucket("size", n_shards),
                "task": assign_bucket("load", n_tasks),
            }
        )
        .withColumn("first_slot", running_count - F.col("n_rows"))
        .select("range", F.struct("shard", "task", "first_slot"))
    )
