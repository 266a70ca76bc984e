"""Sets of minutes within one day, stored as an array of 24 hourly bitsets.

A set takes 192 bytes regardless of the input row count and is built with plain `bit_or` aggregates,
so a key's distinct active minutes are shuffled as one small row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions import bitsets
from emberline.functions.grid import global_minute
from emberline.trace import HOURS_PER_DAY, MINUTES_PER_HOUR


def collect(minute_col: str) -> Column:
    """Aggregate a minute-of-day column (1 to 1,440) into a minute set."""

    def build_hour_sql(first_minute: int) -> str:
        last_minute = first_minute + MINUTES_PER_HOUR - 1
        bit = f"shiftleft(1L, {minute_col} - {first_minute})"
        return f"bit_or(IF({minute_col} >= {first_minute} AND {minute_col} <= {last_minute}, {bit}, 0L))"

    return F.array(
        *(
            F.expr(build_hour_sql(h * MINUTES_PER_HOUR + 1))
            for h in range(HOURS_PER_DAY)
        )
    )


def union(set_col: str) -> Column:
    """Aggregate a column of minute sets into their union."""
    return F.array(
        *(F.expr(f"bit_or({set_col}[{hour}])") for hour in range(HOURS_PER_DAY))
    )


def size(minute_set: Column) -> Column:
    return F.aggregate(
        minute_set, F.lit(0), lambda total, bits: total + F.bit_count(bits)
    )


def intersection(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a.bitwiseAND(b))


def minutes_after_gaps(
    minute_set: Column, previous_minute: Column, gap_minutes: int
) -> Column:
    """Return the members that are more than `gap_minutes` after the previous member.

    `previous_minute` is the last member from earlier days relative to this day (0 or less), or null.
    """

    def merge_hour(state: Column, bits: Column) -> Column:
        first_minute = F.size(state.kept) * MINUTES_PER_HOUR + 1
        carryover_mask = bitsets.members_below(
            state.last + gap_minutes + 1 - first_minute
        )
        within_gap_mask = bitsets.members_following(bits, gap_minutes).bitwiseOR(
            carryover_mask
        )
        return F.struct(
            F.array_append(
                state.kept, bits.bitwiseAND(F.bitwise_not(within_gap_mask))
            ).alias("kept"),
            F.when(bits != 0, first_minute + bitsets.max_member(bits))
            .otherwise(state.last)
            .alias("last"),
        )

    initial_state = F.struct(
        F.array().cast("array<bigint>").alias("kept"), previous_minute.alias("last")
    )
    return F.aggregate(minute_set, initial_state, merge_hour).kept


def explode_minutes(df: DataFrame, set_col: str) -> DataFrame:
    """Explode `set_col` into one `global_minute` row per member. Requires a `day` column."""
    minute = F.col("hour") * MINUTES_PER_HOUR + F.col("offset") + 1
    return (
        df.select("day", F.posexplode(set_col).alias("hour", "bits"))
        .where(F.col("bits") != 0)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(MINUTES_PER_HOUR - 1)))
        )
        .where(F.bit_get("bits", "offset") == 1)
        .select(global_minute(F.col("day"), minute).alias("global_minute"))
    )
