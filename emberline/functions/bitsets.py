"""Bitsets of up to 64 consecutive days or minutes, stored in one bigint.

Merging bitsets with `bit_or` is a fixed-width aggregate. Unlike a distinct count, it needs no
extra shuffle, works in streaming queries, and can be stored and merged again later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

CAPACITY = 64


def singleton(member: Column) -> Column:
    """Return a bitset containing only `member`. Members `CAPACITY` apart map to the same bit."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), member)


def contains(bitset: Column, member: Column) -> Column:
    return bitset.bitwiseAND(singleton(member)) != 0


def members_below(bound: Column) -> Column:
    """Return a bitmask of the range [0, `bound`), or an empty mask if `bound` is null."""
    upper_mask = F.call_function("shiftleft", F.lit(-1).cast("bigint"), bound)
    return (
        F.when(bound >= CAPACITY, -1)
        .when(bound > 0, F.bitwise_not(upper_mask))
        .otherwise(0)
    )


def members_following(bitset: Column, max_offset: int) -> Column:
    """Return a bitmask of the positions 1 to `max_offset` above any set bit."""
    shifted = (
        F.shiftleft(bitset, offset)
        for offset in range(1, min(max_offset + 1, CAPACITY))
    )
    return reduce(lambda a, b: a.bitwiseOR(b), shifted, F.lit(0))


def max_member(bitset: Column) -> Column:
    """Return the position of the highest set bit. The bitset must not be empty."""
    return F.length(F.bin(bitset)) - 1
