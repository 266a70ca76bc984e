"""Strict number parsing, and arithmetic that handles empty groups."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted number formats in raw input. A plain cast would also accept padding, "NaN" and "1d".
_INTEGER = r"^[+-]?[0-9]++\z"
_DECIMAL = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_bigint(text: Column) -> Column:
    """Parse digits with an optional sign as a bigint. Invalid input or overflow yields null."""
    # Fast path: nearly all minute counts are 0, and an equality check is far cheaper than a regex.
    return F.when(text == "0", 0).when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent. Invalid input yields null."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(value) < math.inf), value)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum `value` over a group's rows that match `condition`, returning 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def nearest_rank(n: Column, percent: int) -> Column:
    """Compute ceil(n * percent / 100) with integers, avoiding rounding errors and overflow."""
    hundreds = F.call_function("div", n, F.lit(100))
    return hundreds * percent + F.call_function(
        "div", n % 100 * percent + 99, F.lit(100)
    )
