"""Shared trace definitions: time constants, the three file families and the nine model features.

Owners have apps and apps have functions. Days and minutes are 1-based, and day D covers the
global minutes (D-1)*1440+1 to D*1440.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

MINUTES_PER_HOUR = 60
HOURS_PER_DAY = 24
MINUTES_PER_DAY = MINUTES_PER_HOUR * HOURS_PER_DAY
TRACE_DAYS = 14
TRACE_MINUTES = TRACE_DAYS * MINUTES_PER_DAY
MEMORY_DAYS = 12

# Lists of days are held in memory; exceeding this limit is an error.
MAX_DAYS = 100_000

FUNCTION_DAY_KEY = ("day", "hashapp", "hashfunction")

# Input features for every model. The order is fixed.
FEATURES = (
    "total_invocations",
    "active_minutes",
    "days_active",
    "max_invocations",
    "recent_invocations",
    "early_invocations",
    "trend_ratio",
    "avg_inv_per_min",
    "activity_density",
)


@dataclass(frozen=True, eq=False)
class FileFamily:
    """A type of daily trace file and the schema of its named columns."""

    name: str
    last_day: int
    columns: dict[str, str]

    @property
    def days(self) -> range:
        return range(1, self.last_day + 1)

    def table_name(self, day: int) -> str:
        return f"{self.name}.anon.d{day:02d}"


# Source file names and schemas, as delivered by the platform.
INVOCATIONS = FileFamily(
    "invocations_per_function_md",
    TRACE_DAYS,
    {
        "hashowner": "string",
        "hashapp": "string",
        "hashfunction": "string",
        "trigger": "string",
    },
)
DURATIONS = FileFamily(
    "function_durations_percentiles",
    TRACE_DAYS,
    {"hashowner": "string", "hashapp": "string", "hashfunction": "string"}
    | {"average": "double", "count": "bigint", "minimum": "double", "maximum": "double"}
    | {f"percentile_average_{p}": "double" for p in (0, 1, 25, 50, 75, 99, 100)},
)
MEMORY = FileFamily(
    "app_memory_percentiles",
    MEMORY_DAYS,
    {"hashowner": "string", "hashapp": "string"}
    | {"samplecount": "bigint", "averageallocatedmb": "double"}
    | {f"averageallocatedmb_pct{p}": "double" for p in (1, 5, 25, 50, 75, 95, 99, 100)},
)

FAMILIES = (INVOCATIONS, DURATIONS, MEMORY)
DECLARED_COLUMNS = INVOCATIONS.columns | DURATIONS.columns | MEMORY.columns
EXPECTED_TABLES = {
    family.table_name(day): (family, day) for family in FAMILIES for day in family.days
}

_MINUTE_COLUMNS = {
    f"{prefix}{minute}": minute
    for prefix in ("", "minute_")
    for minute in range(1, MINUTES_PER_DAY + 1)
}


def parse_table_name(table_name: str) -> tuple[FileFamily, int] | tuple[None, None]:
    """Return a table's (family, day), or (None, None). Accepts days outside the expected range."""
    if day_match := re.search(r"[0-9]{2,6}\Z", table_name):
        for family in FAMILIES:
            if family.table_name(day := int(day_match[0])) == table_name:
                return family, day
    return None, None


def normalise_name(name: str) -> str:
    """Lowercase a header name and replace each space with an underscore, without trimming."""
    return name.lower().replace(" ", "_")


def parse_minute_column(name: str) -> int | None:
    """Return the minute of the day for a column named like `17` or `minute_17`, else None."""
    return _MINUTE_COLUMNS.get(name)


def column_type(name: str) -> str:
    """Return a column's data type based on its name, so numeric-looking IDs remain strings."""
    return (
        "bigint" if parse_minute_column(name) else DECLARED_COLUMNS.get(name, "string")
    )
