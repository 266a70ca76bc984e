"""Incremental sync of a day-partitioned table with its source table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.sources.table import Table

log = logging.getLogger(__name__)

DayVersions = Mapping[int, list[str]]


def find_changed_days(source_versions: DayVersions, output: Table) -> list[int]:
    """Return the days added, removed or rewritten in the source since `output` was last synced."""
    synced_versions = dict(output.notes.get("source_stamps", ()))
    stored_days = map(int, output.stamps("day"))
    return sorted(
        d
        for d in {*source_versions, *synced_versions, *stored_days}
        if d not in synced_versions or source_versions.get(d) != synced_versions[d]
    )


def sync_changed_days(
    source_versions: DayVersions,
    build_partitions: Callable[[Column], DataFrame],
    output: Table,
    **metadata,
) -> DataFrame:
    """Overwrite the `output` partitions listed by `find_changed_days` and return the full table.

    `build_partitions` takes a filter on `day` and returns the rows for those days. `source_versions`
    is committed with the rows, so an interrupted job never skips a day or applies it twice.
    """
    changed_days = find_changed_days(source_versions, output)
    if changed_days or not output.exists:
        changed_df = build_partitions(F.col("day").isin(changed_days)).hint(
            "rebalance", "day"
        )
        output.replace_partitions(
            changed_df,
            "day",
            changed_days,
            source_stamps=list(source_versions.items()),
            **metadata,
        )
        log.info("Made days %s of %s anew.", changed_days, output.path)
    return output.read()
