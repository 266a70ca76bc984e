"""Jobs that ingest delivered CSV files into the trace store."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.file_reports import table_totals
from emberline.session import checkpoint
from emberline.sources import lines as csv_lines
from emberline.sources.deliveries import Deliveries, TraceFile, discover_deliveries
from emberline.sources.store import TraceStore
from emberline.sources.table import Table
from emberline.trace import DURATIONS, FUNCTION_DAY_KEY, FileFamily

log = logging.getLogger(__name__)

# An interrupted job has to reprocess at most this many files.
FILES_PER_COMMIT = 64


def ingest(deliveries: Deliveries, store: TraceStore) -> None:
    """Append all unprocessed files. Files with the same name are appended to the same table."""
    if not deliveries.files:
        log.warning("There are no CSV files to load; nothing was written.")
    for files in batched(_find_new_files(deliveries, store), FILES_PER_COMMIT):
        store.add(deliveries.lines(files), files)
        log.info("Loaded %d files into %s.", len(files), store.table.path)


def reload_days(deliveries: Deliveries, store: TraceStore) -> None:
    """Keep only the latest delivery for each table with new files, regardless of arrival order.

    Other tables are unchanged. Superseded deliveries are recorded without being read.
    """
    for batch in batched(
        reversed(_find_new_files(deliveries, store)), FILES_PER_COMMIT
    ):
        table_names = {file.table_name for file in batch}
        candidate_files = sorted(
            [*batch, *(file for file in store.files if file.table_name in table_names)]
        )
        latest_files = {file.table_name: file for file in candidate_files}.values()
        superseded_files = [
            file for file in candidate_files if file not in latest_files
        ]
        files_to_load = [file for file in batch if file in latest_files]
        store.add(
            deliveries.lines(files_to_load), files_to_load, instead_of=superseded_files
        )
        log.info(
            "Loaded %d files in place of %d.", len(files_to_load), len(superseded_files)
        )


def _find_new_files(deliveries: Deliveries, store: TraceStore) -> list[TraceFile]:
    processed_file_ids = {file.file_id for file in store.files}.union(store.replaced)
    return sorted(
        file for file in deliveries.files if file.file_id not in processed_file_ids
    )


def ingest_folder(
    spark: SparkSession, folder: str, store_path: str, replace: bool = False
) -> DataFrame:
    """Load a folder of CSV files with headers and return the control totals of the stored tables.

    With `replace`, a redelivered day overwrites the stored day instead of being appended to it.
    """
    store = TraceStore(spark, store_path)
    deliveries = discover_deliveries(spark, folder)
    (reload_days if replace and deliveries.files else ingest)(deliveries, store)
    return table_totals(store.rows(), store.files)


def quarantine_lines(deliveries: Deliveries, quarantine_table: Table) -> DataFrame:
    """Validate files without loading them and write the rejected lines to `quarantine_table`."""
    quarantine_table.replace(
        csv_lines.rejected_lines(csv_lines.parse_deliveries(deliveries))
    )
    return quarantine_table.read()


def report_absent_days(family: FileFamily, present_days: Iterable[int]) -> list[int]:
    missing_days = sorted(set(family.days) - set(present_days))
    if missing_days:
        log.warning("Skipping days of %s without data: %s.", family.name, missing_days)
    return missing_days


def _parse_valid_rows(deliveries: Deliveries, files: Sequence[TraceFile]) -> DataFrame:
    parsed_df = csv_lines.parse_lines(deliveries.lines(files), files)
    return csv_lines.with_file_metadata(
        parsed_df.where(F.col("reason").isNull()), files
    )


def read_family(
    deliveries: Deliveries, family: FileFamily, columns: Sequence[str]
) -> DataFrame:
    """Read `day` and `columns`, matched by name, from a family's files without storing them."""
    files = deliveries.of_family(family).files
    report_absent_days(family, (file.day for file in files))
    return _parse_valid_rows(deliveries, files).select(
        "day", *map(csv_lines.named_column, columns)
    )


def upsert_durations(
    deliveries: Deliveries, durations_table: Table, null_key_table: Table
) -> DataFrame:
    """Upsert duration files by day, app and function, keeping the latest record for each key.

    Only days with new files are rewritten. Rows with a null key column are appended to
    `null_key_table`.
    """
    delivered_files = deliveries.of_family(DURATIONS).files
    merged_file_ids = durations_table.notes.get("file_ids", [])
    files = [file for file in delivered_files if file.file_id not in merged_file_ids]
    if durations_table.exists and not files:
        return durations_table.read()

    ordering_cols = ("delivered_at", "file_id", "line_id")
    value_cols = [
        *(name for name in DURATIONS.columns if name not in FUNCTION_DAY_KEY),
        "extras",
    ]
    updates_df = checkpoint(
        _parse_valid_rows(deliveries, files).select(
            *FUNCTION_DAY_KEY, *ordering_cols, *value_cols
        )
    )
    has_key = F.col("hashapp").isNotNull() & F.col("hashfunction").isNotNull()
    new_file_ids = [file.file_id for file in files]

    # The null-key table tracks its own file ids, since the job may fail between the two commits.
    null_key_file_ids = null_key_table.notes.get("file_ids", [])
    null_key_df = updates_df.where(~has_key & ~F.col("file_id").isin(null_key_file_ids))
    null_key_table.append(
        null_key_df, file_ids=sorted({*null_key_file_ids, *new_file_ids})
    )

    affected_days = {file.day for file in files}
    versions_df = updates_df.where(has_key).withColumn("n_versions", F.lit(1))
    if durations_table.exists:
        versions_df = versions_df.unionByName(
            durations_table.read().where(F.col("day").isin(affected_days))
        )
    latest_record = F.max_by(
        F.struct(*ordering_cols, *value_cols), F.struct(*ordering_cols)
    )
    latest_df = (
        versions_df.groupBy(*FUNCTION_DAY_KEY)
        .agg(latest_record.alias("line"), F.sum("n_versions").alias("n"))
        .select(*FUNCTION_DAY_KEY, "line.*", F.col("n").alias("n_versions"))
    )
    durations_table.replace_partitions(
        latest_df, "day", affected_days, file_ids=merged_file_ids + new_file_ids
    )
    return durations_table.read()
