"""Readers for CSV deliveries, from a directory or from a pair of header and line tables.

There is about one file per family and day, so the file listing is small enough to keep on the
driver. The lines, which make up the bulk of the data, stay distributed.
"""

from __future__ import annotations

import csv
import hashlib
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.session import collect_bounded, create_local_dataframe, new_folder
from emberline.sources import files
from emberline.trace import (
    FileFamily,
    parse_table_name,
    parse_minute_column,
    normalise_name,
)

MAX_FILES = 5000
LINES_SCHEMA = "line_id bigint, file_id bigint, line_text string"

_SUFFIX = ".csv"


@dataclass(frozen=True, order=True)
class TraceFile:
    """Metadata for a CSV file with a header. Instances sort by delivery time, oldest first."""

    delivered_at: str
    file_id: int
    file_name: str
    header_line: str

    @property
    def table_name(self) -> str:
        return self.file_name.removesuffix(_SUFFIX).lower()

    @property
    def family(self) -> FileFamily | None:
        return parse_table_name(self.table_name)[0]

    @property
    def day(self) -> int | None:
        return parse_table_name(self.table_name)[1]

    @cached_property
    def columns(self) -> list[str]:
        return [normalise_name(name) for name in next(csv.reader([self.header_line]))]

    @cached_property
    def named_positions(self) -> dict[str, int]:
        """Map non-minute columns to positions. `minute_7` counts as non-minute if `7` exists."""
        numeric_minutes = {
            parse_minute_column(name) for name in self.columns if name.isdigit()
        }
        return {
            name: position
            for position, name in enumerate(self.columns)
            if not (minute := parse_minute_column(name))
            or (minute in numeric_minutes and not name.isdigit())
        }


@dataclass(frozen=True)
class Deliveries:
    """Loadable files, plus a reader returning `line_id`, `file_id` and `line_text` for a subset."""

    files: Sequence[TraceFile]
    lines: Callable[[Sequence[TraceFile]], DataFrame]

    def of_family(self, family: FileFamily) -> Deliveries:
        return Deliveries(
            [file for file in self.files if file.family is family], self.lines
        )

    def of_expected_days(self) -> Deliveries:
        expected_files = [
            file for file in self.files if file.family and file.day in file.family.days
        ]
        return Deliveries(expected_files, self.lines)

    def first_of_each_table(self) -> Deliveries:
        return Deliveries(
            [versions[0] for versions in group_files_by_table(self.files).values()],
            self.lines,
        )

    def of_redelivered_tables(self) -> Deliveries:
        redelivered = [
            file
            for versions in group_files_by_table(self.files).values()
            if len(versions) > 1
            for file in versions
        ]
        return Deliveries(redelivered, self.lines)


def group_files_by_table(
    trace_files: Iterable[TraceFile],
) -> dict[str, list[TraceFile]]:
    """Group files by table name, oldest delivery first."""
    files_by_table = {}
    for file in sorted(trace_files):
        files_by_table.setdefault(file.table_name, []).append(file)
    return files_by_table


def _get_loadable_files(file_metadata: Iterable[tuple]) -> list[TraceFile]:
    return sorted(
        TraceFile(
            delivered_at.isoformat(timespec="microseconds"), file_id, name, header
        )
        for delivered_at, file_id, name, header in file_metadata
        if header is not None
    )


def from_tables(trace_files: DataFrame, trace_lines: DataFrame) -> Deliveries:
    """Build deliveries from the header and line tables produced by an upstream collector."""
    csv_files_df = trace_files.where(F.col("file_name").endswith(_SUFFIX)).select(
        "delivered_at", "file_id", "file_name", "header_line"
    )

    def read_lines(selected_files: Sequence[TraceFile]) -> DataFrame:
        file_ids = ", ".join(f"{file.file_id}L" for file in selected_files)
        return trace_lines.where(f"file_id IN ({file_ids or 'NULL'})")

    return Deliveries(
        _get_loadable_files(
            collect_bounded(csv_files_df, MAX_FILES, "delivered files")
        ),
        read_lines,
    )


def discover_deliveries(spark: SparkSession, input_dir: str) -> Deliveries:
    """Discover the `.csv` files in `input_dir`, without recursing into subdirectories.

    A file is identified by its name, size and modification time, which is also used as its
    delivery time. Overwriting a file under the same name therefore creates a new delivery.
    """
    entries = [
        entry
        for entry in files.list_files(spark, input_dir)
        if entry.name.endswith(_SUFFIX)
    ]
    if len(entries) > MAX_FILES:
        raise ValueError(
            f"Expected at most {MAX_FILES:,} delivered files in {input_dir}."
        )
    file_metadata = (
        (
            e.modified_at,
            _file_id(e),
            e.name,
            files.read_first_line(spark, f"{input_dir}/{e.name}"),
        )
        for e in entries
    )
    return Deliveries(
        _get_loadable_files(file_metadata),
        lambda selected_files: _read_lines(spark, input_dir, selected_files),
    )


def _file_id(entry: files.FileEntry) -> int:
    identity = f"{entry.name}/{entry.size}/{entry.modified_at.isoformat()}"
    return int.from_bytes(hashlib.sha256(identity.encode()).digest()[:8]) >> 1


def _ensure_readable_path(spark: SparkSession, input_dir: str, file: TraceFile) -> str:
    """Return a readable path, copying files prefixed with `_` or `.` because Spark skips them."""
    path = f"{input_dir}/{file.file_name}"
    if not file.file_name.startswith(("_", ".")):
        return path
    copy_path = f"{new_folder(spark, 'delivery')}/{file.file_id}{_SUFFIX}"
    files.copy(spark, path, copy_path)
    return copy_path


def _read_lines(
    spark: SparkSession, input_dir: str, selected_files: Sequence[TraceFile]
) -> DataFrame:
    """Read the files' data lines, skipping headers. Large files are read in multiple splits."""
    row_index_sql = "(monotonically_increasing_id() & (shiftleft(1L, 33) - 1))"
    split_offset_sql = (
        "floor(_metadata.file_block_start / _metadata.file_size * shiftleft(1, 29))"
    )

    # Scan each file separately so line IDs increase in file order and only the header gets 0.
    def read_file(file: TraceFile) -> DataFrame:
        return spark.read.text(
            files.escape_glob(_ensure_readable_path(spark, input_dir, file))
        ).selectExpr(
            f"shiftleft({split_offset_sql}, 33) + {row_index_sql} AS line_id",
            f"{file.file_id}L AS file_id",
            "value AS line_text",
        )

    empty_df = create_local_dataframe(spark, [], LINES_SCHEMA)
    return reduce(DataFrame.union, map(read_file, selected_files), empty_df).where(
        "line_id > 0"
    )
