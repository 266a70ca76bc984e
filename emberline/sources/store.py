"""Storage for trace data ingested from delivered files."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.joins import union_tables
from emberline.session import create_local_dataframe
from emberline.sources import lines as csv_lines
from emberline.sources.deliveries import LINES_SCHEMA, TraceFile
from emberline.sources.table import Table
from emberline.trace import FileFamily

_QUARANTINE = "quarantine"
_WAITING = "waiting"
_OTHER = "other"
_PARTITION_COLUMNS = ("family", "day", "file")
_LINE_COLUMNS = ("line_id", "file_id", "line_text")


class TraceStore:
    """Typed rows partitioned by family, day and file, plus a quarantine for rejected lines.

    Both are partitions of one table, so each line is parsed once, and a file's rows, rejected
    lines and ingestion metadata are committed atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = Table(spark, path)

    @property
    def files(self) -> list[TraceFile]:
        return [TraceFile(*fields) for fields in self.table.notes.get("files", ())]

    @property
    def replaced(self) -> dict[int, str]:
        """The table name of each file superseded by a newer delivery, keyed by file id."""
        return dict(self.table.notes.get("replaced", ()))

    @property
    def has_waiting_lines(self) -> bool:
        return _WAITING in self.table.stamps("family")

    def day_stamps(self, family: FileFamily) -> dict[int, list[str]]:
        """Map each stored day of a family to version stamps that change whenever its rows do."""
        return {
            int(day): stamps
            for day, stamps in self.table.stamps("day", family=family.name).items()
        }

    def add(
        self,
        lines_df: DataFrame,
        files: Sequence[TraceFile],
        instead_of: Collection[TraceFile] = (),
    ) -> None:
        """Parse and store lines of `files`, dropping the `instead_of` files in the same commit."""
        dropped_ids = {str(file.file_id) for file in instead_of}
        self.table.replace(
            _parse_with_partition_columns(lines_df, files),
            _PARTITION_COLUMNS,
            keep=lambda partition: partition["file"] not in dropped_ids,
            files=[
                astuple(file) for file in sorted({*self.files, *files} - {*instead_of})
            ],
            replaced=[
                *self.replaced.items(),
                *((f.file_id, f.table_name) for f in instead_of),
            ],
        )

    def add_or_hold(
        self, lines_df: DataFrame, files: Sequence[TraceFile], **notes
    ) -> None:
        """Like `add`, but buffer lines from unknown files until their file appears in `files`."""
        lines_df = lines_df.select(*_LINE_COLUMNS)
        should_retry = self.has_waiting_lines and not {*files} <= {*self.files}
        if should_retry:
            pending_df = self.table.read().where(F.col("family") == _WAITING)
            lines_df = lines_df.union(pending_df.select(*_LINE_COLUMNS))
        files = sorted({file.file_id: file for file in (*self.files, *files)}.values())
        unmatched_df = lines_df.where(
            ~F.col("file_id").isin([file.file_id for file in files])
        )
        self.table.replace(
            union_tables(
                _parse_with_partition_columns(lines_df, files),
                unmatched_df.withColumn("family", F.lit(_WAITING)),
            ),
            _PARTITION_COLUMNS,
            keep=lambda partition: not (
                should_retry and partition["family"] == _WAITING
            ),
            files=[astuple(file) for file in files],
            **notes,
        )

    def rows(self) -> DataFrame:
        """Return all loaded and rejected rows, as produced by `parse_lines`."""
        if self.table.exists:
            return self.table.read().where(F.col("family") != _WAITING)
        return _parse_with_partition_columns(
            create_local_dataframe(self.spark, [], LINES_SCHEMA), []
        )

    def read(self, family: FileFamily, day: int | None = None) -> DataFrame:
        """Read a family's rows for one day or all days, including its files' extra columns."""
        df = self.rows().where(F.col("family") == family.name)
        if day is not None:
            df = df.where(F.col("day") == day)
        return df.select("day", *csv_lines.family_columns(family, self.files))

    def read_table(self, table_name: str) -> DataFrame:
        """Read the files for `table_name` in their source layout, even if they have no family."""
        table_files = [file for file in self.files if file.table_name == table_name]
        if not table_files:
            raise KeyError(f"No table {table_name!r} is stored at {self.table.path}.")
        df = self.rows().where(
            F.col("file").isin([file.file_id for file in table_files])
        )
        return csv_lines.to_source_layout(df, table_files)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines of every file ever loaded, with their raw text and reason."""
        return csv_lines.rejected_lines(
            self.rows().where(F.col("family") == _QUARANTINE)
        )


def _parse_with_partition_columns(
    lines_df: DataFrame, files: Sequence[TraceFile]
) -> DataFrame:
    parsed_df = csv_lines.with_file_metadata(
        csv_lines.parse_lines(lines_df, files), files
    )
    is_valid = F.col("reason").isNull()
    partition_columns = {
        "family": F.when(is_valid, F.coalesce("family", F.lit(_OTHER))).otherwise(
            _QUARANTINE
        ),
        "day": F.when(is_valid, F.col("day")),
        "file": F.when(is_valid, F.col("file_id")),
    }
    return parsed_df.withColumns(partition_columns).drop("delivered_at")
