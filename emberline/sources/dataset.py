"""Batch and streaming readers for a directory of input tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.grid import day_of
from emberline.session import collect_bounded
from emberline.sources import files
from emberline.sources.deliveries import LINES_SCHEMA, Deliveries, from_tables
from emberline.sources.store import TraceStore
from emberline.sources.table import Table, read_rows
from emberline.trace import (
    DURATIONS,
    INVOCATIONS,
    MAX_DAYS,
    MEMORY,
    MINUTES_PER_DAY,
    FileFamily,
)


def _day_schema(family: FileFamily, *extra_fields: str) -> str:
    return ", ".join(
        [
            "day int",
            *(f"{name} {dtype}" for name, dtype in family.columns.items()),
            *extra_fields,
        ]
    )


SCHEMAS = {
    "trace_files": "file_id bigint, file_name string, delivered_at timestamp_ntz,"
    " header_line string",
    "trace_lines": LINES_SCHEMA,
    "daily_invocations": _day_schema(
        INVOCATIONS, *(f"minute_{m} bigint" for m in range(1, MINUTES_PER_DAY + 1))
    ),
    "daily_durations": _day_schema(DURATIONS),
    "daily_memory": _day_schema(MEMORY),
    "minute_series": "hashfunction string, invocations bigint, global_minute int, arrival_day int",
    "score_requests": "request_id bigint, received_at timestamp_ntz, hashfunction string,"
    " body string",
    "model_trees": "tree_no bigint, nodes array<struct<feature: string, threshold: double,"
    " gain: double, left_node: int, right_node: int, leaf_value: double>>",
}


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if Table(spark, path).exists:
        raise ValueError(
            f"{path} is a job's table; a stream reads files as they land in a folder."
        )
    pattern = files.escape_glob(path)
    if files.is_file(spark, path):
        # The streaming file source accepts a directory or glob, but not a single file path.
        parent_dir, sep, name = pattern.rpartition("/")
        pattern = f"{parent_dir}{sep}{{{name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables in `SCHEMAS`, each stored as NAME.parquet in `folder`.

    If the directory contains a trace store, such as one written by the end-to-end job, the three
    daily tables are read from the store instead.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @cached_property
    def store(self) -> TraceStore:
        return TraceStore(self.spark, f"{self.folder}/store")

    def read(self, name: str) -> DataFrame:
        return read_rows(self.spark, self.path(name), SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        return read_stream(self.spark, self.path(name), SCHEMAS[name])

    def deliveries(self) -> Deliveries:
        return from_tables(self.read("trace_files"), self.read("trace_lines"))

    def invocations(self) -> DataFrame:
        """Read daily invocations. For wide rows, the minute columns are inferred from the files."""
        if self.store.table.exists:
            return self.store.read(INVOCATIONS)
        return self.spark.read.parquet(self.path("daily_invocations"))

    def durations(self) -> DataFrame:
        return self._day_table(DURATIONS, "daily_durations")

    def memory(self) -> DataFrame:
        return self._day_table(MEMORY, "daily_memory")

    def _day_table(self, family: FileFamily, name: str) -> DataFrame:
        return self.store.read(family) if self.store.table.exists else self.read(name)

    def series(self) -> DataFrame:
        """Read the minute series and normalise its numeric types, which can vary by writer.

        A series without `arrival_day`, such as one built from daily rows, is treated as on time.
        """
        minute = F.col("global_minute").cast("int")
        column_exprs = {
            "invocations": F.col("invocations").cast("bigint"),
            "global_minute": minute,
        }
        df = read_rows(self.spark, self.path("minute_series"))
        if "arrival_day" not in df.columns:
            column_exprs["arrival_day"] = (
                F.col("day") if "day" in df.columns else day_of(minute)
            )
        return df.withColumns(column_exprs)

    def series_stamps(self) -> dict[int, list[str]] | None:
        """Return a fingerprint per day of the series, used to detect rewritten days.

        Return None if the series has `arrival_day`, since it only grows by appending whole batches.
        """
        table = Table(self.spark, self.path("minute_series"))
        df = read_rows(self.spark, table.path)
        if "arrival_day" in df.columns:
            return None
        if table.exists:
            return {
                int(day): fingerprint
                for day, fingerprint in table.stamps("day").items()
            }
        # Externally written data has no table metadata, so detect changes by hashing the rows.
        checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(20)")).cast("string")
        checksums_df = self.series().groupBy("arrival_day").agg(F.array(checksum))
        return dict(collect_bounded(checksums_df, MAX_DAYS, "days"))

    def requests(self) -> DataFrame:
        return self.read("score_requests")
