"""Transactional writes to plain Parquet directories, without lost or duplicated rows.

Spark's overwrite mode deletes before it writes, and its append mode cannot tell whether an
interrupted job had finished. Rows are therefore staged, committed through a small version file,
and then moved into place. An interrupted move is completed the next time the table is opened.

    <table>/day=4/00000002-...-part-....parquet    current data, for any Parquet reader
    <table>/_versions/00000002.json                latest commit and job metadata (`notes`)
    <table>/_staging/, <table>/_retired/           staged files and replaced files

Data and metadata, such as the batches merged so far, are committed atomically, which makes jobs
safe to rerun. Replaced files are deleted only by the process that wrote them. Older ones are
archived in `_retired`, under names that readers do not treat as data. A table supports one writer
at a time, and a DataFrame read from it must be consumed before its rows are replaced.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.sources import files

# Identifies this process's writes. A write id starts with its version and ends with this run id.
RUN = uuid.uuid4().hex[:8]

_WRITE_ID_GLOB = "[0-9]" * 8 + "-" + "[0-9a-f]" * 16
_REMOVED = "_removed"

Partition = dict[str, str]


class Table:
    """The latest version of the table at `path`, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._state = self._newest_state()
        if self.exists and files.exists(
            spark, f"{path}/_staging/{self._state['write']}"
        ):
            self._move_into_place()

    @property
    def version(self) -> int:
        return self._state["version"]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> dict:
        return self._state["notes"]

    @property
    def folders(self) -> list[str]:
        """The non-empty partition paths, such as `day=4`. The table root is the empty string."""
        return sorted(self._state["folders"])

    def stamps(self, column: str, **filters: str) -> dict[str, list[str]]:
        """Map each partition column value to version stamps that change whenever its rows do."""
        stamps_by_value = {}
        for folder in self.folders:
            if filters.items() <= (partition := _parse_partition_path(folder)).items():
                stamp = f"{folder}@{self._state['folders'][folder]['write']}"
                stamps_by_value.setdefault(partition[column], []).append(stamp)
        return stamps_by_value

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the table. Filters on partition columns use partition pruning.

        `key_filter` may filter rows by key before upserted rows are deduplicated by version.
        """
        if not self.exists:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return self._read(self.folders, key_filter)

    def append(self, df: DataFrame, partition_by: Sequence[str] = (), **notes) -> None:
        self._commit(df, partition_by, [], (), notes)

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        keep: Callable[[Partition], bool] = lambda partition: False,
        **notes,
    ) -> None:
        """Overwrite the table with `df`, retaining the partitions for which `keep` is true.

        `keep` receives a partition's values as strings, such as {"day": "4"}.
        """
        replaced = [
            folder for folder in self.folders if not keep(_parse_partition_path(folder))
        ]
        self._commit(df, partition_by, replaced, (), notes)

    def replace_partitions(
        self, df: DataFrame, column: str, values: Iterable, **notes
    ) -> None:
        """Overwrite the partitions matching `values` with `df`, even if that empties them."""
        replaced = {str(value) for value in values}
        self.replace(
            df, [column], lambda partition: partition[column] not in replaced, **notes
        )

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
        partition_by: Sequence[str] = (),
        **notes,
    ) -> None:
        """Upsert `df` by `key`, and delete the keys in `removed` that are not also in `df`.

        This is merge-on-read: only changes are written, and `read` returns each key's latest row.
        Other readers see all versions until `compact` runs. Compact periodically, before reading
        the rows to be updated.
        """
        if removed is not None:
            df = df.unionByName(removed.withColumn(_REMOVED, F.lit(True)), True)
        self._commit(df, partition_by, [], key, notes)

    def compact(self, min_writes: int = 2) -> None:
        """Compact the files of each partition that has had at least `min_writes` writes."""
        to_compact = [
            name
            for name, info in self._state["folders"].items()
            if info["n_writes"] >= min_writes
        ]
        if to_compact:
            partition_by = self._state["partition_by"]
            df = self._read(to_compact).hint("rebalance", *partition_by)
            self._commit(df, partition_by, to_compact, self._state["key"], {})

    def require_own_folder(self) -> None:
        is_table = self.exists or self._newest_state()["version"]
        if not is_table and files.has_data(self.spark, self.path):
            raise FileExistsError(
                f"{self.path} holds other data; give the table its own folder."
            )

    def _path_of(self, folder: str) -> str:
        return f"{self.path}/{folder}".rstrip("/")

    def _newest_state(self) -> dict:
        if latest_path := files.find_last_matching_path(
            self.spark, self.path, "_versions/*.json"
        ):
            return json.loads(files.read_first_line(self.spark, latest_path))
        return {"version": 0, "folders": {}, "key": [], "notes": {}}

    def _read(self, folders, key_filter=lambda df: df) -> DataFrame:
        schema = StructType.fromJson(self._state["schema"])
        key = self._state["key"]
        read_schema = StructType([*schema]).add(_REMOVED, "boolean") if key else schema
        paths = [files.escape_glob(self._path_of(folder)) for folder in folders]
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        if key and paths:
            version_window = Window.partitionBy(*key).orderBy(
                F.desc("_version"), _REMOVED
            )
            df = (
                key_filter(
                    df.withColumn("_version", F.substring("_metadata.file_name", 1, 8))
                )
                .withColumn("_version", F.row_number().over(version_window))
                .where(f"_version = 1 AND {_REMOVED} IS NULL")
            )
        else:
            df = key_filter(df)
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _commit(self, df, partition_by, replaced, key, notes) -> None:
        self.require_own_folder()
        previous_state = self._state
        version = self.version + 1
        write_id = f"{version:08d}-{uuid.uuid4().hex[:8]}{RUN}"
        staging_path = f"{self.path}/_staging/{write_id}"
        df.write.partitionBy(*partition_by).parquet(staging_path)

        pattern = "/".join(f"{column}=*" for column in partition_by)
        folders = {
            name: info
            for name, info in previous_state["folders"].items()
            if name not in replaced
        }
        for name in (
            files.glob_paths(self.spark, staging_path, pattern) if pattern else [""]
        ):
            n_writes = folders[name]["n_writes"] if name in folders else 0
            folders[name] = {"write": write_id, "n_writes": n_writes + 1}
        state = {
            "version": version,
            "write": write_id,
            "schema": df.drop(_REMOVED).schema.jsonValue(),
            "partition_by": partition_by,
            "key": key,
            "folders": folders,
            "replaced": replaced,
            "notes": self.notes | notes,
        }
        if self._newest_state()["version"] != self.version:
            raise FileExistsError(
                f"{self.path} was written by another job in the meantime."
            )
        state_json = json.dumps(state)
        files.publish(
            self.spark, f"{self.path}/_versions/{version:08d}.json", state_json
        )
        self._state = json.loads(state_json)
        self._move_into_place()
        if version > 1:
            self._retire(f"_versions/{version - 1:08d}.json", previous_state["write"])

    def _move_into_place(self) -> None:
        """Apply the latest commit to the data files. Safe to rerun after an interruption."""
        spark, write_id = self.spark, self._state["write"]
        for folder in self._state["replaced"]:
            for name in files.glob_paths(
                spark, self._path_of(folder), f"{_WRITE_ID_GLOB}-part-*"
            ):
                if (file_write_id := name[: len(write_id)]) < write_id:
                    self._retire(posixpath.join(folder, name), file_write_id)

        pattern = "/".join(
            [*(f"{column}=*" for column in self._state["partition_by"]), "part-*"]
        )
        moves = {}
        for staged_file in files.glob_paths(
            spark, f"{self.path}/_staging/{write_id}", pattern
        ):
            folder, slash, name = staged_file.rpartition("/")
            moves[f"_staging/{write_id}/{staged_file}"] = (
                f"{folder}{slash}{write_id}-{name}"
            )
        files.move_paths(spark, self.path, moves)

        # Any other staging directories up to this version were orphaned by interrupted jobs.
        attempt_ids = files.glob_paths(spark, f"{self.path}/_staging", _WRITE_ID_GLOB)
        for attempt_id in sorted(attempt_ids, key=write_id.__eq__):
            if int(attempt_id[:8]) <= self.version:
                self._retire(f"_staging/{attempt_id}", attempt_id)

    def _retire(self, name: str, write_id: str) -> None:
        if write_id.endswith(RUN):
            files.remove(self.spark, f"{self.path}/{name}")
        else:
            files.archive_path(self.spark, self.path, name, "_retired")


def _parse_partition_path(folder: str) -> Partition:
    return dict(part.split("=", 1) for part in folder.split("/") if "=" in part)


def read_rows(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read `path` as a `Table` if it is one, otherwise as plain Parquet with the given schema."""
    table = Table(spark, path)
    if table.exists:
        return table.read()
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)
