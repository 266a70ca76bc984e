"""File utilities that work on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from contextlib import closing
from datetime import datetime, timedelta
from functools import lru_cache
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    name: str
    size: int
    modified_at: datetime


@lru_cache(maxsize=16)
def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat paths as patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to `folder`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def find_last_matching_path(
    spark: SparkSession, folder: str, pattern: str
) -> str | None:
    """Return the last glob match in sort order, or None if nothing matches."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file, or a directory containing Parquet files or partitions."""
    return is_file(spark, path) or bool(
        find_last_matching_path(spark, path, "{*.parquet,*=*}")
    )


def list_files(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List the files in `folder` non-recursively, with modification times in UTC."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        FileEntry(
            status.getPath().getName(),
            status.getLen(),
            datetime(1970, 1, 1) + timedelta(milliseconds=status.getModificationTime()),
        )
        for status in fs.listStatus(hadoop_path)
        if status.isFile()
    )


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of a UTF-8 file, or None if the file is empty."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream_reader = _java_class(spark, "java.io.InputStreamReader")(
        fs.open(hadoop_path), "UTF-8"
    )
    with closing(_java_class(spark, "java.io.BufferedReader")(stream_reader)) as reader:
        line = reader.readLine()
    return line and line.removeprefix("\ufeff")


def publish(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically, so that readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(bytearray(text, "utf-8"))
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job in the meantime.")


def copy(spark: SparkSession, source: str, target: str) -> None:
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_util = _java_class(spark, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, target),
        False,
        hadoop_conf,
    )


def move_paths(spark: SparkSession, folder: str, moves: Mapping[str, str]) -> None:
    """Rename paths within `folder`, skipping any that another process has already moved."""
    fs, base_path = _resolve_hadoop_path(spark, folder)
    for path_pair in moves.items():
        source, target = (base_path.suffix(f"/{name}") for name in path_pair)
        fs.mkdirs(target.getParent())
        try:
            if not fs.rename(source, target):
                raise OSError(f"Cannot move {source} to {target}.")
        except (OSError, Py4JJavaError):
            if fs.exists(source):
                raise


def archive_path(spark: SparkSession, folder: str, name: str, archive: str) -> None:
    """Move `name` to `archive` within `folder`, adding `.old` so no file ends in `.parquet`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    if fs.isDirectory(hadoop_path):
        listing = fs.listFiles(hadoop_path, True)
        for file in [listing.next().getPath() for _ in iter(listing.hasNext, False)]:
            fs.rename(file, file.suffix(".old"))
    move_paths(spark, folder, {name: f"{archive}/{name}.old"})


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Use only on paths created by this process."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. Fail if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise FileExistsError(f"Cannot create {path} as a new folder.")
    fs.deleteOnExit(hadoop_path)
