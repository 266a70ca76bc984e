"""Spark session setup and helpers for intermediate results that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline.sources import files

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of each column expression adds several JVM round trips.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Minute counts compress about 70 to 1, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    # Smaller batches keep the buffers of a wide scan within the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "1000",
}


def build_session(
    master: str | None = None, extra_conf: dict | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. All jobs also run without it."""
    builder = SparkSession.builder.appName("emberline").config(
        map=DEFAULT_SPARK_CONF | (extra_conf or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if (
        _is_local_mode(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", 2 * spark.sparkContext.defaultParallelism
        )
    return spark


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, inside `spark.checkpoint.dir`, which all executors reach.

    Only a single-machine session may leave that setting out.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not base_dir and not _is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(base_dir or tempfile.mkdtemp(prefix="emberline-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory on shared storage for the lifetime of this application."""
    path = f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, path)
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so it can be reused without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Checkpoint a large DataFrame as Parquet, for dictionary-encoded IDs and column pruning."""
    path = f"{new_folder(df.sparkSession, 'stage')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ValueError if it exceeds `max_rows`."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"Expected at most {max_rows:,} {description}, but found more."
        )
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
):
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_in_parallel[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent Spark jobs concurrently, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
