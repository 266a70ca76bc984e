"""Helpers for writing streams to tables with exactly-once semantics.

Spark may replay a micro-batch after a restart. Each table records the last batch id in the same
commit as the batch's rows, so replays are detected per table.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emberline.sources.table import Table

WRITES_BEFORE_COMPACTION = 16

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only the keys that each batch changed; full snapshots are saved in the background.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Batch:
    rows: DataFrame
    number: int

    @property
    def note(self) -> dict:
        """Commit metadata to include with every write of this batch."""
        return {"last_batch": self.number}

    def is_new_to(self, table: Table) -> bool:
        return self.number > table.notes.get("last_batch", -1)


def trigger(every: str | None) -> dict:
    """Return trigger options: a `processingTime` interval such as "1 minute", or `availableNow`."""
    return {"processingTime": every} if every else {"availableNow": True}


def start(
    stream_df: DataFrame,
    output: Table,
    write: Callable[[Batch], None],
    mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `write` for each batch not yet committed to `output`.

    `write` must commit to `output` last. The checkpoint is stored inside `output`, so that neither
    can be lost or reused without the other.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(batch_df, batch_id)
        if batch.is_new_to(output):
            write(batch)
        else:
            # A replayed batch must still be computed for Spark's state store to advance.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(mode)
        .option("checkpointLocation", f"{output.path}/_stream")
        .trigger(**trigger(every))
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return writer.start()


def compact_if_needed(table: Table) -> None:
    """Compact fragmented partitions. Intended for tables that every batch reads or updates."""
    table.compact(WRITES_BEFORE_COMPACTION)


def start_upserts(
    stream_df: DataFrame,
    output: Table,
    key: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the updated rows of a streaming aggregation in each batch."""

    def write_batch(batch: Batch) -> None:
        compact_if_needed(output)
        output.upsert(batch.rows, key, **batch.note)

    return start(stream_df, output, write_batch, "update", every)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Start queries with the RocksDB state store, unless the session is configured otherwise.

    There are no watermarks, so state is never evicted and would outgrow the heap.
    """
    with _query_start_lock:
        unset_keys = [
            name for name in _STATE_STORE_CONF if spark.conf.get(name, None) is None
        ]
        for name in unset_keys:
            spark.conf.set(name, _STATE_STORE_CONF[name])
        try:
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)
