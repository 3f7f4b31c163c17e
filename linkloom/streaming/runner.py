"""Shared helpers for starting streaming queries and maintaining their result tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from linkloom.operators.skew import latest_per_key
from linkloom.session import is_local, bind_to_session
from linkloom.sources import files
from linkloom.sources.messages import repartition_batch
from linkloom.sources.scratch import scratch_scope
from linkloom.sources.versioned import BatchId, VersionedTable

# A ``trigger`` is either a micro-batch interval or available-now, which stops once caught up.
TRIGGER_EVERY_TWO_SECONDS = "2 seconds"
TRIGGER_AVAILABLE_NOW = "until caught up"

# Late messages are never dropped, so there are no watermarks and state is unbounded. RocksDB keeps
# it on disk, and with changelog checkpointing a micro-batch saves only what it changed.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# The state partition count is fixed on the first run, when a cluster may still be scaling up.
MIN_CLUSTER_PARTITIONS = 200

_stream_start_lock = threading.Lock()


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, BatchId], object],
    checkpoint_path: str,
    trigger: str,
    output_mode: str = "append",
    parse: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on every non-empty micro-batch, resuming from ``checkpoint_path``.

    After a crash the last batch is replayed with the same `BatchId`, which lets writers skip it.
    The batch is computed once and cached, so ``process_batch`` may read it repeatedly or not at
    all. Put expensive per-row work in ``parse``, which gets the batch repartitioned over all cores.
    """
    spark = stream_df.sparkSession

    def on_batch(batch_df: DataFrame, number: int) -> None:
        batch_df = bind_to_session(batch_df, spark)
        batch_df = (parse(repartition_batch(batch_df)) if parse else batch_df).persist()
        try:
            if batch_df.count():
                with scratch_scope(spark):
                    process_batch(
                        batch_df, BatchId(stream_id(spark, checkpoint_path), number)
                    )
        finally:
            batch_df.unpersist()

    trigger_args = (
        {"availableNow": True}
        if trigger == TRIGGER_AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    writer = stream_df.writeStream.outputMode(output_mode).trigger(**trigger_args)
    with _apply_state_defaults(spark):
        return (
            writer.foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )


def stream_id(spark: SparkSession, checkpoint_path: str) -> str:
    """Return the query ID stored in the checkpoint, which is stable across restarts."""
    return files.read_json(spark, f"{checkpoint_path}/metadata")["id"]


@dataclass(frozen=True)
class ResultTable:
    """Schema and key of a table where batches append changes and reads take the latest per key."""

    schema: str
    key: Sequence[str]

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Return the results as of the last completed batch."""
        return self._table(spark, path).read().drop("written")

    def upsert(self, updates: DataFrame, path: str, batch: BatchId) -> None:
        """Upsert rows by key, writing only the given rows."""
        table = self._table(updates.sparkSession, path)
        version = lit(table.current().number).cast("bigint")
        table.append(updates.withColumn("written", version).hint("rebalance"), batch)

    def keep_current(
        self, aggregated_df: DataFrame, path: str, checkpoint_path: str, trigger: str
    ) -> StreamingQuery:
        """Start a streaming aggregation that maintains the table."""

        def upsert(updates: DataFrame, batch: BatchId) -> None:
            self.upsert(updates, path, batch)

        return start(aggregated_df, upsert, checkpoint_path, trigger, "update")

    def _table(self, spark: SparkSession, path: str) -> VersionedTable:
        return VersionedTable(
            spark,
            path,
            f"{self.schema}, written bigint",
            merge=lambda df: latest_per_key(df, self.key, "written"),
        )


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults to unset config keys while a starting query copies them."""
    cores = spark.sparkContext.defaultParallelism
    num_partitions = cores if is_local(spark) else max(cores, MIN_CLUSTER_PARTITIONS)
    defaults = _STATE_DEFAULTS | {"spark.sql.shuffle.partitions": str(num_partitions)}
    with _stream_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
