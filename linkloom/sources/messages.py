"""Read crawl messages with enough partitions to parse their payloads on all cores.

Parsing a message is far more expensive than shuffling it, and a Parquet row group is always read by
a single task. Input that may have fewer row groups than cores is therefore repartitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.sources import files
from linkloom.sources.schemas import CRAWL_MESSAGES_SCHEMA
from linkloom.sources.streams import Source, open_stream

ROW_GROUP_BYTES = 128 * 2**20


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet archive, repartitioning it only if it is too small to use every core."""
    messages = spark.read.schema(CRAWL_MESSAGES_SCHEMA).parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    is_large = files.total_bytes(spark, path) >= parallelism * ROW_GROUP_BYTES
    return messages if is_large else messages.repartition(parallelism)


def stream_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Open a message stream. Always repartition, as it is parsed before batch sizes are known."""
    parallelism = spark.sparkContext.defaultParallelism
    return open_stream(spark, source, CRAWL_MESSAGES_SCHEMA).repartition(parallelism)


def repartition_batch(batch_df: DataFrame) -> DataFrame:
    """Repartition a micro-batch unless it already has more partitions than cores.

    Spark creates that many partitions only for large batches, which need no shuffle.
    """
    parallelism = batch_df.sparkSession.sparkContext.defaultParallelism
    return (
        batch_df
        if batch_df.rdd.getNumPartitions() > parallelism
        else batch_df.repartition(parallelism)
    )
