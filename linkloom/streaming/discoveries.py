"""Track the latency between discovering a link and crawling it.

Timestamps are stored as microseconds because Spark's default Parquet timestamps have no statistics
for data skipping.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    explode,
    isnotnull,
    isnull,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from linkloom.functions.times import to_micros
from linkloom.operators.messages import get_valid_messages
from linkloom.operators.skew import skew_join
from linkloom.sources.messages import stream_messages
from linkloom.sources.streams import Source
from linkloom.sources.versioned import BatchId, VersionedTable
from linkloom.streaming.runner import TRIGGER_EVERY_TWO_SECONDS, start

# A crawl more than this long after a link's discovery is not attributed to that discovery.
MAX_CRAWL_DELAY = timedelta(hours=168)


def track_discoveries(
    spark: SparkSession,
    source: Source,
    output: str,
    progress: str,
    trigger: str = TRIGGER_EVERY_TWO_SECONDS,
) -> StreamingQuery:
    """Match each linked URL with the crawl that follows its first mention.

    The state store holds each URL's earliest mention. When a batch mentions or crawls a URL, it is
    joined with the crawls in the batch's time range, extended by ``MAX_CRAWL_DELAY``. Any other
    crawl was already checked when it or the mention arrived, so old crawls need not be read.
    """
    crawls = VersionedTable(spark, f"{output}/crawls", "url string, crawled bigint")
    matches = _matches_table(spark, output)
    max_delay = to_micros(MAX_CRAWL_DELAY)

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        new_crawls = (
            batch_df.where(isnotnull("crawled")).select("url", "crawled").distinct()
        )
        crawls.append(new_crawls.hint("rebalance"), batch)
        min_time, max_time = new_crawls.agg(F.min("crawled"), F.max("crawled")).first()
        candidates = crawls.read().where(
            col("crawled").between(min_time, max_time + max_delay)
        )
        discoveries = batch_df.where(isnotnull("discovered"))
        matched_crawls = skew_join(
            candidates, discoveries.drop("crawled"), "url"
        ).where((col("crawled") - col("discovered")).between(0, max_delay))
        matches.append(
            _get_earliest_matches(discoveries.unionByName(matched_crawls)), batch
        )

    messages = get_valid_messages(stream_messages(spark, source))
    crawl_events = messages.select("url", unix_micros("arrived_at").alias("crawled"))
    first_mentions = (
        _extract_url_mentions(messages)
        .groupBy("url")
        .agg(F.min("mentioned").alias("discovered"))
    )
    combined = crawl_events.unionByName(first_mentions, allowMissingColumns=True)
    return start(combined, process_batch, progress, trigger, "update")


def read_discoveries(spark: SparkSession, output: str) -> DataFrame:
    """Return each linked URL's discovery time, crawl time and the delay between them."""
    wait_seconds = (col("crawled") - col("discovered")) / to_micros(
        timedelta(seconds=1)
    )
    matches = _matches_table(spark, output).read()
    return matches.select(
        "url",
        timestamp_micros("discovered").alias("discovered_at"),
        timestamp_micros("crawled").alias("crawled_at"),
        wait_seconds.alias("wait_seconds"),
    )


def _extract_url_mentions(messages: DataFrame) -> DataFrame:
    """Return one mention per link, plus a null-timestamp mention of each message's own URL.

    The extra mention makes the aggregation re-emit the crawled URL's discovery time.
    """
    links = messages.withColumn("link", explode(array_append("urls", col("url"))))
    mention_time = when(col("link") != col("url"), unix_micros("arrived_at"))
    return links.select(col("link").alias("url"), mention_time.alias("mentioned"))


def _matches_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = "url string, discovered bigint, crawled bigint"
    return VersionedTable(spark, f"{output}/matches", schema, _get_earliest_matches)


def _get_earliest_matches(matches: DataFrame) -> DataFrame:
    """Return each URL's earliest discovery and the earliest crawl matched to that discovery."""
    sort_key = struct("discovered", isnull("crawled"), "crawled")
    return matches.groupBy("url").agg(
        F.min("discovered").alias("discovered"),
        min_by("crawled", sort_key).alias("crawled"),
    )
