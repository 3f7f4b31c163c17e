"""Running metrics for the crawl stream, by shard, hour and site.

Each is a streaming aggregation in update mode, so a batch writes only the rows that it changed.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    max_by,
    size,
    struct,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from linkloom.functions.times import floor_time, to_micros, micros_between
from linkloom.operators.messages import decode, is_valid, deduplicate_by_seq
from linkloom.operators.skew import deduplicate_by_key
from linkloom.sources.messages import stream_messages
from linkloom.sources.schemas import CRAWL_MESSAGES_SCHEMA
from linkloom.sources.streams import Source, open_stream
from linkloom.streaming.runner import TRIGGER_EVERY_TWO_SECONDS, ResultTable

LATE_AFTER = timedelta(minutes=10)
VISIT_GAP = timedelta(minutes=30)

_SHARD_PROGRESS = ResultTable(
    "shard string, deliveries bigint, messages bigint, payload_bytes bigint, last_seq bigint, "
    "last_arrived_at timestamp",
    key=["shard"],
)
_HOURLY_HEALTH = ResultTable(
    "hour_start timestamp, messages bigint, invalid bigint, late bigint, pages bigint, "
    "links bigint",
    key=["hour_start"],
)
_BURSTS = ResultTable(
    "routing_key string, window_start timestamp, messages bigint",
    key=["routing_key", "window_start"],
)
_PARTIAL_VISITS = ResultTable(
    "routing_key string, period timestamp, first_sent_at timestamp, last_sent_at timestamp, "
    "messages bigint, payload_bytes bigint",
    key=["routing_key", "period"],
)


def track_shards(
    spark: SparkSession,
    source: Source,
    output: str,
    progress: str,
    trigger: str = TRIGGER_EVERY_TWO_SECONDS,
) -> StreamingQuery:
    """Track each shard's latest sequence number, delivery count and distinct message count."""
    deliveries = open_stream(spark, source, CRAWL_MESSAGES_SCHEMA).select(
        "shard", "seq", "arrived_at", length("payload").alias("bytes")
    )
    # Each delivery adds a row with a null seq, and each deduplicated message adds a full row.
    messages = deduplicate_by_seq(deliveries)
    combined = messages.unionByName(
        deliveries.select("shard"), allowMissingColumns=True
    )
    totals = combined.groupBy("shard").agg(
        count_if(isnull("seq")).alias("deliveries"),
        count("seq").alias("messages"),
        F.sum("bytes").alias("payload_bytes"),
        F.max("seq").alias("last_seq"),
        max_by("arrived_at", "seq").alias("last_arrived_at"),
    )
    return _SHARD_PROGRESS.keep_current(totals, output, progress, trigger)


def read_shards(spark: SparkSession, output: str) -> DataFrame:
    """Return per-shard metrics as of the last completed batch of `track_shards`."""
    return _SHARD_PROGRESS.read(spark, output)


def track_health(
    spark: SparkSession,
    source: Source,
    output: str,
    progress: str,
    trigger: str = TRIGGER_EVERY_TWO_SECONDS,
) -> StreamingQuery:
    """Track counts of messages (total, invalid and late), pages and links per arrival hour."""
    messages = decode(stream_messages(spark, source))
    # Streaming queries do not support distinct counts. Instead, emit one row keyed by message and
    # one keyed by page, so a single deduplication keeps the first row of each message and page.
    message_key = struct("seq", lit(None).cast("string").alias("url"))
    page_key = struct(lit(None).cast("bigint").alias("seq"), "url")
    keyed_rows = messages.select(
        floor_time("arrived_at", timedelta(hours=1)).alias("hour_start"),
        inline(array_compact(array(message_key, when(is_valid(), page_key)))),
        (~is_valid()).alias("invalid"),
        (micros_between("sent_at", "arrived_at") > to_micros(LATE_AFTER)).alias("late"),
        when(is_valid(), size("urls")).alias("links"),
    )
    is_message = isnotnull("seq")
    totals = (
        deduplicate_by_key(keyed_rows, ["hour_start", "seq", "url"])
        .groupBy("hour_start")
        .agg(
            count("seq").alias("messages"),
            count_if(is_message & col("invalid")).alias("invalid"),
            count_if(is_message & col("late")).alias("late"),
            count("url").alias("pages"),
            zeroifnull(F.sum(when(is_message, col("links")))).alias("links"),
        )
    )
    return _HOURLY_HEALTH.keep_current(totals, output, progress, trigger)


def read_health(spark: SparkSession, output: str) -> DataFrame:
    """Return hourly metrics as of the last completed batch of `track_health`."""
    return _HOURLY_HEALTH.read(spark, output)


def track_bursts(
    spark: SparkSession,
    source: Source,
    output: str,
    progress: str,
    min_messages: int = 5,
    trigger: str = TRIGGER_EVERY_TWO_SECONDS,
) -> StreamingQuery:
    """Track 60-second windows (30-second slide) in which a site reaches ``min_messages``."""
    bursts = (
        _stream_fetches(spark, source)
        .groupBy("routing_key", window("sent_at", "60 seconds", "30 seconds"))
        .agg(count("*").alias("messages"))
        .where(col("messages") >= min_messages)
        .select("routing_key", col("window.start").alias("window_start"), "messages")
    )
    return _BURSTS.keep_current(bursts, output, progress, trigger)


def read_bursts(spark: SparkSession, output: str) -> DataFrame:
    """Return the bursts that `track_bursts` has detected so far."""
    return _BURSTS.read(spark, output)


def track_visits(
    spark: SparkSession,
    source: Source,
    output: str,
    progress: str,
    trigger: str = TRIGGER_EVERY_TWO_SECONDS,
) -> StreamingQuery:
    """Track the crawler's visits (sessions) per site; see `read_visits`.

    A session window would send all fetches of the largest site through one task. Fetches in the
    same ``VISIT_GAP`` tumbling window always share a visit, so they are pre-aggregated per window.
    """
    partial_visits = (
        _stream_fetches(spark, source)
        .groupBy("routing_key", floor_time("sent_at", VISIT_GAP).alias("period"))
        .agg(
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            count("*").alias("messages"),
            F.sum("bytes").alias("payload_bytes"),
        )
    )
    return _PARTIAL_VISITS.keep_current(partial_visits, output, progress, trigger)


def read_visits(spark: SparkSession, output: str) -> DataFrame:
    """Return all visits, including open ones. A site has at most 48 periods a day to sessionize."""
    site_window = Window.partitionBy("routing_key").orderBy("period")
    gap = micros_between(lag("last_sent_at").over(site_window), "first_sent_at")
    return (
        _PARTIAL_VISITS.read(spark, output)
        .withColumn("visit", count_if(gap > to_micros(VISIT_GAP)).over(site_window))
        .groupBy("routing_key", "visit")
        .agg(
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            F.sum("messages").alias("messages"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
        .drop("visit")
    )


def _stream_fetches(spark: SparkSession, source: Source) -> DataFrame:
    fetches = open_stream(spark, source, CRAWL_MESSAGES_SCHEMA).where(
        isnotnull("sent_at")
    )
    payload_size = length("payload").alias("bytes")
    return deduplicate_by_seq(
        fetches.select("seq", "routing_key", "sent_at", payload_size)
    )
