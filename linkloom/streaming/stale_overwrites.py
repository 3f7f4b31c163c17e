"""Detect late messages that overwrite a more recent crawl of the same page.

Timestamps are stored as microseconds because Spark's default Parquet timestamps have no statistics
for data skipping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from linkloom.operators.messages import get_valid_messages
from linkloom.operators.ordered import SkewAwareWindow
from linkloom.operators.skew import skew_join
from linkloom.sources.messages import stream_messages
from linkloom.sources.scratch import MaterializedResult, save
from linkloom.sources.streams import Source
from linkloom.sources.versioned import BatchId, VersionedTable
from linkloom.streaming.runner import TRIGGER_EVERY_TWO_SECONDS, start

_CRAWLS_SCHEMA = "seq bigint, url string, sent bigint"

# Maximum number of URLs pushed down as a filter, so the history scan can skip other URLs' data.
_MAX_URLS_IN_FILTER = 1000


def track_stale_overwrites(
    spark: SparkSession,
    source: Source,
    output: str,
    progress: str,
    trigger: str = TRIGGER_EVERY_TWO_SECONDS,
) -> StreamingQuery:
    """Find messages that are sequenced after a more recent crawl of the same page.

    The state store holds each URL's latest message and maximum ``sent_at``, which is enough to
    check in-order messages. A URL's history is read only for a message that is already superseded,
    and only as far back as that message is late. No watermark is needed, so no data is dropped.
    """
    history = VersionedTable(spark, f"{output}/history", _CRAWLS_SCHEMA, _sort_by_url)
    latest_crawls = _latest_crawls_table(spark, output)
    findings = _stale_overwrites_table(spark, output)

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        latest = batch_df.where("summary").drop("summary")
        deliveries = (
            batch_df.where(isnull("summary")).select("seq", "url", "sent").distinct()
        )
        history.append(_sort_by_url(deliveries), batch)
        candidates = latest
        superseded = save(deliveries.join(latest, "seq", "left_anti"))
        if superseded.count:
            crawls = save(_crawls_to_compare(history.read(), superseded))
            url_window = SkewAwareWindow(
                crawls.rows, "url", "seq", largest=crawls.count
            )
            with_fresher = url_window.with_preceding(
                crawls.rows, maxima={"fresher": col("sent")}
            )
            candidates = latest.unionByName(with_fresher)
        latest_crawls.append(latest.select("url", "seq"), batch)
        findings.append(candidates.where(col("fresher") > col("sent")), batch)

    messages = get_valid_messages(stream_messages(spark, source))
    crawl_events = messages.select("seq", "url", unix_micros("sent_at").alias("sent"))
    summaries = crawl_events.groupBy("url").agg(
        F.max("seq").alias("seq"),
        max_by("sent", "seq").alias("sent"),
        F.max("sent").alias("fresher"),
        lit(True).alias("summary"),
    )
    combined = crawl_events.unionByName(summaries, allowMissingColumns=True)
    return start(combined, process_batch, progress, trigger, "update")


def read_stale_overwrites(spark: SparkSession, output: str) -> DataFrame:
    """Return stale messages, flagged ``still_current`` if their page has no later message."""
    latest_crawls = (
        _latest_crawls_table(spark, output)
        .read()
        .select("seq", lit(True).alias("newest"))
    )
    return (
        _stale_overwrites_table(spark, output)
        .read()
        .join(latest_crawls, "seq", "left")
        .select(
            "seq",
            "url",
            timestamp_micros("sent").alias("sent_at"),
            timestamp_micros("fresher").alias("fresher_sent_at"),
            isnotnull("newest").alias("still_current"),
        )
    )


def _crawls_to_compare(history: DataFrame, new_crawls: MaterializedResult) -> DataFrame:
    """Return the history needed to check ``new_crawls``.

    Crawls that precede all the new ones are aggregated into one row per page.
    """
    min_seq, min_sent = new_crawls.rows.agg(F.min("seq"), F.min("sent")).first()
    needs_check = col("seq") >= min_seq
    urls = new_crawls.rows.select("url").distinct()
    recent = history.where(needs_check | (col("sent") > lit(min_sent)))
    if new_crawls.count <= _MAX_URLS_IN_FILTER:
        recent = recent.where(col("url").isin([url for (url,) in urls.collect()]))
    return (
        skew_join(recent, urls, "url", "left_semi")
        .groupBy("url", when(needs_check, col("seq")).alias("judged"))
        .agg(F.max("seq").alias("seq"), F.max("sent").alias("sent"))
        .drop("judged")
    )


def _sort_by_url(crawls: DataFrame) -> DataFrame:
    return crawls.sortWithinPartitions("url")


def _get_max_seq_per_url(crawls: DataFrame) -> DataFrame:
    return crawls.groupBy("url").agg(F.max("seq").alias("seq"))


def _merge_stale_overwrites(findings: DataFrame) -> DataFrame:
    return findings.groupBy("seq", "url", "sent").agg(F.max("fresher").alias("fresher"))


def _latest_crawls_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output}/newest", "url string, seq bigint", _get_max_seq_per_url
    )


def _stale_overwrites_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = f"{_CRAWLS_SCHEMA}, fresher bigint"
    return VersionedTable(spark, f"{output}/stale", schema, _merge_stale_overwrites)
