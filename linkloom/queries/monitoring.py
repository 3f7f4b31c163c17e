"""Monitoring streams run over all available input, and low-cost approximate aggregations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkloom.graph.link_graph import LinkGraph
from linkloom.graph.reach import supporter_counts
from linkloom.queries.dataset import Dataset
from linkloom.queries.sql_parts import (
    CRAWLS_CTE,
    INGESTED_CTE,
    distinct_links_sql,
    child_links_sql,
)
from linkloom.reports import estimates
from linkloom.sources.streams import Source
from linkloom.streaming import (
    discoveries,
    monitors,
    referrers,
    rerank,
    stale_overwrites,
)
from linkloom.streaming.runner import TRIGGER_AVAILABLE_NOW

_FETCHES = "(SELECT DISTINCT * FROM crawl_messages WHERE sent_at NOT NULL)"


def shard_progress_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Union the shard streams and report each shard's position and redeliveries."""
    data = Dataset(spark, folder)
    output_path = _run_stream_to_completion(
        data, monitors.track_shards, data.shard_folders()
    )
    return monitors.read_shards(spark, output_path)


SHARD_PROGRESS_SQL = """
SELECT shard, sum(copies)::bigint AS deliveries, count(*) AS messages,
    sum(octet_length(payload))::bigint AS payload_bytes, max(seq) AS last_seq,
    max_by(arrived_at, seq) AS last_arrived_at
FROM (SELECT *, count(*) AS copies FROM crawl_messages GROUP BY ALL) GROUP BY shard"""


def ingest_health_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly ingestion metrics: volume, invalid and late messages, pages and links."""
    return monitors.read_health(
        spark, _run_stream_to_completion(Dataset(spark, folder), monitors.track_health)
    )


HOURLY_HEALTH_SQL = f"""WITH {CRAWLS_CTE}
SELECT to_timestamp(floor(epoch(v.arrived_at) / 3600) * 3600) AS hour_start, count(*) AS messages,
    count(*) - count(url) AS invalid,
    count(*) FILTER (epoch_us(v.arrived_at) - epoch_us(v.sent_at) > 600e6) AS late,
    count(DISTINCT url) AS pages, coalesce(sum(len(urls)), 0)::bigint AS links
FROM verdicts v LEFT JOIN crawls USING (seq) GROUP BY hour_start"""


def host_bursts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the one-minute sliding windows with at least five fetches from the same host."""
    return monitors.read_bursts(
        spark, _run_stream_to_completion(Dataset(spark, folder), monitors.track_bursts)
    )


BURSTS_SQL = f"""
SELECT routing_key, to_timestamp((floor(epoch(sent_at) / 30) - back) * 30) AS window_start,
    count(*) AS messages
FROM (SELECT *, unnest([0, 1]) AS back FROM {_FETCHES}) GROUP BY ALL HAVING messages >= 5"""


def crawl_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each host's fetches, ending a session after a gap of over 30 minutes."""
    return monitors.read_visits(
        spark, _run_stream_to_completion(Dataset(spark, folder), monitors.track_visits)
    )


VISITS_SQL = f"""
WITH paused AS (
    SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER site > 1800e6 AS begins
    FROM {_FETCHES} WINDOW site AS (PARTITION BY routing_key ORDER BY sent_at)
)
SELECT routing_key, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
    count(*) AS messages, sum(octet_length(payload))::bigint AS payload_bytes
FROM (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY routing_key ORDER BY sent_at) AS visit
    FROM paused
) GROUP BY routing_key, visit"""


def discovery_to_crawl_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each newly discovered URL with its first crawl in the following week, if any."""
    output_path = _run_stream_to_completion(
        Dataset(spark, folder), discoveries.track_discoveries
    )
    return discoveries.read_discoveries(spark, output_path)


DISCOVERIES_SQL = f"""WITH {CRAWLS_CTE}
SELECT link AS url, discovered_at, min(arrived_at) AS crawled_at,
    (epoch_us(crawled_at) - epoch_us(discovered_at)) / 1e6 AS wait_seconds
FROM (
    SELECT link, min(arrived_at) AS discovered_at
    FROM (SELECT url, arrived_at, unnest(urls) AS link FROM crawls) WHERE link <> url GROUP BY link
) LEFT JOIN crawls
    ON url = link AND epoch_us(arrived_at) - epoch_us(discovered_at) BETWEEN 0 AND 168 * 3600e6
GROUP BY link, discovered_at"""


def stale_overwrites_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return late-arriving messages that overwrote a newer crawl of the same page."""
    output_path = _run_stream_to_completion(
        Dataset(spark, folder), stale_overwrites.track_stale_overwrites
    )
    return stale_overwrites.read_stale_overwrites(spark, output_path)


STALE_OVERWRITES_SQL = f"""WITH {CRAWLS_CTE}
SELECT seq, url, sent_at, max(sent_at) OVER (PARTITION BY url ORDER BY seq) AS fresher_sent_at,
    seq = max(seq) OVER (PARTITION BY url) AS still_current
FROM crawls QUALIFY fresher_sent_at > sent_at"""


def inlink_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's referrer count before and after recrawls add and remove links."""
    data = Dataset(spark, folder)
    output_path = _run_stream_to_completion(
        data, referrers.track_referrers, store=data.given_store()
    )
    return referrers.read_referrers(spark, output_path)


REFERRER_COUNTS_SQL = f"""WITH {INGESTED_CTE}
SELECT child AS id, count(*) FILTER (old) AS referrers_before,
    count(*) FILTER (NOT old) AS referrers_now
FROM (
    SELECT *, true AS old FROM {distinct_links_sql(child_links_sql("document_store"))}
    UNION ALL SELECT *, false FROM {distinct_links_sql(child_links_sql("ingested"))}
) WHERE father <> child GROUP BY child"""


def rerank_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Rank pages from a link stream and return the last published ranks, accurate to within 2%."""
    data = Dataset(spark, folder)
    return rerank.read_ranks(
        spark,
        _run_stream_to_completion(data, rerank.track_ranks, data.path("relationships")),
    )


def approx_link_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct links and pages in the link table."""
    return estimates.link_table_sizes(Dataset(spark, folder).read("relationships"))


def approx_most_linked(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: targets that account for at least 0.1% of the link table's rows."""
    return estimates.dominant_targets(Dataset(spark, folder).read("relationships"))


def approx_rank_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate rank quantiles per media type, for setting search score thresholds."""
    return estimates.rank_quantiles(Dataset(spark, folder).read("document_store"))


def approx_daily_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative counts of distinct URLs seen by the crawler."""
    return estimates.urls_seen(Dataset(spark, folder).read("crawl_messages"))


def approx_supporters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many pages can reach each page within two and three hops."""
    return supporter_counts(
        LinkGraph.from_links(Dataset(spark, folder).read("relationships"))
    )


def _run_stream_to_completion(
    data: Dataset,
    start_query: Callable[..., StreamingQuery],
    source: Source | None = None,
    **options: str,
) -> str:
    """Stream all available input (crawl messages by default) and return the output path."""
    output_path = data.new_location("results")
    start_query(
        data.spark,
        source or data.path("crawl_messages"),
        output=output_path,
        progress=data.new_location("progress"),
        trigger=TRIGGER_AVAILABLE_NOW,
        **options,
    ).awaitTermination()
    return output_path
