"""Crawl history and scheduling reports built from the crawl message archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    isnotnull,
    lit,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from linkloom.functions.text import fingerprint
from linkloom.functions.urls import host_of, is_web_url, page_id
from linkloom.graph.pagerank import RESET_PROBABILITY
from linkloom.operators.messages import deduplicate_by_seq, get_valid_messages
from linkloom.operators.ordered import SkewAwareWindow, with_ordered_key
from linkloom.operators.skew import latest_per_key
from linkloom.sources.scratch import materialize, save


def content_fingerprint() -> Column:
    """Fingerprint a crawl's content for change detection, independent of its JSON formatting."""
    return fingerprint("title", "document_text", "document_type", "urls")


def page_versions(messages: DataFrame) -> DataFrame:
    """Group consecutive unchanged crawls into page versions with validity ranges (SCD Type 2)."""
    crawls = save(
        deduplicate_by_seq(
            get_valid_messages(messages).select(
                "seq",
                page_id("url").alias("id"),
                "title",
                "arrived_at",
                content_fingerprint().alias("content"),
            )
        )
    )
    window = SkewAwareWindow(crawls.rows, "id", "seq", largest=crawls.count)
    lagged = window.with_preceding(
        crawls.rows, maxima={"previous": struct("seq", "content")}
    )
    flagged = lagged.withColumn(
        "begins", ~col("content").eqNullSafe(col("previous.content"))
    )
    numbered = window.with_preceding(
        flagged, sums={"current": col("begins").cast("bigint")}
    )

    # A crawl that starts a new version also gets a row in the version it closes.
    prior_version = col("current")
    starts_version = col("begins")
    versioned = numbered.withColumn(
        "version_no",
        explode(sequence(prior_version, prior_version + starts_version.cast("bigint"))),
    )
    closes_version = starts_version & (col("version_no") == prior_version)
    return (
        versioned.where(col("version_no") > 0)
        .groupBy("id", "version_no")
        .agg(
            F.min("seq").alias("first_seq"),
            min_by("title", "seq").alias("title"),
            min_by("arrived_at", "seq").alias("valid_from"),
            F.max(when(closes_version, col("arrived_at"))).alias("valid_to"),
            count_if(~closes_version).alias("crawls"),
        )
    )


def link_changes(messages: DataFrame) -> DataFrame:
    """Return the links added or removed between consecutive crawls of each page."""
    crawls = save(
        deduplicate_by_seq(get_valid_messages(messages).select("seq", "url", "urls"))
    )
    recrawls = (
        SkewAwareWindow(crawls.rows, "url", "seq", largest=crawls.count)
        .with_preceding(crawls.rows, maxima={"previous": struct("seq", "urls")})
        .where(isnotnull("previous"))
    )
    changes = create_map(
        *(lit("added"), array_except("urls", "previous.urls")),
        *(lit("removed"), array_except("previous.urls", "urls")),
    )
    return recrawls.select(
        "seq",
        "url",
        col("previous.seq").alias("previous_seq"),
        explode(changes).alias("change", "links"),
    ).select("seq", explode("links").alias("link_url"), "url", "previous_seq", "change")


def frontier(messages: DataFrame, documents: DataFrame) -> DataFrame:
    """Return linked but uncrawled web URLs with their ``referrers`` and ``referrer_rank``."""
    crawls = get_valid_messages(messages).select("seq", "url", "urls")
    latest = materialize(latest_per_key(crawls, ["url"], "seq"))
    known_urls = latest.select("url").unionByName(
        documents.select("url").where(isnotnull("url"))
    )
    return (
        latest.join(
            documents.select("id", "pagerank"), page_id("url") == col("id"), "left"
        )
        .select(
            explode(array_distinct(F.filter("urls", is_web_url))).alias("url"),
            "pagerank",
        )
        .groupBy("url")
        .agg(
            count("*").alias("referrers"),
            F.sum(zeroifnull("pagerank")).alias("referrer_rank"),
        )
        .join(known_urls.distinct(), "url", "left_anti")
    )


def fetch_order(messages: DataFrame, documents: DataFrame) -> DataFrame:
    """Assign each page a ``place`` in its host's fetch queue, ordered by rank times change rate.

    ``change_rate`` uses Laplace smoothing (one extra change and two extra recrawls), so it is 0.5
    for a page that was never recrawled. Ranks are floored at the reset probability.
    """
    hashed = get_valid_messages(messages).select(
        "seq", "url", content_fingerprint().alias("content")
    )
    crawls = save(deduplicate_by_seq(hashed))
    crawl_stats = (
        SkewAwareWindow(crawls.rows, "url", "seq", largest=crawls.count)
        .with_preceding(crawls.rows, maxima={"previous": struct("seq", "content")})
        .groupBy(page_id("url").alias("id"), col("url").alias("crawled_url"))
        .agg(
            count("previous").alias("recrawls"),
            count_if(col("content") != col("previous.content")).alias("changes"),
        )
    )
    pages = (
        documents.join(crawl_stats, "id", "full")
        .fillna({"recrawls": 0, "changes": 0})
        .withColumn("url", coalesce("crawled_url", "url"))
        .withColumn("pagerank", greatest("pagerank", lit(RESET_PROBABILITY)))
        .select(
            "id", host_of("url").alias("host"), "url", "recrawls", "changes", "pagerank"
        )
        .where(isnotnull("host"))
        .withColumn("change_rate", (col("changes") + 1) / (col("recrawls") + 2))
        .withColumn("priority", col("pagerank") * col("change_rate"))
    )
    with_sort_key = materialize(pages).withColumn(
        "order", struct(-col("priority"), "id")
    )
    queue = save(with_ordered_key(with_sort_key, "order").drop("order"))
    host_window = SkewAwareWindow(queue.rows, "host", "key", largest=queue.count)
    numbered = host_window.with_preceding(queue.rows, sums={"place": lit(1)})
    return numbered.withColumn("place", col("place") + 1).drop("key")
