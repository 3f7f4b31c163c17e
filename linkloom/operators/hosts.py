"""Host-level joins, filters and aggregations for pages and links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, isnotnull

from linkloom.functions.urls import host_of
from linkloom.operators.links import ENDPOINT_COLUMNS, distinct_links
from linkloom.operators.skew import skew_join, skew_join_endpoints
from linkloom.sources.scratch import save


def get_documents_with_host(documents: DataFrame) -> DataFrame:
    """Add a ``host`` column and drop documents whose URL has no host."""
    return documents.withColumn("host", host_of("url")).where(isnotnull("host"))


def get_pages_by_host_label(
    documents: DataFrame, host_labels: DataFrame, is_spam: bool
) -> DataFrame:
    """Return the ``id`` of each document whose host label matches ``is_spam``."""
    hosts = host_labels.where(col("is_spam") == is_spam).select("host")
    return skew_join(
        get_documents_with_host(documents).select("id", "host"),
        hosts,
        "host",
        "left_semi",
    ).select("id")


def links_with_hosts(
    links: DataFrame, documents: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate links and add ``father_host`` and ``child_host``."""
    unique_links = save(distinct_links(links))
    hosts = get_documents_with_host(documents).select("id", "host")
    return skew_join_endpoints(
        unique_links.rows, ENDPOINT_COLUMNS, hosts, how, largest=unique_links.count
    )


def count_links_between_hosts(links: DataFrame, documents: DataFrame) -> DataFrame:
    """Count distinct ``links`` and ``linking_pages`` per ``(from_host, to_host)`` pair.

    Links within the same host are excluded.
    """
    return (
        links_with_hosts(links, documents)
        .withColumnsRenamed({"father_host": "from_host", "child_host": "to_host"})
        .where(col("from_host") != col("to_host"))
        .groupBy("from_host", "to_host")
        .agg(count("*").alias("links"), count_distinct("father").alias("linking_pages"))
    )
