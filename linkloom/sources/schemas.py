"""Schemas of the input and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CRAWL_MESSAGES_SCHEMA = (
    "seq bigint, shard string, routing_key string, sent_at timestamp, arrived_at timestamp, "
    "payload binary"
)
DOCUMENTS_SCHEMA = (
    "id string, url string, title string, summary string, document_type string, "
    "document_text string, children array<string>, pagerank double"
)
LINKS_SCHEMA = "father string, child string"
RANK_UPDATES_SCHEMA = "update_seq bigint, run_at timestamp, id string, pagerank double"
MESSAGE_REPAIRS_SCHEMA = "repair_seq bigint, seq bigint, payload binary"
HOST_LABELS_SCHEMA = "host string, is_spam boolean"
START_PAGES_SCHEMA = "url string, topic string"

CONTENT_COLUMNS = (
    "url",
    "title",
    "summary",
    "document_type",
    "document_text",
    "children",
)
DOCUMENT_COLUMNS = ("id", *CONTENT_COLUMNS, "pagerank")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) LIMIT 0"
    )
