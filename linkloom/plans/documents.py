"""Batch jobs for archived crawl messages and the document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, isnull, struct, when

from linkloom.figures import Metrics, log_metrics
from linkloom.functions.text import fingerprint
from linkloom.operators.hosts import get_pages_by_host_label
from linkloom.operators.links import ENDPOINT_COLUMNS, extract_links
from linkloom.operators.messages import (
    check,
    to_document_records,
    is_valid,
    deduplicate_by_seq,
    get_valid_messages,
)
from linkloom.operators.skew import skew_join_endpoints, latest_per_key
from linkloom.reports.crawls import fetch_order, page_versions
from linkloom.sources.document_store import DocumentStore
from linkloom.sources.link_table import LinkTable
from linkloom.sources.messages import read_messages
from linkloom.sources.quarantine import Quarantine
from linkloom.sources.schemas import DOCUMENT_COLUMNS, HOST_LABELS_SCHEMA
from linkloom.sources.scratch import materialize, save, scratch_scope, write_measured
from linkloom.sources.versioned import VersionedTable


def create_store(
    spark: SparkSession,
    store: str,
    snapshot: str | None = None,
    time_ordered: bool = False,
) -> Metrics:
    """Create a document store, either empty or from a directory of Parquet documents."""
    document_store = DocumentStore.create(spark, store, snapshot, time_ordered)
    return log_metrics("create_store", documents=document_store.read().count())


def compact_store(spark: SparkSession, store: str) -> Metrics:
    """Compact the writes since the store's last snapshot into a new snapshot to speed up reads."""
    return log_metrics("compact_store", rows=DocumentStore(spark, store).compact())


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """Return the store's current documents."""
    return DocumentStore(spark, store).read()


def validate_messages(spark: SparkSession, messages: str, quarantine: str) -> DataFrame:
    """Quarantine invalid messages and return each message's validation status and delivery count."""
    results = save(
        check(read_messages(spark, messages))
        .groupBy("seq", "status", "bad_field", "payload", "arrived_at")
        .agg(count("*").alias("deliveries"))
    )
    invalid_count = Quarantine(spark, quarantine).add(
        results.rows.where(col("status") != "valid")
    )
    log_metrics("validate_messages", messages=results.count, invalid=invalid_count)
    return results.rows.drop("payload", "arrived_at")


def write_records(spark: SparkSession, messages: str, output: str) -> Metrics:
    """Write one document record per valid message, with its ``seq``, to a new Parquet directory."""
    records_df = to_document_records(
        deduplicate_by_seq(get_valid_messages(read_messages(spark, messages)))
    )
    metrics = write_measured(records_df.select("seq", *DOCUMENT_COLUMNS), output)
    return log_metrics("write_records", records=metrics["count"])


def write_history(spark: SparkSession, messages: str, output: str) -> Metrics:
    """Rebuild the page history table, which retains the versions that the store overwrites."""
    with scratch_scope(spark):
        versions_df = page_versions(read_messages(spark, messages))
        return log_metrics(
            "write_history", versions=VersionedTable(spark, output).replace(versions_df)
        )


def schedule_recrawls(
    spark: SparkSession, messages: str, store: str, output: str
) -> Metrics:
    """Rebuild the recrawl schedule table, which orders each site's pages by fetch priority."""
    with scratch_scope(spark):
        schedule_df = fetch_order(
            read_messages(spark, messages), DocumentStore(spark, store).read()
        )
        return log_metrics(
            "schedule_recrawls",
            pages=VersionedTable(spark, output).replace(schedule_df),
        )


def backfill_store(
    spark: SparkSession, messages: str, store: str, quarantine: str
) -> DataFrame:
    """Upsert archived crawls into the store without resetting ranks.

    Returns the ``action`` for each ``id`` in the archive: inserted, restored (previously a stub),
    unchanged or changed. Pages with a newer crawl in the store are left untouched.
    """
    document_store = DocumentStore(spark, store)
    content_hash = fingerprint(
        "url", "title", "document_type", "document_text", "children"
    )
    stored_state = struct(
        "seq", isnull("url").alias("stub"), content_hash.alias("content")
    )
    existing_df = document_store.read_with_origin().select(
        "id", stored_state.alias("stored")
    )
    checked_df = materialize(check(read_messages(spark, messages)))
    invalid_count = Quarantine(spark, quarantine).add(
        checked_df.where(col("status") != "valid")
    )
    records_df = to_document_records(checked_df.where(is_valid()))
    log_metrics(
        "backfill_store",
        invalid=invalid_count,
        written=document_store.refill_documents(records_df),
    )

    action = (
        when(isnull("stored"), "inserted")
        .when(col("stored.seq") > col("seq"), "untouched")
        .when(col("stored.stub"), "restored")
        .when(col("stored.content") == col("content"), "unchanged")
        .otherwise("changed")
    )
    latest_df = latest_per_key(
        records_df.select("id", "seq", content_hash.alias("content")), ["id"], "seq"
    )
    return latest_df.join(existing_df, "id", "left").select(
        "id", action.alias("action")
    )


def purge_spam(
    spark: SparkSession, host_labels: str, store: str, table: str
) -> Metrics:
    """Delete documents on spam hosts, along with their inbound and outbound links.

    Links are deleted first because the spam ids can only be derived from the documents. If the job
    is interrupted between the two deletes, a rerun can still find them.
    """
    document_store = DocumentStore(spark, store)
    link_table = LinkTable(spark, table)
    labels_df = spark.read.schema(HOST_LABELS_SCHEMA).parquet(host_labels)
    with scratch_scope(spark):
        spam_pages = save(
            get_pages_by_host_label(document_store.read(), labels_df, is_spam=True)
        )
        if spam_pages.count:
            link_table.replace(
                skew_join_endpoints(
                    link_table.read(), ENDPOINT_COLUMNS, spam_pages.rows, "left_anti"
                )
            )
            document_store.delete(spam_pages.rows)
    return log_metrics("purge_spam", deleted_documents=spam_pages.count)


def prune_stubs(spark: SparkSession, store: str, table: str) -> Metrics:
    """Delete orphaned stubs, which are not an endpoint of any link in the table or a child list.

    Ranking jobs insert a stub for every token they rank, even the header of a link file, and
    no other job removes stubs.
    """
    document_store = DocumentStore(spark, store)
    documents_df = document_store.read()
    links_df = LinkTable(spark, table).read().unionByName(extract_links(documents_df))
    linked_ids_df = links_df.select(
        explode(array(*ENDPOINT_COLUMNS)).alias("id")
    ).distinct()
    with scratch_scope(spark):
        orphaned_stubs = save(
            documents_df.where(isnull("url"))
            .select("id")
            .join(linked_ids_df, "id", "anti")
        )
        if orphaned_stubs.count:
            document_store.delete(orphaned_stubs.rows)
    return log_metrics("prune_stubs", deleted_stubs=orphaned_stubs.count)
