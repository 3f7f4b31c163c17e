"""Replay corrected payloads of quarantined messages into the document store and link table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from linkloom.figures import Metrics, log_metrics
from linkloom.operators.messages import to_document_records, get_valid_messages
from linkloom.operators.skew import top_per_group
from linkloom.sources.document_store import DocumentStore
from linkloom.sources.link_table import LinkTable
from linkloom.sources.message_ledger import MessageLedger, offered_links
from linkloom.sources.quarantine import Quarantine
from linkloom.sources.schemas import MESSAGE_REPAIRS_SCHEMA
from linkloom.sources.scratch import save, scratch_scope


def replay_repairs(
    spark: SparkSession,
    repairs: str,
    store: str,
    table: str,
    quarantine: str | None = None,
) -> Metrics:
    """Apply the first valid repair attempt for each quarantined message in place of the original.

    Its links are always appended, and its document is upserted unless the page has a newer crawl.
    The message is then released from the quarantine, which defaults to the one used by the store's
    consumers. Replay is idempotent, and an interrupted run is completed by the next run.
    """
    document_store = DocumentStore(spark, store)
    link_table = LinkTable(spark, table)
    link_table.require()
    quarantine_store = (
        Quarantine(spark, quarantine)
        if quarantine
        else Quarantine.of_store(spark, store)
    )
    attempts_df = spark.read.schema(MESSAGE_REPAIRS_SCHEMA).parquet(repairs)

    def apply_pending_repairs() -> int:
        pending_df, batch = quarantine_store.pending_repairs()
        records = save(to_document_records(get_valid_messages(pending_df)))
        if records.count:
            MessageLedger(link_table).append_links(offered_links(records.rows), batch)
            document_store.replace_documents(records.rows, batch)
            quarantine_store.release(records.rows)
        return records.count

    with scratch_scope(spark):
        applied_count = apply_pending_repairs()
        valid_df = get_valid_messages(attempts_df).select("seq", "repair_seq")
        first_valid_df = top_per_group(valid_df, ["seq"], ["repair_seq"], 1).select(
            "repair_seq"
        )
        quarantine_store.accept_repairs(
            attempts_df.distinct().join(first_valid_df, "repair_seq")
        )
        applied_count += apply_pending_repairs()
    unused_count = attempts_df.select("repair_seq").distinct().count() - applied_count
    return log_metrics(
        "replay_repairs",
        applied_attempts=applied_count,
        unused_attempts=max(unused_count, 0),
    )
