"""Incrementally maintain each page's referrer count as recrawls add and remove links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    create_map,
    explode,
    lit,
    size,
)
from pyspark.sql.streaming import StreamingQuery

from linkloom.operators.links import cited_pages
from linkloom.operators.messages import to_document_records, get_valid_messages
from linkloom.operators.skew import latest_per_key
from linkloom.sources import files
from linkloom.sources.catalog import BucketSpec
from linkloom.sources.document_store import DocumentStore
from linkloom.sources.schemas import CRAWL_MESSAGES_SCHEMA
from linkloom.sources.scratch import materialize
from linkloom.sources.streams import Source, open_stream
from linkloom.sources.versioned import BatchId, VersionedTable
from linkloom.streaming.runner import TRIGGER_EVERY_TWO_SECONDS, start

_LINK_LISTS_SCHEMA = "id string, seq bigint, cited array<string>"
_COUNTS_SCHEMA = "id string, referrers_before bigint, referrers_now bigint"


def track_referrers(
    spark: SparkSession,
    source: Source,
    store: str,
    output: str,
    progress: str,
    trigger: str = TRIGGER_EVERY_TWO_SECONDS,
) -> StreamingQuery:
    """Maintain referrer counts, bootstrapping them from the document store on the first run.

    Each page's current links are stored in a table bucketed by id. A batch looks up its recrawled
    pages and writes only their new link lists and the resulting count deltas.
    """
    counts = _counts_table(spark, output)
    baseline_batch = BatchId("baseline", 0)
    lists = VersionedTable(
        spark, f"{output}/lists", _LINK_LISTS_SCHEMA, _get_latest_link_lists
    )
    if not counts.current().holds(baseline_batch):
        documents = (
            DocumentStore(spark, store)
            .read()
            .withColumn("seq", lit(None).cast("bigint"))
        )
        buckets = BucketSpec.for_size(spark, "id", files.total_bytes(spark, store))
        lists.replace(
            _extract_link_lists(documents).where(size("cited") > 0),
            batch=baseline_batch,
            buckets=buckets,
        )
        links = lists.scan_base(lists.current()).select(explode("cited").alias("id"))
        increments = links.withColumns(
            {"referrers_before": lit(1), "referrers_now": lit(1)}
        )
        counts.append(_sum_counts(increments), baseline_batch)

    def parse(messages: DataFrame) -> DataFrame:
        return _get_latest_link_lists(
            _extract_link_lists(to_document_records(get_valid_messages(messages)))
        )

    def process_batch(crawled_lists: DataFrame, batch: BatchId) -> None:
        updated_lists = materialize(_get_updated_link_lists(lists, crawled_lists))
        # Commit the link lists last, so that a retry computes the same deltas.
        counts.append(_sum_counts(_compute_count_deltas(updated_lists)), batch)
        lists.append(updated_lists.drop("old"), batch)

    return start(
        open_stream(spark, source, CRAWL_MESSAGES_SCHEMA),
        process_batch,
        progress,
        trigger,
        parse=parse,
    )


def read_referrers(spark: SparkSession, output: str) -> DataFrame:
    """Return ``referrers_before`` and ``referrers_now`` for each ``id`` where either is nonzero."""
    return _counts_table(spark, output).read()


def _extract_link_lists(documents: DataFrame) -> DataFrame:
    return documents.select("id", "seq", cited_pages().alias("cited"))


def _get_latest_link_lists(lists: DataFrame) -> DataFrame:
    """Return the latest link list for each page.

    Stored documents have no ``seq``, so any message supersedes them.
    """
    return latest_per_key(lists, ["id"], "seq")


def _get_updated_link_lists(
    lists: VersionedTable, crawled_lists: DataFrame
) -> DataFrame:
    """Return the crawled lists newer than their page's current list, which is added as ``old``."""
    snapshot = lists.current()
    ids = crawled_lists.select("id")
    base_lists, appended_lists = (
        df.join(ids, "id", "left_semi")
        for df in (
            lists.scan_base(snapshot),
            lists.scan(snapshot, list(snapshot.appended)),
        )
    )
    current = _get_latest_link_lists(base_lists.union(appended_lists)).toDF(
        "id", "old_seq", "old"
    )
    updated = crawled_lists.join(current, "id", "left").where(
        "old_seq IS NULL OR seq > old_seq"
    )
    return updated.select("id", "seq", "cited", coalesce("old", array()).alias("old"))


def _compute_count_deltas(updated_lists: DataFrame) -> DataFrame:
    added = array_except("cited", "old")
    removed = array_except("old", "cited")
    pages_by_delta = create_map(lit(1), added, lit(-1), removed)
    return updated_lists.select(
        explode(pages_by_delta).alias("referrers_now", "pages")
    ).select(
        explode("pages").alias("id"), lit(0).alias("referrers_before"), "referrers_now"
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("id")
        .agg(
            *(F.sum(name).alias(name) for name in ("referrers_before", "referrers_now"))
        )
        .where("referrers_before != 0 OR referrers_now != 0")
    )


def _counts_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/counts", _COUNTS_SCHEMA, _sum_counts)
