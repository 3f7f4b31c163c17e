"""Streaming and batch ingestion of crawl messages into the document store."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, xxhash64, zeroifnull

from linkloom.operators.links import (
    ENDPOINT_COLUMNS,
    count_copies,
    compute_page_degrees,
)
from linkloom.operators.skew import HotKeys, skew_join
from linkloom.plans import documents, index_export, repairs
from linkloom.queries.dataset import Dataset
from linkloom.queries.sql_parts import CRAWLS_CTE, INGESTED_CTE, child_links_sql
from linkloom.reports import crawls
from linkloom.sources.document_store import DocumentStore
from linkloom.sources.quarantine import Quarantine
from linkloom.sources.versioned import read_result
from linkloom.streaming.ingest import ingest, merge_crawls_and_ranks, waive_rejected
from linkloom.streaming.runner import TRIGGER_AVAILABLE_NOW


def ingest_documents_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each page's latest valid crawl from the stream and return the document store."""
    data = Dataset(spark, folder)
    store = data.working_store()
    _run_ingest_stream(data, store.path, data.new_location("progress"))
    return store.read()


INGESTED_STORE_SQL = f"WITH {INGESTED_CTE} FROM ingested"


def ingest_documents_and_links_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream crawls into the store and the link table, and return the row count per link."""
    data = Dataset(spark, folder)
    store = data.working_store()
    table = data.working_link_table(appendable=True)
    _run_ingest_stream(
        data, store.path, data.new_location("progress"), table=table.name
    )
    links_df = table.read()
    stored_df = store.read().select(
        col("id").alias("father"), lit(True).alias("stored")
    )
    hot_keys = HotKeys.find(links_df, "father")
    return skew_join(
        count_copies(links_df), stored_df, "father", "left", hot_keys
    ).select(*ENDPOINT_COLUMNS, "copies", isnotnull("stored").alias("father_stored"))


APPENDED_LINK_TABLE_SQL = f"""WITH {INGESTED_CTE}
SELECT father, child, count(*) AS copies,
    coalesce(father IN (SELECT id FROM ingested), false) AS father_stored
FROM (FROM relationships UNION ALL FROM {child_links_sql("crawls")}) GROUP BY father, child"""


def ingest_from_start_position(
    spark: SparkSession, folder: str, start_at: str = "2024-03-15T00:00:00Z"
) -> DataFrame:
    """Populate and return a new store, skipping messages that arrived before ``start_at``."""
    data = Dataset(spark, folder)
    store_path = data.new_location("store")
    _run_ingest_stream(
        data, store_path, data.new_location("progress"), start_at=start_at
    )
    return (
        DocumentStore(spark, store_path)
        .read_with_origin()
        .select("id", "url", "title", "seq")
    )


STORE_WITHOUT_BACKLOG_SQL = f"""WITH {CRAWLS_CTE}
SELECT id, url, title, seq FROM crawls WHERE arrived_at >= '2024-03-15 00:00:00+00'::timestamptz
QUALIFY seq = max(seq) OVER (PARTITION BY id)"""


def ingest_halt_on_bad_message(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest in strict mode, restarting after invalid messages, and return the store.

    Simulates manual recovery: whenever invalid messages stop the stream, the quarantined
    messages are waived and the stream is restarted. Any other failure is re-raised.
    """
    data = Dataset(spark, folder)
    store = data.working_store()
    checkpoint = data.new_location("progress")
    while True:
        try:
            _run_ingest_stream(data, store.path, checkpoint, strict=True)
            return store.read()
        except StreamingQueryException:
            if not waive_rejected(spark, store.path)["waived"]:
                raise


def merge_crawls_and_ranks_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Merge crawls and rank updates into the store and return each page with its last writer."""
    store = _build_multi_writer_store(Dataset(spark, folder))
    return store.read_with_origin().select(
        "id", "url", "title", "pagerank", "last_writer"
    )


MULTI_WRITER_STORE_SQL = f"""WITH {CRAWLS_CTE},
writes AS (
    SELECT id, url, title, pagerank, 'none' AS writer, [0] AS turn FROM document_store
    UNION ALL SELECT id, url, title, 0, 'crawl', [1, epoch_us(arrived_at), 0, seq] FROM crawls
    UNION ALL SELECT id, NULL, NULL, pagerank, 'rank', [1, epoch_us(run_at), 1, update_seq]
    FROM rank_updates WHERE pagerank > 0
)
SELECT id, last(url ORDER BY turn) FILTER (writer <> 'rank') AS url,
    last(title ORDER BY turn) FILTER (writer <> 'rank') AS title,
    last(pagerank ORDER BY turn) AS pagerank, last(writer ORDER BY turn) AS last_writer
FROM writes GROUP BY id"""


def export_index_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Export bulk records that apply crawl and rank changes to an index of the input store."""
    data = Dataset(spark, folder)
    store = _build_multi_writer_store(data)
    output_path = data.new_location("export")
    index_export.export_changes(spark, data.given_store(), store.path, output_path)
    return index_export.read_changes(spark, output_path)


INDEX_CHANGES_SQL = f"""WITH {CRAWLS_CTE},
changed AS (
    SELECT id, url, title, summary, document_type, document_text, children FROM crawls
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, seq DESC) = 1
    EXCEPT SELECT * EXCLUDE (pagerank) FROM document_store
)
SELECT id, if(c.id IS NULL, 'update', 'index') AS action, c.* EXCLUDE (id), n.pagerank
FROM ({MULTI_WRITER_STORE_SQL}) n
LEFT JOIN changed c USING (id) LEFT JOIN document_store o USING (id)
WHERE c.id NOT NULL OR n.pagerank IS DISTINCT FROM o.pagerank"""


def replay_repaired_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest crawls, replay repaired messages and return each page with its link row counts."""
    data = Dataset(spark, folder)
    store = data.working_store()
    table = data.working_link_table(appendable=True)
    _run_ingest_stream(
        data, store.path, data.new_location("progress"), table=table.name
    )
    repairs.replay_repairs(spark, data.path("message_repairs"), store.path, table.name)
    repaired_df = (
        Quarantine.of_store(spark, store.path).released().withColumn("mark", lit(True))
    )
    pages_df = store.read_with_origin()
    page_degrees_df = pages_df.join(compute_page_degrees(table.read()), "id", "left")
    # Each message belongs to one page, so seq is only skewed on null (pages never crawled).
    # Replacing nulls with a hash of id removes the skew and avoids a store scan for hot keys.
    keyed_df = page_degrees_df.withColumn("key", coalesce("seq", xxhash64("id")))
    hot_keys = HotKeys.find(keyed_df, "key", largest=1)
    return skew_join(
        keyed_df, repaired_df.withColumnRenamed("seq", "key"), "key", "left", hot_keys
    ).select(
        *("id", "url", "title", "summary", "children", "pagerank"),
        (isnotnull("seq") & isnotnull("mark")).alias("repaired"),
        zeroifnull("out_degree").alias("out_rows"),
        zeroifnull("in_degree").alias("in_rows"),
    )


REPAIRED_STORE_SQL = f"""WITH sent AS (FROM crawl_messages),
invalid AS (WITH {CRAWLS_CTE} SELECT seq FROM verdicts WHERE status <> 'valid'),
usable AS (
    WITH crawl_messages AS (
        SELECT repair_seq AS seq, NULL AS sent_at, NULL AS arrived_at, payload FROM message_repairs
    ), {CRAWLS_CTE} SELECT seq AS repair_seq FROM crawls
),
chosen AS MATERIALIZED (
    SELECT seq, min_by(payload, repair_seq) AS corrected
    FROM message_repairs JOIN usable USING (repair_seq) JOIN invalid USING (seq) GROUP BY seq
)
FROM (
    WITH crawl_messages AS (
        SELECT sent.* REPLACE (coalesce(corrected, payload) AS payload)
        FROM sent LEFT JOIN chosen USING (seq)
    ), {INGESTED_CTE},
    links AS (FROM relationships UNION ALL FROM {child_links_sql("crawls")})
    SELECT id, url, title, summary, children, pagerank,
        id IN (SELECT id FROM newest_crawls JOIN chosen USING (seq)) AS repaired,
        (SELECT count(*) FROM links WHERE father = id) AS out_rows,
        (SELECT count(*) FROM links WHERE child = id) AS in_rows
    FROM ingested
)"""


def recrawl_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each host's pages by recrawl priority."""
    data = Dataset(spark, folder)
    output_path = data.new_location("schedule")
    documents.schedule_recrawls(
        spark, data.path("crawl_messages"), data.given_store(), output_path
    )
    return read_result(spark, output_path)


FETCH_ORDER_SQL = f"""WITH {CRAWLS_CTE},
crawled AS (
    SELECT id, url, count(*) - 1 AS recrawls, count(*) FILTER (changed) AS changes
    FROM (
        SELECT *, content <> lag(content) OVER (PARTITION BY id ORDER BY seq) AS changed
        FROM (SELECT *, [title, document_text, document_type] || urls AS content FROM crawls)
    ) GROUP BY ALL
),
pages AS (
    SELECT id, lower(regexp_extract(coalesce(c.url, s.url), '://([^/:?#]*)', 1)) AS host,
        coalesce(c.url, s.url) AS url, coalesce(recrawls, 0) AS recrawls,
        coalesce(changes, 0) AS changes, greatest(pagerank, 0.15) AS pagerank
    FROM crawled c FULL JOIN document_store s USING (id)
)
SELECT *, (changes + 1) / (recrawls + 2) AS change_rate, pagerank * change_rate AS priority,
    row_number() OVER (PARTITION BY host ORDER BY priority DESC, id) AS place
FROM pages WHERE host <> ''
"""


def validate_crawl_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's strict schema validation status and first invalid field."""
    data = Dataset(spark, folder)
    quarantine_path = data.new_location("quarantine")
    return documents.validate_messages(
        spark, data.path("crawl_messages"), quarantine_path
    )


MESSAGE_VERDICTS_SQL = (
    f"WITH {CRAWLS_CTE} SELECT seq, status, bad_field, deliveries FROM verdicts"
)


def build_document_records(spark: SparkSession, folder: str) -> DataFrame:
    """Build one document record per valid message, retaining every crawl of a page."""
    data = Dataset(spark, folder)
    output_path = data.new_location("records")
    documents.write_records(spark, data.path("crawl_messages"), output_path)
    return spark.read.parquet(output_path)


DOCUMENT_RECORDS_SQL = f"""WITH {CRAWLS_CTE}
SELECT seq, id, url, title, summary, document_type, document_text, children, pagerank FROM crawls"""


def backfill_documents_keep_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill archived crawls, preserving ranks, and return each page with the action taken."""
    data = Dataset(spark, folder)
    store = data.working_store()
    quarantine_path = data.new_location("quarantine")
    actions_df = documents.backfill_store(
        spark, data.path("crawl_messages"), store.path, quarantine_path
    )
    backfilled_df = store.read().select("id", "url", "title", "summary", "pagerank")
    return backfilled_df.join(actions_df, "id", "left").fillna({"action": "untouched"})


BACKFILLED_STORE_SQL = f"""WITH {INGESTED_CTE}
SELECT id, i.url, i.title, i.summary, if(s.id IS NULL, 0, s.pagerank) AS pagerank,
    CASE WHEN n.id IS NULL THEN 'untouched' WHEN s.id IS NULL THEN 'inserted'
        WHEN s.url IS NULL THEN 'restored'
        WHEN (s.url, s.title, s.document_type, s.document_text, s.children) IS NOT DISTINCT FROM
            (n.url, n.title, n.document_type, n.document_text, n.children) THEN 'unchanged'
        ELSE 'changed' END AS action
FROM ingested i LEFT JOIN document_store s USING (id) LEFT JOIN newest_crawls n USING (id)"""


def document_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each page with its validity interval (SCD Type 2)."""
    data = Dataset(spark, folder)
    output_path = data.new_location("history")
    documents.write_history(spark, data.path("crawl_messages"), output_path)
    return read_result(spark, output_path)


PAGE_VERSIONS_SQL = f"""WITH {CRAWLS_CTE},
compared AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY seq) AS begins
    FROM (SELECT *, [title, document_text, document_type] || urls AS content FROM crawls)
),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY id ORDER BY seq) AS version_no
    FROM compared
)
SELECT id, version_no, min(seq) AS first_seq, min_by(title, seq) AS title,
    min_by(arrived_at, seq) AS valid_from,
    lead(min_by(arrived_at, seq)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
    count(*) AS crawls
FROM numbered GROUP BY id, version_no"""


def link_changes_between_crawls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the links added or removed by each recrawl."""
    return crawls.link_changes(Dataset(spark, folder).read("crawl_messages"))


LINK_CHANGES_SQL = f"""WITH {CRAWLS_CTE},
recrawls AS (
    SELECT seq, url, urls, lag(seq) OVER page AS previous_seq, lag(urls) OVER page AS previous_urls
    FROM crawls WINDOW page AS (PARTITION BY url ORDER BY seq)
)
SELECT DISTINCT seq, link_url, url, previous_seq,
    if(list_contains(urls, link_url), 'added', 'removed') AS change
FROM (SELECT *, unnest(urls || previous_urls) AS link_url FROM recrawls WHERE previous_seq NOT NULL)
WHERE list_contains(urls, link_url) <> list_contains(previous_urls, link_url)"""


def crawl_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Return linked but uncrawled URLs with referrer counts and ranks for prioritization."""
    data = Dataset(spark, folder)
    return crawls.frontier(data.read("crawl_messages"), data.read("document_store"))


FRONTIER_SQL = f"""WITH {CRAWLS_CTE}
SELECT link AS url, count(*) AS referrers, sum(coalesce(pagerank, 0)) AS referrer_rank
FROM (SELECT DISTINCT id, unnest(urls) AS link FROM newest_crawls)
LEFT JOIN document_store USING (id)
WHERE regexp_matches(link, '^https?://')
    AND link NOT IN (SELECT url FROM crawls UNION SELECT url FROM document_store WHERE url NOT NULL)
GROUP BY link"""


def _run_ingest_stream(
    data: Dataset, store_path: str, checkpoint: str, **options: str | bool
) -> None:
    source = data.path("crawl_messages")
    query = ingest(
        data.spark,
        source,
        store_path,
        checkpoint,
        trigger=TRIGGER_AVAILABLE_NOW,
        **options,
    )
    query.awaitTermination()


def _build_multi_writer_store(data: Dataset) -> DocumentStore:
    store = data.working_store(time_ordered=True)
    checkpoint = data.new_location("progress")
    sources = data.path("crawl_messages"), data.path("rank_updates")
    query = merge_crawls_and_ranks(
        data.spark, *sources, store.path, checkpoint, TRIGGER_AVAILABLE_NOW
    )
    query.awaitTermination()
    return store
