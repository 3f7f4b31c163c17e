"""Maintenance and audit queries for the document store and its ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from linkloom.operators.links import compute_page_degrees
from linkloom.plans.documents import compact_store, prune_stubs, purge_spam
from linkloom.plans.ranking import apply_rank_updates
from linkloom.queries.dataset import Dataset
from linkloom.queries.sql_parts import (
    DOCUMENT_HOSTS_CTE,
    INGESTED_CTE,
    distinct_links_sql,
    child_links_sql,
    canonical_urls_sql,
)
from linkloom.reports import agreement, quality, ranks
from linkloom.streaming.ingest import ingest
from linkloom.streaming.runner import TRIGGER_AVAILABLE_NOW

_LATEST_RANK_UPDATES = """(
    SELECT id, max_by(pagerank, update_seq) AS new_rank
    FROM rank_updates WHERE pagerank > 0 GROUP BY id
)"""


def upsert_rank_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert rank-only updates into the document store and return its contents."""
    dataset = Dataset(spark, folder)
    store = dataset.working_store()
    apply_rank_updates(spark, dataset.path("rank_updates"), store.path)
    return store.read()


UPDATED_STORE_SQL = f"""
SELECT * EXCLUDE (pagerank, new_rank), coalesce(new_rank, pagerank) AS pagerank
FROM document_store FULL JOIN {_LATEST_RANK_UPDATES} USING (id)"""


def purge_spam_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Purge spam hosts and return the remaining documents with their link row counts."""
    dataset = Dataset(spark, folder)
    store = dataset.working_store()
    link_table = dataset.working_link_table()
    purge_spam(spark, dataset.path("host_labels"), store.path, link_table.name)
    remaining = store.read().join(compute_page_degrees(link_table.read()), "id", "left")
    return remaining.select(
        "id",
        "url",
        zeroifnull("out_degree").alias("out_rows"),
        zeroifnull("in_degree").alias("in_rows"),
    )


PURGED_STORE_SQL = f"""WITH {DOCUMENT_HOSTS_CTE},
spam AS (SELECT id FROM hosted JOIN host_labels USING (host) WHERE is_spam),
kept AS (FROM relationships ANTI JOIN spam f ON father = f.id ANTI JOIN spam c ON child = c.id)
SELECT id, url, (SELECT count(*) FROM kept WHERE father = id) AS out_rows,
    (SELECT count(*) FROM kept WHERE child = id) AS in_rows
FROM document_store ANTI JOIN spam USING (id)"""


def prune_unlinked_stubs(spark: SparkSession, folder: str) -> DataFrame:
    """Apply rank updates, delete stubs that no link references, and return the store."""
    dataset = Dataset(spark, folder)
    store = dataset.working_store()
    apply_rank_updates(spark, dataset.path("rank_updates"), store.path)
    prune_stubs(spark, store.path, dataset.working_link_table().name)
    return store.read().select("id", "url", "pagerank")


PRUNED_STORE_SQL = f"""
WITH links AS (FROM relationships UNION ALL FROM {child_links_sql("document_store")})
SELECT id, url, pagerank FROM ({UPDATED_STORE_SQL})
WHERE url NOT NULL OR id IN (SELECT unnest([father, child]) FROM links)"""


def compact_document_store(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the crawl stream, apply rank updates, and return the compacted snapshot."""
    dataset = Dataset(spark, folder)
    store = dataset.working_store()
    checkpoint = dataset.new_location("progress")
    source = dataset.path("crawl_messages")
    ingest(
        spark, source, store.path, checkpoint, trigger=TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    apply_rank_updates(spark, dataset.path("rank_updates"), store.path)
    compact_store(spark, store.path)
    return store.read()


COMPACTED_STORE_SQL = f"""WITH {INGESTED_CTE}
SELECT * EXCLUDE (pagerank, new_rank), coalesce(new_rank, pagerank) AS pagerank
FROM ingested FULL JOIN {_LATEST_RANK_UPDATES} USING (id)"""


def audit_document_store(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents that are erased, incomplete, wrongly keyed or unranked."""
    return quality.document_problems(Dataset(spark, folder).read("document_store"))


DOCUMENT_PROBLEMS_SQL = """
SELECT id, 'stub' AS problem, url FROM document_store WHERE url IS NULL
UNION ALL SELECT id, 'id_mismatch', url FROM document_store WHERE id <> md5(url)
UNION ALL SELECT id, 'missing_field', url FROM document_store WHERE url NOT NULL AND (title IS NULL
    OR summary IS NULL OR document_type IS NULL OR document_text IS NULL OR children IS NULL)
UNION ALL SELECT id, 'null_child', url FROM document_store
    WHERE list_count(children) < len(children)
UNION ALL SELECT id, 'unranked', url FROM document_store WHERE (pagerank > 0) IS NOT TRUE"""


def url_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find pages whose rank is split across multiple stored variants of the same URL."""
    return quality.url_variants(Dataset(spark, folder).read("document_store"))


URL_VARIANTS_SQL = f"""WITH spellings AS {canonical_urls_sql("document_store")}
SELECT canonical_url, count(*) AS variants, sum(rank) AS total_rank,
    first(id ORDER BY rank DESC, id) AS best_id
FROM spellings GROUP BY canonical_url HAVING variants > 1"""


def orphan_and_dead_end_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Find crawled pages with no inbound or no outbound links, ignoring self-links."""
    return quality.orphans_and_dead_ends(Dataset(spark, folder).read("document_store"))


ORPHANS_AND_DEAD_ENDS_SQL = f"""
WITH cited AS (FROM {distinct_links_sql(child_links_sql("document_store"))} WHERE father <> child)
SELECT *, CASE WHEN in_links > 0 THEN 'dead_end' WHEN out_links > 0 THEN 'orphan'
    ELSE 'isolated' END AS kind
FROM (
    SELECT id, url, (SELECT count(*) FROM cited WHERE child = id) AS in_links,
        (SELECT count(*) FROM cited WHERE father = id) AS out_links
    FROM document_store WHERE url NOT NULL
) WHERE in_links = 0 OR out_links = 0"""


def rank_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each ranked document's exact position and percentile (a bounded search score)."""
    return ranks.percentiles(Dataset(spark, folder).read("document_store"))


PERCENTILES_SQL = """
SELECT id, pagerank, rank() OVER (ORDER BY pagerank DESC) AS place,
    cume_dist() OVER (ORDER BY pagerank) AS percentile
FROM document_store WHERE pagerank > 0"""


def rank_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Report which pages rose, fell, appeared or dropped out between the last two rank runs."""
    return ranks.movers(Dataset(spark, folder).read("rank_updates"))


MOVERS_SQL = """
SELECT id, max_by(pagerank, update_seq) FILTER (age = 2) AS old_rank,
    max_by(pagerank, update_seq) FILTER (age = 1) AS new_rank, new_rank / old_rank AS ratio,
    CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
        WHEN new_rank > old_rank THEN 'up' WHEN new_rank < old_rank THEN 'down' ELSE 'same' END
        AS movement
FROM (
    SELECT *, dense_rank() OVER (ORDER BY run_at DESC) AS age FROM rank_updates WHERE pagerank > 0
) WHERE age <= 2 GROUP BY id"""


def rank_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in stored ranks with one PageRank iteration over the current links."""
    return ranks.residuals(Dataset(spark, folder).read("document_store"))


RESIDUALS_SQL = """
SELECT id, greatest(pagerank, 0) AS stored_rank, 0.15 + 0.85 * coalesce(received, 0) AS next_rank,
    abs(stored_rank - next_rank) > next_rank / 10 AS stale
FROM document_store LEFT JOIN (
    SELECT id, sum(share) AS received FROM (
        SELECT unnest(children) AS id, greatest(pagerank, 0) / list_count(children) AS share
        FROM document_store
    ) GROUP BY id
) USING (id)"""


def rank_run_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rank correlations between consecutive rank runs."""
    return agreement.run_agreement(Dataset(spark, folder).read("rank_updates"))


RUN_CORRELATIONS_SQL = """
WITH ranks AS (
    SELECT run_at, id, max_by(pagerank, update_seq) AS rank
    FROM rank_updates WHERE pagerank > 0 GROUP BY ALL
),
runs AS (
    SELECT run_at, lag(run_at) OVER (ORDER BY run_at) AS previous_run_at FROM ranks GROUP BY run_at
),
shared AS (
    SELECT n.run_at, o.rank AS x, n.rank AS y,
        rank() OVER (run ORDER BY x) + count(*) OVER (run ORDER BY x) AS x_place,
        rank() OVER (run ORDER BY y) + count(*) OVER (run ORDER BY y) AS y_place
    FROM ranks n JOIN runs USING (run_at) JOIN ranks o ON o.run_at = previous_run_at AND o.id = n.id
    WINDOW run AS (PARTITION BY n.run_at)
),
by_places AS (
    SELECT run_at, count(*) AS pages, nullif(corr(x_place, y_place), 'NaN') AS spearman
    FROM shared GROUP BY ALL
),
by_pairs AS (
    SELECT run_at, sum(sign(a.x - b.x) * sign(a.y - b.y))
        / nullif(sqrt(count_if(a.x <> b.x)::double * count_if(a.y <> b.y)), 0) AS kendall
    FROM shared a JOIN shared b USING (run_at) GROUP BY ALL
)
SELECT run_at, previous_run_at, coalesce(pages, 0) AS shared_pages, spearman, kendall
FROM runs LEFT JOIN by_places USING (run_at) LEFT JOIN by_pairs USING (run_at)
WHERE previous_run_at NOT NULL"""
