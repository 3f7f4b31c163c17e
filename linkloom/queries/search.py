"""Page-level and host-level tables for a search front end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.graph.cocitation import most_cocited
from linkloom.queries.dataset import Dataset
from linkloom.queries.sql_parts import (
    DOCUMENT_HOSTS_CTE,
    pagerank_cte,
    distinct_links_sql,
    child_links_sql,
)
from linkloom.reports import search, sites

_CROSS_SITE_LINKS_CTE = f"""{DOCUMENT_HOSTS_CTE},
crossing AS (
    SELECT f.host AS father, c.host AS child, f.id AS page
    FROM {distinct_links_sql("relationships")} l
    JOIN hosted f ON l.father = f.id JOIN hosted c ON l.child = c.id WHERE f.host <> c.host
)"""


def top_ranked_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 pages by PageRank, with the fields shown in search results."""
    return search.best_pages(Dataset(spark, folder).read("document_store"))


TOP_PAGES_SQL = """
SELECT row_number() OVER (ORDER BY pagerank DESC, id) AS place, id, url, title, summary, pagerank
FROM document_store WHERE url NOT NULL AND pagerank > 0 QUALIFY place <= 100"""


def top_pages_per_host(spark: SparkSession, folder: str) -> DataFrame:
    """Return each host's top three pages by PageRank, with their share of the host's total."""
    return search.best_pages_per_host(Dataset(spark, folder).read("document_store"))


TOP_PAGES_PER_HOST_SQL = f"""WITH {DOCUMENT_HOSTS_CTE}
SELECT host, row_number() OVER (PARTITION BY host ORDER BY pagerank DESC, id) AS place,
    id, url, pagerank, pagerank / sum(pagerank) OVER (PARTITION BY host) AS host_share
FROM hosted WHERE pagerank > 0 QUALIFY place <= 3"""


def title_term_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build an inverted index of the ten top-ranked pages per title term for one-word searches."""
    return search.best_pages_per_term(Dataset(spark, folder).read("document_store"))


# DuckDB lowercases per character, so apply Unicode's dotted I and final sigma rules first.
TOP_PAGES_PER_TERM_SQL = r"""
SELECT term, count(*) AS pages, list(id ORDER BY coalesce(pagerank, 0) DESC, id)[:10] AS top_ids
FROM (
    SELECT DISTINCT id, pagerank, unnest(regexp_extract_all(lower(regexp_replace(
        replace(title, 'İ', 'i' || chr(775)),
        '([\p{Lu}\p{Ll}])Σ($|[^\p{Lu}\p{Ll}])', '\1ς\2', 'g')), '[\p{L}\p{M}\p{N}]+')) AS term
    FROM document_store WHERE url NOT NULL
) GROUP BY term"""


def top_backlinks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's top five referrers by PageRank and its total referrer count."""
    data = Dataset(spark, folder)
    return search.best_referrers(
        data.read("relationships"), data.read("document_store")
    )


TOP_REFERRERS_SQL = f"""
SELECT child, row_number() OVER (PARTITION BY child ORDER BY coalesce(pagerank, 0) DESC, father)
        AS place,
    father, coalesce(pagerank, 0) AS father_rank, count(*) OVER (PARTITION BY child) AS referrers
FROM {distinct_links_sql("relationships")} LEFT JOIN document_store ON father = id
WHERE father <> child QUALIFY place <= 5"""


def related_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequently co-cited pages for each page."""
    return most_cocited(Dataset(spark, folder).read("document_store"))


COCITED_PAGES_SQL = f"""
WITH cited AS (FROM {distinct_links_sql(child_links_sql("document_store"))} WHERE father <> child)
SELECT a.child AS id,
    row_number() OVER (PARTITION BY a.child ORDER BY count(*) DESC, b.child) AS place,
    b.child AS related_id, count(*) AS shared_referrers
FROM cited a JOIN cited b USING (father) WHERE a.child <> b.child
GROUP BY a.child, b.child HAVING count(*) > 1 QUALIFY place <= 5"""


def host_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each host's page counts, total PageRank and link counts by destination type."""
    return sites.site_summaries(Dataset(spark, folder).read("document_store"))


SITE_SUMMARIES_SQL = f"""WITH {DOCUMENT_HOSTS_CTE},
entries AS (
    SELECT f.host AS origin, c.host AS target
    FROM {child_links_sql("hosted")} JOIN hosted f ON father = f.id LEFT JOIN hosted c ON child = c.id
)
SELECT host, count(*) AS pages, count(*) FILTER (pagerank > 0) AS ranked_pages,
    sum(greatest(pagerank, 0)) AS total_rank,
    (SELECT count(*) FROM entries WHERE origin = host AND target = origin) AS internal_links,
    (SELECT count(*) FROM entries WHERE origin = host AND target <> origin) AS external_links,
    (SELECT count(*) FROM entries WHERE origin = host AND target IS NULL) AS unknown_links
FROM hosted GROUP BY host"""


def host_rank_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the PageRank each host retains, passes to other hosts, loses and receives."""
    return sites.site_rank_flows(Dataset(spark, folder).read("document_store"))


SITE_RANK_FLOWS_SQL = f"""WITH {DOCUMENT_HOSTS_CTE},
shares AS (
    SELECT f.host AS origin, c.host AS target,
        greatest(f.pagerank, 0) / list_count(f.children) AS share
    FROM {child_links_sql("hosted")} JOIN hosted f ON father = f.id LEFT JOIN hosted c ON child = c.id
)
SELECT host,
    (SELECT coalesce(sum(share), 0) FROM shares WHERE origin = host AND target = origin) AS kept,
    (SELECT coalesce(sum(share), 0) FROM shares WHERE origin = host AND target <> origin) AS given,
    (SELECT coalesce(sum(share), 0) FROM shares WHERE origin = host AND target IS NULL) AS lost,
    sum(if(list_count(children) > 0, 0, greatest(pagerank, 0))) AS stranded,
    (SELECT coalesce(sum(share), 0) FROM shares WHERE target = host AND target <> origin)
        AS received
FROM hosted GROUP BY host"""


def host_link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate page links into host-to-host links, with reverse link counts."""
    data = Dataset(spark, folder)
    return sites.site_links(data.read("relationships"), data.read("document_store"))


SITE_LINKS_SQL = f"""WITH {_CROSS_SITE_LINKS_CTE}
SELECT father AS from_host, child AS to_host, count(*) AS links,
    count(DISTINCT page) AS linking_pages,
    (SELECT count(*) FROM crossing b WHERE b.father = a.child AND b.child = a.father) AS links_back
FROM crossing a GROUP BY father, child"""


def host_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute host-level PageRank from the links between hosts."""
    data = Dataset(spark, folder)
    return sites.site_ranks(data.read("relationships"), data.read("document_store"))


SITE_RANKS_SQL = f"""WITH RECURSIVE {_CROSS_SITE_LINKS_CTE}, {pagerank_cte("ranks", "crossing")}
SELECT id AS host, new_rank AS pagerank,
    (SELECT count(DISTINCT father) FROM crossing WHERE child = id) AS referring_hosts
FROM ranks"""
