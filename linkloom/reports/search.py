"""Top-ranked pages for a search front end: overall, per host, per term and per link target."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    row_number,
    sort_array,
    struct,
    zeroifnull,
)

from linkloom.functions.text import terms_of
from linkloom.operators.hosts import get_documents_with_host
from linkloom.operators.links import distinct_links
from linkloom.operators.skew import skew_join, top_per_group
from linkloom.sources.scratch import materialize


def best_pages(documents: DataFrame, places: int = 100) -> DataFrame:
    """Return the top pages with their ``place`` and search result fields, excluding stubs."""
    sort_cols = [desc("pagerank"), asc("id")]
    ranked = documents.where(isnotnull("url") & (col("pagerank") > 0))
    position = row_number().over(Window.orderBy(*sort_cols)).cast("bigint")
    return (
        ranked.orderBy(*sort_cols)
        .limit(places)
        .select(position.alias("place"), "id", "url", "title", "summary", "pagerank")
    )


def best_pages_per_host(documents: DataFrame, places: int = 3) -> DataFrame:
    """Return each host's top pages with their share of its total rank (``host_share``)."""
    ranked = (
        get_documents_with_host(documents)
        .where(col("pagerank") > 0)
        .select("host", "id", "url", "pagerank")
    )
    host_totals = ranked.groupBy("host").agg(F.sum("pagerank").alias("total"))
    host_share = (col("pagerank") / col("total")).alias("host_share")
    return (
        top_per_group(ranked, ["host"], [desc("pagerank"), "id"], places)
        .join(host_totals, "host")
        .select("host", "place", "id", "url", "pagerank", host_share)
    )


def best_pages_per_term(documents: DataFrame, places: int = 10) -> DataFrame:
    """Return each title ``term`` with its ``pages`` count and ``top_ids`` by descending rank."""
    postings = documents.where(isnotnull("url")).select(
        explode(terms_of("title")).alias("term"),
        "id",
        zeroifnull("pagerank").alias("rank"),
    )
    top_pages = (
        top_per_group(postings, ["term"], [desc("rank"), "id"], places)
        .groupBy("term")
        .agg(sort_array(collect_list(struct("place", "id")))["id"].alias("top_ids"))
    )
    return (
        postings.groupBy("term").agg(count("*").alias("pages")).join(top_pages, "term")
    )


def best_referrers(
    links: DataFrame, documents: DataFrame, places: int = 5
) -> DataFrame:
    """Return each link target's top-ranked referring pages and its total ``referrers`` count."""
    backlinks = materialize(distinct_links(links).where(col("father") != col("child")))
    ranks = documents.select(
        col("id").alias("father"), col("pagerank").alias("father_rank")
    )
    ranked = skew_join(backlinks, ranks, "father", "left").fillna({"father_rank": 0.0})
    referrer_counts = backlinks.groupBy("child").agg(count("*").alias("referrers"))
    return (
        top_per_group(ranked, ["child"], [desc("father_rank"), "father"], places)
        .join(referrer_counts, "child")
        .select("child", "place", "father", "father_rank", "referrers")
    )
