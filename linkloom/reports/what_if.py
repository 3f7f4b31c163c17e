"""What-if reports that preview the ranks after a cleanup without modifying stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    isnotnull,
    lit,
)

from linkloom.functions.urls import canonical_url, page_id
from linkloom.graph.link_graph import LinkGraph
from linkloom.graph.pagerank import RESET_PROBABILITY, run_pagerank_until_convergence
from linkloom.operators.hosts import get_pages_by_host_label
from linkloom.operators.links import extract_links
from linkloom.operators.messages import get_valid_messages
from linkloom.operators.skew import skew_join
from linkloom.session import run_concurrently
from linkloom.sources.scratch import materialize


def ranks_without_spam(
    links: DataFrame, documents: DataFrame, host_labels: DataFrame
) -> DataFrame:
    """Return each non-spam page's rank before and after a simulated spam purge, and their ratio.

    A low ratio indicates that the page's rank comes from link farms, so its site is worth reviewing.
    """
    spam_pages = materialize(
        get_pages_by_host_label(documents, host_labels, is_spam=True)
    )
    graph = LinkGraph.from_links(links)
    ranking_jobs = {
        "before": lambda: _compute_ranks(graph, "rank_before"),
        "after": lambda: _compute_ranks(graph.without(spam_pages), "rank_after"),
    }
    ranks = run_concurrently(links.sparkSession, ranking_jobs)
    return (
        ranks["before"]
        .join(spam_pages, "id", "left_anti")
        .join(ranks["after"], "id", "left")
        .fillna({"rank_after": RESET_PROBABILITY})
        .withColumn("ratio", col("rank_after") / col("rank_before"))
    )


def ranks_of_merged_variants(documents: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute ``pagerank`` per ``canonical_url``, treating its stored ``variants`` as one page.

    The merged page has the distinct outbound links of all its variants and receives the links to
    any variant of its URL. Links hold only IDs, so uncrawled variants are read from the messages.
    """
    merged_id = page_id(concat(lit("http://"), "canonical_url"))
    pages = documents.withColumn("canonical_url", canonical_url("url")).select(
        coalesce(merged_id, "id").alias("id"),
        col("id").alias("child"),
        "canonical_url",
        "children",
    )
    stored_variants = pages.where(isnotnull("canonical_url")).select("child", "id")
    message_variants = (
        get_valid_messages(messages)
        .select(explode(array_append("urls", col("url"))).alias("url"))
        .distinct()
        .withColumn("canonical_url", canonical_url("url"))
        .select(page_id("url").alias("child"), merged_id.alias("id"))
    )
    id_mapping = stored_variants.union(
        message_variants.join(stored_variants, "child", "left_anti")
    )
    mapped_links = skew_join(extract_links(pages), id_mapping, "child", "left")
    graph = LinkGraph.from_links(
        mapped_links.withColumn("child", coalesce("id", "child"))
    )
    ranks = _compute_ranks(graph, "pagerank")
    return (
        pages.where(isnotnull("canonical_url"))
        .groupBy("id")
        .agg(
            first("canonical_url").alias("canonical_url"), count("*").alias("variants")
        )
        .join(ranks, "id", "left")
        .fillna({"pagerank": RESET_PROBABILITY})
        .drop("id")
    )


def _compute_ranks(graph: LinkGraph, output_col: str) -> DataFrame:
    return run_pagerank_until_convergence(graph).select(
        "id", col("pagerank").alias(output_col)
    )
