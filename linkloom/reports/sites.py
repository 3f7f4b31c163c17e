"""Site-level reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    lit,
    stack,
    when,
)

from linkloom.graph.link_graph import LinkGraph
from linkloom.graph.pagerank import run_pagerank_until_convergence
from linkloom.operators.hosts import get_documents_with_host, count_links_between_hosts
from linkloom.operators.skew import HotKeys, skew_join
from linkloom.sources.scratch import materialize


def site_summaries(documents: DataFrame) -> DataFrame:
    """Summarize each host's page counts, total rank, and internal, external and unknown links."""
    pages = get_documents_with_host(documents)
    rank = when(col("pagerank") > 0, col("pagerank"))
    page_stats = pages.groupBy("host").agg(
        count("*").alias("pages"),
        count(rank).alias("ranked_pages"),
        F.sum(rank).alias("total_rank"),
    )

    def count_links_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    out_links = pages.select("host", explode("children").alias("id")).where(
        isnotnull("id")
    )
    targets = pages.select("id", col("host").alias("target_host"))
    hot_keys = HotKeys.find(out_links, "id")
    link_counts = (
        skew_join(
            out_links.groupBy("host", "id").count(), targets, "id", "left", hot_keys
        )
        .groupBy("host")
        .agg(
            count_links_if(col("target_host") == col("host")).alias("internal_links"),
            count_links_if(col("target_host") != col("host")).alias("external_links"),
            count_links_if(isnull("target_host")).alias("unknown_links"),
        )
    )
    return page_stats.join(link_counts, "host", "left").fillna(0)


def site_rank_flows(documents: DataFrame) -> DataFrame:
    """Compute rank flows per host, splitting each page's stored rank evenly across its links.

    Rank is ``kept`` on the site, ``given`` to other sites, ``lost`` to pages without a known host
    or ``stranded`` in dead ends. ``received`` is the inflow from other sites. A high ``lost`` value
    indicates that the site's link targets are worth crawling.
    """
    pages = get_documents_with_host(documents).withColumn(
        "targets", array_compact("children")
    )
    share = greatest("pagerank", lit(0.0)) / greatest(array_size("targets"), lit(1))
    contributions = pages.withColumn("share", share).select(
        "host", "share", explode_outer("targets").alias("id")
    )
    target_totals = contributions.groupBy("host", "id").agg(
        F.sum("share").alias("share")
    )
    targets = pages.select("id", col("host").alias("target_host"))
    flow_type = (
        when(isnull("id"), "stranded")
        .when(isnull("target_host"), "lost")
        .when(col("target_host") == col("host"), "kept")
        .otherwise("given")
    )
    receiving_host = when(flow_type == "given", col("target_host"))
    stacked_flows = stack(lit(2), "host", flow_type, receiving_host, lit("received"))
    flows = ("kept", "given", "lost", "stranded", "received")
    return (
        skew_join(
            target_totals, targets, "id", "left", HotKeys.find(contributions, "id")
        )
        .select(stacked_flows.alias("host", "flow"), "share")
        .where(isnotnull("host"))
        .groupBy("host")
        .agg(
            *(
                F.sum(when(col("flow") == flow, col("share"))).alias(flow)
                for flow in flows
            )
        )
        .fillna(0.0)
    )


def site_links(links: DataFrame, documents: DataFrame) -> DataFrame:
    """Count links between hosts, with the reciprocal ``links_back`` to detect link exchanges."""
    host_links = materialize(count_links_between_hosts(links, documents))
    join_keys = ["from_host", "to_host"]
    reverse_links = host_links.select(*reversed(join_keys), "links").toDF(
        *join_keys, "links_back"
    )
    return host_links.join(reverse_links, join_keys, "left").fillna({"links_back": 0})


def site_ranks(links: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute each host's ``pagerank`` on the host graph, ignoring internal links."""
    host_links = count_links_between_hosts(links, documents).withColumnsRenamed(
        {"from_host": "father", "to_host": "child", "links": "copies"}
    )
    return run_pagerank_until_convergence(LinkGraph.from_copies(host_links)).select(
        col("id").alias("host"), "pagerank", col("in_degree").alias("referring_hosts")
    )
