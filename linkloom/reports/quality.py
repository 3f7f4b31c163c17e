"""Data quality checks for the document store and the link table."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    create_map,
    desc,
    exists,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    struct,
    when,
    zeroifnull,
)

from linkloom.functions.urls import canonical_url, page_id
from linkloom.operators.links import (
    ENDPOINT_COLUMNS,
    cited_pages,
    drop_incomplete_links,
    distinct_links,
    extract_links,
    compute_page_degrees,
)
from linkloom.operators.skew import skew_join
from linkloom.sources.schemas import CONTENT_COLUMNS
from linkloom.sources.scratch import materialize


def document_problems(documents: DataFrame) -> DataFrame:
    """Return one row per document and failed check, with the check's name in ``problem``."""
    is_incomplete = reduce(or_, (isnull(name) for name in CONTENT_COLUMNS))
    checks = {
        "stub": isnull("url"),
        "id_mismatch": col("id") != page_id("url"),
        "missing_field": isnotnull("url") & is_incomplete,
        "null_child": exists("children", isnull),
        "unranked": zeroifnull("pagerank") <= 0,
    }
    problems = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    return documents.select("id", explode(problems).alias("problem"), "url")


def url_variants(documents: DataFrame) -> DataFrame:
    """Find pages stored under multiple URL variants, with their total rank and top-ranked ID."""
    rank = zeroifnull("pagerank")
    return (
        documents.where(isnotnull("url"))
        .groupBy(canonical_url("url").alias("canonical_url"))
        .agg(
            count("*").alias("variants"),
            F.sum(rank).alias("total_rank"),
            min_by("id", struct(-rank, "id")).alias("best_id"),
        )
        .where(col("variants") > 1)
    )


def orphans_and_dead_ends(documents: DataFrame) -> DataFrame:
    """Find crawled pages with no inbound or no outbound links, ignoring self-links."""
    in_links = (
        documents.select(explode(cited_pages()).alias("cited"))
        .groupBy(col("cited").alias("id"))
        .agg(count("*").alias("in_links"))
    )
    orphan = col("in_links") == 0
    dead_end = col("out_links") == 0
    kind = (
        when(orphan & dead_end, "isolated").when(orphan, "orphan").otherwise("dead_end")
    )
    return (
        documents.where(isnotnull("url"))
        .select("id", "url", size(cited_pages()).cast("bigint").alias("out_links"))
        .join(in_links, "id", "left")
        .fillna({"in_links": 0})
        .where(orphan | dead_end)
        .select("id", "url", "in_links", "out_links", kind.alias("kind"))
    )


def link_disagreements(links: DataFrame, documents: DataFrame) -> DataFrame:
    """Find links present only in the store (missing) or only in the table (stale or unverifiable).

    A link is unverifiable if the store has no ``children`` list for its source page.
    """
    table_links = drop_incomplete_links(links).withColumn("listed", lit(False))
    store_links = extract_links(documents).withColumn("listed", lit(True))
    unmatched_links = materialize(
        table_links.unionByName(store_links)
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(
            count_if(~col("listed")).alias("table_rows"),
            bool_or("listed").alias("listed"),
        )
        .where(col("listed") == (col("table_rows") == 0))
    )
    verifiable_sources = documents.where(isnotnull("children")).select(
        col("id").alias("father"), lit(True).alias("has_list")
    )
    status = when(col("listed"), "missing").when(col("has_list"), "stale")
    return skew_join(unmatched_links, verifiable_sources, "father", "left").select(
        *ENDPOINT_COLUMNS,
        status.otherwise("unverifiable").alias("status"),
        "table_rows",
    )


def degree_histogram(links: DataFrame) -> DataFrame:
    """Count ``pages`` per in-degree and out-degree, with the share having at least that degree.

    The windows process one row per distinct degree, which is at most sqrt(2 * links) rows.
    """
    degree_map = create_map(lit("in"), col("in_degree"), lit("out"), col("out_degree"))
    cumulative = Window.partitionBy("direction").orderBy(desc("degree"))
    unbounded = cumulative.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        compute_page_degrees(distinct_links(links))
        .select(explode(degree_map).alias("direction", "degree"))
        .groupBy("direction", "degree")
        .agg(count("*").alias("pages"))
        .withColumn(
            "share_at_least",
            F.sum("pages").over(cumulative) / F.sum("pages").over(unbounded),
        )
    )
