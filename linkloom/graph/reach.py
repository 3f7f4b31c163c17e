"""Reachability measures: click depth from the start pages and supporter counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from linkloom.functions.urls import page_id
from linkloom.graph.link_graph import LinkGraph, get_vertex_keys
from linkloom.graph.propagation import (
    CHECKPOINT_INTERVAL,
    Propagation,
    Step,
    previous_value,
    sent,
)
from linkloom.operators.ordered import with_ordered_key
from linkloom.operators.skew import HotKeys, skew_join
from linkloom.sources.scratch import materialize, save

# 2**9 registers per page: a sketch of at most 600 bytes with a standard error under 5%.
SUPPORTER_SKETCH_BITS = 9


def click_depths(graph: LinkGraph, start_pages: DataFrame) -> DataFrame:
    """Compute each page's ``depth`` in clicks from the nearest ``start_url``; null if unreachable.

    Ties between start pages are broken by the smallest URL.
    """
    urls = start_pages.select(col("url").alias("start_url")).distinct()
    origins = materialize(with_ordered_key(urls, "start_url", "origin"))
    initial_state = graph.vertices.join(
        origins, col("id") == page_id("start_url")
    ).select(
        "key", lit(0).cast("bigint").alias("depth"), "origin", lit(True).alias("fresh")
    )
    depths = skew_join(_run_bfs(graph, initial_state), origins, "origin")
    return graph.with_ids(depths, "left").select("id", "depth", "start_url")


def supporter_counts(graph: LinkGraph) -> DataFrame:
    """Count each page's ``referrers`` and estimate how many pages reach it within 2 and 3 clicks.

    Exact supporter sets would be quadratic in size, so HyperLogLog sketches are propagated
    instead (Boldi, Rosa and Vigna, 2011). A page counts as its own supporter.
    """
    with graph.along_links() as propagation:
        first_hop = propagation.step(
            referrers=count_if(col("key") != col("dst")),
            sketch=hll_sketch_agg("key", SUPPORTER_SKETCH_BITS),
        )
        next_hop = propagation.step(
            referrers=previous_value("referrers"),
            sketch=hll_union_agg("sketch"),
            nearer=previous_value(hll_sketch_estimate("sketch")),
        )
        state = propagation.repeat(first_hop(graph.vertices), next_hop, 2).rows
    return graph.with_ids(state).select(
        "id",
        "referrers",
        col("nearer").alias("within_two"),
        greatest("nearer", hll_sketch_estimate("sketch")).alias("within_three"),
    )


def _run_bfs(graph: LinkGraph, initial_state: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search.

    The first steps visit nearly all pages. The remaining long chains, such as paginated archives,
    are then traversed using only the edges to unvisited pages.
    """
    with graph.along_links() as propagation:
        first_pass = propagation.repeat(
            initial_state,
            _build_bfs_step(propagation),
            CHECKPOINT_INTERVAL,
            fresh=count_if("fresh"),
        )
    if not first_pass.figures["fresh"]:
        return first_pass.rows
    hot_keys = HotKeys.find(graph.edges, "dst", graph.max_degree)
    visited = first_pass.rows.select(col("key").alias("dst"))
    remaining_edges = save(
        skew_join(graph.edges, visited, "dst", "left_anti", hot_keys)
    )
    if not remaining_edges.count:
        return first_pass.rows
    with Propagation(
        remaining_edges.rows,
        get_vertex_keys(remaining_edges.rows),
        remaining_edges.count,
        graph.max_degree,
    ) as propagation:
        second_pass = propagation.settle(
            first_pass.rows.where("fresh"), _build_bfs_step(propagation), col("fresh")
        )
    return first_pass.rows.unionByName(
        second_pass.where(col("depth") > CHECKPOINT_INTERVAL)
    )


def _build_bfs_step(propagation: Propagation) -> Step:
    return propagation.step(
        col("fresh"),
        depth=coalesce(previous_value("depth"), F.min(sent("depth")) + 1),
        origin=coalesce(previous_value("origin"), F.min(sent("origin"))),
        fresh=previous_value("depth").isNull(),
    )
