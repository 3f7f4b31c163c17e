"""Link prediction: suggest new targets that a page is likely to link to.

The model is count-based. A candidate link is scored with the highest of these rates:

* the rate at which pages in the source's community, detected from the graph, link to the target,
* the rate at which all pages link to the target,
* the source's reciprocation rate, if the target links to it.

This avoids scoring all pairs of pages: each group's targets are ranked once, and the ten best new
targets for a page with *d* links are among the top *d* + 11.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    md5,
    sequence,
    struct,
)

from linkloom.figures import log_metrics
from linkloom.graph.components import detect_communities
from linkloom.graph.link_graph import LinkGraph, add_reverse_edges
from linkloom.operators.links import ENDPOINT_COLUMNS, drop_incomplete_links
from linkloom.operators.ordered import SkewAwareWindow, with_ordered_key
from linkloom.operators.skew import (
    HotKeys,
    skew_join,
    skew_join_endpoints,
    disable_broadcast,
    top_per_group,
)
from linkloom.sources.scratch import materialize, save

# Stop label propagation early, before communities merge.
COMMUNITY_ITERATIONS = 4

# Smooth every rate with this many extra failed trials, so that tiny groups carry little weight.
PRIOR_TRIALS = 2

# A high-degree page's candidates are distributed across tasks in batches of this size.
CANDIDATES_PER_RUN = 1024

_GLOBAL_GROUP = -1


def held_out() -> Column:
    """Return whether a link is in the 1/16 holdout set used to evaluate suggestions."""
    return md5(concat(*ENDPOINT_COLUMNS)).startswith("0")


def suggest_and_judge(links: DataFrame, places: int = 10) -> DataFrame:
    """Run `suggest` on the training links and log recall on the holdout set."""
    valid_links = drop_incomplete_links(links).where(col("father") != col("child"))
    suggestions = materialize(suggest(valid_links.where(~held_out()), places))
    holdout_count, hit_count = (
        valid_links.where(held_out())
        .distinct()
        .join(
            suggestions.withColumnRenamed("suggested_id", "child"),
            list(ENDPOINT_COLUMNS),
            "left",
        )
        .agg(count("*"), count("place"))
        .first()
    )
    log_metrics(
        "suggest_and_judge",
        held_out=holdout_count,
        share_found=hit_count / holdout_count if holdout_count else None,
    )
    return suggestions


def suggest(links: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``suggested_id`` values for each ``father``, excluding existing links."""
    graph = LinkGraph.from_links(links)
    existing_edges = graph.edges.select("src", "dst", lit(None).alias("rate"))
    candidates = (
        _get_popular_candidates(graph, places)
        .unionByName(_find_unreciprocated_links(graph))
        .unionByName(existing_edges)
        .where(col("src") != col("dst"))
        .groupBy("src", "dst")
        .agg(F.max("rate").alias("rate"), bool_and(isnotnull("rate")).alias("new"))
        .where("new")
    )
    top_candidates = save(
        top_per_group(candidates, ["src"], [desc("rate"), "dst"], places)
    )
    id_lookup = graph.vertices.select("key", "id")
    return skew_join_endpoints(
        top_candidates.rows, ("src", "dst"), id_lookup, largest=top_candidates.count
    ).select(
        col("src_id").alias("father"), "place", col("dst_id").alias("suggested_id")
    )


def _get_popular_candidates(graph: LinkGraph, places: int) -> DataFrame:
    """Return the top ``out_degree + places + 1`` targets from each of a source page's groups."""
    members = materialize(
        graph.with_ids(detect_communities(graph, COMMUNITY_ITERATIONS))
        .where(col("out_degree") > 0)
        .select(col("key").alias("src"), "out_degree", "label")
    )
    memberships = members.select("src", "out_degree", _explode_groups())
    group_sizes = memberships.groupBy("group").agg(count("*").alias("size"))
    max_position = col("out_degree") + places
    batch_end = least(col("first") + CANDIDATES_PER_RUN - 1, max_position)
    join_key = array("group", "position").alias("slot")
    candidate_slots = (
        materialize(skew_join(memberships, group_sizes, "group"))
        .withColumn(
            "first", explode(sequence(lit(0), max_position, lit(CANDIDATES_PER_RUN)))
        )
        .repartition("src", "first")
        .withColumn("position", explode(sequence("first", batch_end)))
        .select("src", "size", join_key)
    )
    ranked_targets = _rank_group_targets(graph, members).select(
        join_key, "dst", "votes"
    )
    rate = (col("votes") / (col("size") + PRIOR_TRIALS)).alias("rate")
    return skew_join(disable_broadcast(candidate_slots), ranked_targets, "slot").select(
        "src", "dst", rate
    )


def _rank_group_targets(graph: LinkGraph, members: DataFrame) -> DataFrame:
    """Rank each ``group``'s targets by link count (``votes``), with ``position`` 0 the highest."""
    hot_keys = HotKeys.find(graph.edges, "src", graph.max_degree)
    link_counts = (
        skew_join(graph.edges, members, "src", hot=hot_keys)
        .select(_explode_groups(), "dst")
        .groupBy("group", "dst")
        .agg(count("*").alias("votes"))
        .withColumn("standing", struct(-col("votes"), "dst", "group"))
    )
    ordered = save(with_ordered_key(link_counts, "standing", "order").drop("standing"))
    group_window = SkewAwareWindow(
        ordered.rows, "group", "order", largest=ordered.count
    )
    return group_window.with_preceding(ordered.rows, sums={"position": lit(1)})


def _explode_groups() -> Column:
    """Explode each page into one row for its community and one for the global group."""
    return explode(array("label", lit(_GLOBAL_GROUP))).alias("group")


def _find_unreciprocated_links(graph: LinkGraph) -> DataFrame:
    """Return the referrers each source page does not link back to, with its reciprocation rate."""
    pairs = materialize(
        add_reverse_edges(graph.edges)
        .groupBy("src", "dst")
        .agg(
            bool_or("forward").alias("links"),
            bool_or(~col("forward")).alias("is_linked"),
        )
    )
    reciprocated_count = count_if(col("links") & col("is_linked"))
    rates = (
        pairs.groupBy("src")
        .agg(
            (reciprocated_count / (count_if("is_linked") + PRIOR_TRIALS)).alias("rate"),
            bool_or("links").alias("is_father"),
        )
        .where("is_father")
    )
    hot_keys = HotKeys.find(pairs, "src", graph.max_degree)
    return skew_join(pairs.where(~col("links")), rates, "src", hot=hot_keys).select(
        "src", "dst", "rate"
    )
