"""Density measures for finding tightly linked pages, such as portals and link farms."""

from __future__ import annotations

from collections import defaultdict
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from linkloom.graph.components import label_connected_components
from linkloom.graph.link_graph import LinkGraph
from linkloom.graph.propagation import previous_value, sent
from linkloom.operators.skew import (
    HotKeys,
    skew_join,
    skew_join_endpoints,
    disable_broadcast,
)
from linkloom.sources.scratch import materialize, save

# Pages removed in a cascade average fewer than twice the minimum number of neighbours. A page
# counts as low-degree if its degree is below this multiple of the minimum.
_LOW_DEGREE_THRESHOLD = 3

# Target number of edges between low-degree pages that one task peels in memory.
_LINKS_PER_PEEL = 2**21


def dense_core(graph: LinkGraph, min_neighbours: int = 5) -> DataFrame:
    """Return the k-core: the largest subgraph with a minimum degree of at least ``min_neighbours``.

    The result has ``id``, ``core_neighbours`` and ``neighbours``. A page that drops below the
    minimum notifies its neighbours once, so degrees are updated incrementally. Long removal
    cascades, which lose only a few pages per step, are peeled in memory after the first steps.
    """
    neighbours = materialize(graph.neighbours().drop("mutual"))
    degrees = neighbours.groupBy(col("src").alias("key")).agg(
        count("*").alias("neighbours")
    )
    below_minimum = col("neighbours") < min_neighbours
    initial_state = degrees.withColumns(
        {"core_neighbours": col("neighbours"), "leaving": below_minimum}
    )
    # The degree becomes null once a removed page has notified its neighbours.
    remaining_degree = previous_value(
        when(~col("leaving"), col("core_neighbours"))
    ) - count(sent("key"))
    with graph.along(neighbours) as propagation:
        step = propagation.step(
            col("leaving"),
            neighbours=previous_value("neighbours"),
            core_neighbours=remaining_degree,
            leaving=remaining_degree < min_neighbours,
        )
        cascade = partial(
            _cascade_removals,
            graph=graph,
            neighbours=neighbours,
            minimum=min_neighbours,
        )
        core = propagation.settle(initial_state, step, col("leaving"), cascade).dropna()
    return graph.with_ids(core).select("id", "core_neighbours", "neighbours")


def local_clustering(graph: LinkGraph) -> DataFrame:
    """Compute each page's clustering coefficient and neighbour, mutual link and triangle counts."""
    neighbours = materialize(graph.neighbours())
    degrees = materialize(
        neighbours.groupBy(col("src").alias("key")).agg(
            count("*").alias("neighbours"), count_if("mutual").alias("mutual")
        )
    )
    counts = degrees.join(
        _count_triangles(neighbours, degrees, graph.max_degree), "key", "left"
    )
    degree = col("neighbours").cast("double")
    clustering = zeroifnull(try_divide("triangles", degree * (degree - 1) / 2))
    return (
        graph.with_ids(counts, "left")
        .select("id", "neighbours", "mutual", "triangles")
        .fillna(0)
        .withColumn("clustering", clustering)
    )


def _cascade_removals(
    state: DataFrame, graph: LinkGraph, neighbours: DataFrame, minimum: int
) -> DataFrame:
    """Drop removed pages and cascade the ``leaving`` flag to pages that fall below ``minimum``.

    Each connected component of low-degree pages is peeled by one task, or split across several if
    it is too large. A task may miss pages but never flags one wrongly; later steps find the rest.
    """

    def peel_component(edges: pa.Table) -> pa.Table:
        adjacency = defaultdict(list)
        degrees = {}
        removed = set()
        columns = (
            edges[name].to_numpy() for name in ("src", "dst", "remaining", "leaving")
        )
        for page, neighbour, degree, is_leaving in zip(*columns):
            adjacency[page].append(neighbour)
            degrees[page] = degree
            if is_leaving:
                removed.add(page)
        pending = list(removed)
        while pending:
            for neighbour in (degrees.keys() & adjacency[pending.pop()]) - removed:
                degrees[neighbour] -= 1
                if degrees[neighbour] < minimum:
                    removed.add(neighbour)
                    pending.append(neighbour)
        return pa.table({"doomed": pa.array(removed, pa.int64())})

    remaining_pages = state.dropna()
    low_degree_pages = remaining_pages.where(
        col("core_neighbours") < _LOW_DEGREE_THRESHOLD * minimum
    )
    keys = low_degree_pages.select("key")
    subgraph_edges = save(
        skew_join_endpoints(
            neighbours, ("src", "dst"), keys, "left_semi", graph.max_degree
        )
    )
    labels = label_connected_components(
        subgraph_edges.rows, keys, subgraph_edges.count, _LOW_DEGREE_THRESHOLD * minimum
    )
    members = materialize(low_degree_pages.join(labels, "key"))
    num_buckets = greatest(ceil(F.sum("core_neighbours") / _LINKS_PER_PEEL), lit(1))
    components = members.groupBy("label").agg(
        when(bool_or("leaving"), num_buckets).alias("pieces")
    )
    removals = (
        skew_join(members, components.dropna(), "label")
        .withColumnsRenamed({"key": "src", "core_neighbours": "remaining"})
        .join(subgraph_edges.rows, "src")
        .groupBy("label", pmod(xxhash64("src"), col("pieces")))
        .applyInArrow(peel_component, "doomed bigint")
    )
    flagged = remaining_pages.join(removals, col("key") == col("doomed"), "left")
    is_leaving = col("leaving") | isnotnull("doomed")
    return materialize(flagged.withColumn("leaving", is_leaving).drop("doomed"))


def _count_triangles(
    neighbours: DataFrame, degrees: DataFrame, max_degree: int
) -> DataFrame:
    """Count triangles per ``key``, enumerating each once from its lowest-degree vertex.

    Adjacency lists hold only higher-degree neighbours, so each has at most ``sqrt(2 * edges)``
    entries. A hub's list is nearly empty, which avoids generating all pairs of its neighbours.
    """
    pairs = neighbours.where(col("src") < col("dst")).drop("mutual")
    src, dst = (
        struct(
            col(f"{endpoint}_neighbours").alias("degree"), col(endpoint).alias("key")
        )
        for endpoint in ("src", "dst")
    )
    adjacency = materialize(
        skew_join_endpoints(
            pairs, ("src", "dst"), degrees.drop("mutual"), largest=max_degree
        )
        .groupBy(least(src, dst)["key"].alias("low"))
        .agg(sort_array(collect_list(greatest(src, dst)))["key"].alias("higher"))
    )
    oriented_edges = adjacency.select(
        "low", "higher", posexplode("higher").alias("index", "middle")
    )
    later_neighbours = F.slice("higher", col("index") + 2, size("higher")).alias(
        "beyond"
    )
    wedges = oriented_edges.select("low", "middle", later_neighbours).where(
        size("beyond") > 0
    )
    hot_keys = HotKeys.find(oriented_edges, "middle", max_degree)
    middle_adjacency = adjacency.toDF("middle", "higher")
    triangles = skew_join(
        disable_broadcast(wedges), middle_adjacency, "middle", hot=hot_keys
    ).select(
        "low", "middle", explode(array_intersect("beyond", "higher")).alias("high")
    )
    triangle_vertices = triangles.select(
        explode(array("low", "middle", "high")).alias("key")
    )
    return triangle_vertices.groupBy("key").agg(count("*").alias("triangles"))
