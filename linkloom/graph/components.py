"""Weakly and strongly connected components, and community detection."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    max_by,
    struct,
    when,
    xxhash64,
)

from linkloom.graph.link_graph import LinkGraph, add_reverse_edges, get_vertex_keys
from linkloom.graph.propagation import (
    CHECKPOINT_INTERVAL,
    Propagation,
    previous_value,
    sent,
)
from linkloom.operators.skew import HotKeys, skew_join, skew_join_endpoints
from linkloom.sources.schemas import create_empty_df
from linkloom.sources.scratch import materialize, save

REGIONS = ("core", "upstream", "downstream", "apart")

_EDGE_COLUMNS = ("src", "dst")
_MIN_LONG = -(2**63)


def weak_components(graph: LinkGraph) -> DataFrame:
    """Return weakly connected components as ``id``, ``component`` and ``component_size``."""
    return _summarize_components(graph, _label_weak_components(graph)).drop("label")


def strong_components(graph: LinkGraph) -> DataFrame:
    """Return strongly connected components as ``id``, ``component`` and ``component_size``.

    A component is flagged as a ``rank_trap`` if it has internal edges but no outgoing edges.
    """
    labels = materialize(_label_strong_components(graph))
    rank_trap_flags = (
        skew_join_endpoints(
            graph.edges, _EDGE_COLUMNS, labels, largest=graph.max_degree
        )
        .groupBy(col("src_label").alias("label"))
        .agg(bool_and(col("src_label") == col("dst_label")).alias("rank_trap"))
    )
    return (
        _summarize_components(graph, labels, rank_trap_flags)
        .fillna({"rank_trap": False})
        .drop("label")
    )


def bow_tie(graph: LinkGraph) -> DataFrame:
    """Return each page's ``region``, ``region_size`` and whether it is ``connected`` to the core.

    The core is the largest strongly connected component, with ties broken by smallest id. Other
    pages are ``upstream`` if they can reach it, ``downstream`` if reachable from it, or ``apart``.
    """
    components = (
        _label_strong_components(graph)
        .groupBy("label")
        .agg(count("*"), F.min("key").alias("key"))
    )
    core_pivot = (
        components.orderBy(desc("count(1)"), "key").select(xxhash64("key")).first()
    )
    label = _pivot_label(core_pivot[0] if core_pivot else 0)
    graph_stats = graph.edge_count, graph.max_degree
    min_labels = _propagate_min_labels(graph.edges, graph.vertices, label, *graph_stats)
    reachable_from_core, reaches_core = (
        col(label_col) == _MIN_LONG for label_col in ("above", "below")
    )
    region = (
        when(reachable_from_core & reaches_core, "core")
        .when(reaches_core, "upstream")
        .when(reachable_from_core, "downstream")
        .otherwise("apart")
    )
    pages = graph.with_ids(min_labels).join(_label_weak_components(graph), "key")
    classified = save(
        pages.select("id", region.alias("region"), "label"),
        island=F.max(when(col("region") == "core", col("label"))),
        **{name: count_if(col("region") == name) for name in REGIONS},
    )
    region_sizes = map_from_arrays(
        lit(list(REGIONS)), lit([*map(classified.figures.get, REGIONS)])
    )
    return classified.rows.select(
        "id",
        "region",
        region_sizes[col("region")].cast("bigint").alias("region_size"),
        (col("label") == lit(classified.figures["island"])).alias("connected"),
    )


def communities(graph: LinkGraph, iterations: int = 10) -> DataFrame:
    """Return ``id``, ``community`` and ``community_size``, using a page id as the community id."""
    labels = detect_communities(graph, iterations)
    community_ids = graph.vertices.select(
        col("key").alias("label"), col("id").alias("community")
    )
    community_sizes = (
        labels.groupBy("label")
        .agg(count("*").alias("community_size"))
        .join(community_ids, "label")
    )
    members = skew_join(labels, community_sizes, "label")
    return graph.with_ids(members).select("id", "community", "community_size")


def detect_communities(graph: LinkGraph, iterations: int) -> DataFrame:
    """Assign each ``key`` a ``label`` by synchronous label propagation (Raghavan et al., 2007).

    Each page takes the most common label among itself and its neighbours, or the smallest on a tie.
    Votes are pre-aggregated by page and label so that no single task receives all of a hub's votes.
    """
    most_common_label = max_by("label", struct("count", -col("label"))).alias("label")
    with graph.along(graph.neighbours().drop("mutual")) as propagation:

        def update_labels(state: DataFrame) -> DataFrame:
            votes = propagation.deliveries(state).groupBy("dst", "label").count()
            return votes.groupBy(col("dst").alias("key")).agg(most_common_label)

        initial_state = graph.vertices.select("key", col("key").alias("label"))
        return propagation.repeat(initial_state, update_labels, iterations).rows


def label_connected_components(
    edges: DataFrame, keys: DataFrame, edge_count: int, largest: int
) -> DataFrame:
    """Assign each component a ``label`` by alternating min-label propagation and graph contraction.

    Labels are hashed keys (the hash is bijective on 64 bits). With this pseudorandom order, even a
    path graph shrinks each round by a factor of about the step count, so the depth is logarithmic.
    """
    initial_state = keys.select(
        "key", xxhash64("key").alias("label"), lit(True).alias("changed")
    )
    with Propagation(edges, keys, edge_count, largest) as propagation:
        min_label = F.min("label")
        step = propagation.step(
            col("changed"), label=min_label, changed=min_label < previous_value("label")
        )
        result = propagation.repeat(
            initial_state, step, CHECKPOINT_INTERVAL, changing=count_if("changed")
        )
    labels = result.rows.select("key", "label")
    if not result.figures["changing"]:
        return labels
    contracted_edges = save(
        skew_join_endpoints(edges, _EDGE_COLUMNS, labels, largest=2 * largest)
        .select(col("src_label").alias("src"), col("dst_label").alias("dst"))
        .where(col("src") != col("dst"))
        .distinct()
    )
    if not contracted_edges.count:
        return labels
    contracted_keys = materialize(labels.select(col("label").alias("key")).distinct())
    merged = label_connected_components(
        contracted_edges.rows,
        contracted_keys,
        contracted_edges.count,
        contracted_edges.count,
    )
    relabelled = skew_join(labels, merged.toDF("label", "merged"), "label")
    return materialize(relabelled.select("key", col("merged").alias("label")))


def _label_weak_components(graph: LinkGraph) -> DataFrame:
    edges = add_reverse_edges(graph.edges).drop("forward")
    return label_connected_components(
        edges, graph.vertices, 2 * graph.edge_count, graph.max_degree
    )


def _label_strong_components(graph: LinkGraph) -> DataFrame:
    """Assign each ``key`` a component ``label`` by multi-pivot forward-backward search.

    Each page gets the minimum label of its ancestors (``above``) and descendants (``below``). If
    they match, it is in the same component as that label's page. An edge whose endpoints differ in
    either value is not within a component and is dropped, greatly shrinking the graph on each pass.
    """
    label = _max_degree_pivot_label(graph)
    resolved_dfs = [
        create_empty_df(graph.edges.sparkSession, "key bigint, above bigint")
    ]
    edges = graph.edges
    keys = graph.vertices
    edge_count = graph.edge_count
    while edge_count:
        max_degree = min(graph.max_degree, edge_count)
        min_labels = _propagate_min_labels(edges, keys, label, edge_count, max_degree)
        resolved_dfs.append(
            min_labels.where(col("above") == col("below")).select("key", "above")
        )
        unresolved = min_labels.where(col("above") != col("below"))
        remaining_edges = save(
            skew_join_endpoints(edges, _EDGE_COLUMNS, unresolved, largest=max_degree)
            .where("src_above = dst_above AND src_below = dst_below AND src != dst")
            .select(*_EDGE_COLUMNS)
        )
        edges = remaining_edges.rows
        keys = get_vertex_keys(remaining_edges.rows)
        edge_count = remaining_edges.count
    return graph.vertices.join(
        reduce(DataFrame.unionByName, resolved_dfs), "key", "left"
    ).select("key", coalesce("above", label).alias("label"))


def _max_degree_pivot_label(graph: LinkGraph) -> Column:
    """Return a bijective hash of ``key``, masked so the first pass finds the giant component."""
    pivot_hash = max_by(xxhash64("key"), least("in_degree", "out_degree"))
    return _pivot_label(graph.vertices.agg(pivot_hash).first()[0] or 0)


def _pivot_label(key_hash: int) -> Column:
    return xxhash64("key").bitwiseXOR(lit(key_hash ^ _MIN_LONG))


def _propagate_min_labels(
    edges: DataFrame, keys: DataFrame, label: Column, edge_count: int, largest: int
) -> DataFrame:
    min_ancestor = least(
        previous_value("above"), F.min(sent(when(col("forward"), col("above"))))
    )
    min_descendant = least(
        previous_value("below"), F.min(sent(when(~col("forward"), col("below"))))
    )
    changed = (min_ancestor < previous_value("above")) | (
        min_descendant < previous_value("below")
    )
    initial_state = keys.select("key").withColumns(
        {"above": label, "below": label, "changed": lit(True)}
    )
    with Propagation(
        add_reverse_edges(edges), keys, 2 * edge_count, largest
    ) as propagation:
        step = propagation.step(
            col("changed"), above=min_ancestor, below=min_descendant, changed=changed
        )
        jump_pointers = partial(
            _apply_pointer_jumping, label=label, largest=2 * edge_count
        )
        return propagation.settle(
            initial_state, step, col("changed"), jump_pointers
        ).drop("changed")


def _apply_pointer_jumping(state: DataFrame, label: Column, largest: int) -> DataFrame:
    """Replace each page's minimum ancestor label with that ancestor's, and likewise for descendants.

    Reachability is transitive, so labels can skip along a path instead of moving one edge per step.
    """
    updated_state = state
    for label_col in ("above", "below"):
        pointers = (
            state.where(col(label_col) < label)
            .select(label, label_col)
            .toDF(label_col, "further")
        )
        updated_state = (
            skew_join(
                updated_state,
                pointers,
                label_col,
                "left",
                HotKeys.find(state, label_col, largest),
            )
            .withColumn(label_col, coalesce("further", label_col))
            .withColumn("changed", col("changed") | isnotnull("further"))
            .drop("further")
        )
    return updated_state


def _summarize_components(
    graph: LinkGraph, labels: DataFrame, attributes: DataFrame | None = None
) -> DataFrame:
    """Join each page to its component's smallest id, size and optional ``attributes`` by label."""
    members = materialize(graph.with_ids(labels).select("id", "label"))
    components = members.groupBy("label").agg(
        F.min("id").alias("component"), count("*").alias("component_size")
    )
    if attributes is not None:
        components = components.join(attributes, "label", "left")
    return skew_join(
        members,
        components,
        "label",
        hot=HotKeys.find(members, "label", graph.vertex_count),
    )
