"""Tests for per-link shuffle and write volume, and the correctness of related optimizations."""

from __future__ import annotations

from collections import Counter

import pytest

from linkloom.graph.link_graph import LinkGraph
from linkloom.operators.links import count_copies_by_father, count_links_by_father
from linkloom.plans import convergence
from linkloom.queries.dataset import Dataset
from linkloom.session import clone_session
from linkloom.sources.link_table import LinkTable
from linkloom.sources.versioned import BatchId
from tests import brute_force, made_up
from tests.comparing import assert_rows, collect_sorted_rows
from tests.traffic import generate_random_links, measure_shuffle_bytes


def test_graph_indexing_shuffles_less_than_raw_link_size(spark):
    links_df = generate_random_links(spark, pages=5_000, each=20)
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: LinkGraph.from_links(links_df))
        < 48 * links_df.count()
    )


def test_digest_like_ids_get_distinct_ordered_keys(strained):
    digest = b"0123456789abcdez".hex()
    ids = [
        digest,
        digest.upper(),
        f"{digest}\n",
        digest[1:],
        f"0{digest}",
        "0123456789abcdez",
    ]
    ids += ["", "\0", "\0" * 16, "0" * 32, "g" * 32, "é" * 8, "😀"]
    edges = [(src, dst) for src in ids for dst in ids[::2]]
    graph = LinkGraph.from_links(made_up.make_df(strained, "relationships", edges * 2))
    id_by_key = dict(collect_sorted_rows(graph.vertices.select("key", "id")))
    assert [id_by_key[key] for key in sorted(id_by_key)] == sorted(ids, key=str.encode)
    decoded_edges = [
        (id_by_key[src], id_by_key[dst])
        for src, dst in collect_sorted_rows(graph.edges.select("src", "dst"))
    ]
    assert sorted(decoded_edges) == sorted(edges)


def test_counts_duplicate_links_for_hot_and_regular_source_keys(strained):
    edges = [("hub", str(n % 70)) for n in range(200)] + [(None, "a")] * 60
    edges += [("a", "b"), ("a", "b"), ("a", None), ("b", "hub"), (None, None)]
    counts_df = count_copies_by_father(
        made_up.make_df(strained, "relationships", edges)
    )
    assert_rows(counts_df, [(*edge, count) for edge, count in Counter(edges).items()])


def test_link_counts_by_source_shuffle_less_than_one_id_per_link(spark):
    links_df = generate_random_links(spark, pages=2_000, each=20)
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: count_links_by_father(links_df).collect()
        )
        < 32 * links_df.count()
    )


def test_link_counts_include_null_children_in_total_but_not_distinct_count(strained):
    rows = [("hub", str(n % 30), n % 2) for n in range(120)]
    rows += [("a", "b", None), ("a", "b", None), ("a", None, None), (None, None, 1)]
    links_df = made_up.make_df(
        strained, "father string, child string, day bigint", rows
    )
    expected = [
        (0, "hub", 60, 15),
        (1, "hub", 60, 15),
        (None, "a", 3, 1),
        (1, None, 1, 0),
    ]
    assert_rows(count_links_by_father(links_df, "day"), expected)


def test_append_does_not_shuffle_source_id_with_every_link(spark, table):
    spark.sql(f"CREATE TABLE {table} (father string, child string) USING parquet")
    links_df = generate_random_links(spark, pages=2_000, each=20)
    link_table = LinkTable(spark, table)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: link_table.append_once(links_df, BatchId("stream", 0))
    )
    assert shuffle_bytes < 42 * links_df.count()
    assert collect_sorted_rows(link_table.read()) == collect_sorted_rows(links_df)


def test_removing_vertices_recomputes_degrees_and_edge_weights(strained):
    retained_edges = [("hub", str(n)) for n in range(40)] + [("0", "hub")]
    removed_edges = [("hub", "farm"), ("farm", "0"), ("farm", "lone"), ("1", "farm")]
    full_graph = LinkGraph.from_links(
        made_up.make_df(strained, "relationships", retained_edges * 2 + removed_edges)
    )
    subgraph = full_graph.without(
        made_up.make_df(strained, "id string", [("farm",), ("farm",), (None,)])
    )
    leaf_vertices = ((str(n), 0, 1) for n in range(1, 40))
    assert_rows(
        subgraph.vertices.drop("key"), [("hub", 40, 1), ("0", 1, 1), *leaf_vertices]
    )
    key_by_id = dict(collect_sorted_rows(full_graph.vertices.select("id", "key")))
    assert_rows(
        subgraph.edges,
        [
            (key_by_id[src], key_by_id[dst], 1 / 40 if src == "hub" else 1.0)
            for src, dst in retained_edges
        ],
    )
    assert (subgraph.vertex_count, subgraph.edge_count) == (41, 41)


def test_later_trace_iterations_write_only_active_vertices(
    spark, table, tmp_path, monkeypatch
):
    links = [
        *map(tuple, ["ab", "bc", "cd", "de"]),
        *((f"leaf {n}", "end") for n in range(300)),
    ]
    LinkTable(spark, table).replace(made_up.make_df(spark, "relationships", links))
    write_metrics = []
    original_write = convergence.write_measured
    run_dir = str(tmp_path)

    def spy_write(*args, **kwargs):
        write_metrics.append(original_write(*args, **kwargs))
        return write_metrics[-1]

    monkeypatch.setattr(convergence, "write_measured", spy_write)
    assert convergence.trace_ranking(spark, table, run_dir, pause_after=0).count() == 0
    assert_rows(
        convergence.read_traced_ranks(spark, run_dir).select("pagerank"),
        [(0.15,)] * 306,
    )
    trace_df = convergence.trace_ranking(spark, table, run_dir).select(
        "round_no", "senders"
    )
    assert_rows(trace_df, [(1, 304), (2, 3), (3, 2), (4, 1)])
    ranks_df = convergence.read_traced_ranks(spark, run_dir)
    assert_rows(ranks_df, brute_force.converged_ranks(links).items())
    assert max(metrics["count"] for metrics in write_metrics[1:]) == 5


@pytest.mark.parametrize("chosen", [None, "snappy"])
def test_tables_default_to_zstd_unless_session_sets_codec(spark, odd_folder, chosen):
    conf = {"spark.sql.parquet.compression.codec": chosen} if chosen else {}
    dataset = Dataset(clone_session(spark, conf), str(odd_folder))
    store = dataset.working_store()
    link_table = dataset.working_link_table(appendable=True)
    store.upsert_ranks(store.read().selectExpr("id", "1D AS pagerank"))
    paths = [*store.read().inputFiles(), *link_table.read().inputFiles()]
    assert {path.split(".")[-2] for path in paths} == {chosen or "zstd"}
