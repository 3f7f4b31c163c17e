"""Tests for the graph algorithms on worst-case inputs: long chains and long adjacency lists."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from linkloom.graph import cocitation, components, density, reach, seeded
from linkloom.graph.link_graph import LinkGraph
from tests import brute_force, made_up
from tests.comparing import assert_rows
from tests.made_up import page_id


def make_graph(spark, links):
    return LinkGraph.from_links(made_up.make_df(spark, "relationships", links))


def make_page_ids(prefix, count):
    return [f"{prefix}{i:04d}" for i in range(count)]


def test_long_chain_is_one_weak_component(spark):
    chain = make_page_ids("chain", 1000)
    components_df = components.weak_components(
        make_graph(spark, [*pairwise(chain), ("x", "x")])
    )
    assert_rows(
        components_df, [*((page, chain[0], 1000) for page in chain), ("x", "x", 1)]
    )


def test_long_cycles_are_strong_components_and_last_is_rank_sink(spark):
    source_cycle = make_page_ids("first", 200)
    bridge = make_page_ids("bridge", 3)
    sink_cycle = make_page_ids("last", 5)
    links = [
        *pairwise(source_cycle + bridge + sink_cycle),
        (source_cycle[-1], source_cycle[0]),
        (sink_cycle[-1], sink_cycle[0]),
    ]
    assert_rows(
        components.strong_components(make_graph(spark, links)),
        [
            *((page, source_cycle[0], 200, False) for page in source_cycle),
            *((page, page, 1, False) for page in bridge),
            *((page, sink_cycle[0], 5, True) for page in sink_cycle),
        ],
    )


def test_click_depth_is_unbounded_and_breaks_ties_by_smallest_url(spark):
    chain = [page_id("b"), *make_page_ids("chain", 35)]
    links = [
        *pairwise(chain),
        *pairwise(chain[::-1]),
        (page_id("a"), chain[1]),
        ("x", chain[20]),
    ]
    start_pages_df = made_up.make_df(
        spark, "start_pages", [("b",), ("a",), ("unlinked",)]
    )
    assert_rows(
        reach.click_depths(make_graph(spark, links), start_pages_df),
        [
            *((page_id(url), 0, url) for url in "ab"),
            *((page, depth, "a") for depth, page in enumerate(chain[1:], 1)),
            ("x", None, None),
        ],
    )


@pytest.mark.parametrize("length, links_per_peel", [(9000, 2**21), (80, 100)])
def test_dense_core_prunes_open_band_and_keeps_ring_lattice(
    spark, monkeypatch, length, links_per_peel
):
    monkeypatch.setattr(density, "_LINKS_PER_PEEL", links_per_peel)
    band = make_page_ids("band", length)
    ring = make_page_ids("ring", 8)
    links = [
        (band[i - offset], band[i])
        for offset in (1, 2, 3)
        for i in range(offset, length)
    ]
    links += [(ring[i - offset], ring[i]) for offset in (1, 2, 3) for i in range(8)]
    core_df = density.dense_core(make_graph(spark, [*links, (band[30], ring[0])]))
    assert_rows(core_df, [(page, 6, 7 if page == ring[0] else 6) for page in ring])


def test_all_topics_are_scored_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(seeded, "TOPICS_PER_PASS", 2)
    graph = make_graph(spark, [(page_id(url), "end") for url in "abc"])
    start_pages_df = made_up.make_df(
        spark, "start_pages", [(url, url) for url in "abc"]
    )
    assert_rows(
        seeded.topic_scores(graph, start_pages_df, iterations=2),
        [
            row
            for url in "abc"
            for row in ((url, page_id(url), 0.15), (url, "end", 0.85 * 0.15))
        ],
    )


@pytest.mark.parametrize("block_size", [2, 12])
def test_cocitation_is_exact_regardless_of_block_size(spark, block_size):
    rng = random.Random(block_size)
    pages = make_page_ids("page", 80)
    outlinks = {
        page: rng.sample(pages, rng.choice([1, 2, 3, 4, 8, 50])) for page in pages[:50]
    }
    outlinks |= {"copy": pages[60:], "mirror": pages[60:], "everything": pages}
    rows = [{"id": page, "children": children} for page, children in outlinks.items()]
    cocited_df = cocitation.most_cocited(
        made_up.make_df(spark, "document_store", rows), 5, block_size
    )
    assert_rows(cocited_df, brute_force.most_cocited(outlinks, 5))


@pytest.mark.parametrize("count", [7, 20])
def test_pair_count_does_not_grow_with_pages_in_the_same_long_lists(
    spark, monkeypatch, count
):
    pair_dfs = []
    original_pairs_fn = cocitation.pairs_within_long_lists

    def capture_pairs(*args):
        pair_dfs.append(original_pairs_fn(*args))
        return pair_dfs[-1]

    monkeypatch.setattr(cocitation, "pairs_within_long_lists", capture_pairs)
    for pages in make_page_ids("page", 400), make_page_ids("page", 800):
        outlinks = {f"portal {i}": pages[10 * i :] for i in range(count)}
        outlinks["short"] = pages[5::100]
        rows = [
            {"id": page, "children": children} for page, children in outlinks.items()
        ]
        cocited_df = cocitation.most_cocited(
            made_up.make_df(spark, "document_store", rows)
        )
        assert_rows(cocited_df, brute_force.most_cocited(outlinks, 5))
    assert pair_dfs[0].count() == pair_dfs[1].count()
