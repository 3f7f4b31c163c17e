"""Tests for the three PageRank variants, using small graphs and a pure-Python reference."""

from __future__ import annotations

import random

import pytest

from linkloom.graph import pagerank, propagation
from linkloom.graph.link_graph import LinkGraph
from linkloom.operators.links import count_copies
from tests import brute_force, made_up
from tests.comparing import collect_sorted_rows

# D has no in-links and E no out-links.
SMALL_GRAPH_EDGES = ["AB", "AC", "BC", "CA", "CE", "DC", "DC"]


def make_graph(spark, edges, repeats_count=False):
    links_df = made_up.make_df(spark, "relationships", map(tuple, edges))
    return LinkGraph.from_copies(count_copies(links_df), repeats_count)


def collect_ranks_by_id(ranks_df):
    return dict(collect_sorted_rows(ranks_df.select("id", "pagerank")))


@pytest.fixture(scope="module")
def hub_links():
    """Return skewed links: a third from one hub and a third to it, plus a two-page rank sink."""
    rng = random.Random(0)
    pages = [str(i) for i in range(300)]
    links = [edge for page in pages for edge in (("hub", page), (page, "hub"))]
    return [*links, *(tuple(rng.choices(pages, k=2)) for _ in pages), "0x", "xy", "yx"]


def test_fixed_iterations_drop_pages_without_incoming_contributions(spark):
    expected = {"A": 0.414917, "B": 0.327748, "C": 0.610996, "E": 0.414917}
    assert collect_ranks_by_id(
        pagerank.run_pagerank_fixed_iterations(make_graph(spark, SMALL_GRAPH_EDGES))
    ) == pytest.approx(expected, abs=1e-6)


def test_fixed_iterations_return_no_ranks_for_short_chain(spark):
    assert (
        collect_ranks_by_id(
            pagerank.run_pagerank_fixed_iterations(make_graph(spark, ["AB", "BC"]))
        )
        == {}
    )


def test_converged_pagerank_includes_every_vertex(spark):
    expected = {"A": 0.483644, "B": 0.355516, "C": 0.785094, "D": 0.15, "E": 0.483644}
    ranks = collect_ranks_by_id(
        pagerank.run_pagerank_until_convergence(make_graph(spark, SMALL_GRAPH_EDGES))
    )
    assert ranks == pytest.approx(expected, abs=1e-6)
    assert ranks["D"] == 0.15


def test_hub_salting_and_cache_eviction_do_not_change_ranks(
    strained, hub_links, monkeypatch
):
    original_save = propagation.save

    def clear_cache_and_save(*args, **kwargs):
        strained.catalog.clearCache()
        return original_save(*args, **kwargs)

    monkeypatch.setattr(propagation, "save", clear_cache_and_save)
    ranks_df = pagerank.run_pagerank_until_convergence(
        make_graph(strained, hub_links * 2, repeats_count=True)
    )
    assert collect_ranks_by_id(ranks_df) == pytest.approx(
        brute_force.converged_ranks(hub_links), rel=1e-9
    )


@pytest.fixture
def links_read(monkeypatch):
    """Record the number of links processed by each ``Propagation.repeat`` call."""
    link_counts = []
    original_repeat = propagation.Propagation.repeat

    def spy_repeat(self, *args, **kwargs):
        link_counts.append(self._routes.where("NOT home").count())
        return original_repeat(self, *args, **kwargs)

    monkeypatch.setattr(propagation.Propagation, "repeat", spy_repeat)
    monkeypatch.setattr(propagation, "MIN_TASK_LINKS", 100)
    return link_counts


def test_later_iterations_read_only_links_from_active_vertices(spark, links_read):
    links = ["xy", "yx", "yz", "zx", *((f"leaf {n}", f"end {n}") for n in range(300))]
    ranks_df = pagerank.run_pagerank_until_convergence(make_graph(spark, links))
    assert collect_ranks_by_id(ranks_df) == pytest.approx(
        brute_force.converged_ranks(links), rel=1e-9
    )
    assert links_read[:2] == [304, 304] and set(links_read[2:]) == {4}


def test_iterations_are_retried_when_required_links_were_pruned(
    spark, links_read, monkeypatch
):
    links = ["xy", "yx", *((str(n), "end") for n in range(300))]
    original_links_of = LinkGraph.links_of

    def get_incomplete_links(graph, sources_df):
        return original_links_of(graph, sources_df.where("key % 2 = 0"))

    monkeypatch.setattr(LinkGraph, "links_of", get_incomplete_links)
    ranks_df = pagerank.run_pagerank_until_convergence(make_graph(spark, links), 0.01)
    assert collect_ranks_by_id(ranks_df) == pytest.approx(
        brute_force.converged_ranks(links, 0.01), rel=1e-9
    )
    assert links_read == [302, 2, 302]


def test_refinement_meets_error_bound_with_bad_initial_ranks(spark, hub_links):
    bad_ranks = [
        ("hub", 0.0),
        ("x", 1e300),
        ("1", -5.0),
        ("2", None),
        ("3", 250.0),
        ("gone", 1.0),
    ]
    initial_ranks_df = made_up.make_df(spark, "id string, pagerank double", bad_ranks)
    ranks_df = pagerank.refine_pagerank(
        make_graph(spark, hub_links, repeats_count=True), initial_ranks_df, 0.01
    )
    assert collect_ranks_by_id(ranks_df) == pytest.approx(
        brute_force.exact_ranks(hub_links), rel=0.01
    )


def test_refinement_finishes_in_one_job_with_exact_initial_ranks(spark, monkeypatch):
    expected = brute_force.exact_ranks(set(SMALL_GRAPH_EDGES))
    initial_ranks_df = made_up.make_df(
        spark, "id string, pagerank double", expected.items()
    )
    save_results, original_save = [], propagation.save

    def spy_save(*args, **kwargs):
        save_results.append(original_save(*args, **kwargs))
        return save_results[-1]

    monkeypatch.setattr(propagation, "save", spy_save)
    ranks_df = pagerank.refine_pagerank(
        make_graph(spark, SMALL_GRAPH_EDGES), initial_ranks_df, 1e-6
    )
    assert collect_ranks_by_id(ranks_df) == pytest.approx(expected, rel=1e-6)
    assert len(save_results) == 1


def test_rejects_zero_tolerance(spark):
    with pytest.raises(ValueError, match="above 0"):
        pagerank.run_pagerank_until_convergence(make_graph(spark, ["AA"]), tolerance=0)
