"""Tests for reports and maintenance jobs, using inputs small enough to verify by hand."""

from __future__ import annotations

import math
import random
from datetime import timedelta

from pyspark.sql.functions import col

from linkloom.functions.urls import resolve_url
from linkloom.plans import index_export
from linkloom.queries import links as link_queries
from linkloom.queries import search, store
from linkloom.queries.dataset import Dataset
from linkloom.reports import agreement
from linkloom.sources.versioned import read_result
from tests import brute_force, made_up
from tests.comparing import assert_rows, assert_same_table, run_sql
from tests.made_up import START_TIME, document, make_message, page_id, make_payload

A = "http://a.test/"
B = "http://b.test/"
C = "http://c.test/"

# Examples from RFC 3986, section 5.4, with base URL http://a/b/c/d;p?q.
URL_RESOLUTION_CASES = """g:h g:h|g http://a/b/c/g|./g http://a/b/c/g|g/ http://a/b/c/g/|/g http://a/g
//g http://g|?y http://a/b/c/d;p?y|#s http://a/b/c/d;p?q#s|g;x?y#s http://a/b/c/g;x?y#s
 http://a/b/c/d;p?q|. http://a/b/c/|.. http://a/b/|../g http://a/b/g|../.. http://a/
../../../g http://a/g|/./g http://a/g|/../g http://a/g|g. http://a/b/c/g.|..g http://a/b/c/..g
./../g http://a/b/g|./g/. http://a/b/c/g/|g/../h http://a/b/c/h|g?y/../x http://a/b/c/g?y/../x
g#s/../x http://a/b/c/g#s/../x|http:g http:g"""


def write_input_tables(tmp_path, **tables):
    return str(made_up.write_tables(tmp_path, tables))


def test_repair_replaces_links_only_for_pages_with_non_null_children(spark, tmp_path):
    documents = [
        {"id": "a", "children": ["b", "b"]},
        {"id": "b", "children": []},
        {"id": "c"},
    ]
    links = [
        ("a", "stale"),
        ("b", "stale"),
        ("c", "kept"),
        ("unstored", "kept"),
        ("c", None),
    ]
    input_dir = write_input_tables(
        tmp_path, document_store=documents, relationships=links
    )
    assert_rows(
        link_queries.repair_link_table(spark, input_dir), [("a", "b")] * 2 + links[2:4]
    )


def test_prunes_only_unlinked_stubs(spark, tmp_path):
    documents = [
        {"id": "page", "url": A, "children": ["listed"]},
        {"id": "alone", "url": B},
    ]
    documents += [{"id": doc_id} for doc_id in ("listed", "father", "unlinked")]
    updates = [(1, START_TIME, "child", 2.0), (2, START_TIME, "header", 3.0)]
    tables = {"relationships": [("father", "child")], "rank_updates": updates}
    input_dir = write_input_tables(tmp_path, document_store=documents, **tables)
    pruned_df = store.prune_unlinked_stubs(spark, input_dir)
    assert {row.id for row in pruned_df.collect()} == {
        "page",
        "alone",
        "listed",
        "father",
        "child",
    }


def test_computes_rank_flows_per_host(spark, tmp_path):
    documents = [document(A, [A, B, B, C], pagerank=8.0), document(B, pagerank=3.0)]
    flows_df = search.host_rank_flows(
        spark, write_input_tables(tmp_path, document_store=documents)
    )
    assert flows_df.columns == ["host", "kept", "given", "lost", "stranded", "received"]
    assert_rows(
        flows_df,
        [("a.test", 2.0, 4.0, 2.0, 0.0, 0.0), ("b.test", 0.0, 0.0, 0.0, 3.0, 4.0)],
    )


def test_resolve_url_follows_rfc_3986(spark):
    cases = URL_RESOLUTION_CASES.replace("\n", "|").split("|")
    rows = [("http://a/b/c/d;p?q", *case.split(" ")) for case in cases]
    rows += [
        ("http://a", "é x#", "http://a/é x"),
        ("http://a/./b?q#f", "?", "http://a/./b?"),
    ]
    rows += [("", "../x/./y", "x/y"), ("x", "HTTP:a/..//b", "HTTP://b")]
    rows += [(A, "a//../b\n", f"{A}a/b\n")]
    input_df = made_up.make_df(spark, "base string, link string", rows)
    assert_rows(input_df.select("*", resolve_url(col("base"), col("link"))), rows)


def test_resolve_url_matches_reference_on_fuzzed_input(spark):
    rng = random.Random(0)
    tokens = ["http:", "//", "/", "/", ".", "..", "../", "a", "é", "?", "#", ":", "\n"]

    def make_fuzzed_url():
        return "".join(rng.choices(tokens, k=rng.randrange(7)))

    pairs = [
        (rng.choice([A, ""]) + make_fuzzed_url(), make_fuzzed_url())
        for _ in range(5000)
    ]
    input_df = made_up.make_df(spark, "base string, link string", pairs)
    expected = [(*pair, brute_force.resolve_link(*pair)) for pair in pairs]
    assert_rows(input_df.select("*", resolve_url(col("base"), col("link"))), expected)


def test_index_export_pairs_each_record_with_its_bulk_action(spark, tmp_path):
    old_docs = [
        {"id": "same", "title": "t"},
        {"id": "ranked"},
        {"id": "changed"},
        {"id": "gone"},
    ]
    new_docs = [
        old_docs[0],
        {"id": "ranked", "pagerank": 2.0},
        {"id": "changed", "title": '"😀\n'},
    ]
    stores = (
        Dataset(
            spark, write_input_tables(tmp_path / name, document_store=rows)
        ).given_store()
        for name, rows in (("old", old_docs), ("new", new_docs))
    )
    action_counts = index_export.export_changes(spark, *stores, str(tmp_path / "bulk"))
    assert action_counts == {"index": 1, "update": 1, "delete": 1}
    text = "".join(path.read_text() for path in (tmp_path / "bulk").glob("part-*"))
    assert '{"update":{"_id":"ranked"}}\n{"id":"ranked","pagerank":2.0}\n' in text
    assert (
        '{"index":{"_id":"changed"}}\n{"id":"changed","url":null,"title":"\\"😀\\n",'
        in text
    )
    assert '{"delete":{"_id":"gone"}}\n' in text and text.count("\n") == 5


def test_run_agreement_handles_ties_and_constant_ranks(spark):
    run_times = [START_TIME + timedelta(days) for days in range(3)]
    runs = zip(run_times, ([1.0, 2.0, 3.0, 4.0], [1.0, 3.0, 2.0, 3.0], [5.0, 5.0]))
    updates = [
        (1, ts, str(page), rank)
        for ts, ranks in runs
        for page, rank in enumerate(ranks)
    ]
    assert_rows(
        agreement.run_agreement(made_up.make_df(spark, "rank_updates", updates)),
        [
            (
                run_times[1],
                run_times[0],
                4,
                3 / math.sqrt(5 * 4.5),
                (4 - 1) / math.sqrt(6 * 5),
            ),
            (run_times[2], run_times[1], 2, None, None),
        ],
    )


def test_run_agreement_matches_reference_sql_with_small_blocks(
    spark, odd_folder, monkeypatch
):
    monkeypatch.setattr(agreement, "_BLOCK_BITS", (0, 2, 5, 63))
    actual_df = store.rank_run_agreement(spark, str(odd_folder))
    assert_same_table(actual_df, run_sql(store.RUN_CORRELATIONS_SQL, odd_folder))
