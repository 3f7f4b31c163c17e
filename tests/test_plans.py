"""Tests for physical plan properties that affect performance only at scale."""

from __future__ import annotations

import contextlib
import io
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit, xxhash64

from linkloom.graph.link_graph import LinkGraph
from linkloom.graph.pagerank import damped_contributions
from linkloom.operators import skew
from linkloom.operators.links import extract_links
from linkloom.operators.messages import to_document_records, get_valid_messages
from linkloom.queries import ingest, search
from linkloom.queries.dataset import Dataset
from linkloom.reports.search import best_pages
from linkloom.session import clone_session
from tests.comparing import assert_rows
from tests.made_up import document, make_message, page_id, make_payload, write_tables


@pytest.fixture(scope="module")
def data(spark, odd_folder):
    return Dataset(spark, str(odd_folder))


def get_query_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def test_small_archive_is_repartitioned_before_parsing(data):
    plan = get_query_plan(get_valid_messages(data.read("crawl_messages")))
    assert plan.index("from_json") < plan.index("RoundRobinPartitioning")


def test_large_archive_is_parsed_once_without_python_udf_or_shuffle(data, monkeypatch):
    monkeypatch.setattr("linkloom.sources.messages.ROW_GROUP_BYTES", 1)
    plan = get_query_plan(
        to_document_records(get_valid_messages(data.read("crawl_messages")))
    )
    assert plan.count("from_json") == 1
    assert "Python" not in plan and "Exchange" not in plan


def test_link_extraction_from_updated_store_prunes_text_column(data):
    store = data.working_store()
    store.replace_documents(
        to_document_records(get_valid_messages(data.read("crawl_messages")))
    )
    assert "document_text" not in get_query_plan(
        extract_links(store.read()), "formatted"
    )


@pytest.mark.parametrize("report", [lambda df: df, best_pages])
def test_updated_store_scans_snapshot_once_without_shuffling_it(data, report):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "99",
    }
    data = Dataset(clone_session(data.spark, conf), data.folder)
    store = data.working_store()
    store.replace_documents(
        to_document_records(get_valid_messages(data.read("crawl_messages")))
    )
    store.upsert_ranks(store.read().select("id", lit(1.0).alias("pagerank")))
    plan = get_query_plan(report(store.read()))
    plan_above_snapshot, updates_plan = plan.split("Bucketed: true")
    assert (
        "Exchange" not in plan_above_snapshot and "Sort [id" not in plan_above_snapshot
    )
    assert updates_plan.count("Exchange") == 1


def test_repaired_pages_are_flagged_without_hot_key_detection(
    strained, tmp_path, monkeypatch
):
    uncrawled_urls = [f"old {i}" for i in range(60)]
    (colliding_seq,) = (
        strained.range(1).select(xxhash64(lit(page_id(uncrawled_urls[0])))).first()
    )
    # The malformed payloads are synthetic. One message's seq collides with another page's ID hash.
    messages = [
        make_message(1, b"{") | {"seq": colliding_seq},
        make_message(2, b"{"),
        make_message(3, make_payload("b")),
    ]
    repairs = [
        (1, colliding_seq, make_payload("a")),
        (2, 2, make_payload("b")),
        (3, None, make_payload("c")),
    ]
    tables = {
        "document_store": [
            *map(document, uncrawled_urls),
            {"id": "stub"},
            {"id": None},
        ],
        "crawl_messages": messages * 2,
        "message_repairs": [*repairs, (None, 2, None)] * 2,
    }
    monkeypatch.setattr(skew, "save", Mock(wraps=skew.save))
    pages_df = ingest.replay_repaired_messages(
        strained, str(write_tables(tmp_path, tables))
    )
    unrepaired_rows = [(url, False) for url in (*uncrawled_urls, None, None, "b")]
    assert_rows(pages_df.select("url", "repaired"), [("a", True), *unrepaired_rows])
    assert not skew.save.called
    assert "hashpartitioning(key" in get_query_plan(pages_df)


def test_propagation_step_adds_one_shuffle_and_preserves_session_config(data):
    graph = LinkGraph.from_links(data.read("relationships"))
    original_conf = data.spark.conf.getAll
    with graph.along_links() as propagation:
        step = propagation.step(pagerank=damped_contributions("pagerank"))
        one_step_df = step(graph.vertices.withColumn("pagerank", lit(1.0)))
        one_step_plan = get_query_plan(one_step_df)
        three_step_plan = get_query_plan(step(step(one_step_df)))
        assert data.spark.conf.getAll == original_conf
    assert (
        three_step_plan.count("ENSURE_REQUIREMENTS")
        - one_step_plan.count("ENSURE_REQUIREMENTS")
        == 2
    )
    assert "Broadcast" not in three_step_plan


@pytest.mark.parametrize(
    "query", [search.top_pages_per_host, search.title_term_index, search.top_backlinks]
)
def test_top_per_group_applies_partial_limit_before_shuffle(data, query):
    lines = get_query_plan(query(data.spark, data.folder)).splitlines()
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial") for line in lines
    )


def test_top_ranked_pages_avoids_global_sort_and_pushes_down_filter(data):
    plan = get_query_plan(search.top_ranked_pages(data.spark, data.folder), "formatted")
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert "GreaterThan(pagerank,0.0)" in plan
