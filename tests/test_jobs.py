"""Tests for job outputs, reported metrics, recovery after interruption, and idempotency."""

from __future__ import annotations

import pytest

from linkloom.plans import convergence, documents
from linkloom.queries.dataset import Dataset
from linkloom.sources.document_store import DocumentStore
from linkloom.sources.link_table import LinkTable
from linkloom.sources.versioned import read_result
from linkloom.streaming import referrers, rerank, stale_overwrites
from linkloom.streaming.runner import TRIGGER_AVAILABLE_NOW
from tests import made_up
from tests.comparing import assert_rows
from tests.made_up import document, make_message, page_id, make_payload

SPAM_URL = "http://spam.test/"
A, B, C, S = map(page_id, ["a", "b", "c", SPAM_URL])

# Synthetic payload that is neither valid UTF-8 nor valid JSON.
MALFORMED_PAYLOAD = b"\xff{"


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    tables = {
        "document_store": [
            document("a", ["b", "b", "c"]),
            document("b"),
            document(SPAM_URL),
        ],
        "relationships": [
            (A, B),
            (A, B),
            (B, C),
            (S, A),
            (A, S),
            (None, S),
            (A, None),
            ("x y", A),
        ],
        "crawl_messages": [
            make_message(1, make_payload("b", ["c"])),
            *[make_message(2, MALFORMED_PAYLOAD)] * 2,
        ],
        "message_repairs": [
            (1, 2, MALFORMED_PAYLOAD),
            *[(2, 2, make_payload("c", ["a"]))] * 2,
            (3, 2, make_payload("later")),
            (4, 1, make_payload("was valid")),
        ],
        "link_lines": [("a a",), ("a\ta more",), (" a b",), ("a ",), ("",)],
        "host_labels": [("spam.test", True)],
    }
    return Dataset(
        spark, str(made_up.write_tables(tmp_path_factory.mktemp("jobs"), tables))
    )


def stop(*_):
    raise InterruptedError("made up for the test")


def stored_urls(spark, base_dir):
    return sorted(
        row.url
        for row in documents.read_store(spark, str(base_dir / "store")).collect()
    )


def test_referrers_are_initialized_before_first_batch(spark, data, tmp_path):
    source_dir = made_up.append_parquet_file(tmp_path / "in", "crawl_messages", [])
    output_dir = str(tmp_path / "out")
    job_args = (
        spark,
        source_dir,
        data.given_store(),
        output_dir,
        str(tmp_path / "at"),
        TRIGGER_AVAILABLE_NOW,
    )
    referrers.track_referrers(*job_args).stop()
    assert_rows(referrers.read_referrers(spark, output_dir), [(B, 1, 1), (C, 1, 1)])


def run_streaming_job(spark, job, base_dir, table_name, rows):
    paths = (
        made_up.append_parquet_file(base_dir / "in", table_name, rows),
        str(base_dir / "out"),
        str(base_dir / "at"),
    )
    job(spark, *paths, trigger=TRIGGER_AVAILABLE_NOW).awaitTermination()


def test_batch_without_new_links_skips_graph_rebuild(spark, tmp_path, monkeypatch):
    run_streaming_job(spark, rerank.track_ranks, tmp_path, "relationships", [(A, B)])
    monkeypatch.setattr(rerank.LinkGraph, "from_links", stop)
    run_streaming_job(
        spark,
        rerank.track_ranks,
        tmp_path,
        "relationships",
        [(A, B), (A, B), (A, None)],
    )
    assert_rows(
        rerank.read_ranks(spark, str(tmp_path / "out")), [(A, 1, 0.15), (B, 0, 0.2775)]
    )


def test_late_message_in_seq_order_skips_history_scan(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stale_overwrites, "_crawls_to_compare", stop)
    for row in make_message(1, make_payload("a")), make_message(
        2, make_payload("a"), sent_at=made_up.START_TIME
    ):
        run_streaming_job(
            spark,
            stale_overwrites.track_stale_overwrites,
            tmp_path,
            "crawl_messages",
            [row],
        )
    stale_df = stale_overwrites.read_stale_overwrites(spark, str(tmp_path / "out"))
    assert_rows(stale_df.select("seq", "still_current"), [(2, True)])


def test_purge_interrupted_between_deletes_completes_on_rerun(spark, data, monkeypatch):
    store = data.working_store()
    link_table = data.working_link_table()
    job_args = (spark, data.path("host_labels"), store.path, link_table.name)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DocumentStore, "delete", stop)
        documents.purge_spam(*job_args)
    assert [documents.purge_spam(*job_args)["deleted_documents"] for _ in range(2)] == [
        1,
        0,
    ]
    assert_rows(store.read().select("id"), [(A,), (B,)])
    assert_rows(link_table.read(), [(A, B), (A, B), (B, C), (A, None), ("x y", A)])


def test_paused_trace_resumes_with_original_links(spark, table, tmp_path):
    link_table = LinkTable(spark, table)
    link_table.replace(
        made_up.make_df(spark, "relationships", map(tuple, ["ab", "bc", "cd"]))
    )
    assert (
        convergence.trace_ranking(spark, table, str(tmp_path), pause_after=1).count()
        == 1
    )
    link_table.replace(made_up.make_df(spark, "relationships", []))
    expected = [
        (1, 3, 3, 0.1275, 0.9825),
        (2, 2, 2, 0.108375, 1.19925),
        (3, 1, 1, 0.09211875, 1.29136875),
    ]
    for _ in range(2):
        assert_rows(convergence.trace_ranking(spark, table, str(tmp_path)), expected)
    expected_ranks = zip("abcd", [0.15, 0.2775, 0.385875, 0.47799375])
    assert_rows(convergence.read_traced_ranks(spark, str(tmp_path)), expected_ranks)
