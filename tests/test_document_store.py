"""Tests for the replace and upsert semantics of crawls and ranks in the document store."""

from __future__ import annotations

import pytest

from linkloom.operators.messages import to_document_records, get_valid_messages
from linkloom.sources import versioned
from linkloom.sources.document_store import DocumentStore
from tests import made_up
from tests.comparing import assert_rows
from tests.made_up import page_id


@pytest.fixture
def store(spark, tmp_path):
    documents = [
        made_up.document("a", title="old"),
        made_up.document("b", pagerank=None),
    ]
    snapshot_path = made_up.append_parquet_file(
        tmp_path / "snapshot", "document_store", documents
    )
    return DocumentStore.create(spark, str(tmp_path / "store"), snapshot_path)


def make_crawls(spark, *seq_url_pairs):
    """Build document records from ``(seq, url)`` pairs, using each ``seq`` as the title."""
    rows = [
        made_up.make_message(seq, made_up.make_payload(url, title=str(seq)))
        for seq, url in seq_url_pairs
    ]
    return to_document_records(
        get_valid_messages(made_up.make_df(spark, "crawl_messages", rows))
    )


def make_ranks(spark, **rank_by_url):
    rows = [(page_id(url), rank) for url, rank in rank_by_url.items()]
    return made_up.make_df(spark, "id string, pagerank double", rows)


def assert_store_contents(store, **title_and_rank_by_url):
    expected = [
        (page_id(url), *values) for url, values in title_and_rank_by_url.items()
    ]
    reopened_store = DocumentStore(store.spark, store.path)
    assert_rows(reopened_store.read().select("id", "title", "pagerank"), expected)


def test_upsert_ranks_preserves_content_and_inserts_stubs(spark, store):
    assert store.upsert_ranks(make_ranks(spark, a=1.5, b=0.0, y=None, z=2.0)) == 2
    assert_store_contents(store, a=("old", 1.5), b=("t", None), z=(None, 2.0))


def test_replace_with_ranks_clears_content(spark, store):
    assert store.replace_with_ranks(make_ranks(spark, a=1.5, z=2.0)) == 2
    assert_store_contents(store, a=(None, 1.5), b=("t", None), z=(None, 2.0))


def test_recrawl_resets_rank(spark, store):
    store.upsert_ranks(make_ranks(spark, a=3.0, b=3.0))
    assert (
        store.replace_documents(make_crawls(spark, (2, "a"), (1, "a"), (3, "c"))) == 2
    )
    assert_store_contents(store, a=("2", 0.0), b=("t", 3.0), c=("3", 0.0))


@pytest.mark.parametrize("compacted", [False, True])
def test_late_and_redelivered_crawls_are_ignored(spark, store, compacted):
    store.replace_documents(make_crawls(spark, (5, "a"), (6, "b")))
    store.upsert_ranks(make_ranks(spark, a=3.0, b=4.0))
    if compacted:
        assert store.compact() == 2
    store.replace_documents(make_crawls(spark, (5, "a"), (1, "b")))
    assert_store_contents(store, a=("5", 3.0), b=("6", 4.0))


def test_highest_seq_wins_across_upserts_until_ranks_are_recomputed(spark, store):
    def apply_rank_updates(*seq_url_pairs):
        rows = [
            (seq, made_up.START_TIME, page_id(url), float(seq))
            for seq, url in seq_url_pairs
        ]
        store.upsert_ranks(made_up.make_df(spark, "rank_updates", rows))

    apply_rank_updates((10, "a"), (1, "b"))
    store.compact()
    apply_rank_updates((5, "a"), (2, "b"))
    assert_store_contents(store, a=("old", 10.0), b=("t", 2.0))
    store.upsert_ranks(make_ranks(spark, a=0.5, b=0.5))
    apply_rank_updates((10, "a"), (3, "b"))
    assert_store_contents(store, a=("old", 0.5), b=("t", 3.0))


@pytest.mark.parametrize("crawl_is_slow", [True, False])
def test_last_commit_wins_for_concurrent_writes(spark, store, crawl_is_slow):
    writes = [
        lambda target: target.upsert_ranks(make_ranks(spark, a=7.0)),
        lambda target: target.replace_documents(make_crawls(spark, (1, "a"))),
    ]
    fast_write, slow_write = writes if crawl_is_slow else writes[::-1]
    original_append = store.table.append

    def append_after_concurrent_write(*args):
        fast_write(DocumentStore(spark, store.path))
        return original_append(*args)

    store.table.append = append_after_concurrent_write
    slow_write(store)
    assert_store_contents(store, a=("1", 0.0 if crawl_is_slow else 7.0), b=("t", None))


def test_compaction_succeeds_during_concurrent_write_and_merge(
    spark, store, monkeypatch
):
    monkeypatch.setattr(versioned, "MERGE_FAN_IN", 3)
    concurrent_store = DocumentStore(spark, store.path)
    original_replace = store.table.replace
    concurrent_store.replace_documents(make_crawls(spark, (1, "a"), (2, "b")))
    concurrent_store.delete(make_ranks(spark, b=None))

    def replace_after_concurrent_write(*args, **kwargs):
        concurrent_store.replace_documents(make_crawls(spark, (3, "c")))
        return original_replace(*args, **kwargs)

    monkeypatch.setattr(store.table, "replace", replace_after_concurrent_write)
    store.compact()
    assert_store_contents(store, a=("1", 0.0), c=("3", 0.0))


def test_backfill_preserves_ranks_and_is_idempotent(spark, store):
    archive_df = make_crawls(spark, (1, "a"), (2, "b"), (3, "c"))
    assert [store.refill_documents(archive_df) for _ in range(2)] == [3, 0]
    assert_store_contents(store, a=("1", 1.0), b=("2", None), c=("3", 0.0))


@pytest.mark.parametrize("time_ordered", [False, True])
def test_cleared_content_is_restored_by_backfill_but_not_redelivery(
    spark, tmp_path, time_ordered
):
    store = DocumentStore.create(spark, str(tmp_path), time_ordered=time_ordered)
    store.replace_documents(make_crawls(spark, (5, "a"), (6, "b")))
    store.replace_with_ranks(make_ranks(spark, a=3.0, b=4.0))
    store.replace_documents(make_crawls(spark, (5, "a")))
    assert_store_contents(store, a=(None, 3.0), b=(None, 4.0))
    archive_df = make_crawls(spark, (5, "a"), (1, "b"))
    assert [store.refill_documents(archive_df) for _ in range(2)] == [1, 0]
    assert_store_contents(store, a=("5", 3.0), b=(None, 4.0))


def test_delete_does_not_modify_initial_snapshot(spark, store, tmp_path):
    store.delete(make_ranks(spark, a=None, z=None))
    assert_store_contents(store, b=("t", None))
    store.compact()
    assert_store_contents(store, b=("t", None))
    assert spark.read.parquet(str(tmp_path / "snapshot")).count() == 2


def test_only_newer_write_restores_deleted_page(spark, store):
    store.replace_documents(make_crawls(spark, (5, "c")))
    store.replace_with_ranks(make_ranks(spark, z=2.0))
    store.delete(make_ranks(spark, a=None, b=None, c=None, z=None))
    store.apply(make_crawls(spark, (-1, "a"), (5, "c")), make_ranks(spark, b=3.0))
    assert_store_contents(store, a=("-1", 0.0), b=(None, 3.0))


def test_store_rejects_missing_paths_and_refuses_to_overwrite(spark, store, tmp_path):
    with pytest.raises(FileNotFoundError):
        DocumentStore(spark, str(tmp_path / "mistyped"))
    with pytest.raises(FileNotFoundError):
        DocumentStore.create(
            spark, str(tmp_path / "new"), snapshot=str(tmp_path / "mistyped")
        )
    assert not (tmp_path / "new").exists()
    for existing_path in (store.path, str(tmp_path / "snapshot")):
        with pytest.raises(FileExistsError):
            DocumentStore.create(spark, existing_path)
