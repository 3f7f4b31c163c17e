"""Tests that the models are accurate on held-out rows and that those rows never leak into training."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import UTC, datetime
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit, log, md5, when

from linkloom.learning import link_suggestions, page_changes, rank_estimates, spam_hosts
from linkloom.queries import models
from linkloom.queries.dataset import Dataset
from linkloom.queries.sql_parts import CRAWLS_CTE
from tests import brute_force, made_up
from tests.comparing import assert_rows, collect_sorted_rows, run_sql

CUTOFF = datetime(2024, 3, 22, tzinfo=UTC)

LATER_RECRAWLS_SQL = f"""WITH {CRAWLS_CTE}
SELECT seq, url, content <> lag(content) OVER (PARTITION BY url ORDER BY seq) AS changed
FROM (SELECT *, [title, document_text, document_type] || urls AS content FROM crawls)
QUALIFY changed NOT NULL AND arrived_at >= '{CUTOFF}'"""


@pytest.fixture(scope="module")
def data(spark, test_data):
    return Dataset(spark, str(test_data / "sf0.1"))


@pytest.fixture(scope="module", params=["odd", "empty"])
def unusual_folder(request, odd_folder, tmp_path_factory):
    empty_dir = made_up.write_tables(tmp_path_factory.mktemp("empty"), {})
    return str(odd_folder if request.param == "odd" else empty_dir)


def split_links(folder):
    links = set(
        collect_sorted_rows(run_sql("FROM relationships WHERE father <> child", folder))
    )
    test_links = {
        link for link in links if made_up.page_id("".join(link)).startswith("0")
    }
    return links - test_links, test_links


def test_rank_estimates_beat_mean_baseline_without_label_leakage(data, tmp_path):
    documents_df = data.read("document_store")
    model_path = str(tmp_path / "model")
    rows = collect_sorted_rows(rank_estimates.learn_ranks(documents_df, model_path))
    log_ranks = dict(
        collect_sorted_rows(
            documents_df.where("pagerank > 0").select("id", log("pagerank"))
        )
    )
    train_mean = fmean(log_ranks[page] for page, role, _ in rows if role == "train")
    test_pairs = [
        (math.log(rank), log_ranks[page]) for page, role, rank in rows if role == "test"
    ]
    predictions, labels = zip(*test_pairs)
    assert math.dist(predictions, labels) <= 0.7 * math.dist(
        [train_mean] * len(labels), labels
    )
    assert_rows(rank_estimates.estimate_ranks(documents_df, model_path), rows)

    factor = when(col("id").rlike("^[0-3]"), 1000).otherwise(1)
    perturbed_df = documents_df.withColumn("pagerank", col("pagerank") * factor)
    assert_rows(
        rank_estimates.learn_ranks(perturbed_df, str(tmp_path / "other")), rows, 1e-6
    )


def test_spam_scores_meet_auc_threshold_without_label_leakage(data):
    documents_df, links_df, labels_df = map(
        data.read, ("document_store", "relationships", "host_labels")
    )
    rows = collect_sorted_rows(
        spam_hosts.spam_scores(documents_df, links_df, labels_df)
    )
    label_by_host = dict(collect_sorted_rows(labels_df))
    test_pairs = [
        (score, label_by_host[host]) for host, role, score in rows if role == "test"
    ]
    assert brute_force.area_under_roc(test_pairs) >= 0.8

    perturbed_df = labels_df.withColumn(
        "is_spam", col("is_spam") != md5("host").rlike("^[0-3]")
    )
    assert_rows(
        spam_hosts.spam_scores(documents_df, links_df, perturbed_df), rows, 1e-6
    )


def test_change_scores_meet_auc_threshold_without_leaking_scored_crawl(data, tmp_path):
    messages_df = data.read("crawl_messages")
    model_path = str(tmp_path / "model")
    rows = collect_sorted_rows(
        page_changes.learn_changes(messages_df, CUTOFF, model_path)
    )
    assert (
        brute_force.area_under_roc([(score, changed) for *_, changed, score in rows])
        >= 0.65
    )

    unchanged_rows = sorted(row for row in rows if not row[2])
    seq, url, _, score = unchanged_rows[len(unchanged_rows) // 2]
    modified_payload = when(col("seq") == seq, lit(made_up.make_payload(url)))
    perturbed_df = messages_df.withColumn(
        "payload", modified_payload.otherwise(col("payload"))
    )
    rescored_df = page_changes.score_changes(
        perturbed_df.where(col("seq") <= seq), model_path
    )
    assert_rows(rescored_df.where(col("seq") == seq), [(seq, url, True, score)])


def test_link_suggestions_reach_20_percent_recall_without_leakage(spark, test_data):
    dataset = Dataset(spark, str(test_data / "sf0.01"))
    train_links, test_links = split_links(dataset.folder)
    rows = collect_sorted_rows(models.suggest_links(spark, dataset.folder))
    assert len(
        test_links & {(source, target) for source, _, target in rows}
    ) >= 0.2 * len(test_links)
    assert_rows(
        link_suggestions.suggest(made_up.make_df(spark, "relationships", train_links)),
        rows,
    )


def test_suggestions_are_new_links_with_consecutive_positions(
    strained, unusual_folder, monkeypatch
):
    monkeypatch.setattr(link_suggestions, "CANDIDATES_PER_RUN", 4)
    train_links, _ = split_links(unusual_folder)
    pages = {page for link in train_links for page in link}
    positions_by_source = defaultdict(dict)
    for source, position, target in collect_sorted_rows(
        models.suggest_links(strained, unusual_folder)
    ):
        assert target in pages - {source} and (source, target) not in train_links
        positions_by_source[source][target] = position
    assert positions_by_source.keys() == {source for source, _ in train_links}
    assert all(
        sorted(positions.values()) == [*range(1, 11)]
        for positions in positions_by_source.values()
    )


def test_every_document_gets_a_positive_finite_estimate(strained, unusual_folder):
    expected_sql = """SELECT id, CASE WHEN (pagerank > 0) IS NOT TRUE THEN 'unranked'
        WHEN id GLOB '[0-3]*' THEN 'test' ELSE 'train' END, true FROM document_store"""
    estimates_df = models.estimate_missing_ranks(strained, unusual_folder)
    is_valid = (col("estimated_rank") > 0) & (col("estimated_rank") < math.inf)
    assert_rows(
        estimates_df.select("id", "role", is_valid),
        collect_sorted_rows(run_sql(expected_sql, unusual_folder)),
    )


def test_every_stored_host_gets_a_score(strained, unusual_folder):
    expected_sql = """SELECT host, CASE WHEN is_spam IS NULL THEN 'unlabelled'
        WHEN md5(host) GLOB '[0-3]*' THEN 'test' ELSE 'train' END, true
    FROM (SELECT DISTINCT lower(regexp_extract(url, '://([^/:?#]*)', 1)) host FROM document_store)
    LEFT JOIN host_labels USING (host) WHERE host <> ''"""
    scores_df = models.classify_spam_hosts(strained, unusual_folder)
    is_valid = col("spam_score").between(0, 1)
    assert_rows(
        scores_df.select("host", "role", is_valid),
        collect_sorted_rows(run_sql(expected_sql, unusual_folder)),
    )


def test_every_recrawl_since_cutoff_gets_a_score(strained, unusual_folder):
    scores_df = models.predict_page_change(strained, unusual_folder)
    valid_df = scores_df.where(col("change_score").between(0, 1)).drop("change_score")
    assert_rows(
        valid_df, collect_sorted_rows(run_sql(LATER_RECRAWLS_SQL, unusual_folder))
    )
