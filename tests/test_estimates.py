"""Tests that approximate queries stay within their error bounds of the exact values."""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from linkloom.queries import monitoring
from linkloom.streaming import rerank
from linkloom.streaming.runner import TRIGGER_AVAILABLE_NOW
from tests import brute_force, made_up
from tests.comparing import collect_sorted_rows, run_sql


@pytest.fixture(scope="module", params=["ordinary", "odd", "empty"])
def folder(request, test_data, odd_folder, tmp_path_factory):
    empty_dir = made_up.write_tables(tmp_path_factory.mktemp("empty"), {})
    return str(
        {"ordinary": test_data / "sf0.01", "odd": odd_folder, "empty": empty_dir}[
            request.param
        ]
    )


def query_rows(sql, folder):
    return collect_sorted_rows(run_sql(sql, folder))


def distinct_links(rows):
    return {link for link in rows if None not in link}


def test_link_totals_are_within_five_percent(spark, folder):
    rows = query_rows("FROM relationships", folder)
    sources, targets = ({row[i] for row in rows} - {None} for i in (0, 1))
    exact = [len(set(rows)), len(sources), len(targets), len(sources | targets)]
    total, *estimates = monitoring.approx_link_totals(spark, folder).first()
    assert total == len(rows)
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_most_linked_reports_all_heavy_hitters_and_no_rare_targets(spark, folder):
    exact = Counter(
        target
        for _, target in query_rows("FROM relationships WHERE child NOT NULL", folder)
    )
    error_bound = 0.0005 * exact.total()
    estimates = dict(collect_sorted_rows(monitoring.approx_most_linked(spark, folder)))
    assert {
        target for target, count in exact.items() if count >= 2 * error_bound
    } <= estimates.keys()
    assert all(exact[target] >= error_bound for target in estimates)
    assert estimates == pytest.approx(
        {target: exact[target] for target in estimates}, abs=error_bound
    )


def test_quantiles_are_stored_ranks_within_half_a_percentile(spark, folder):
    ranks_by_type = defaultdict(list)
    ranked_pages_sql = (
        "SELECT document_type, pagerank FROM document_store WHERE pagerank > 0"
    )
    for document_type, rank in query_rows(ranked_pages_sql, folder):
        ranks_by_type[
            (document_type or "").split(";")[0].strip(" ").lower() or "unknown"
        ].append(rank)
    rows = collect_sorted_rows(monitoring.approx_rank_quantiles(spark, folder))
    assert len(rows) == 5 * len(ranks_by_type)
    for media_type, percentile, page_count, rank in rows:
        sorted_ranks = sorted(ranks_by_type[media_type])
        assert page_count == len(sorted_ranks) and rank in sorted_ranks
        assert bisect_left(sorted_ranks, rank) <= (percentile + 0.5) / 100 * page_count
        assert bisect_right(sorted_ranks, rank) >= (percentile - 0.5) / 100 * page_count


def test_daily_weekly_and_cumulative_url_counts_are_within_five_percent(
    strained, folder
):
    url_lists_by_day = defaultdict(list)
    for *_, arrived_at, payload in query_rows(
        "SELECT DISTINCT * FROM crawl_messages", folder
    ):
        if brute_force.validate_payload(payload)[0] == "valid":
            url_lists_by_day[arrived_at.date()].append(
                json.loads(payload.decode(errors="replace"))["urls"]
            )

    def count_distinct_urls(window_days, end_date):
        window_dates = [
            day for day in url_lists_by_day if 0 <= (end_date - day).days < window_days
        ]
        return len(
            {
                url
                for day in window_dates
                for urls in url_lists_by_day[day]
                for url in urls
            }
        )

    rows = collect_sorted_rows(monitoring.approx_daily_urls(strained, folder))
    assert {day: count for day, count, *_ in rows} == {
        day: len(url_lists_by_day[day]) for day in url_lists_by_day
    }
    for day, _, *estimates in rows:
        exact = [
            count_distinct_urls(window_days, day) for window_days in (1, 7, 10_000)
        ]
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_supporter_counts_are_mostly_within_20_percent_and_always_within_3x(
    spark, folder
):
    links = distinct_links(query_rows("FROM relationships", folder))
    rows = monitoring.approx_supporters(spark, folder).collect()
    referrer_counts = Counter(target for source, target in links if source != target)
    assert all(row.referrers == referrer_counts[row.id] for row in rows)
    assert all(1 <= row.within_two <= row.within_three for row in rows)
    for max_hops, column in ((2, "within_two"), (3, "within_three")):
        exact_counts = brute_force.count_supporters(links, max_hops)
        pairs = [(row[column], exact_counts[row.id]) for row in rows]
        assert len(pairs) == len(exact_counts)
        assert all(exact / 3 <= estimate <= exact * 3 for estimate, exact in pairs)
        num_within_tolerance = sum(
            estimate == pytest.approx(exact, rel=0.2, abs=2)
            for estimate, exact in pairs
        )
        assert num_within_tolerance >= 0.95 * len(pairs)


def assert_ranks_are_fresh(ranks_df, link_rows):
    links = distinct_links(link_rows)
    out_degree = Counter(source for source, _ in links)
    actual = collect_sorted_rows(ranks_df)
    assert all(degree == out_degree[page] for page, degree, _ in actual)
    ranks = {page: rank for page, _, rank in actual}
    assert ranks == pytest.approx(brute_force.exact_ranks(links), rel=0.02)


def test_final_streaming_ranks_are_within_two_percent(spark, folder):
    ranks_df = monitoring.rerank_stream(spark, folder)
    assert_ranks_are_fresh(ranks_df, query_rows("FROM relationships", folder))


def test_streaming_ranks_reflect_ingested_links_after_each_restart(spark, tmp_path):
    rows = made_up.generate_edge_case_tables()["relationships"]
    output_dir = str(tmp_path / "output")
    checkpoint_dir = str(tmp_path / "progress")
    for start, end in ((0, 40), (40, len(rows))):
        source_dir = made_up.append_parquet_file(
            tmp_path / "in", "relationships", rows[start:end]
        )
        query = rerank.track_ranks(
            spark, source_dir, output_dir, checkpoint_dir, trigger=TRIGGER_AVAILABLE_NOW
        )
        query.awaitTermination()
        assert_ranks_are_fresh(rerank.read_ranks(spark, output_dir), rows[:end])
