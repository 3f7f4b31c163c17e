"""Compare each deterministic query with its reference SQL on typical, edge-case and empty data."""

from __future__ import annotations

import pytest

from linkloom.queries import graph, ingest, links, monitoring, search, store
from tests import made_up
from tests.ahead import computed_ahead
from tests.comparing import assert_same_table, run_sql

REFERENCE_SQL_BY_QUERY = {
    ingest.ingest_documents_stream: ingest.INGESTED_STORE_SQL,
    ingest.ingest_documents_and_links_stream: ingest.APPENDED_LINK_TABLE_SQL,
    ingest.ingest_from_start_position: ingest.STORE_WITHOUT_BACKLOG_SQL,
    ingest.ingest_halt_on_bad_message: ingest.INGESTED_STORE_SQL,
    ingest.merge_crawls_and_ranks_stream: ingest.MULTI_WRITER_STORE_SQL,
    ingest.validate_crawl_messages: ingest.MESSAGE_VERDICTS_SQL,
    ingest.build_document_records: ingest.DOCUMENT_RECORDS_SQL,
    ingest.backfill_documents_keep_rank: ingest.BACKFILLED_STORE_SQL,
    ingest.document_version_history: ingest.PAGE_VERSIONS_SQL,
    ingest.link_changes_between_crawls: ingest.LINK_CHANGES_SQL,
    ingest.crawl_frontier: ingest.FRONTIER_SQL,
    ingest.export_index_changes: ingest.INDEX_CHANGES_SQL,
    ingest.recrawl_schedule: ingest.FETCH_ORDER_SQL,
    ingest.replay_repaired_messages: ingest.REPAIRED_STORE_SQL,
    links.rebuild_link_table: links.REBUILT_LINKS_SQL,
    links.link_table_totals: links.LINK_TOTALS_SQL,
    links.attach_link_table: links.TOTALS_BY_STAGE_SQL,
    links.compact_link_table: links.COMPACTED_LINKS_SQL,
    links.refresh_recrawled_links: links.REFRESHED_LINKS_SQL,
    links.repair_link_table: links.REPAIRED_LINKS_SQL,
    links.load_link_file: links.LINE_VERDICTS_SQL,
    links.export_link_file: links.EXPORTED_LINES_SQL,
    links.adjacency_lists: links.CHILD_LISTS_SQL,
    links.reconcile_links_with_store: links.LINK_DISAGREEMENTS_SQL,
    links.degree_distribution: links.DEGREE_HISTOGRAM_SQL,
    store.upsert_rank_updates: store.UPDATED_STORE_SQL,
    store.purge_spam_hosts: store.PURGED_STORE_SQL,
    store.prune_unlinked_stubs: store.PRUNED_STORE_SQL,
    store.compact_document_store: store.COMPACTED_STORE_SQL,
    store.audit_document_store: store.DOCUMENT_PROBLEMS_SQL,
    store.url_variant_groups: store.URL_VARIANTS_SQL,
    store.orphan_and_dead_end_pages: store.ORPHANS_AND_DEAD_ENDS_SQL,
    store.rank_percentiles: store.PERCENTILES_SQL,
    store.rank_movers: store.MOVERS_SQL,
    store.rank_run_agreement: store.RUN_CORRELATIONS_SQL,
    store.rank_residuals: store.RESIDUALS_SQL,
    search.top_ranked_pages: search.TOP_PAGES_SQL,
    search.top_pages_per_host: search.TOP_PAGES_PER_HOST_SQL,
    search.title_term_index: search.TOP_PAGES_PER_TERM_SQL,
    search.top_backlinks: search.TOP_REFERRERS_SQL,
    search.related_pages: search.COCITED_PAGES_SQL,
    search.host_summary: search.SITE_SUMMARIES_SQL,
    search.host_rank_flows: search.SITE_RANK_FLOWS_SQL,
    search.host_link_graph: search.SITE_LINKS_SQL,
    search.host_rank: search.SITE_RANKS_SQL,
    graph.topic_rank: graph.TOPIC_SCORES_SQL,
    graph.trust_rank: graph.TRUST_SCORES_SQL,
    graph.hubs_and_authorities: graph.HUB_AND_AUTHORITY_SCORES_SQL,
    graph.weak_components: graph.WEAK_COMPONENTS_SQL,
    graph.strong_components: graph.STRONG_COMPONENTS_SQL,
    graph.bow_tie_regions: graph.BOW_TIE_SQL,
    graph.link_communities: graph.COMMUNITIES_SQL,
    graph.click_depth: graph.CLICK_DEPTHS_SQL,
    graph.dense_link_core: graph.DENSE_CORE_SQL,
    graph.triangle_counts: graph.LOCAL_CLUSTERING_SQL,
    monitoring.shard_progress_stream: monitoring.SHARD_PROGRESS_SQL,
    monitoring.ingest_health_stream: monitoring.HOURLY_HEALTH_SQL,
    monitoring.host_bursts_stream: monitoring.BURSTS_SQL,
    monitoring.crawl_sessions_stream: monitoring.VISITS_SQL,
    monitoring.discovery_to_crawl_stream: monitoring.DISCOVERIES_SQL,
    monitoring.stale_overwrites_stream: monitoring.STALE_OVERWRITES_SQL,
    monitoring.inlink_counts_stream: monitoring.REFERRER_COUNTS_SQL,
}


@pytest.fixture(scope="module")
def results(request, spark, strained, test_data, odd_folder, tmp_path_factory):
    inputs = {
        "ordinary": (spark, test_data / "sf0.001"),
        "odd": (strained, odd_folder),
        "empty": (spark, made_up.write_tables(tmp_path_factory.mktemp("empty"), {})),
    }

    def run_query_and_reference(query, tables):
        session, input_dir = inputs[tables]
        return query(session, str(input_dir)).toArrow(), run_sql(
            REFERENCE_SQL_BY_QUERY[query], input_dir
        )

    with computed_ahead(request, run_query_and_reference) as futures:
        yield futures


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
@pytest.mark.parametrize("tables", ["ordinary", "odd", "empty"])
def test_query_matches_reference_sql(request, results, query, tables):
    assert_same_table(*results[request.node.nodeid].result())
