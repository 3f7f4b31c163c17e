"""Incrementally update PageRank as the link table grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkloom.figures import log_metrics
from linkloom.graph.link_graph import LinkGraph
from linkloom.graph.pagerank import refine_pagerank
from linkloom.operators.links import ENDPOINT_COLUMNS, drop_incomplete_links
from linkloom.sources.schemas import LINKS_SCHEMA
from linkloom.sources.streams import Source, open_stream
from linkloom.sources.versioned import BatchId, VersionedTable
from linkloom.streaming.runner import TRIGGER_EVERY_TWO_SECONDS, start


def track_ranks(
    spark: SparkSession,
    source: Source,
    output: str,
    progress: str,
    accuracy: float = 0.02,
    trigger: str = TRIGGER_EVERY_TWO_SECONDS,
) -> StreamingQuery:
    """After each batch, publish ranks computed over all links seen so far; see `read_ranks`.

    A batch with only existing links costs one scan and changes nothing. One new link can affect
    every rank, so a batch with new links iterates over the whole graph. It warm-starts from the
    last published ranks, so smaller changes need fewer iterations.
    """
    links_table = VersionedTable(spark, f"{output}/links", LINKS_SCHEMA)
    ranks_table = _published_ranks_table(spark, output)

    def process_batch(links: DataFrame, batch: BatchId) -> None:
        if ranks_table.current().holds(batch):
            return
        incoming = links.distinct()
        existing = links_table.read().join(
            incoming, list(ENDPOINT_COLUMNS), "left_semi"
        )
        links_table.append(
            incoming.join(existing, list(ENDPOINT_COLUMNS), "left_anti"), batch
        )
        if not links_table.current().holds(batch):
            return
        graph = LinkGraph.from_links(links_table.read())
        ranks = refine_pagerank(graph, ranks_table.read(), accuracy)
        ranks_table.replace(ranks.select("id", "out_degree", "pagerank"), batch=batch)
        log_metrics(
            "track_ranks",
            batch=batch.number,
            links=graph.edge_count,
            pages=graph.vertex_count,
        )

    return start(
        drop_incomplete_links(open_stream(spark, source, LINKS_SCHEMA)),
        process_batch,
        progress,
        trigger,
    )


def read_ranks(spark: SparkSession, output: str) -> DataFrame:
    """Return the last published ``id``, ``out_degree`` and ``pagerank`` of each page."""
    return _published_ranks_table(spark, output).read()


def _published_ranks_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output}/ranks", "id string, out_degree bigint, pagerank double"
    )
