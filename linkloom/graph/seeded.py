"""Personalized PageRank from seed pages: topic-sensitive PageRank and TrustRank."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    when,
    zeroifnull,
)

from linkloom.functions.urls import page_id
from linkloom.graph.link_graph import LinkGraph
from linkloom.graph.pagerank import RESET_PROBABILITY, damped_contributions
from linkloom.graph.propagation import Propagation, previous_value
from linkloom.operators.hosts import get_pages_by_host_label
from linkloom.sources.schemas import create_empty_df
from linkloom.sources.scratch import materialize

ITERATIONS = 20

# Number of topics propagated together, as columns of a single state.
TOPICS_PER_PASS = 16


def topic_scores(
    graph: LinkGraph, start_pages: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Return ``topic``, ``id`` and ``score`` for the pages reachable from each topic's seeds.

    ``start_pages`` is a small, manually maintained list of ``url`` and ``topic``. Each topic has a
    total seed weight of 1, split evenly among its URLs that are present in the graph.
    """
    seed_ids = start_pages.where(isnotnull("topic")).select(
        "topic", page_id("url").alias("id")
    )
    seeds = materialize(
        graph.vertices.join(seed_ids.distinct(), "id").select("topic", "key")
    )
    seed_counts = seeds.groupBy("topic").count().collect()
    scores = [
        create_empty_df(seeds.sparkSession, "key bigint, topic string, score double")
    ]
    with graph.along_links() as propagation:
        for batch in batched(seed_counts, TOPICS_PER_PASS):
            scores.append(_score_topics(propagation, seeds, dict(batch), iterations))
    positive_scores = reduce(DataFrame.unionByName, scores).where(col("score") > 0)
    return graph.with_ids(positive_scores).select("topic", "id", "score")


def trust_scores(
    graph: LinkGraph,
    documents: DataFrame,
    host_labels: DataFrame,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Compute each page's ``pagerank`` and ``trust``, the portion originating from trusted hosts.

    A page whose rank comes from a link farm has a ``trusted_share`` near 0.
    """
    trusted_pages = get_pages_by_host_label(documents, host_labels, is_spam=False)
    seed_weights = graph.vertices.join(
        trusted_pages.select("id", lit(1.0).alias("trust")), "id", "left"
    )
    with graph.along_links() as propagation:
        state = _run_personalized_pagerank(
            propagation,
            seed_weights.withColumn("pagerank", lit(1.0)),
            ["pagerank", "trust"],
            iterations,
        )
    share = least(col("trust") / col("pagerank"), lit(1.0))
    return graph.with_ids(state).select(
        "id", "pagerank", "trust", share.alias("trusted_share")
    )


def _score_topics(
    links: Propagation, seeds: DataFrame, seed_counts: dict[str, int], iterations: int
) -> DataFrame:
    score_columns = {topic: f"score_{index}" for index, topic in enumerate(seed_counts)}
    seed_weights = seeds.groupBy("key").agg(
        *(
            F.max(when(col("topic") == topic, 1 / seed_counts[topic])).alias(name)
            for topic, name in score_columns.items()
        )
    )
    state = _run_personalized_pagerank(
        links, seed_weights, list(score_columns.values()), iterations
    )
    scores_by_topic = map_from_arrays(
        lit(list(score_columns)), array(*score_columns.values())
    )
    return state.select("key", explode(scores_by_topic).alias("topic", "score"))


def _run_personalized_pagerank(
    links: Propagation,
    seed_weights: DataFrame,
    score_columns: Sequence[str],
    iterations: int,
) -> DataFrame:
    """Iterate ``score = 0.15 * weight + 0.85 * contributions`` per column; missing weights are 0."""
    aggregates = {}
    for name in score_columns:
        aggregates[f"{name}_base"] = previous_value(f"{name}_base")
        aggregates[name] = RESET_PROBABILITY * zeroifnull(
            previous_value(f"{name}_base")
        ) + damped_contributions(name)
    initial_state = seed_weights.select(
        "key",
        *score_columns,
        *(col(name).alias(f"{name}_base") for name in score_columns),
    )
    return links.repeat(initial_state, links.step(**aggregates), iterations).rows
