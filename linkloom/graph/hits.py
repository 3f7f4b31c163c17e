"""HITS hub and authority scores (Kleinberg, 1999)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from linkloom.graph.link_graph import LinkGraph, add_reverse_edges
from linkloom.graph.propagation import CHECKPOINT_INTERVAL, previous_value, sent


def hub_and_authority_scores(graph: LinkGraph, iterations: int = 10) -> DataFrame:
    """Compute the HITS ``hub`` and ``authority`` scores for each ``id``.

    Each score sums to 1. Normalisation commutes with the sums, so it is applied only at
    checkpoints, where the totals are available at no extra cost.
    """
    state = graph.vertices.select(
        "key", lit(1.0).alias("hub"), lit(0.0).alias("authority")
    )
    iterations_per_checkpoint = CHECKPOINT_INTERVAL // 2
    with graph.along(add_reverse_edges(graph.edges)) as propagation:
        update_authorities = propagation.step(
            col("forward"), authority=zeroifnull(F.sum(sent("hub")))
        )
        update_hubs = propagation.step(
            ~col("forward"),
            hub=zeroifnull(F.sum(sent("authority"))),
            authority=previous_value("authority"),
        )
        for completed in range(0, iterations, iterations_per_checkpoint):
            checkpoint = propagation.repeat(
                state,
                lambda scores: update_hubs(update_authorities(scores)),
                min(iterations_per_checkpoint, iterations - completed),
                hub=F.sum("hub"),
                authority=F.sum("authority"),
            )
            state = checkpoint.rows.withColumns(
                {
                    name: col(name) / (checkpoint.figures[name] or 1.0)
                    for name in ("hub", "authority")
                }
            )
    return graph.with_ids(state).select("id", "hub", "authority")
