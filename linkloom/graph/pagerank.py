"""The three PageRank variants used by the jobs.

All of them solve ``rank = 0.15 + 0.85 * sum(source rank * share)`` without normalising: the rank
of dangling pages is not redistributed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    when,
    zeroifnull,
)

from linkloom.graph.link_graph import OUTSIDE_KEY, LinkGraph
from linkloom.graph.propagation import (
    CHECKPOINT_INTERVAL,
    fits_one_task,
    previous_value,
    sent,
)
from linkloom.sources.scratch import save

# The base rank of every page, and the fraction of a rank that is propagated.
RESET_PROBABILITY = 0.15
DAMPING = 0.85

# The threshold a delta must exceed to propagate, and the length of a fixed-iteration run.
TOLERANCE = 0.0001
FIXED_ITERATIONS = 10

# Prune the edges once at most this fraction of the pages is still gaining rank.
_PRUNE_THRESHOLD = 0.5


def damped_contributions(column_name: str) -> Column:
    """Return a step aggregate for the damped sum of a page's incoming contributions."""
    return DAMPING * coalesce(_sum_contributions(column_name), lit(0.0))


def run_pagerank_until_convergence(
    graph: LinkGraph, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute each vertex's ``pagerank``, iterating until no delta above ``tolerance`` propagates.

    Pages propagate only their ``delta``, the amount received in the last step, so most become
    inactive early. Inactive pages are dropped from the state at each checkpoint, so later steps
    sort, shuffle and write only pages that still send or receive. Once few pages are active, the
    graph is also pruned to their outgoing edges. If another page then needs to send, the steps
    since the last checkpoint are rerun on the full graph, so pruning does not affect the result.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be above 0")
    is_active = col("delta") > tolerance
    contributions = damped_contributions("delta")
    is_gaining = col("gain") > tolerance
    metrics = {
        "unsettled": count_if(is_active & col("is_father")),
        "gaining": count_if(is_gaining),
        "escaped": count_if(col("key") == OUTSIDE_KEY),
    }
    states = [
        graph.vertices.select(
            "key",
            lit(RESET_PROBABILITY).alias("gain"),
            lit(RESET_PROBABILITY).alias("delta"),
        )
    ]

    def run_on_subgraph(subgraph: LinkGraph) -> LinkGraph | None:
        """Append checkpoints to ``states``; return the next graph to use, or None if converged."""
        with subgraph.along_links("out_degree") as propagation:
            gain = zeroifnull(previous_value("gain")) + contributions
            step = propagation.step(
                is_active,
                gain=gain,
                delta=contributions,
                is_father=previous_value("out_degree") > 0,
            )
            while True:
                active_pages = states[-1].where(is_active).withColumn("gain", lit(0.0))
                checkpoint = propagation.repeat(
                    active_pages, step, CHECKPOINT_INTERVAL, **metrics
                )
                if checkpoint.figures["escaped"]:
                    return graph
                states.append(checkpoint.rows.drop("is_father"))
                if not checkpoint.figures["unsettled"]:
                    return None
                mostly_converged = (
                    checkpoint.figures["gaining"]
                    <= _PRUNE_THRESHOLD * subgraph.vertex_count
                )
                if mostly_converged and not fits_one_task(
                    checkpoint.rows.sparkSession, subgraph.edge_count
                ):
                    return subgraph.links_of(checkpoint.rows.where(is_gaining))

    subgraph = graph
    while subgraph:
        subgraph = run_on_subgraph(subgraph)
    ranks = (
        reduce(DataFrame.union, states)
        .groupBy("key")
        .agg(F.sum("gain").alias("pagerank"))
    )
    return graph.with_ids(ranks)


def run_pagerank_fixed_iterations(
    graph: LinkGraph, iterations: int = FIXED_ITERATIONS
) -> DataFrame:
    """Run a fixed number of PageRank iterations, starting pages with outgoing links at rank 1.

    A page that receives nothing in an iteration loses its rank and sends nothing in the next, so
    only vertices at the end of a walk of length ``iterations`` are returned.
    """
    initial_state = graph.vertices.where(col("out_degree") > 0).withColumn(
        "pagerank", lit(1.0)
    )
    has_rank = isnotnull("pagerank")
    with graph.along_links() as propagation:
        step = propagation.step(
            has_rank,
            pagerank=RESET_PROBABILITY + DAMPING * _sum_contributions("pagerank"),
        )
        state = propagation.repeat(initial_state, step, iterations).rows
    return graph.with_ids(state.where(has_rank))


def refine_pagerank(
    graph: LinkGraph, initial_ranks: DataFrame, tolerance: float
) -> DataFrame:
    """Warm-start PageRank from ``initial_ranks``, with a relative error of at most ``tolerance``.

    One step over all edges computes each page's *residual*: how far its initial rank (``id``,
    ``pagerank``) is from satisfying the equation. After that, only pages with a residual above
    ``tolerance * 0.15`` update their rank and send, so good estimates leave most edges unused. The
    errors satisfy the same equation as the ranks, with the residuals in place of 0.15, so the bound
    holds for every page regardless of the initial ranks.
    """
    if tolerance <= 0:
        raise ValueError("the accuracy must be above 0")
    clamped_rank = least(
        greatest("pagerank", lit(RESET_PROBABILITY)), lit(float(graph.vertex_count))
    )
    initial_state = graph.vertices.join(
        initial_ranks.select("id", "pagerank"), "id", "left"
    ).select("key", clamped_rank.alias("pagerank"))
    exceeds_tolerance = F.abs("residual") > tolerance * RESET_PROBABILITY
    correction = zeroifnull(previous_value(when(exceeds_tolerance, col("residual"))))
    with graph.along_links() as propagation:
        compute_residuals = propagation.step(
            pagerank=previous_value("pagerank"),
            residual=RESET_PROBABILITY
            + damped_contributions("pagerank")
            - previous_value("pagerank"),
        )
        apply_corrections = propagation.step(
            exceeds_tolerance,
            pagerank=previous_value("pagerank") + correction,
            residual=previous_value("residual")
            - correction
            + damped_contributions("residual"),
        )
        state = propagation.settle(
            compute_residuals(initial_state), apply_corrections, exceeds_tolerance
        )
    rank = col("pagerank") + col("residual")
    return graph.with_ids(state.select("key", rank.alias("pagerank")))


def with_scaled_rank(ranks: DataFrame) -> DataFrame:
    """Add ``scaled_rank``, normalised to a mean of 1 so it is comparable across graph sizes."""
    materialized = save(ranks, total=F.sum("pagerank"))
    scaled_rank = (
        col("pagerank")
        * materialized.count
        / lit(materialized.figures["total"]).cast("double")
    )
    return materialized.rows.withColumn("scaled_rank", scaled_rank)


def _sum_contributions(column_name: str) -> Column:
    """Return a step aggregate summing a page's incoming contributions; null if there are none."""
    return F.sum(sent(col(column_name) * col("share")))
