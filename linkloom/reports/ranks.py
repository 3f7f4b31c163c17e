"""Reports on stored ranks: percentiles, changes between runs and drift from the link graph."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    desc,
    explode,
    greatest,
    lit,
    max_by,
    size,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from linkloom.graph.pagerank import DAMPING, RESET_PROBABILITY
from linkloom.operators.ordered import SkewAwareWindow
from linkloom.operators.skew import HotKeys, skew_join
from linkloom.sources.scratch import save


def percentiles(documents: DataFrame) -> DataFrame:
    """Compute the exact ``place`` and ``percentile`` of each ranked document; ties share both.

    Only the distinct ranks are sorted, split into ranges, and the result is joined back.
    """
    ranked = documents.where(col("pagerank") > 0).select("id", "pagerank")
    counts = save(ranked.groupBy("pagerank").count(), documents=F.sum("count"))
    total = counts.figures["documents"] or 1
    with_sort_key = counts.rows.withColumns({"all": lit(0), "order": -col("pagerank")})
    positions = SkewAwareWindow(
        with_sort_key, "all", "order", largest=counts.count
    ).with_preceding(with_sort_key, sums={"better": col("count")})
    hot_keys = HotKeys.find(ranked, "pagerank", largest=total)
    return skew_join(
        ranked, positions.select("pagerank", "better"), "pagerank", hot=hot_keys
    ).select(
        "id",
        "pagerank",
        (col("better") + 1).alias("place"),
        ((total - col("better")) / total).alias("percentile"),
    )


def movers(updates: DataFrame) -> DataFrame:
    """Return each page's ranks in the last two runs, with their ``ratio`` and ``movement``."""
    valid_updates = updates.where(col("pagerank") > 0)
    runs = (
        valid_updates.select(unix_micros("run_at").alias("at"))
        .distinct()
        .orderBy(desc("at"))
    )
    run_times = [row.at for row in runs.take(2)] + [None, None]
    new_run, old_run = (
        timestamp_micros(lit(ts).cast("bigint")) for ts in run_times[:2]
    )

    def get_run_rank(run_at: Column) -> Column:
        return max_by("pagerank", when(col("run_at") == run_at, col("update_seq")))

    old_rank = col("old_rank")
    new_rank = col("new_rank")
    movement = (
        when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(new_rank > old_rank, "up")
        .when(new_rank < old_rank, "down")
        .otherwise("same")
    )
    return (
        valid_updates.where(col("run_at").isin(new_run, old_run))
        .groupBy("id")
        .agg(
            get_run_rank(old_run).alias("old_rank"),
            get_run_rank(new_run).alias("new_rank"),
        )
        .withColumns({"ratio": new_rank / old_rank, "movement": movement})
    )


def residuals(documents: DataFrame, tolerated_drift: float = 0.1) -> DataFrame:
    """Compare each document's ``stored_rank`` with its ``next_rank`` after one PageRank iteration.

    A rank is ``stale`` if the two differ by more than ``tolerated_drift * next_rank``.
    """
    pages = documents.select(
        "id",
        greatest("pagerank", lit(0.0)).alias("stored_rank"),
        array_compact("children").alias("targets"),
    )
    contributions = (
        pages.select(
            "targets", try_divide("stored_rank", size("targets")).alias("share")
        )
        .select(explode("targets").alias("id"), "share")
        .groupBy("id")
        .agg(F.sum("share").alias("received"))
    )
    next_rank = RESET_PROBABILITY + DAMPING * zeroifnull("received")
    is_stale = F.abs(col("stored_rank") - next_rank) > tolerated_drift * next_rank
    return pages.join(contributions, "id", "left").select(
        "id", "stored_rank", next_rank.alias("next_rank"), is_stale.alias("stale")
    )


def compare_rankings(rankings: Mapping[str, DataFrame]) -> DataFrame:
    """Pivot named rankings into columns and add the ``max_ratio`` between each page's ranks."""
    labeled_dfs = (df.withColumn("ranking", lit(name)) for name, df in rankings.items())
    rank_cols = {
        name: when(col("ranking") == name, col("pagerank")) for name in rankings
    }
    ranks = array(*rankings)
    return (
        reduce(
            DataFrame.union,
            (df.select("id", "ranking", "pagerank") for df in labeled_dfs),
        )
        .groupBy("id")
        .agg(*(F.max(rank).alias(name) for name, rank in rank_cols.items()))
        .withColumn("max_ratio", array_max(ranks) / array_min(ranks))
    )
