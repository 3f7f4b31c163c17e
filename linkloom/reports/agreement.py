"""Rank correlation between consecutive rank runs."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lag,
    max_by,
    posexplode,
    shiftright,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    zeroifnull,
)

from linkloom.operators.ordered import SkewAwareWindow, with_ordered_key
from linkloom.operators.skew import skew_join
from linkloom.sources.scratch import materialize, save

# Pairs are counted in progressively coarser blocks of ordered keys. Each entry is the number of
# low-order bits that a block spans.
_BLOCK_BITS = (0, 20, 38, 44, 63)


def run_agreement(updates: DataFrame) -> DataFrame:
    """Compute ``shared_pages`` and two rank correlations for each pair of consecutive runs.

    ``spearman`` assigns ties their average position, and ``kendall`` is tau-b. Both are exact, and
    are null unless each run has at least two distinct ranks among the shared pages.
    """
    ranks = materialize(
        updates.where(col("pagerank") > 0)
        .groupBy("run_at", "id")
        .agg(max_by("pagerank", "update_seq").alias("new"))
    )
    previous_run = lag("run_at").over(Window.orderBy("run_at")).alias("previous_run_at")
    runs = materialize(
        ranks.select("run_at").distinct().select("run_at", previous_run).dropna()
    )
    joint_counts = materialize(
        skew_join(ranks, runs, "run_at")
        .join(ranks.toDF("previous_run_at", "id", "old"), ["previous_run_at", "id"])
        .groupBy("run_at", "old", "new")
        .agg(count("*").alias("pages"))
    )

    def weighted_sum(value: Column) -> Column:
        return F.sum(col("pages") * value)

    def correlation(
        numerator: Column, old_sum_sq: Column, new_sum_sq: Column
    ) -> Column:
        return try_divide(numerator, sqrt(old_sum_sq * new_sum_sq))

    x = col("old_place")
    y = col("new_place")
    page_count = F.sum("pages")
    centered_ranks = _with_centered_ranks(
        _with_centered_ranks(joint_counts, "old"), "new"
    )
    run_stats = centered_ranks.groupBy("run_at").agg(
        page_count.alias("shared_pages"),
        correlation(
            weighted_sum(x * y), weighted_sum(x * x), weighted_sum(y * y)
        ).alias("spearman"),
        (weighted_sum(col("old_others")) / 2).alias("untied_old"),
        (weighted_sum(col("new_others")) / 2).alias("untied_new"),
        ((F.pow(page_count, 2) - weighted_sum(col("pages") * 1.0)) / 2).alias(
            "untied_either"
        ),
    )
    untied_both = col("untied_old") + col("untied_new") - col("untied_either")
    net_concordant = untied_both - 2 * col("discordant")
    return (
        runs.join(run_stats, "run_at", "left")
        .join(_count_discordant_pairs(joint_counts), "run_at", "left")
        .select(
            "run_at",
            "previous_run_at",
            zeroifnull("shared_pages").alias("shared_pages"),
            "spearman",
            correlation(net_concordant, col("untied_old"), col("untied_new")).alias(
                "kendall"
            ),
        )
    )


def _with_centered_ranks(joint_counts: DataFrame, rank_col: str) -> DataFrame:
    """Add each rank's zero-centered average position and the count of pages not tied with it."""
    joint_counts = joint_counts.withColumn("value", struct("run_at", rank_col))
    ties = save(
        joint_counts.groupBy("run_at", rank_col, "value").agg(
            F.sum("pages").alias("tied")
        )
    )
    totals = ties.rows.groupBy("run_at").agg(F.sum("tied").cast("double").alias("all"))
    with_totals = skew_join(ties.rows, totals, "run_at")
    run_window = SkewAwareWindow(ties.rows, "run_at", rank_col, largest=ties.count)
    positions = run_window.with_preceding(
        with_totals, sums={"lower": col("tied")}
    ).select(
        "value",
        (col("lower") + (col("tied") - col("all")) / 2).alias(f"{rank_col}_place"),
        (col("all") - col("tied")).alias(f"{rank_col}_others"),
    )
    return materialize(skew_join(joint_counts, positions, "value").drop("value"))


def _count_discordant_pairs(joint_counts: DataFrame) -> DataFrame:
    """Count page pairs that the two runs rank in opposite order, without enumerating them.

    A pair falls within one block of the old ordering, or else within one block of the new ordering,
    or else spans two cells in the grid of those blocks. The last case is the same problem at a
    coarser granularity.
    """

    def count_inversions(block: pa.Table) -> pa.Table:
        block = block.sort_by([("x", "ascending"), ("y", "ascending")])
        _, dense_ranks = np.unique(block["y"].to_numpy(), return_inverse=True)
        weights = block["pages"].to_numpy().astype(float)
        inversions = 0.0
        # Count each inversion at its most significant differing bit: for each row with the bit
        # clear, sum the weights of preceding rows that share its prefix and have the bit set.
        for bit in range(int(dense_ranks.max()).bit_length()):
            order = (dense_ranks >> bit + 1).argsort(kind="stable")
            prefix = dense_ranks[order] >> bit + 1
            is_set = dense_ranks[order] >> bit & 1
            cum_weights = np.append(0, (weights[order] * is_set).cumsum())
            preceding_weights = (
                cum_weights[:-1] - cum_weights[prefix.searchsorted(prefix)]
            )
            inversions += preceding_weights @ (weights[order] * (1 - is_set))
        return pa.table({"run": block["run"][:1], "discordant": [inversions]})

    for key_col, sort_cols in {"x": ("old", "new"), "y": ("new", "old")}.items():
        with_sort_key = joint_counts.withColumn("order", struct("run_at", *sort_cols))
        joint_counts = materialize(
            with_ordered_key(with_sort_key, "order", key_col).drop("order")
        )

    def coarsen_keys(
        block_col: str, block_bits: int, x_bits: int, y_bits: int
    ) -> Column:
        shifts = {
            "block": (block_col, block_bits),
            "x": ("x", x_bits),
            "y": ("y", y_bits),
        }
        return struct(
            *(shiftright(*shift).alias(name) for name, shift in shifts.items())
        )

    block_keys = []
    for fine, coarse in pairwise(_BLOCK_BITS):
        block_keys += [
            coarsen_keys("x", coarse, fine, fine),
            coarsen_keys("y", coarse, coarse, fine),
        ]
    return (
        joint_counts.withColumn("run", unix_micros("run_at"))
        .select("run", "pages", posexplode(array(*block_keys)).alias("view", "seen"))
        .groupBy("run", "view", "seen.block", "seen.x", "seen.y")
        .agg(F.sum("pages").alias("pages"))
        .groupBy("run", "view", "block")
        .applyInArrow(count_inversions, "run bigint, discordant double")
        .groupBy(timestamp_micros("run").alias("run_at"))
        .agg(F.sum("discordant").alias("discordant"))
    )
