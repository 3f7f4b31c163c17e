"""Low-cost approximate metrics for routine monitoring, using fixed-size mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode_outer,
    spark_partition_id,
    transform,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from linkloom.functions.text import media_type_of
from linkloom.functions.times import utc_date
from linkloom.operators.messages import deduplicate_by_seq, get_valid_messages

# 2**14 HyperLogLog registers: 16 KB and a standard error of 0.8%.
SKETCH_BITS = 14

# Per-partition sketches are first merged into this many groups, so no task receives all of them.
MERGE_GROUPS = 256

# The relative error in a quantile's position is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def link_table_sizes(links: DataFrame) -> DataFrame:
    """Count ``total_rows`` exactly and estimate the distinct rows, fathers, children and pages."""
    father, child = (
        when(isnotnull(name), xxhash64(name)) for name in ("father", "child")
    )
    link_hash = xxhash64(isnull("father"), "father", "child")
    partial_aggs = links.groupBy(_merge_group()).agg(
        count("*").alias("rows"),
        _hll_sketch(link_hash).alias("pairs"),
        _hll_sketch(father).alias("fathers"),
        _hll_sketch(child).alias("children"),
    )
    father_sketch = hll_union_agg("fathers")
    child_sketch = hll_union_agg("children")
    return partial_aggs.agg(
        zeroifnull(F.sum("rows")).alias("total_rows"),
        hll_sketch_estimate(hll_union_agg("pairs")).alias("distinct_rows"),
        hll_sketch_estimate(father_sketch).alias("fathers"),
        hll_sketch_estimate(child_sketch).alias("children"),
        hll_sketch_estimate(hll_union(father_sketch, child_sketch)).alias("pages"),
    )


def dominant_targets(links: DataFrame, share: float = 0.001) -> DataFrame:
    """Find the heavy hitters among link targets.

    The result has every ``child`` with at least ``share`` of the rows, and none with under half
    that share. A frequent-items sketch has an error below 3.5 * rows / tracked items, regardless of
    row order. It is sized to keep the error under a quarter of ``share``, and the threshold is set
    at three quarters of ``share``.
    """
    max_tracked = math.ceil(16 / share)
    k = math.ceil(2 / share)
    partial_aggs = (
        links.where(isnotnull("child"))
        .groupBy(_merge_group())
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(child, {max_tracked})").alias("sketch"),
        )
    )
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    return (
        partial_aggs.groupBy(lit(True))
        .agg(F.sum("rows").alias("rows"), expr(top_k_expr).alias("top"))
        .select("rows", inline("top").alias("child", "estimated_rows"))
        .where(col("estimated_rows") >= 0.75 * share * col("rows"))
        .drop("rows")
    )


def rank_quantiles(
    documents: DataFrame, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate ``pagerank`` percentiles over the ranked ``pages`` of each media type."""
    fractions = [percent / 100 for percent in percents]
    quantile_map = map_from_arrays(
        lit(list(percents)).cast("array<bigint>"), "quantiles"
    )
    return (
        documents.where(col("pagerank") > 0)
        .groupBy(media_type_of("document_type").alias("media_type"))
        .agg(
            count("*").alias("pages"),
            percentile_approx("pagerank", fractions, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select(
            "media_type", "pages", explode(quantile_map).alias("percent", "pagerank")
        )
        .select("media_type", "percent", "pages", "pagerank")
    )


def urls_seen(messages: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct linked URLs per ``crawl_date``.

    Longer periods merge the daily sketches, so the windows process only one row per day.
    """
    crawls = get_valid_messages(messages).select(
        "seq",
        utc_date("arrived_at").alias("crawl_date"),
        transform("urls", lambda url: xxhash64(url)).alias("hashes"),
    )
    daily_sketches = (
        deduplicate_by_seq(crawls)
        .select("crawl_date", posexplode_outer("hashes").alias("index", "hash"))
        .groupBy("crawl_date")
        .agg(
            count_if(zeroifnull("index") == 0).alias("messages"),
            _hll_sketch("hash").alias("urls"),
        )
    )
    cumulative_window = Window.orderBy(unix_date("crawl_date"))
    week_window = cumulative_window.rangeBetween(-6, 0)
    return daily_sketches.select(
        "crawl_date",
        "messages",
        hll_sketch_estimate("urls").alias("urls_day"),
        hll_sketch_estimate(hll_union_agg("urls").over(week_window)).alias("urls_week"),
        hll_sketch_estimate(hll_union_agg("urls").over(cumulative_window)).alias(
            "urls_so_far"
        ),
    )


def _hll_sketch(value: Column | str) -> Column:
    return hll_sketch_agg(value, SKETCH_BITS)


def _merge_group() -> Column:
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
