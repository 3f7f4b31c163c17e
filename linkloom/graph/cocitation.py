"""Find related pages by co-citation: pages that the same documents link to.

Generating all pairs from a hub's outlink list is quadratic, and skipping hubs gives wrong results.
This module computes the exact result without doing either. Only short lists are self-joined
directly. Long lists are pruned in two ways:

* Pages that appear in exactly the same long lists form a group. They all tie, and ties are broken
  by smallest id, so only a group's first few pages (its *leaders*) are compared. The last leader
  represents the rest of its group. Any number of long lists covering the same pages therefore
  yields only a few leaders.
* Each leader's longest few lists (its *top lists*, in the ``portals`` column) are handled
  separately: two leaders are never paired within a list that is a top list of both. Among leaders
  that share only a set of top lists, again only the first few can appear in any page's results.

The remaining pairs are generated between groups, rather than pages, whose long lists differ beyond
their top lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_intersect,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    getbit,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from linkloom.operators.links import cited_pages
from linkloom.operators.ordered import with_ordered_key
from linkloom.operators.skew import (
    skew_join,
    skew_join_endpoints,
    disable_broadcast,
    top_per_group,
)
from linkloom.sources.scratch import materialize

MIN_SHARED_REFERRERS = 2

# Lists above this size are long. Any that still need pairing are split into blocks of this size.
BLOCK_SIZE = 64

# Limit top lists per leader, as each doubles the subset count. Other long lists are self-joined.
MAX_LONG_LISTS_PER_PAGE = 6


def most_cocited(
    documents: DataFrame, places: int = 5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the top ``related_id`` values for each ``id``, ranked by ``shared_referrers``."""
    entries = _explode_distinct_lists(documents, block_size)
    pages = _assign_representatives(entries, places)
    cited = materialize(skew_join(entries, pages, "id").drop("id"))
    long_list_entries = cited.where(col("long") & (col("key") == col("stand_in")))
    leaders = materialize(_get_leaders_with_top_lists(long_list_entries))
    long_pairs = materialize(
        pairs_within_long_lists(long_list_entries, leaders, block_size)
        .unionByName(_generate_long_list_pairs(leaders, places))
        .groupBy(
            least("key", "other").alias("low"), greatest("key", "other").alias("high")
        )
        .agg(
            F.sum("in_lists").alias("in_lists"), F.max("in_portals").alias("in_portals")
        )
    )

    top_long_pairs = _select_top_related(
        _symmetrize_pairs(long_pairs, col("in_lists") + col("in_portals")), places
    )
    inherited_pairs = skew_join(
        pages, top_long_pairs.withColumnRenamed("page", "stand_in"), "stand_in"
    )
    candidates = (
        _generate_short_list_pairs(cited.where(~col("long")), leaders, long_pairs)
        .union(inherited_pairs.select("key", "related", "shared_referrers"))
        .groupBy("page", "related")
        .agg(F.max("shared_referrers").alias("shared_referrers"))
    )
    top_related = materialize(_select_top_related(candidates, places))
    pairs_with_ids = skew_join_endpoints(
        top_related, ("page", "related"), pages.select("key", "id")
    )
    return pairs_with_ids.select(
        col("page_id").alias("id"), "place", "related_id", "shared_referrers"
    )


def pairs_within_long_lists(
    cited: DataFrame, leaders: DataFrame, block_size: int
) -> DataFrame:
    """Pair leaders within each list that is not a top list of both, one block per task."""
    block_counts = cited.groupBy("list").agg(
        ceil(count("*") / block_size).cast("int").alias("blocks")
    )
    cited = materialize(
        skew_join(materialize(skew_join(cited, block_counts, "list")), leaders, "key")
    )
    is_top_list = array_contains("portals.list", col("list"))
    block_ids = explode(sequence(lit(0), col("blocks") - 1))
    replicated_entries = disable_broadcast(
        cited.where(~is_top_list).withColumn("block", block_ids)
    )
    salted_entries = cited.select(
        "list",
        pmod(F.hash("key"), col("blocks")).alias("block"),
        col("key").alias("other"),
        col("portals").alias("other_portals"),
        is_top_list.alias("passive"),
    )
    return (
        replicated_entries.join(salted_entries, ["list", "block"])
        .where(col("passive") | (col("key") < col("other")))
        .select(
            "key",
            "other",
            col("copies").alias("in_lists"),
            _sum_copies(array_intersect("portals", "other_portals")).alias(
                "in_portals"
            ),
        )
    )


def _explode_distinct_lists(documents: DataFrame, block_size: int) -> DataFrame:
    """Deduplicate and explode outlink lists. ``copies`` counts the documents sharing each list."""
    distinct_lists = materialize(
        documents.groupBy(sort_array(cited_pages()).alias("cited"))
        .agg(count("*").alias("copies"))
        .withColumn("list", monotonically_increasing_id())
    )
    flagged_lists = distinct_lists.where(size("cited") > 1).withColumn(
        "long", size("cited") > block_size
    )
    return flagged_lists.select("list", "copies", "long", explode("cited").alias("id"))


def _assign_representatives(entries: DataFrame, places: int) -> DataFrame:
    """Assign a representative leader to each page with enough referrers to have related pages.

    Returns ``id``, ``key``, ``stand_in`` (the representative's key) and ``long_referrers``.
    Groups are identified by an order-independent 128-bit hash of their long lists.
    """
    is_long_list = col("long")
    hashes = (
        bit_xor(when(is_long_list, xxhash64(lit(seed), "list"))) for seed in (1, 2)
    )
    referrer_counts = entries.groupBy("id").agg(
        F.sum("copies").alias("referrers"),
        F.sum(when(is_long_list, col("copies")).otherwise(0)).alias("long_referrers"),
        array(*hashes).alias("group"),
    )
    eligible_pages = referrer_counts.where(col("referrers") >= MIN_SHARED_REFERRERS)
    pages = materialize(with_ordered_key(eligible_pages, "id"))
    leaders = top_per_group(pages, ["group"], ["key"], places + 1)
    last_leaders = leaders.groupBy("group").agg(F.max("key").alias("last"))
    return materialize(
        skew_join(pages, last_leaders, "group").select(
            "id", "key", least("key", "last").alias("stand_in"), "long_referrers"
        )
    )


def _get_leaders_with_top_lists(cited: DataFrame) -> DataFrame:
    with_list_sizes = skew_join(
        cited, cited.groupBy("list").agg(count("*").alias("size")), "list"
    )
    return (
        top_per_group(
            with_list_sizes, ["key"], [desc("size"), "list"], MAX_LONG_LISTS_PER_PAGE
        )
        .groupBy("key")
        .agg(sort_array(collect_list(struct("list", "copies"))).alias("portals"))
    )


def _generate_long_list_pairs(leaders: DataFrame, places: int) -> DataFrame:
    """Pair each leader with the lowest-keyed leaders sharing each subset of its top lists."""
    subset_masks = sequence(lit(1), F.pow(lit(2), size("portals")).cast("int") - 1)
    subset = F.filter("portals", lambda _, index: getbit("choice", index) == 1)
    members = (
        leaders.withColumn("choice", explode(subset_masks))
        .select("key", subset.alias("shared"))
        .where(_sum_copies(col("shared")) >= MIN_SHARED_REFERRERS)
    )
    smallest_keys = (
        top_per_group(members, ["shared"], ["key"], places + 1)
        .groupBy("shared")
        .agg(collect_list("key").alias("firsts"))
    )
    return (
        skew_join(disable_broadcast(members), smallest_keys, "shared")
        .select(
            "key",
            explode("firsts").alias("other"),
            lit(0).alias("in_lists"),
            _sum_copies(col("shared")).alias("in_portals"),
        )
        .where(col("key") != col("other"))
    )


def _generate_short_list_pairs(
    cited: DataFrame, leaders: DataFrame, long_pairs: DataFrame
) -> DataFrame:
    """Return pairs co-cited in a short list, in both directions, with total shared referrers."""
    right_entries = cited.select(
        "list", col("key").alias("high"), col("stand_in").alias("other")
    )
    pairs = materialize(
        cited.join(right_entries, "list")
        .where(col("key") < col("high"))
        .groupBy(col("key").alias("low"), "high", "stand_in", "other", "long_referrers")
        .agg(F.sum("copies").alias("in_short_lists"))
        .withColumn("stand_ins", sort_array(array("stand_in", "other")))
    )
    leader_pair_counts = long_pairs.where("in_lists > 0").select(
        array("low", "high").alias("stand_ins"), "in_lists"
    )
    pairs = materialize(skew_join(pairs, leader_pair_counts, "stand_ins", "left"))
    top_list_count = _sum_copies(array_intersect("stand_in_portals", "other_portals"))
    long_list_count = when(
        col("stand_in") == col("other"), col("long_referrers")
    ).otherwise(zeroifnull("in_lists") + zeroifnull(top_list_count))
    with_top_lists = skew_join_endpoints(pairs, ("stand_in", "other"), leaders, "left")
    return _symmetrize_pairs(with_top_lists, col("in_short_lists") + long_list_count)


def _symmetrize_pairs(pairs: DataFrame, shared_count: Column) -> DataFrame:
    endpoints = stack(lit(2), "low", "high", "high", "low").alias("page", "related")
    pair_counts = pairs.select("low", "high", shared_count.alias("shared_referrers"))
    return pair_counts.where(col("shared_referrers") >= MIN_SHARED_REFERRERS).select(
        endpoints, "shared_referrers"
    )


def _select_top_related(candidates: DataFrame, places: int) -> DataFrame:
    return top_per_group(
        candidates, ["page"], [desc("shared_referrers"), "related"], places
    )


def _sum_copies(lists: Column) -> Column:
    return aggregate(lists, lit(0).cast("bigint"), lambda acc, x: acc + x["copies"])
