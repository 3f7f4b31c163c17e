"""Extract, parse and count links, stored as rows of ``father`` (source) and ``child`` (target)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    split,
    when,
    zeroifnull,
)

from linkloom.functions.packed_ids import pack_ids, unpack_ids
from linkloom.operators.skew import NUM_SPLITS_COLUMN, HotKeys

ENDPOINT_COLUMNS = ("father", "child")

# Token delimiter in link files: one or more ASCII whitespace characters.
SEPARATOR = r"\s+"


def extract_links(documents: DataFrame) -> DataFrame:
    """Explode ``children`` into one link per non-null entry, keeping duplicates and self-links."""
    exploded_df = documents.select(
        col("id").alias("father"), explode("children").alias("child")
    )
    return exploded_df.where(isnotnull("child"))


def cited_pages() -> Column:
    """Return a document's distinct link targets, excluding itself; empty if ``children`` is null."""
    targets = F.filter("children", lambda child: child != col("id"))
    return coalesce(array_distinct(targets), array().cast("array<string>"))


def drop_incomplete_links(links: DataFrame) -> DataFrame:
    """Select the endpoint columns and drop rows where either is null."""
    return links.select(*ENDPOINT_COLUMNS).where(
        isnotnull("father") & isnotnull("child")
    )


def distinct_links(links: DataFrame) -> DataFrame:
    """Drop links with a null endpoint and deduplicate the rest."""
    return drop_incomplete_links(links).distinct()


def pack_endpoints(links: DataFrame) -> DataFrame:
    """Encode both endpoint columns with `pack_ids`."""
    return links.withColumns(
        {endpoint: pack_ids(col(endpoint)) for endpoint in ENDPOINT_COLUMNS}
    )


def count_copies(links: DataFrame, *group_cols: str) -> DataFrame:
    """Count the occurrences of each link as ``copies``.

    Rows are grouped by their endpoints and ``group_cols``. Null is treated as a regular key value.
    """
    return links.groupBy(*ENDPOINT_COLUMNS, *group_cols).agg(count("*").alias("copies"))


def count_copies_by_father(links: DataFrame, *group_cols: str) -> DataFrame:
    """Run `count_copies` partitioned by ``father``, so that repeated source ids compress well.

    This shrinks the shuffle, the files written from it and later shuffles by ``father``. To avoid
    skew, rows with a hot key are pre-aggregated and partitioned by endpoint pair instead. ``links``
    is scanned up to three times.
    """
    hot_keys = HotKeys.find(links, "father")
    if not hot_keys:
        return count_copies(links.repartition("father"), *group_cols)
    links_with_splits = hot_keys.with_pieces(links, "father")
    is_hot = col(NUM_SPLITS_COLUMN) > 1
    non_hot_counts = count_copies(
        links_with_splits.where(~is_hot).repartition("father"), *group_cols
    )
    return non_hot_counts.union(
        count_copies(links_with_splits.where(is_hot), *group_cols)
    )


def count_links(links: DataFrame) -> DataFrame:
    """Compute ``total_rows`` and ``distinct_rows`` in a single scan."""
    return count_copies(links).agg(
        zeroifnull(F.sum("copies")).alias("total_rows"),
        count("*").alias("distinct_rows"),
    )


def count_links_by_father(links: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``link_rows`` and non-null ``distinct_children`` by ``group_cols`` and ``father``."""
    return (
        count_copies_by_father(pack_endpoints(links), *group_cols)
        .groupBy(*group_cols, "father")
        .agg(
            F.sum("copies").alias("link_rows"),
            count("child").alias("distinct_children"),
        )
        .withColumn("father", unpack_ids(col("father")))
    )


def compute_page_degrees(links: DataFrame, weight: Column | None = None) -> DataFrame:
    """Compute ``out_degree`` and ``in_degree`` for each endpoint ``id``. Expects distinct links.

    ``out_weight`` is the sum of ``weight`` over outgoing links and defaults to the out-degree.
    """
    weight = lit(1) if weight is None else weight
    endpoints_df = links.select(
        weight.alias("weight"), posexplode(array(*ENDPOINT_COLUMNS)).alias("end", "id")
    )
    is_outgoing = col("end") == 0
    return endpoints_df.groupBy("id").agg(
        count_if(is_outgoing).alias("out_degree"),
        count_if(~is_outgoing).alias("in_degree"),
        F.sum(when(is_outgoing, col("weight"))).alias("out_weight"),
    )


def child_lists(links: DataFrame) -> DataFrame:
    """Build adjacency lists: distinct ``children`` (ascending) and ``out_degree`` per ``father``.

    List size is unbounded because the full list is the required output. Links are deduplicated
    before grouping by ``father``. No algorithm depends on these lists.
    """
    return (
        distinct_links(links)
        .groupBy("father")
        .agg(
            sort_array(collect_list("child")).alias("children"),
            count("*").alias("out_degree"),
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines of a link file, adding ``accepted``, ``father`` and ``child``.

    A line is accepted if it has a non-empty second token; further tokens are ignored. Leading
    whitespace produces an empty first token, so ``father`` is the empty string.
    """
    tokens = split("line", SEPARATOR, 3)
    is_accepted = coalesce(get(tokens, 1) != "", lit(False))
    return lines.withColumns(
        {
            "accepted": is_accepted,
            "father": when(is_accepted, get(tokens, 0)),
            "child": when(is_accepted, get(tokens, 1)),
        }
    )


def format_link_line() -> Column:
    """Format a link as a tab-separated line, or null if it would not round-trip via `parse_lines`."""
    father_valid, child_valid = (
        (col(endpoint) != "") & ~col(endpoint).rlike(SEPARATOR)
        for endpoint in ENDPOINT_COLUMNS
    )
    return when(father_valid & child_valid, concat_ws("\t", *ENDPOINT_COLUMNS))
