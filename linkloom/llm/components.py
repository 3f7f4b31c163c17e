"""Connected components of duplicates, using alternating star operations (Kiveris et al., 2014)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, isnotnull, lit, pmod, xxhash64

from linkloom.llm.arrays import rebatch
from linkloom.operators.skew import HotKeys, skew_join
from linkloom.sources.scratch import MaterializedResult, materialize, save

LINKS_PER_TASK = 2**20

_STAR_SCHEMA = "id bigint, root bigint, changed boolean"


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return ``id`` and ``root``, the smallest id in its component, for each non-root vertex.

    ``links`` is an edge list with two id columns. Each pass applies pointer jumping, then contracts
    each task's edges into stars. The edge count never grows, the number of passes is roughly
    logarithmic in the longest path, and a large star is never shuffled to one task by its root.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, 16 * LINKS_PER_TASK):
            yield from _contract_to_stars(pa.table(batch)).to_batches()

    edges = links.toDF("id", "root").withColumn("changed", lit(True))
    stars = save(
        edges.mapInArrow(contract_partition, _STAR_SCHEMA), changed=count_if("changed")
    )
    while stars.figures["changed"]:
        previous = stars
        stars = save(_run_contraction_pass(stars), changed=count_if("changed"))
        previous.folder.remove()
    return stars.rows.drop("changed")


def find_local_roots(
    num_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each vertex index to the smallest in its component, given edges ``(left, right)``."""
    root = np.arange(num_vertices)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        left, right = root[left], root[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return root


def _run_contraction_pass(stars: MaterializedResult) -> DataFrame:
    links = stars.rows
    # Spark can split skewed join partitions only if neither side comes directly from an aggregate.
    parents = materialize(
        links.groupBy("id").agg(F.min("root")).toDF("root", "further")
    )
    hot_keys = HotKeys.find(links, "root", stars.count)
    shortcut_links = skew_join(links, parents, "root", "left", hot_keys).select(
        "id",
        coalesce("further", "root").alias("root"),
        isnotnull("further").alias("changed"),
    )
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    partition_key = pmod(
        xxhash64("id"), lit(max(parallelism, math.ceil(stars.count / LINKS_PER_TASK)))
    )
    return shortcut_links.groupBy(partition_key).applyInArrow(
        _contract_to_stars, _STAR_SCHEMA
    )


def _contract_to_stars(links: pa.Table) -> pa.Table:
    """Link each id directly to the smallest id in its connected component within ``links``."""
    endpoints = np.stack([links["id"].to_numpy(), links["root"].to_numpy()])
    ids, (left, right) = np.unique(endpoints, return_inverse=True)
    root = find_local_roots(len(ids), left, right)
    changed = links["changed"].to_numpy().any() or (root[left] != right).any()
    leaves = np.flatnonzero(root != np.arange(len(ids)))
    changed_flags = np.full(len(leaves), changed)
    return pa.table(
        {"id": ids[leaves], "root": ids[root[leaves]], "changed": changed_flags}
    )
