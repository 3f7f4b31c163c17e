"""Find near-duplicate embeddings with collision-counting LSH (Huang et al., 2015).

Unit vectors are sorted along many random projections. Two vectors collide on a projection if one
lies in a window centred on the other. Cosine similarity is computed only for pairs that reach a
collision threshold, which is calibrated to the requested recall.

Each window contains a fixed fraction of all vectors, so counting over a whole label would be
quadratic. Spark therefore first partitions the vectors into cells using random-hyperplane LSH,
with enough independent hash tables that similar vectors share a cell with the required probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from linkloom.llm.arrays import lists_to_matrix, matrix_to_lists
from linkloom.llm.components import find_local_roots, find_component_roots
from linkloom.llm.sessions import in_corpus_session
from linkloom.operators.skew import HotKeys, skew_join
from linkloom.sources.scratch import MaterializedResult, materialize, save

# Half-width of a collision window, as a multiple of the distance at the similarity threshold.
_WINDOW = 1.5


@dataclass(frozen=True)
class CollisionSearch:
    """An LSH search that finds a pair at the ``similarity`` threshold with probability ``recall``.

    Recall is higher for more similar pairs. Cells target ``cell_size`` vectors; a cell with over
    twice as many is split into blocks, and every pair of its blocks is searched.
    """

    similarity: float = 0.93
    recall: float = 0.999
    projections: int = 32
    cell_size: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.similarity < 1 and 0 < self.recall < 1):
            raise ValueError("similarity and recall must lie between 0 and 1")

    @property
    def required_collisions(self) -> int:
        """The highest collision threshold that uses at most half of the false-negative budget."""
        trials = self.projections
        collision_prob = math.erf(_WINDOW / math.sqrt(2))
        binomial_pmf = (
            math.comb(trials, k)
            * collision_prob**k
            * (1 - collision_prob) ** (trials - k)
            for k in range(trials)
        )
        return sum(cdf <= (1 - self.recall) / 2 for cdf in accumulate(binomial_pmf))

    def dealings(self, num_bits: int) -> int:
        """Return the number of hash tables needed to use at most half the false-negative budget."""
        miss_prob = 1 - (1 - math.acos(self.similarity) / math.pi) ** num_bits
        return math.ceil(math.log((1 - self.recall) / 2, miss_prob)) if num_bits else 1

    def cells(self, unit_vectors: np.ndarray, num_bits: int) -> np.ndarray:
        """Return the cell code of each vector (rows) in each hash table (columns)."""
        num_tables = self.dealings(num_bits)
        bits = (
            unit_vectors @ self._lines(1, num_tables * num_bits, unit_vectors.shape[1])
            > 0
        )
        return bits.reshape(len(unit_vectors), num_tables, num_bits) @ (
            1 << np.arange(num_bits)
        )

    def collisions(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count projection collisions between each query (rows) and each candidate (columns)."""
        directions = self._lines(0, self.projections, queries.shape[1])
        radius = _WINDOW * math.sqrt(2 - 2 * self.similarity)
        counts = np.zeros(
            (len(queries), len(candidates)), np.min_scalar_type(self.projections)
        )
        rank = np.empty(len(candidates), np.min_scalar_type(len(candidates)))
        for centres, positions in zip(
            (queries @ directions).T, (candidates @ directions).T
        ):
            order = positions.argsort()
            rank[order] = np.arange(len(candidates))
            start = positions[order].searchsorted(centres - radius).astype(rank.dtype)
            end = (
                positions[order]
                .searchsorted(centres + radius, "right")
                .astype(rank.dtype)
            )
            # Unsigned ranks before the window wrap around, so one comparison checks both bounds.
            counts += (rank - start[:, None] < (end - start)[:, None]).view(np.uint8)
        return counts

    def _lines(self, stream_id: int, count: int, dimensions: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (dimensions, count)
        )


def similar_vector_groups(
    embeddings: DataFrame, search: CollisionSearch = CollisionSearch()
) -> DataFrame:
    """Link vectors with the same ``label`` whose float64 cosine similarity meets the threshold.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Returns
    one row per input row with ``vec_id``, ``n_links`` (the number of other rows directly linked to
    it), ``component_id`` (the smallest id in its connected component, or its own if unlinked) and
    ``kept`` (whether ``component_id`` is its own id).

    A row is never linked if its id or label is null, or if its vector is null, empty, zero or has
    a null or non-finite element. Vectors of different lengths are never linked. Identical vectors,
    including duplicate rows, are always linked and are deduplicated before the search. Rows that
    share an id form a single vertex with the union of their links.
    """
    point = struct("label", col("embedding").alias("vector"))
    points = in_corpus_session(
        embeddings.select(
            col("vec_id").cast("bigint"),
            when(_is_valid_embedding(), point).alias("point"),
        )
    )
    distinct_points = save(
        points.dropna(subset="point")
        .groupBy("point")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _find_links_in_tile(tile, search)

    tiles = _assign_tiles(distinct_points, search).groupBy(
        "cell", "low_block", "high_block"
    )
    matches = materialize(
        tiles.applyInArrow(search_tile, "id bigint, links bigint, root bigint")
    )
    components = (
        distinct_points.rows.join(
            matches.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(find_component_roots(matches.select("id", "root")), "id", "left")
        .withColumn("n_links", col("copies") - 1 + zeroifnull("links"))
    )
    component_id = coalesce("root", "id", "vec_id")
    return skew_join(points, components, "point", "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return isnotnull("vec_id") & isnotnull("label") & is_finite & is_nonzero


def _assign_tiles(
    distinct_points: MaterializedResult, search: CollisionSearch
) -> DataFrame:
    """Assign vectors to tiles (block pairs), with one copy per block in each of their cells."""

    @arrow_udf("array<bigint>")
    def cell_codes(vectors: pa.Array, bit_counts: pa.Array) -> pa.Array:
        shapes = np.stack([pc.list_value_length(vectors), bit_counts], axis=1)
        unique_shapes, shape_idx = np.unique(shapes, axis=0, return_inverse=True)
        codes = [
            matrix_to_lists(
                search.cells(_normalize_rows(vectors.filter(shape_idx == i)), num_bits)
            )
            for i, (_, num_bits) in enumerate(unique_shapes.tolist())
        ]
        return pa.concat_arrays(codes).take(shape_idx.argsort(kind="stable").argsort())

    space = struct("point.label", size("point.vector").alias("dimensions"))
    vectors = distinct_points.rows.select(
        "id", "copies", "point.vector", space.alias("space")
    )
    hash_bits = greatest(ceil(log2(F.count("*") / search.cell_size)), lit(0))
    bits_per_space = materialize(vectors.groupBy("space").agg(hash_bits.alias("signs")))
    vectors_with_bits = skew_join(
        vectors,
        bits_per_space,
        "space",
        hot=HotKeys.find(vectors, "space", distinct_points.count),
    )
    members = (
        materialize(
            vectors_with_bits.withColumn("codes", cell_codes("vector", "signs"))
        )
        .select("*", posexplode("codes").alias("dealing", "code"))
        .withColumn("cell", struct("space", "dealing", "code"))
        .select("cell", "dealing", "signs", "id", "copies", "vector")
    )

    num_blocks = ceil(F.count("*") / (2 * search.cell_size)).alias("blocks")
    oversized_cells = materialize(
        members.groupBy("cell").agg(num_blocks).where("blocks > 1")
    )
    return (
        skew_join(
            members,
            oversized_cells,
            "cell",
            "left",
            HotKeys.find(members, "cell", distinct_points.count),
        )
        .fillna({"blocks": 1})
        .withColumn("block", pmod(xxhash64("vector"), col("blocks")))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("low_block", least("block", "other"))
        .withColumn("high_block", greatest("block", "other"))
        .drop("blocks", "other")
    )


def _find_links_in_tile(tile: pa.Table, search: CollisionSearch) -> pa.Table:
    """Return the link count and local component root of each linked vector in the tile."""
    table_idx = tile["dealing"][0].as_py()
    num_bits = tile["signs"][0].as_py()
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    ids, copies, block = (tile[name].to_numpy() for name in ("id", "copies", "block"))
    unit_vectors = _normalize_rows(tile["vector"])

    queries = np.flatnonzero(block == low_block)
    candidates = np.flatnonzero(block == high_block)
    has_enough_collisions = (
        search.collisions(unit_vectors[queries], unit_vectors[candidates])
        >= search.required_collisions
    )
    query_idx, candidate_idx = np.nonzero(
        np.triu(has_enough_collisions, 1)
        if low_block == high_block
        else has_enough_collisions
    )
    left = queries[query_idx]
    right = candidates[candidate_idx]

    # Count each pair only in the first hash table where both vectors share a cell.
    for cell in search.cells(unit_vectors, num_bits).T[:table_idx]:
        in_different_cells = cell[left] != cell[right]
        left = left[in_different_cells]
        right = right[in_different_cells]

    is_match = _cosine_similarities(unit_vectors, left, right) >= search.similarity
    left, right = left[is_match], right[is_match]
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = ids[find_local_roots(len(ids), left, right)]
    return pa.table({"id": ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _cosine_similarities(
    unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each pair, in chunks that fit in the CPU cache."""
    num_chunks = 1 + len(left) * unit_vectors.shape[1] // 2**16
    chunks = zip(np.array_split(left, num_chunks), np.array_split(right, num_chunks))
    return np.concatenate(
        [np.einsum("ij,ij->i", unit_vectors[a], unit_vectors[b]) for a, b in chunks]
    )


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = lists_to_matrix(vectors).astype(np.float64)
    # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
