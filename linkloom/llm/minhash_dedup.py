"""Find near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Documents that match in a band of their BagMinHash signatures share an LSH bucket. Candidates in a
bucket are verified by exact multiset overlap, and verified pairs are merged into connected
components. Candidate pairs are never emitted: each task receives a *tile* of documents and returns
a spanning star for each component.

Oversized buckets (the ``crowded`` column) don't fit in one tile. Their members are first verified
in random blocks, which already connects most of a large duplicate group. Only members outside that
group are then compared with all the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from linkloom.llm.arrays import (
    list_array,
    lengths_to_offsets,
    rebatch,
    matrix_to_lists,
    run_offsets,
    mix64,
)
from linkloom.llm.bag_minhash import compute_signatures
from linkloom.llm.components import find_local_roots, find_component_roots
from linkloom.llm.sessions import in_corpus_session
from linkloom.llm.words import (
    CHUNK_BYTES,
    Bags,
    make_chunked_udf,
    iter_chunks,
    sanitize_text,
)
from linkloom.operators.skew import HotKeys, skew_join, disable_broadcast
from linkloom.sources.scratch import MaterializedResult, materialize, save

# Maximum number of oversized buckets in which a document is verified during the first pass.
_FIRST_PASS_BUCKETS = 3


@dataclass(frozen=True)
class MinHashLSHConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` is missed with probability ``(1 - s**band_slots) ** bands``: by
    default 1 in 20,000 at the threshold. A block holds about ``block_documents`` documents, or
    fewer if they total ``block_shingles`` shingles. A tile consists of one or two blocks.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_slots: int = 5
    block_documents: int = 512
    block_shingles: int = 2**19

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")


def near_duplicate_groups(
    docs: DataFrame, config: MinHashLSHConfig = MinHashLSHConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in its group) and ``kept`` for each row.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Matching ignores case and
    whitespace. A text shorter than a shingle matches only texts with the same words, so all null,
    empty and blank texts form one group. Rows that share an id count as one document. Rows with a
    null id are never compared; they are kept with a null ``class_id``.
    """
    texts = in_corpus_session(
        docs.select(
            col("doc_id").cast("bigint").alias("id"),
            sanitize_text("text").alias("text"),
        )
    )
    signatures = save(
        texts.select("id", _compute_signature("text", config).alias("bag")).select(
            "id", "bag.*"
        )
    )
    distinct_bags = save(
        signatures.rows.dropna(subset="id")
        .groupBy("digest", "size", "buckets")
        .agg(F.min("id").alias("id"))
    )
    classes = distinct_bags.rows.join(
        _find_duplicate_roots(distinct_bags, texts, config), "id", "left"
    ).select("digest", coalesce("root", "id").alias("class_id"))
    hot_keys = HotKeys.find(signatures.rows, "digest", signatures.count)
    class_id = when(isnotnull("id"), col("class_id"))
    return skew_join(
        signatures.rows.select("id", "digest"), classes, "digest", "left", hot_keys
    ).select(
        col("id").alias("doc_id"),
        class_id.alias("class_id"),
        class_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashLSHConfig = MinHashLSHConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the smallest id per group and all null-id rows."""
    docs = in_corpus_session(docs)
    duplicate_ids = materialize(
        near_duplicate_groups(docs, config).where("NOT kept").select("doc_id")
    )
    docs_with_id = docs.dropna(subset="doc_id").select(
        "doc_id", struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    deduplicated = (
        docs_with_id.join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("turn", row_number)
        .where("turn = 1")
    )
    return deduplicated.select("row.*").union(docs.where(isnull("doc_id")))


def _compute_signature(text_col: str, config: MinHashLSHConfig) -> Column:
    """Compute the 128-bit digest, size and per-band LSH buckets of a text's shingle bag."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        bags = Bags.of(texts, config.shingle_words)
        signatures = compute_signatures(bags, config.bands * config.band_slots).view(
            np.uint64
        )
        buckets = mix64(np.arange(config.bands, dtype=np.uint64))
        for slot_values in np.hsplit(signatures, config.band_slots):
            buckets = mix64(buckets ^ slot_values)
        occurrences_by_bag = np.split(bags.occurrences(), bags.sizes.cumsum()[:-1])
        digests = pa.array([xxhash.xxh3_128_digest(bag) for bag in occurrences_by_bag])
        fields = [
            digests,
            pa.array(bags.sizes),
            matrix_to_lists(buckets.view(np.int64)),
        ]
        return pa.StructArray.from_arrays(fields, ["digest", "size", "buckets"])

    return make_chunked_udf(
        hash_texts, "digest binary, size bigint, buckets array<bigint>"
    )(text_col)


def _find_duplicate_roots(
    distinct_bags: MaterializedResult, texts: DataFrame, config: MinHashLSHConfig
) -> DataFrame:
    """Return ``id`` and ``root`` for each distinct bag connected to one with a smaller id."""
    candidates = save(
        _find_shared_buckets(distinct_bags, config).join(texts, "id"),
        in_crowds=count_if(size("crowded") > 0),
    )

    def assign_block(bucket: Column) -> Column:
        block = pmod(xxhash64("id", bucket["bucket"]), bucket["blocks"])
        return xxhash64(bucket["bucket"], block)

    blocks = transform(F.slice("crowded", 1, _FIRST_PASS_BUCKETS), assign_block)
    tiles = candidates.rows.withColumn("tile", explode(concat("small", blocks)))
    roots = find_component_roots(_verify_candidates(tiles, config))
    if candidates.figures["in_crowds"]:
        oversized_bucket_docs = candidates.rows.where(size("crowded") > 0)
        extra_links = _verify_candidates(
            _tile_non_core_members(oversized_bucket_docs, roots, config), config
        )
        roots = find_component_roots(roots.union(extra_links))
    candidates.folder.remove()
    return roots


def _count_blocks(config: MinHashLSHConfig, condition: Column | None = None) -> Column:
    """Build an aggregate counting the blocks needed for a group's rows, optionally filtered."""
    fraction = greatest(
        col("size") / config.block_shingles, lit(1 / config.block_documents)
    )
    fraction = least(fraction, lit(1.0))
    return ceil(
        F.sum(fraction if condition is None else when(condition, fraction).otherwise(0))
    )


def _find_shared_buckets(
    distinct_bags: MaterializedResult, config: MinHashLSHConfig
) -> DataFrame:
    """Return ``id``, ``size`` and the ``small`` and ``crowded`` buckets of bags sharing a bucket.

    Similar documents collide in many bands, so small buckets are deduplicated by membership.
    """
    members = distinct_bags.rows.select(
        "id", "size", explode("buckets").alias("bucket")
    )
    dedup_key = when(col("blocks") > 1, col("bucket")).otherwise(col("checksum"))
    buckets = (
        members.groupBy("bucket")
        .agg(
            F.min("id").alias("first"),
            F.max("id").alias("last"),
            bit_xor(xxhash64("id")).alias("checksum"),
            _count_blocks(config).alias("blocks"),
        )
        .where(col("first") < col("last"))
        .groupBy("first", "last", "blocks", dedup_key)
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "blocks")
    )
    hot_keys = HotKeys.find(members, "bucket", distinct_bags.count)
    oversized_bucket = when(col("blocks") > 1, struct("blocks", "bucket"))
    return (
        skew_join(
            disable_broadcast(members), materialize(buckets), "bucket", hot=hot_keys
        )
        .groupBy("id", "size")
        .agg(
            collect_list(when(col("blocks") == 1, col("bucket"))).alias("small"),
            sort_array(collect_list(oversized_bucket), asc=False).alias("crowded"),
        )
    )


def _tile_non_core_members(
    candidates: DataFrame, roots: DataFrame, config: MinHashLSHConfig
) -> DataFrame:
    """Build tiles that compare each non-core member of an oversized bucket with all its members.

    A bucket's ``core`` is its largest component; buckets with the same core are tiled together.
    Non-core members fill the first blocks and the core the rest. Two core blocks are never paired.
    """
    members = materialize(
        _prune_candidates(candidates, config)
        .join(roots, "id", "left")
        .withColumns(
            {"root": coalesce("root", "id"), "bucket": explode("crowded.bucket")}
        )
        .select("id", "size", "root", "bucket")
    )
    core_root = max_by("root", struct("count", "root")).alias("core")
    cores = materialize(
        members.groupBy("bucket", "root").count().groupBy("bucket").agg(core_root)
    )
    is_non_core = col("root") != col("core")
    members_by_core = materialize(
        skew_join(members, cores, "bucket").drop("bucket").distinct()
    )
    block_counts = members_by_core.groupBy("core").agg(
        _count_blocks(config, is_non_core).alias("outer"),
        _count_blocks(config, ~is_non_core).alias("inner"),
    )

    non_core_blocks = col("outer")
    core_blocks = col("inner")
    id_hash = xxhash64("id")
    block = when(is_non_core, pmod(id_hash, non_core_blocks)).otherwise(
        non_core_blocks + pmod(id_hash, core_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(is_non_core, non_core_blocks + core_blocks).otherwise(non_core_blocks) - 1,
    )
    tiles = transform(
        paired_blocks,
        lambda other: xxhash64("core", least(block, other), greatest(block, other)),
    )
    return (
        skew_join(
            members_by_core,
            materialize(block_counts.where(non_core_blocks > 0)),
            "core",
        )
        .select("id", tiles.alias("tiles"))
        .join(candidates.select("id", "text"), "id")
        .withColumn("tile", explode("tiles"))
    )


def _prune_candidates(candidates: DataFrame, config: MinHashLSHConfig) -> DataFrame:
    """Filter out documents with too many shingles that appear in no other candidate.

    They cannot reach the similarity threshold, so no match is lost. This empties buckets that are
    oversized only because of shared boilerplate.
    """

    def extract_shingles(texts: pa.Array) -> pa.Array:
        bags = Bags.of(texts, config.shingle_words)
        return list_array(
            bags.occurrences().view(np.int64), lengths_to_offsets(bags.sizes)
        )

    shingle = explode(make_chunked_udf(extract_shingles, "array<bigint>")("text"))
    unshared_counts = (
        candidates.select("id", shingle.alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("id")
        .agg(count("*").alias("unshared"))
    )
    max_similarity = (col("size") - zeroifnull("unshared")) / col("size")
    return (
        candidates.drop("text")
        .join(unshared_counts, "id", "left")
        .where(max_similarity >= config.similarity)
    )


def _verify_candidates(tiles: DataFrame, config: MinHashLSHConfig) -> DataFrame:
    """Check exact similarity within each ``tile`` and return links spanning each component."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, CHUNK_BYTES, "tile"):
            ids, texts = batch["id"].to_numpy(), batch["text"]
            chunks = [
                Bags.of(texts[rows], config.shingle_words)
                for rows in iter_chunks(texts)
            ]
            sizes = np.concatenate([bags.sizes for bags in chunks])
            shingles = np.concatenate([bags.occurrences() for bags in chunks])
            offsets, roots = lengths_to_offsets(sizes), []
            for start, end in pairwise(run_offsets(batch["tile"].to_numpy())):
                tile_shingles = shingles[offsets[start] : offsets[end]]
                similarities = weighted_jaccard(tile_shingles, sizes[start:end])
                pairs = np.nonzero(np.triu(similarities >= config.similarity, 1))
                roots.append(ids[start + find_local_roots(end - start, *pairs)])
            root = np.concatenate(roots)
            yield pa.record_batch({"id": ids, "root": root}).filter(ids != root)

    partitioned = tiles.select("tile", "id", "text").repartition("tile")
    return partitioned.sortWithinPartitions("tile", "id").mapInArrow(
        verify_partition, "id bigint, root bigint"
    )


def weighted_jaccard(occurrences: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute exact pairwise similarities from `Bags.occurrences` and bag sizes.

    Only the off-diagonal entries of the returned matrix are valid.
    """
    order = occurrences.argsort()
    doc_freqs = np.diff(run_offsets(occurrences[order]))
    bag_idx = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = lengths_to_offsets(doc_freqs)
    chunk_size = max(1, 2**22 // len(sizes))

    overlap = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(doc_freqs), chunk_size):
        chunk_freqs = doc_freqs[start : start + chunk_size]
        incidence = np.zeros((len(chunk_freqs), len(sizes)), np.float32)
        chunk_bag_idx = bag_idx[offsets[start] : offsets[start + len(chunk_freqs)]]
        incidence[
            np.repeat(np.arange(len(chunk_freqs)), chunk_freqs), chunk_bag_idx
        ] = 1
        overlap += incidence.T @ incidence
    return overlap / (sizes[:, None] + sizes - overlap)
