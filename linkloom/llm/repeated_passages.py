"""Find repeated passages in a corpus using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* (minimizer) is the fixed-length
substring with the smallest hash. Identical windows have the same anchor, so partitioning by anchor
co-locates them. Adjacent windows usually share an anchor and are grouped into one *piece*.

Pieces whose anchor occurs only once are filtered out before any text is shuffled to the shards, and
identical pieces are deduplicated and counted. In a shard's suffix array, identical windows are
adjacent and share a long common prefix. Pieces of a hot anchor that exceeds the shard size are
processed recursively with longer anchors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    least,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from linkloom.llm import spans
from linkloom.llm.arrays import GOLDEN_RATIO_64, rebatch, run_offsets
from linkloom.llm.sessions import in_corpus_session
from linkloom.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from linkloom.llm.words import make_chunked_udf, get_bytes_and_offsets
from linkloom.operators.skew import HotKeys, skew_join
from linkloom.sources.scratch import MaterializedResult, materialize, save

SHARDS_PER_TASK = 8

# Each recursion level divides the number of windows that can share an anchor by this factor.
_NARROWING = 16

# Number of windows per batch when computing anchors. This also bounds the length of a piece.
_WINDOWS_PER_STEP = 2**15


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Minimum length of a repeated substring and target shard size per suffix array, in bytes."""

    min_bytes: int = 400
    shard_bytes: int = 2**20

    def __post_init__(self) -> None:
        if self.min_bytes < 1 or self.shard_bytes < 1:
            raise ValueError("min_bytes and shard_bytes must be positive")


def with_repeated_spans(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return each row of ``docs`` as a ``document`` struct with the ``spans`` of its repeated bytes.

    ``docs`` must have ``doc_id`` and ``text`` and may have other columns. A byte of the UTF-8 text
    is repeated if it is in a window that also occurs elsewhere, either in the same text (overlaps
    included) or in another row (duplicate rows included). Every occurrence is marked, including the
    first. Windows never cross document boundaries. Spans are maximal and sorted. Null, empty and
    short texts have no spans.
    """
    keyed_docs = in_corpus_session(
        docs.select(spans.document_key().alias("key"), struct("*").alias("document"))
    )
    texts = keyed_docs.select("key", col("document.text").cast("binary").alias("data"))
    repeated_spans = _find_repeated_spans(
        texts, math.ceil(0.75 * config.min_bytes), config
    )
    return keyed_docs.join(repeated_spans, "key", "left").select(
        "document", coalesce("spans", array()).alias("spans")
    )


def drop_repeated_passages(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove repeated bytes from each text, along with any partial UTF-8 characters this leaves.

    Documents that become blank are dropped. Documents without repeats are returned unchanged.
    """

    def remove_spans(texts: pa.Array, removed_spans: pa.Array) -> pa.Array:
        segments_per_doc = _iter_remaining_segments(texts, removed_spans)
        return pa.array(
            [
                "".join(s.decode(errors="ignore") for s in segments)
                for segments in segments_per_doc
            ]
        )

    text = col("document.text")
    has_no_spans = size("spans") == 0
    deduped_text = make_chunked_udf(remove_spans, "string")(
        when(~has_no_spans, text.cast("binary")), "spans"
    )
    docs_with_spans = with_repeated_spans(docs, config)
    deduped_docs = docs_with_spans.withColumn(
        "rest", when(has_no_spans, text).otherwise(deduped_text)
    )
    return spans.replace_document_text(
        deduped_docs.where(has_no_spans | col("rest").rlike(r"\S")), "rest"
    )


def remaining_bytes(text: Column, removed_spans: Column) -> Column:
    """Return the bytes of ``text`` outside ``removed_spans``, or empty bytes for a null text."""

    def remove_spans(texts: pa.Array, removed_spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                b"".join(segments)
                for segments in _iter_remaining_segments(texts, removed_spans)
            ]
        )

    data = coalesce(text.cast("binary"), lit(b""))
    has_no_spans = size(removed_spans) == 0
    remaining = make_chunked_udf(remove_spans, "binary")(
        when(~has_no_spans, data), removed_spans
    )
    return when(has_no_spans, data).otherwise(remaining)


def _iter_remaining_segments(
    texts: pa.Array, removed_spans: pa.Array
) -> Iterator[list[bytes]]:
    for text, doc_spans in zip(
        texts.fill_null(b"").to_pylist(), removed_spans.to_pylist()
    ):
        bounds = [
            0,
            *chain.from_iterable((span["start"], span["end"]) for span in doc_spans),
            len(text),
        ]
        yield [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _find_repeated_spans(
    texts: DataFrame, hashes_per_window: int, config: SubstringDedupConfig
) -> DataFrame:
    """Return ``key`` and ``spans`` for the rows of ``texts`` whose ``data`` has repeated windows.

    ``hashes_per_window`` is the number of candidate anchor positions in a window.
    """
    candidates = _find_candidate_pieces(texts, hashes_per_window, config)
    distinct_pieces = materialize(
        candidates.rows.groupBy("anchor", "digest", "length").agg(
            count("*").alias("copies"), F.min(struct("key", "start")).alias("place")
        )
    )
    # Stop recursing once the anchor fills its window: those windows are all identical, so they
    # form few distinct pieces.
    is_oversized = (col("bytes") > config.shard_bytes) & lit(hashes_per_window > 1)
    anchor_sizes = distinct_pieces.groupBy("anchor").agg(F.sum("length").alias("bytes"))
    frequent_anchors = save(
        anchor_sizes.where(is_oversized).select("anchor", lit(True).alias("frequent"))
    )
    hot_keys = HotKeys.find(distinct_pieces, "anchor", candidates.count)
    flagged = skew_join(
        distinct_pieces, frequent_anchors.rows, "anchor", "left", hot_keys
    ).fillna({"frequent": False})
    pieces = save(_with_piece_data(flagged, texts), bytes=zeroifnull(F.sum("length")))

    runs = _search_shards(
        pieces.rows.where("NOT frequent"), pieces.figures["bytes"], config
    )
    if frequent_anchors.count:
        # Two copies of a piece are enough to detect it as a duplicate.
        capped_copies = array_repeat("data", least("copies", lit(2)).cast("int"))
        hot_pieces = (
            pieces.rows.where("frequent")
            .select("digest", explode(capped_copies))
            .toDF("key", "data")
        )
        hot_spans = _find_repeated_spans(
            hot_pieces, max(1, hashes_per_window // _NARROWING), config
        )
        runs = runs.union(hot_spans.select("key", inline("spans")))
    runs = materialize(runs.toDF("digest", "run_start", "run_end"))
    pieces.folder.remove()

    hot_keys = HotKeys.find(candidates.rows, "digest", candidates.count)
    absolute_spans = skew_join(
        candidates.rows.select("key", "start", "digest"), runs, "digest", hot=hot_keys
    ).select(
        "key",
        (col("start") + col("run_start")).alias("start"),
        (col("start") + col("run_end")).alias("end"),
    )
    spans_by_key = materialize(
        absolute_spans.groupBy("key").agg(spans.collect_spans().alias("spans"))
    )
    candidates.folder.remove()
    return spans_by_key.select("key", spans.merge_spans(col("spans")).alias("spans"))


def _find_candidate_pieces(
    texts: DataFrame, hashes_per_window: int, config: SubstringDedupConfig
) -> MaterializedResult:
    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = get_bytes_and_offsets(batch["data"])
            starts = range(0, len(data) - config.min_bytes + 1, _WINDOWS_PER_STEP)
            chunks = [
                _split_into_pieces(
                    data, offsets, start, config.min_bytes, hashes_per_window
                )
                for start in starts
            ]
            if chunks:
                piece_batch = pa.concat_batches(chunks)
                yield piece_batch.set_column(
                    0, "key", batch["key"].take(piece_batch["text"])
                )

    key_type = texts.schema["key"].dataType.simpleString()
    schema = (
        f"key {key_type}, start int, length int, anchor bigint, hits int, digest binary"
    )
    pieces = save(texts.mapInArrow(extract_pieces, schema))
    anchor_counts = pieces.rows.groupBy("anchor").agg(F.sum("hits").alias("hits"))
    repeated_anchors = materialize(anchor_counts.where("hits > 1").select("anchor"))
    hot_keys = HotKeys.find(pieces.rows, "anchor", pieces.count)
    candidates = save(
        skew_join(
            pieces.rows.drop("hits"), repeated_anchors, "anchor", "left_semi", hot_keys
        )
    )
    pieces.folder.remove()
    return candidates


def _with_piece_data(distinct_pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each distinct piece's bytes from one of its occurrences, joining each text only once."""

    def slice_pieces(texts: pa.Array, piece_ranges: pa.Array) -> pa.Array:
        return pa.array(
            [
                text[piece["start"] : piece["start"] + piece["length"]]
                for piece in pieces
            ]
            for text, pieces in zip(texts.to_pylist(), piece_ranges.to_pylist())
        )

    piece = struct("anchor", "digest", "copies", "frequent", "length", "place.start")
    pieces_by_key = distinct_pieces.groupBy("place.key").agg(
        collect_list(piece).alias("piece")
    )
    ranges = arrays_zip(
        *(col("piece")[name].alias(name) for name in ("start", "length"))
    )
    return (
        pieces_by_key.join(texts, "key")
        .select(
            "piece",
            make_chunked_udf(slice_pieces, "array<binary>")("data", ranges).alias(
                "data"
            ),
        )
        .select(inline(arrays_zip("piece", "data")))
        .select("piece.*", "data")
        .drop("start")
    )


def _search_shards(
    pieces: DataFrame, total_bytes: int, config: SubstringDedupConfig
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch(batches, config.shard_bytes, "anchor"):
            yield _find_repeated_runs(shard, config.min_bytes)

    parallelism = pieces.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, total_bytes // (SHARDS_PER_TASK * config.shard_bytes)
    )
    return (
        pieces.select("anchor", "digest", "copies", "data")
        .repartition(num_partitions, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search_partition, "key binary, start bigint, end bigint")
    )


def _find_repeated_runs(shard: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Find runs of repeated windows in each piece using one suffix array over the whole shard."""
    data, offsets = get_bytes_and_offsets(shard["data"])
    # Densely re-encode the byte values in use starting at 2, so UTF-8 symbols still fit in one byte.
    # Pieces are separated by 1, and the last one ends with the sentinel 0.
    symbols = 1 + (np.bincount(data, minlength=256) > 0).cumsum()
    text = np.insert(
        symbols.astype(np.min_scalar_type(symbols[-1])).take(data), offsets[1:], 1
    )
    text[-1] = 0
    offsets = offsets + np.arange(len(offsets))

    prev_suffix, lcp = compute_permuted_lcp(text, build_suffix_array(text))
    bytes_to_end = np.repeat(offsets[1:] - 1, np.diff(offsets)) - np.arange(len(text))
    lcp = np.minimum(lcp, bytes_to_end)
    # If a piece has duplicates, each of its suffixes matches another copy up to the end of the piece.
    has_duplicate = np.repeat(shard["copies"].to_numpy() > 1, np.diff(offsets))
    is_repeated = np.where(has_duplicate, bytes_to_end, lcp) >= min_bytes
    is_repeated[prev_suffix[lcp >= min_bytes]] = True

    run_bounds = run_offsets(is_repeated)
    is_repeated_run = is_repeated[run_bounds[:-1]]
    starts = run_bounds[:-1][is_repeated_run]
    ends = run_bounds[1:][is_repeated_run] + min_bytes - 1
    piece_indices = offsets.searchsorted(starts, "right") - 1
    piece_starts = offsets[piece_indices]
    return pa.record_batch(
        {
            "key": shard["digest"].take(piece_indices),
            "start": starts - piece_starts,
            "end": ends - piece_starts,
        }
    )


def _split_into_pieces(
    data: np.ndarray,
    offsets: np.ndarray,
    batch_start: int,
    min_bytes: int,
    hashes_per_window: int,
) -> pa.RecordBatch:
    """Group one batch of windows into pieces. ``hits`` counts the anchor's occurrences in a piece."""
    hashes = _substring_hashes(
        data[batch_start : batch_start + _WINDOWS_PER_STEP + min_bytes - 1],
        min_bytes - hashes_per_window + 1,
    )
    anchor_positions = _leftmost_minima(hashes, hashes_per_window)

    text_bounds = np.concatenate([offsets, offsets - min_bytes + 1]) - batch_start
    bounds = (
        np.union1d(
            run_offsets(anchor_positions), text_bounds.clip(0, len(anchor_positions))
        )
        + batch_start
    )
    text_indices = offsets.searchsorted(bounds[:-1], "right") - 1
    within_text = bounds[:-1] + min_bytes <= offsets[text_indices + 1]
    anchors = hashes[anchor_positions[bounds[:-1] - batch_start]]

    piece_offsets = run_offsets(text_indices, within_text, anchors)
    is_valid = within_text[piece_offsets[:-1]]
    start_indices = piece_offsets[:-1][is_valid]
    end_indices = piece_offsets[1:][is_valid]
    starts = bounds[start_indices]
    ends = bounds[end_indices] + min_bytes - 1
    view = data.data
    digests = [
        xxhash.xxh3_128_digest(view[s:e])
        for s, e in zip(starts.tolist(), ends.tolist())
    ]
    return pa.record_batch(
        {
            "text": text_indices[start_indices],
            "start": (starts - offsets[text_indices[start_indices]]).astype(np.int32),
            "length": (ends - starts).astype(np.int32),
            "anchor": anchors[start_indices].view(np.int64),
            "hits": (end_indices - start_indices).astype(np.int32),
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by repeatedly combining two shorter substrings' hashes."""
    hashes, width = data * GOLDEN_RATIO_64, 1
    while width < length:
        shift = min(width, length - width)
        left = hashes[:-shift]
        hashes = (
            (left >> 29 ^ left) + hashes[shift:] + np.uint64(shift)
        ) * GOLDEN_RATIO_64
        width += shift
    return hashes


def _leftmost_minima(hashes: np.ndarray, hashes_per_window: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window, comparing the high 32 bits."""
    index_mask = np.uint64(2**32 - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < hashes_per_window:
        shift = min(width, hashes_per_window - width)
        minima = np.minimum(minima[:-shift], minima[shift:])
        width += shift
    return (minima & index_mask).view(np.int64)
