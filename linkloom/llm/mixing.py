"""Block-level sampling of sources according to target mixture weights.

Each source's documents are concatenated in pseudorandom order into a stream, which is split into
blocks with a fixed word count. Each output shard samples its per-source slot counts from a
multinomial distribution. A keyed permutation maps a source's n-th slot to a block. Each epoch uses
a new permutation, so blocks are sampled without replacement within an epoch. Slots and blocks are
then joined by index. Sampling uses only word counts; text is joined in last, on demand.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    shiftright,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from linkloom.llm import spans
from linkloom.llm.arrays import list_array, lengths_to_offsets, mix64, expand_runs
from linkloom.llm.sessions import in_corpus_session
from linkloom.llm.words import Words, make_chunked_udf, sanitize_text, word_count
from linkloom.sources.scratch import materialize, save

type Source = str | None
type Weights = Mapping[Source, float] | Callable[
    [Sequence[Source]], Mapping[Source, float]
]

# Limit the number of sources, since each needs a weight and its metadata is sent to every task.
MAX_SOURCES = 100_000

# Shards per independently sampled series. Each series gets its exact share of every source.
_SHARDS_PER_SERIES = 16

# Stream prefix sums use at least 2**_SLICE_BITS hash slices of up to about _SLICE_ROWS rows each.
_SLICE_BITS = 10
_SLICE_ROWS = 2**20


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings: ``scale`` times the corpus word count, up to ``max_epochs`` per source."""

    scale: float = 1.0
    max_epochs: int = 3
    block_words: int = 128
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.scale < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "scale must not be negative, and epochs and sizes must be positive"
            )


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture of sources.

    * ``sources``: ``source``, its ``stream`` index, and ``source_size`` and ``target`` in words.
    * ``layout``: each document's ``key``, ``size``, ``stream`` and ``offset`` in that stream.
    * ``slots``: ``shard``, ``slot``, ``stream``, ``epoch``, ``block`` and the block's ``parts``.
      Each part is a word span (``start``, ``end``) in the document with that ``key`` and ``offset``.
    """

    docs: DataFrame
    sources: DataFrame
    layout: DataFrame
    slots: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, source size and target, and words sampled (``taken``)."""
        sampled_counts = (
            self._parts()
            .groupBy("stream", "offset", "key")
            .agg(F.sum(col("end") - col("start")).alias("taken"))
        )
        return (
            self.layout.join(sampled_counts, ["stream", "offset", "key"], "left")
            .join(broadcast(self.sources), "stream")
            .withColumn("taken", zeroifnull("taken"))
            .select("key.doc_id", "size", "source_size", "target", "taken", "source")
        )

    def documents(self) -> DataFrame:
        """Return one row in the input schema per epoch and contiguous span, with the span's text."""
        by_epoch = self._parts().groupBy("key", "stream", "offset", "epoch")
        epoch_spans = materialize(by_epoch.agg(spans.collect_spans().alias("spans")))
        merged = epoch_spans.select(
            "key", "stream", inline(spans.merge_spans(col("spans")))
        )
        return spans.replace_document_text(self._excerpts(merged), "excerpt")

    def blocks(self) -> DataFrame:
        """Return training blocks: ``shard``, ``slot``, ``source``, ``doc_ids`` and ``texts``."""
        part = struct("wanted.offset", "document.doc_id", "excerpt")
        return (
            self._excerpts(self._parts())
            .groupBy("wanted.shard", "wanted.slot", "document.source")
            .agg(sort_array(collect_list(part)).alias("parts"))
            .withColumns(
                {"doc_ids": col("parts.doc_id"), "texts": col("parts.excerpt")}
            )
            .drop("parts")
        )

    def _parts(self) -> DataFrame:
        return self.slots.select("shard", "slot", "stream", "epoch", inline("parts"))

    def _excerpts(self, wanted: DataFrame) -> DataFrame:
        """Add ``document`` and ``excerpt`` to each ``wanted`` span, joining each text only once."""
        span = struct(
            *(name for name in wanted.columns if name not in ("key", "stream"))
        )
        spans_by_doc = wanted.groupBy("key", "stream").agg(
            collect_list(span).alias("wanted")
        )
        keyed_docs = self.docs.select(
            spans.document_key().alias("key"), "source", struct("*").alias("document")
        )
        row_number = F.row_number().over(
            Window.partitionBy("key", "stream").orderBy("stream")
        )
        excerpts = make_chunked_udf(_cut_words, "array<string>")(
            sanitize_text("document.text"), "wanted"
        )
        return (
            _with_stream(keyed_docs, self.sources)
            .join(spans_by_doc, ["key", "stream"])
            .withColumn("turn", row_number)
            .where("turn = 1")
            .select("document", "wanted", excerpts.alias("excerpt"))
            .withColumn("document", col("document").withField("text", lit("")))
            .select("document", inline(arrays_zip("wanted", "excerpt")))
        )


def mix_sources(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> Mixture:
    """Sample a mixture from ``docs`` (``doc_id``, ``text``, ``source`` and any other columns).

    ``weights`` is a source-to-weight mapping, or a callable that builds one from the sources sorted
    by code point, nulls last. Null is a valid source. Sources without a weight are not sampled.
    Each source ends up within half a block of its target; see `allocate_capped_targets`. Texts with
    no words, including nulls, are never sampled. Duplicate rows and rows with a null ID count as
    separate documents. The result is deterministic regardless of row order or partitioning.
    """
    docs = in_corpus_session(docs)
    spark = docs.sparkSession
    size = word_count("text").alias("size")
    doc_sizes = save(docs.select(spans.document_key().alias("key"), "source", size))
    names, sizes = _collect_source_sizes(doc_sizes.rows)
    weights = weights(names) if callable(weights) else weights
    weight_array = np.array([weights.get(name, 0) for name in names], float)
    targets = allocate_capped_targets(
        config.max_epochs * sizes, weight_array, config.scale * sizes.sum()
    )
    source_columns = {
        "source": pa.array(names, pa.string()),
        "stream": np.arange(len(names)),
        "source_size": sizes,
        "target": targets,
    }
    sources = spark.createDataFrame(pa.table(source_columns))

    layout = materialize(
        _with_stream_offsets(
            _with_stream(doc_sizes.rows, sources), doc_sizes.count, config
        )
    )
    slots = _sample_slots(spark, sizes, targets, config)
    return Mixture(
        docs,
        sources,
        layout,
        slots.join(_build_blocks(layout, config), ["stream", "block"]),
    )


def allocate_capped_targets(
    caps: np.ndarray, weights: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess until no target exceeds its cap."""
    if not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("weights must be finite and not negative")
    targets, active = np.zeros(len(caps)), weights > 0
    while active.any():
        remaining = total - targets[~active].sum()
        targets[active] = remaining * weights[active] / weights[active].sum()
        over_cap = targets > caps
        if not over_cap.any():
            break
        targets[over_cap] = caps[over_cap]
        active &= ~over_cap
    return targets


def permute_indexes(
    indexes: np.ndarray, counts: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the permutation of ``range(count)`` selected by its key.

    Uses a Feistel network over the next power of four, cycle walking until the result is in range.
    Out-of-range indexes are returned unchanged.
    """
    permuted = indexes.astype(np.uint64)
    half_bits = ((np.frexp(counts)[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(indexes < counts)
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        high = permuted[pending] >> bits
        low = permuted[pending] & mask
        for _ in range(4):
            key = mix64(key)
            high, low = low, high ^ mix64(low ^ key) & mask
        permuted[pending] = high << bits | low
        pending = pending[permuted[pending] >= counts[pending]]
    return permuted.view(np.int64)


def _collect_source_sizes(doc_sizes: DataFrame) -> tuple[list[Source], np.ndarray]:
    totals = doc_sizes.groupBy("source").sum("size").orderBy(asc_nulls_last("source"))
    rows = totals.take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    return [name for name, _ in rows], np.array([size for _, size in rows], np.int64)


def _with_stream(df: DataFrame, sources: DataFrame) -> DataFrame:
    streams = broadcast(sources.select(col("source").alias("name"), "stream"))
    return df.join(streams, col("source").eqNullSafe(col("name"))).drop(
        "source", "name"
    )


def _with_stream_offsets(
    doc_sizes: DataFrame, num_docs: int, config: MixConfig
) -> DataFrame:
    """Add each document's word ``offset`` in its stream, with documents ordered by hash.

    Prefix sums are computed per hash slice so that a large source is spread across tasks.
    """

    def exclusive_prefix_sum(partition_cols: list[str], *order_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return zeroifnull(
            F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    slice_bits = max(_SLICE_BITS, (num_docs // _SLICE_ROWS).bit_length())
    sliced = doc_sizes.withColumn("order", xxhash64(lit(config.seed), "key"))
    sliced = sliced.withColumn("slice", shiftright("order", 64 - slice_bits))
    slice_offsets = (
        sliced.groupBy("stream", "slice")
        .agg(F.sum("size").alias("size"))
        .select(
            "stream",
            "slice",
            exclusive_prefix_sum(["stream"], "slice").alias("slice_offset"),
        )
    )
    offset = col("slice_offset") + exclusive_prefix_sum(
        ["stream", "slice"], "order", "key"
    )
    return sliced.join(slice_offsets, ["stream", "slice"]).select(
        "key", "size", "stream", offset.alias("offset")
    )


def _build_blocks(layout: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per ``stream`` and ``block``, with the document ``parts`` it contains."""
    block_size = config.block_words
    block_ids = expr(
        f"sequence(offset DIV {block_size}, (offset + size - 1) DIV {block_size})"
    )
    block_start = col("block") * block_size - col("offset")
    part = struct(
        "offset",
        "key",
        greatest(block_start, lit(0)).alias("start"),
        least(block_start + block_size, "size").alias("end"),
    )
    return (
        layout.where("size > 0")
        .withColumn("block", explode(block_ids))
        .groupBy("stream", "block")
        .agg(sort_array(collect_list(part)).alias("parts"))
    )


def _sample_slots(
    spark: SparkSession, sizes: np.ndarray, targets: np.ndarray, config: MixConfig
) -> DataFrame:
    """Assign a ``stream``, ``epoch`` and ``block`` to each ``shard`` and ``slot``.

    A stream's last block may be partial. If so, it is not permuted and ends each complete epoch.
    """
    full_blocks = sizes // config.block_words
    total_blocks = -(-sizes // config.block_words)
    epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
    quotas = (epochs * total_blocks + np.round(remainder / config.block_words)).astype(
        np.int64
    )
    num_shards = math.ceil(quotas.sum() / config.shard_blocks)
    num_series = math.ceil(num_shards / _SHARDS_PER_SERIES)
    stream_keys = np.random.default_rng(config.seed).integers(
        2**64, size=len(sizes), dtype=np.uint64
    )

    def sample_series(series_id: int) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([config.seed, series_id + 1])
        shards_per_series = math.ceil(num_shards / num_series)
        cursors = quotas * series_id // num_series
        ends = quotas * (series_id + 1) // num_series
        for shard in range(shards_per_series):
            remaining = ends - cursors
            counts = _sample_capped_multinomial(
                rng, remaining.sum() // (shards_per_series - shard), remaining
            )
            stream, position = expand_runs(counts)
            epoch, index = np.divmod(cursors[stream] + position, total_blocks[stream])
            keys = mix64(stream_keys[stream] ^ epoch.view(np.uint64))
            cursors += counts
            yield pa.record_batch(
                {
                    "shard": np.full(
                        len(stream), series_id * shards_per_series + shard
                    ),
                    "slot": rng.permutation(len(stream)),
                    "stream": stream,
                    "epoch": epoch,
                    "block": permute_indexes(index, full_blocks[stream], keys),
                }
            )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for series_id in batch["id"].to_pylist():
                yield from sample_series(series_id)

    schema = "shard bigint, slot bigint, stream bigint, epoch bigint, block bigint"
    # Force a sort-merge join: Spark estimates one row per series and would broadcast the slots.
    return spark.range(num_series).mapInArrow(sample_partition, schema).hint("merge")


def _sample_capped_multinomial(
    rng: np.random.Generator, num_slots: int, caps: np.ndarray
) -> np.ndarray:
    """Sample counts in proportion to the remaining quotas in ``caps``, resampling any excess."""
    counts = np.zeros_like(caps)
    while shortfall := num_slots - counts.sum():
        remaining = caps - counts
        counts += np.minimum(
            rng.multinomial(shortfall, remaining / remaining.sum()), remaining
        )
    return counts


def _cut_words(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    span_counts = pc.list_value_length(wanted).to_numpy()
    start, end = (wanted.flatten().field(name).to_numpy() for name in ("start", "end"))
    text_index, _ = expand_runs(span_counts)
    return list_array(
        Words.of(texts).excerpts(text_index, start, end - start),
        lengths_to_offsets(span_counts),
    )
