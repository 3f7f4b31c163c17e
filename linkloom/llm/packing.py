"""Best-fit-decreasing packing of documents into training sequences of several allowed lengths.

Pieces are hash-partitioned into pools large enough to fill many sequences. Each pool is packed
independently, longest piece first. A piece goes into the open sequence with the tightest fit,
regardless of capacity. If it fits in none, a new sequence is opened at the capacity with the lowest
cost per token. Finally, each sequence is resized to the cheapest capacity that fits its contents.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from linkloom.llm.arrays import list_array, run_offsets, expand_runs
from linkloom.llm.sessions import in_corpus_session
from linkloom.llm.words import Words, iter_chunks, sanitize_text
from linkloom.operators.skew import SALT_COLUMN, HotKeys

# A pool this size fills about 1,000 sequences, so padding in the last few is negligible.
POOL_BYTES = 2**23


def training_costs(
    lengths: Iterable[int], overhead: float = 64, attention_parity: int = 16_384
) -> dict[int, float]:
    """Return the training cost, in tokens, for each sequence length.

    The cost is a fixed ``overhead``, plus one unit per token, plus a quadratic attention term that
    equals the linear term at ``attention_parity`` tokens.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


@dataclass(frozen=True)
class BinSizes:
    """Allowed sequence lengths and their costs."""

    costs: Mapping[int, float] = field(
        default_factory=lambda: training_costs((512, 1024, 2048, 4096))
    )

    def __post_init__(self) -> None:
        if not self.costs or min(self.costs) < 1:
            raise ValueError("at least one length is needed, and all must be positive")

    def to_open(self, num_tokens: int) -> int:
        """Return the size that fits ``num_tokens`` at the lowest cost per token (largest on ties)."""
        return min(
            self._holding(num_tokens), key=lambda size: (self.costs[size] / size, -size)
        )

    def to_keep(self, num_tokens: int) -> int:
        """Return the size that fits ``num_tokens`` at the lowest total cost (smallest on ties)."""
        return min(self._holding(num_tokens), key=lambda size: (self.costs[size], size))

    def _holding(self, num_tokens: int) -> list[int]:
        if num_tokens > max(self.costs):
            raise ValueError(
                f"a piece of {num_tokens} tokens is longer than any sequence"
            )
        return [size for size in self.costs if size >= num_tokens]


def pack_documents(
    docs: DataFrame, bin_sizes: BinSizes = BinSizes(), pool_bytes: int = POOL_BYTES
) -> DataFrame:
    """Pack the words of ``docs`` (``doc_id``, ``text``) into sequences, ignoring other columns.

    Returns the output of `pack_pieces`, where ``pieces`` have ``doc_id``, ``start`` (word offset),
    ``n_tokens`` and ``text``. A document is split only if it exceeds the maximum sequence length,
    and its pieces concatenate to the original text. Null, empty and blank texts produce no pieces.
    Duplicate rows and rows with a null ID are packed normally.
    """
    max_length = max(bin_sizes.costs)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_chunks(batch["text"])
        ):
            words = Words.of(chunk["text"])
            text_index, piece_index = expand_runs(-(-words.counts // max_length))
            start = piece_index * max_length
            count = np.minimum(words.counts[text_index] - start, max_length)
            columns = [
                chunk["doc_id"].take(text_index),
                start,
                count,
                words.excerpts(text_index, start, count),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "text"])

    texts = in_corpus_session(
        docs.select(col("doc_id").cast("bigint"), sanitize_text("text").alias("text"))
    )
    total_bytes = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    pieces = texts.mapInArrow(
        split_documents, "doc_id bigint, start bigint, n_tokens bigint, text string"
    )
    if hot_keys := HotKeys.find(texts, "doc_id"):
        pieces = hot_keys.spread(pieces, "doc_id")
    return pack_pieces(
        pieces, bin_sizes, pools=max(1, math.ceil(total_bytes / pool_bytes))
    )


def pack_pieces(pieces: DataFrame, bin_sizes: BinSizes, pools: int) -> DataFrame:
    """Return packed sequences: ``sequence_id``, ``capacity``, ``n_tokens`` and ordered ``pieces``.

    A piece is a row with ``n_tokens`` and any payload, such as token IDs. Pieces with no tokens are
    skipped. Set ``pools`` high enough that each pool fits in a task's memory. Ties are broken by
    row hash, so the result does not depend on row order or partitioning. Identical rows hash to the
    same pool, so salt heavily duplicated rows with `HotKeys.spread` first to avoid skew.
    """

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("order", "ascending")])
        lengths = pool["length"].to_numpy()
        bin_ids = pack_best_fit(lengths.tolist(), bin_sizes)
        sort_order = bin_ids.argsort(kind="stable")
        offsets = run_offsets(bin_ids[sort_order])
        token_counts = np.add.reduceat(lengths[sort_order], offsets[:-1])
        return pa.table(
            {
                "sequence_id": np.arange(len(token_counts)) * pools
                + pool["pool"][0].as_py(),
                "capacity": [
                    bin_sizes.to_keep(num_tokens)
                    for num_tokens in token_counts.tolist()
                ],
                "n_tokens": token_counts,
                "pieces": list_array(
                    pool["piece"].take(sort_order).combine_chunks(), offsets
                ),
            }
        )

    piece_schema = pieces.drop(SALT_COLUMN).schema
    output_schema = StructType.fromDDL(
        "sequence_id bigint, capacity bigint, n_tokens bigint"
    )
    return (
        pieces.where("n_tokens > 0")
        .select(
            struct(*piece_schema.names).alias("piece"),
            col("n_tokens").cast("bigint").alias("length"),
            xxhash64("*").alias("order"),
        )
        .withColumn("pool", pmod("order", lit(pools)))
        .groupBy("pool")
        .applyInArrow(pack_pool, output_schema.add("pieces", ArrayType(piece_schema)))
    )


def pack_best_fit(lengths: list[int], bin_sizes: BinSizes) -> np.ndarray:
    """Return the best-fit bin ID for each piece. Bins are numbered in creation order."""
    open_bins: list[tuple[int, int]] = []
    bin_ids, num_bins = [], 0
    for length in lengths:
        best_index = bisect_left(open_bins, (length, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            free_space = bin_sizes.to_open(length)
            bin_id = num_bins
            num_bins = num_bins + 1
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
        bin_ids.append(bin_id)
    return np.array(bin_ids, np.int64)
