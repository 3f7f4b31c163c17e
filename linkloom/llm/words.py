"""Words and word shingles of many texts at once.

A word is a maximal run of characters other than ASCII white space. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
    zeroifnull,
)

from linkloom.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    run_offsets,
    mix64,
    expand_runs,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are worked on in chunks small enough for the processor's cache. A longer text is a chunk.
CHUNK_BYTES = 2**19

# A shingle hash leaves this many high bits free for its text's place in the chunk.
_TEXT_INDEX_BITS = 10
SHINGLE_BITS = 64 - _TEXT_INDEX_BITS


def word_count(text: Column | str) -> Column:
    """The number of words in a text."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("bigint")


def sanitize_text(text: Column | str) -> Column:
    """A text that Python can decode: null becomes empty, and broken bytes become U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Consecutive ranges of rows with about `CHUNK_BYTES` of text each."""
    sizes = np.maximum(
        pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES >> _TEXT_INDEX_BITS
    )
    for first, end in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES).tolist()
    ):
        yield slice(first, end)


def make_chunked_udf(
    compute: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """A column function that hands ``compute`` a chunk of texts, and of any further columns."""

    def on_batch(*columns: pa.Array) -> pa.Array:
        chunks = iter_chunks(columns[0])
        return pa.concat_arrays(
            [compute(*(column[rows] for column in columns)) for rows in chunks]
        )

    on_batch.__name__ = compute.__name__
    return arrow_udf(on_batch, result_type)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets of the texts within them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass(frozen=True)
class Words:
    """Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` begins at word ``offsets[t]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    byte_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Find the words of a chunk of texts."""
        data, byte_offsets = get_bytes_and_offsets(texts)
        solid = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = solid[1:] & solid[:-1]
        joined[byte_offsets] = False
        starts = np.flatnonzero(solid & ~joined[:-1])
        ends = np.flatnonzero(solid & ~joined[1:]) + 1
        return cls(data, starts, ends, starts.searchsorted(byte_offsets), byte_offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        eight_at = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        limbs = (self.ends - self.starts + 7) >> 3
        word, place = expand_runs(limbs)
        at = self.starts[word] + 8 * place
        beyond_word = np.maximum(at + 8 - self.ends[word], 0).view(np.uint64)
        limb = (
            (eight_at[at] << 8 * beyond_word)
            + beyond_word
            + place.view(np.uint64) * GOLDEN_RATIO_64
        )
        return np.add.reduceat(mix64(limb), lengths_to_offsets(limbs)[:-1])

    def excerpts(
        self, text: np.ndarray, first: np.ndarray, count: np.ndarray
    ) -> pa.Array:
        """``count`` words from word ``first`` of each given text on, with their white space.

        Consecutive excerpts that cover a text's words add up to exactly that text.
        """
        starts = np.append(self.starts, 0)
        word = self.offsets[text] + first
        is_last = word + count == self.offsets[text + 1]
        begin = np.where(first == 0, self.byte_offsets[text], starts[word])
        end = np.where(is_last, self.byte_offsets[text + 1], starts[word + count])
        data = self.data.tobytes()
        return pa.array(
            [data[b:e] for b, e in zip(begin.tolist(), end.tolist())], pa.string()
        )


@dataclass(frozen=True)
class Bags:
    """The distinct shingles of a chunk of texts, sorted by text and hash, with their counts."""

    owners: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Bags:
        """Shingle each text's lower-cased words.

        A text of fewer than ``width`` words, even of none, has one shingle of all its words.
        """
        words = Words.of(pc.utf8_lower(texts))
        return cls.of_words(words.hashes(), words.counts, width)

    @classmethod
    def of_words(cls, hashes: np.ndarray, counts: np.ndarray, width: int) -> Bags:
        """Shingle texts that are given as the hashes of their words and the number in each."""
        padded_offsets = lengths_to_offsets(np.maximum(counts, width))
        padded = np.zeros(padded_offsets[-1] + width - 1, np.uint64)
        text, place = expand_runs(counts)
        padded[padded_offsets[text] + place] = hashes
        rolled = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(width):
            rolled *= GOLDEN_RATIO_64
            rolled += padded[shift : shift + len(rolled)]

        text, place = expand_runs(np.maximum(counts - width + 1, 1))
        keys = mix64(rolled[padded_offsets[text] + place]) >> _TEXT_INDEX_BITS
        keys |= text.view(np.uint64) << SHINGLE_BITS
        keys.sort()
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        owners = (keys >> SHINGLE_BITS).view(np.int64)
        offsets = owners.searchsorted(np.arange(len(counts) + 1))
        return cls(
            owners, keys & np.uint64(2**SHINGLE_BITS - 1), np.diff(runs), offsets
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each text, repeats counted."""
        return np.add.reduceat(self.counts, self.offsets[:-1])

    def occurrences(self) -> np.ndarray:
        """A hash of each shingle's first, second, ... occurrence, text by text.

        Two bags overlap in as many shingles as these sets have common elements.
        """
        shingle, repeat = expand_runs(self.counts)
        return mix64(self.hashes)[shingle] + repeat.view(np.uint64)
