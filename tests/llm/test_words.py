"""Tests for the helpers that process chunks of text inside a Spark task."""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm.arrays import rebatch
from linkloom.llm.sessions import in_corpus_session
from linkloom.llm.words import CHUNK_BYTES, Bags, Words, iter_chunks
from tests.llm.corpus import shingles_of, split_words

texts = st.lists(
    st.none() | st.text("aAbé\0 \t\n\x0b\x1c\xa0", max_size=40), min_size=1
)


@settings(deadline=None)
@given(texts)
def test_words_are_tokenized_and_hashes_match_iff_words_are_equal(sample):
    words = Words.of(pa.array(["skipped", *sample], pa.string())[1:])
    expected_words = [word for text in sample for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in sample]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected_words, hashes)))
        == len(set(expected_words))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(texts, st.integers(1, 5))
def test_shingle_bag_counts_match_reference(sample, width):
    bags = Bags.of(pa.array(sample, pa.string()), width)
    actual = [sorted(counts) for counts in np.split(bags.counts, bags.offsets[1:-1])]
    assert actual == [sorted(shingles_of(text, width).values()) for text in sample]


def test_chunks_cover_all_rows_and_are_bounded_in_rows_and_bytes():
    sample = pa.array([""] * 3000 + ["x" * 3 * CHUNK_BYTES] + ["y" * 1000] * 2000)
    chunks = [sample[rows] for rows in iter_chunks(sample)]
    assert pa.concat_arrays(chunks) == sample
    assert max(map(len, chunks)) <= 1024
    assert sorted(chunk.nbytes for chunk in chunks)[-2] < 1.1 * CHUNK_BYTES


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), max_size=60), st.integers(1, 9), st.integers(1, 100))
def test_rebatch_preserves_rows_and_never_splits_a_key(keys, batch_rows, target_size):
    keys.sort()
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    keys_per_batch = [
        batch["key"].to_pylist() for batch in rebatch(batches, target_size, "key")
    ]
    assert sum(keys_per_batch, []) == keys
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(
        list(groupby(keys))
    )


def test_corpus_session_preserves_caller_config_and_cache(spark):
    df = spark.range(3).cache()
    original_conf = spark.conf.getAll
    corpus_df = in_corpus_session(df)
    assert in_corpus_session(corpus_df) is corpus_df
    assert spark.conf.getAll == original_conf and df.storageLevel.useMemory
    df.unpersist()
