"""Test suffix arrays against a naive sort, and repeated spans against sliding-window counts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm.queries import removed_repeats
from linkloom.llm.repeated_passages import (
    SubstringDedupConfig,
    drop_repeated_passages,
    with_repeated_spans,
)
from linkloom.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.comparing import assert_rows
from tests.llm.corpus import documents, apply_random_edits, generate_text


def brute_force_repeated_spans(texts, min_bytes):
    """Yield the UTF-8 bytes and repeated byte spans of each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + min_bytes]
        for data in encoded
        for i in range(len(data) - min_bytes + 1)
    )
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - min_bytes + 1):
            if window_counts[data[i : i + min_bytes]] > 1:
                repeat_mask[i : i + min_bytes] = b"\1" * min_bytes
        yield data, [run.span() for run in re.finditer(b"\1+", repeat_mask)]


def assert_matches_naive_suffix_sort(text):
    symbols = text.tolist()
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )
    predecessors, plcp = compute_permuted_lcp(text, suffix_array)
    pairs = enumerate(predecessors.tolist())
    assert plcp.tolist() == [
        len(commonprefix([symbols[a:], symbols[b:]])) for a, b in pairs
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), min_size=1), st.integers(1, 4), st.integers(1, 9**5))
def test_suffix_array_and_lcp(period, repeats, scale):
    assert_matches_naive_suffix_sort(
        np.array([symbol * scale for symbol in period] * repeats + [0])
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from([1, 2, 3, 255, 65_535]), st.integers(1, 20)),
        min_size=1,
    )
)
def test_runs_of_dtype_max_values(runs):
    symbols = [symbol for symbol, length in runs for _ in range(length)] + [0]
    assert_matches_naive_suffix_sort(
        np.array(symbols, np.min_scalar_type(max(symbols)))
    )


def test_run_of_one_million_identical_symbols():
    text = np.append(np.ones(10**6, np.uint8), np.uint8(0))
    suffix_array = build_suffix_array(text)
    _, plcp = compute_permuted_lcp(text, suffix_array)
    assert (suffix_array == np.arange(len(text))[::-1]).all()
    assert (plcp[:-1] == np.arange(10**6)[::-1]).all()


@pytest.mark.parametrize(
    "search",
    [SubstringDedupConfig(40), SubstringDedupConfig(40, 600), SubstringDedupConfig(1)],
)
def test_spans_match_brute_force(strained, search):
    rng = random.Random(1)
    passage = generate_text(rng, 15)
    short_line = "a line just too short to be cut"
    original = generate_text(rng, 200)
    texts = [
        generate_text(rng, 20)
        + rng.choice([passage, short_line, short_line])
        + generate_text(rng, 20)
        for _ in range(90)
    ]
    texts += [apply_random_edits(rng, original, 25) for _ in range(4)] + [
        generate_text(rng, 30)
    ] * 40
    texts += [
        "a" * 40,
        "b" * 41,
        "cd" * 20 + "c",
        "ef" * 21,
        "xyz" * 20_000,
        None,
        "",
        "😀" * 11,
    ]
    texts += [
        f"<{passage[:20]}",
        f"{passage[20:]}>",
        generate_text(rng, 12_000) + passage,
    ]
    spans_df = with_repeated_spans(documents(strained, enumerate(texts)), search)
    expected = enumerate(
        spans for _, spans in brute_force_repeated_spans(texts, search.min_bytes)
    )
    assert_rows(
        spans_df.select("document.doc_id", "spans.start", "spans.end"),
        [
            (n, [start for start, _ in spans], [end for _, end in spans])
            for n, spans in expected
        ],
    )


def test_drop_repeated_passages_handles_edge_case_rows(spark):
    rows = [
        (1, "one é0123456789 two"),
        (2, "three ĩ0123456789!"),
        (3, None),
        (4, ""),
        (5, " "),
    ]
    rows += [(6, "a row that comes twice")] * 2
    rows += [(7, "this id has"), (7, "a second text")]
    rows += [(None, "no id: abcdefghij"), (None, "abcdefghij")]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_repeated_passages(
        docs_df.selectExpr("*", "-1L AS n_chars"), SubstringDedupConfig(10)
    )
    expected = [
        (1, "one  two"),
        (2, "three !"),
        (4, ""),
        (5, " "),
        *rows[7:9],
        (None, "no id: "),
    ]
    assert deduplicated_df.columns == [*docs_df.columns, "n_chars"]
    assert_rows(
        deduplicated_df.select("doc_id", "text", "n_chars"),
        [(3, None, None), *((doc_id, text, len(text)) for doc_id, text in expected)],
    )


def test_empty_table(spark):
    assert_rows(drop_repeated_passages(documents(spark, [])), [])


def test_query_matches_brute_force(spark, test_data):
    table = pq.read_table(test_data / "sf0.001" / "documents.parquet").to_pydict()
    expected = []
    for doc_id, (data, spans) in zip(
        table["doc_id"], brute_force_repeated_spans(table["text"], 400)
    ):
        remaining_bytes = bytearray(data)
        for start, end in reversed(spans):
            del remaining_bytes[start:end]
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        expected.append(
            (doc_id, len(data), len(data) - len(remaining_bytes), len(spans), digest)
        )
    assert_rows(removed_repeats(spark, str(test_data / "sf0.001")), expected)
