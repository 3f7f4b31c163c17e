"""Test scaled sketches against the exact shingle sets they approximate."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import array, col, concat_ws, lit

from linkloom.llm import sketches
from linkloom.llm.sketches import containment, jaccard_similarity, build_sketch
from tests.comparing import assert_rows
from tests.llm.corpus import documents, apply_random_edits, generate_text, shingles_of
from tests.made_up import make_df


def build_sketches(spark, pairs, fraction=sketches.DEFAULT_SAMPLE_FRACTION):
    texts_df = make_df(spark, "one string, other string", pairs)
    return texts_df.withColumns(
        {"a": build_sketch("one", fraction), "b": build_sketch("other", fraction)}
    )


@pytest.mark.parametrize(
    "fraction, error", [(1, 1e-12), (sketches.DEFAULT_SAMPLE_FRACTION, 0.08)]
)
def test_estimates_are_accurate_for_very_different_text_lengths(spark, fraction, error):
    rng = random.Random(1)
    long_text = generate_text(rng, 150_000)
    excerpt = " ".join(long_text.split()[-1500:])
    pairs = [
        (apply_random_edits(rng, excerpt, num_edits), long_text)
        for num_edits in (0, 100, 1500)
    ]
    pairs.append((excerpt, apply_random_edits(rng, excerpt, 100)))
    a, b = col("a"), col("b")
    actual = (
        build_sketches(spark, pairs, fraction)
        .select(containment(a, b), jaccard_similarity(a, b))
        .collect()
    )
    for pair, estimates in zip(pairs, actual):
        left, right = (set(shingles_of(text)) for text in pair)
        exact = len(left & right) / len(left), len(left & right) / len(left | right)
        assert tuple(estimates) == pytest.approx(exact, abs=error)


def test_sketch_union_and_downsampling(spark):
    words = generate_text(random.Random(2), 2000).split()
    halves = (" ".join(words[:1004]), " ".join(words[1000:]))
    full_text = lit(" ".join(words))
    merged_sketch = sketches.union_sketches(col("a"), col("b"))
    row = (
        build_sketches(spark, [halves])
        .select(
            merged_sketch,
            build_sketch(full_text),
            sketches.downsample_sketch(merged_sketch, 1 / 16),
            build_sketch(full_text, 1 / 16),
        )
        .first()
    )
    assert row[0] == row[1] and row[2] == row[3]
    assert len(row[1]) == pytest.approx(
        2000 * sketches.DEFAULT_SAMPLE_FRACTION, rel=0.15
    )


def test_short_text_sketches_are_distinct_and_mergeable(spark):
    def build_unigram_sketch(text):
        return build_sketch(text, shingle_words=1)

    texts_df = make_df(
        spark, "one string, other string", [(f"a{n}", f"b{n}") for n in range(100)]
    )
    left, right, combined = map(
        build_unigram_sketch, ("one", "other", concat_ws(" ", "one", "other"))
    )
    actual_df = texts_df.select(
        jaccard_similarity(left, right),
        sketches.union_sketches(left, right) == combined,
    )
    assert_rows(actual_df, [(0.0, True)] * 100)


def test_edge_case_texts(spark):
    pairs = [
        (None, ""),
        (" ", ""),
        ("One  two", "one\ttwo"),
        ("a " * 6, "a " * 99),
        ("a", "b"),
    ]
    similarity_df = build_sketches(spark, pairs, 1).select(
        jaccard_similarity(col("a"), col("b"))
    )
    assert [row[0] for row in similarity_df.collect()] == [1, 1, 1, 1, 0]
    empty = array().cast("array<bigint>")
    non_empty = array(lit(255).cast("bigint"))
    metrics = [
        containment(empty, empty),
        containment(empty, non_empty),
        jaccard_similarity(empty, empty),
    ]
    assert_rows(
        spark.range(1).select(*metrics, sketches.format_sketch(non_empty)),
        [(1.0, 0.0, 1.0, "FF")],
    )


def test_invalid_utf8_is_treated_as_replacement_character(spark):
    malformed = lit(b"a\xff").cast("string")
    replaced = lit("a\ufffd")
    assert (
        spark.range(1)
        .select(build_sketch(malformed, 1) == build_sketch(replaced, 1))
        .first()[0]
    )


def test_containment_in_a_collection(strained):
    sketch_col = build_sketch("text", 1, shingle_words=1)
    collection_sketch = sketches.build_collection_sketch(
        documents(strained, [(1, "a b"), (2, "b c")]), sketch_col
    )
    docs_df = documents(
        strained, [(None, "a c"), (-1, None), *((n, "a x y z") for n in range(40))]
    )
    expected = [(None, 1.0), (-1, 0.0), *((n, 0.25) for n in range(40))]
    assert_rows(
        sketches.containment_in_collection(docs_df, sketch_col, collection_sketch),
        expected,
    )
    assert_rows(
        sketches.containment_in_collection(
            documents(strained, []), sketch_col, collection_sketch
        ),
        [],
    )
