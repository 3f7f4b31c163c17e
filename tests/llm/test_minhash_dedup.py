"""Test MinHash signatures against weighted Jaccard similarity, and groups against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest

from linkloom.llm.bag_minhash import compute_signatures
from linkloom.llm.minhash_dedup import (
    MinHashLSHConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from linkloom.llm.words import Bags
from tests.comparing import assert_rows
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    shingles_of,
    find_connected_components,
)


def similarity(left, right):
    return (left & right).total() / (left | right).total()


def brute_force_dedup(texts):
    bags = list(map(shingles_of, texts))
    pairs = combinations(range(len(bags)), 2)
    edges = [(a, b) for a, b in pairs if similarity(bags[a], bags[b]) >= 0.8]
    return [
        (n, root, n == root)
        for n, root in find_connected_components(range(len(bags)), edges).items()
    ]


@pytest.mark.parametrize(
    "one, other",
    [
        ("a b c d", "a b c e"),
        ("a a b", "a b b"),
        ("a " * 100 + "b " * 7 + "c", "a " * 37 + "b " * 12 + "d d d"),
        ("a " * 1000, "a " * 801),
        ("a b", "c d"),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other):
    left_signature, right_signature = compute_signatures(
        Bags.of(pa.array([one, other]), 1), 4096
    )
    expected = similarity(shingles_of(one, 1), shingles_of(other, 1))
    assert (left_signature == right_signature).mean() == pytest.approx(
        expected, abs=0.025
    )


def test_signature_is_independent_of_other_texts_in_batch():
    rng = random.Random(1)
    texts = ["", "la " * 300, *(generate_text(rng, size) for size in (3, 40, 30_000))]
    batch_signatures = compute_signatures(Bags.of(pa.array(texts), 5), 125)
    for text, signature in zip(texts, batch_signatures):
        assert (
            compute_signatures(Bags.of(pa.array([text]), 5), 125)[0] == signature
        ).all()


@pytest.mark.parametrize("block_documents", [512, 4])
def test_groups_match_brute_force(strained, block_documents):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(1, 150)) for _ in range(30)]
    frequent_text = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 90)
    texts += [
        apply_random_edits(rng, frequent_text, rng.randint(1, 5)) for _ in range(50)
    ] + [frequent_text] * 60
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(5, 40))}" for _ in range(30)
    ]
    texts.append(generate_text(rng, 200))
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    phrase = "one two three four five six "
    texts += [
        phrase * 10,
        phrase * 12,
        phrase * 30,
        frequent_text.upper().replace(" ", "\n "),
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "j k l m n o p",
        "j k l m n o p q",
    ]
    rng.shuffle(texts)
    config = MinHashLSHConfig(block_documents=block_documents)
    actual_df = near_duplicate_groups(documents(strained, enumerate(texts)), config)
    assert_rows(actual_df, brute_force_dedup(texts))


def test_edge_case_rows(spark):
    rng = random.Random(3)
    long_text = generate_text(rng, 200_000)
    shared_prefix = generate_text(rng, 5000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "x y"),
        (None, "x y"),
        (5, "x y"),
        (5, "x y"),
    ]
    rows += [(7, long_text), (6, apply_random_edits(rng, long_text, 50))]
    rows += [(8, shared_prefix + long_text[:9000]), (9, shared_prefix + "z " * 900)]
    docs_df = documents(spark, rows)
    expected = [
        (1, 1),
        (2, 1),
        (3, 1),
        *[(None, None), (5, 5)] * 2,
        (6, 6),
        (7, 6),
        (8, 8),
        (9, 9),
    ]
    assert_rows(
        near_duplicate_groups(docs_df),
        [(*pair, pair[0] == pair[1]) for pair in expected],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "id"),
        [(n, "extra") for n in (1, None, None, 5, 6, 8, 9)],
    )


def test_empty_table(spark):
    assert_rows(drop_near_duplicates(documents(spark, [])), [])
