"""Test source mixing: target allocation, sharding and sampled content."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from linkloom.llm.mixing import (
    MixConfig,
    allocate_capped_targets,
    mix_sources,
    permute_indexes,
)
from linkloom.llm.queries import mixture_usage, rotating_weights
from tests.comparing import assert_rows, assert_same_table
from tests.llm.corpus import documents, split_words

PLAN = MixConfig(block_words=8, shard_blocks=20)


def numbered_words(doc_id, num_words):
    return "\n".join(f"{doc_id}.{position}" for position in range(num_words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["B"] * 4 + ["a"] * 200 + ["é"] * 40 + [None] * 90
    return [
        (n, numbered_words(n, rng.randrange(60)), source)
        for n, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mixture(spark, rows):
    return mix_sources(documents(spark, rows), rotating_weights, PLAN)


def test_excess_is_redistributed_until_all_targets_are_within_caps():
    caps = np.array([10, 45, 300, 300])
    weights = np.array([5.0, 2, 1, 0])
    assert allocate_capped_targets(caps, weights, 100).tolist() == [10, 45, 45, 0]
    assert allocate_capped_targets(caps, weights, 1000).tolist() == [10, 45, 300, 0]


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000])
def test_each_key_selects_a_permutation(count):
    first, second = (
        permute_indexes(
            np.arange(count), np.full(count, count), np.full(count, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(count))
    assert first != second or count < 16


def test_source_usage_is_within_half_a_block_of_target(mixture, rows):
    usage_pdf = mixture.usage().toPandas()
    assert sorted(zip(usage_pdf.doc_id, usage_pdf["size"])) == [
        (n, len(split_words(text))) for n, text, _ in rows
    ]
    assert (
        usage_pdf.taken
        <= np.ceil(usage_pdf.target / usage_pdf.source_size) * usage_pdf["size"]
    ).all()
    assert (
        usage_pdf.taken
        >= np.floor(usage_pdf.target / usage_pdf.source_size) * usage_pdf["size"]
    ).all()
    sources_pdf = (
        usage_pdf.fillna("null")
        .groupby("source")
        .agg({"target": "max", "taken": "sum"})
    )
    assert (abs(sources_pdf.taken - sources_pdf.target) <= PLAN.block_words / 2).all()
    capped_target = 3 * usage_pdf["size"][usage_pdf.source == "B"].sum()
    words_per_weight = (usage_pdf["size"].sum() - capped_target) / 8
    expected = {
        "B": capped_target,
        "a": 2 * words_per_weight,
        "é": words_per_weight,
        "null": 5 * words_per_weight,
    }
    assert sources_pdf.target.to_dict() == pytest.approx(expected)


def test_blocks_and_documents_contain_exactly_the_sampled_words(mixture):
    blocks = mixture.blocks().collect()
    sampled_counts = dict(mixture.usage()["doc_id", "taken"].collect())
    word_counts = Counter(
        word for row in blocks for text in row.texts for word in split_words(text)
    )
    excerpts = mixture.documents().collect()
    assert word_counts == Counter(
        word for row in excerpts for word in split_words(row.text)
    )
    assert Counter(
        int(word.split(".")[0]) for word in word_counts.elements()
    ) == +Counter(sampled_counts)
    length_counts = Counter(len(split_words(" ".join(row.texts))) for row in blocks)
    assert (
        max(length_counts) == PLAN.block_words
        and length_counts.total() - length_counts[PLAN.block_words] <= 12
    )


def test_shards_are_full_and_differ_in_their_source_counts(mixture):
    slots_pdf = mixture.slots.select("shard", "slot", "stream").toPandas()
    shards = slots_pdf.groupby("shard")
    assert all(sorted(shard.slot) == list(range(len(shard))) for _, shard in shards)
    assert shards.size().max() - shards.size().min() <= 2
    assert (slots_pdf.stream == 3).groupby(slots_pdf.shard).sum().std() > 1


def test_mixture_is_independent_of_row_order_and_partitioning(strained, mixture, rows):
    reordered_mixture = mix_sources(
        documents(strained, rows[::-1]).repartition(3), rotating_weights, PLAN
    )
    assert_same_table(reordered_mixture.usage(), mixture.usage())


def test_edge_case_rows(spark):
    long_text = numbered_words(9, 50_000)
    rows = [
        (1, None, "a"),
        (2, " ", "blank"),
        (None, "x y", "a"),
        (4, "unweighted", "b"),
    ]
    rows += [(3, " twice  here ", "a")] * 2 + [
        (3, "other text", "a"),
        (9, long_text, "a"),
    ]
    docs_df = documents(spark, rows)
    mixture = mix_sources(
        docs_df, {"a": 1, "blank": 1}, MixConfig(scale=9, max_epochs=2)
    )
    expected_usage = [
        (doc_id, 2 * len(split_words(text)) * (source == "a"))
        for doc_id, text, source in rows
    ]
    assert_rows(mixture.usage().select("doc_id", "taken"), expected_usage)
    assert mixture.documents().columns == docs_df.columns
    assert_rows(
        mixture.documents().select("doc_id", "text", "source"), [rows[2], *rows[4:]] * 2
    )


def test_empty_table(spark):
    mixture = mix_sources(documents(spark, []), rotating_weights)
    assert mixture.usage().count() == mixture.documents().count() == 0


def test_query_sample_size_matches_corpus_word_count(spark, test_data):
    usage_pdf = mixture_usage(spark, str(test_data / "sf0.01")).toPandas()
    sources_pdf = usage_pdf.groupby("source").agg({"target": "max", "taken": "sum"})
    assert sources_pdf.target.sum() == pytest.approx(usage_pdf["size"].sum())
    assert sources_pdf.taken.tolist() == pytest.approx(
        sources_pdf.target.tolist(), rel=0.02
    )
