"""Test sequence packing against a naive best-fit implementation and check that texts round-trip."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkloom.llm.packing import BinSizes, pack_best_fit, pack_documents, pack_pieces
from linkloom.llm.queries import packed_sequences
from tests.comparing import assert_rows
from tests.llm.corpus import documents, generate_text, split_words
from tests.made_up import make_df

# Length 20 has the lowest cost per token; length 10 has the lowest total cost.
SIZES = BinSizes({10: 12, 20: 21, 40: 50})


@given(st.lists(st.integers(1, 40), max_size=60))
def test_assigns_each_piece_to_best_fitting_open_bin(lengths):
    free_space, expected = [], []
    for length in lengths:
        if not any(space >= length for space in free_space):
            free_space.append(20 if length <= 20 else 40)
        _, bin_id = min(
            (space, bin_id)
            for bin_id, space in enumerate(free_space)
            if space >= length
        )
        free_space[bin_id] -= length
        expected.append(bin_id)
    assert pack_best_fit(lengths, SIZES).tolist() == expected


def test_bins_open_at_lowest_cost_per_token_and_shrink_to_fit(spark):
    pieces_df = make_df(
        spark, "n_tokens int", [(n,) for n in (3, 30, 12, 9, 8, 4, 0, None)]
    )
    packed_df = pack_pieces(pieces_df, SIZES, pools=1).select(
        "capacity", "n_tokens", "pieces.n_tokens"
    )
    assert_rows(packed_df, [(40, 39, [30, 9]), (20, 20, [12, 8]), (10, 7, [4, 3])])


def test_oversized_piece_raises():
    with pytest.raises(ValueError, match="longer than any sequence"):
        pack_best_fit([41], SIZES)


def test_texts_round_trip_regardless_of_row_order_and_partitioning(spark):
    rng = random.Random(1)
    texts = {n: f" {generate_text(rng, rng.randint(1, 60))}\n" for n in range(300)}
    texts[-1] = generate_text(rng, 20_000)
    sequences = pack_documents(
        documents(spark, texts.items()), SIZES, pool_bytes=20_000
    ).collect()
    pieces_by_doc = defaultdict(list)
    for sequence in sequences:
        assert sequence.n_tokens == sum(
            len(split_words(piece.text)) for piece in sequence.pieces
        )
        assert sequence.capacity == min(
            size for size in SIZES.costs if size >= sequence.n_tokens
        )
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id].append((piece.start, piece.text))
    assert {
        n: "".join(text for _, text in sorted(pieces))
        for n, pieces in pieces_by_doc.items()
    } == texts
    assert all(
        len(pieces) == -(-len(split_words(texts[n])) // 40)
        for n, pieces in pieces_by_doc.items()
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    reordered_df = documents(spark, reversed(texts.items())).repartition(3)
    assert sorted(
        pack_documents(reordered_df, SIZES, pool_bytes=20_000).collect()
    ) == sorted(sequences)


def test_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t"), (None, "a b c"), (4, "d e"), (4, "d e")]
    packed_df = pack_documents(documents(spark, rows), SIZES)
    assert_rows(packed_df.select("capacity", "pieces.doc_id"), [(10, [None, 4, 4])])


def test_heavily_duplicated_row_is_distributed_across_pools(strained):
    duplicates_df = documents(strained, [(None, "a b c")] * 400).repartition(8)
    packed_df = pack_documents(duplicates_df, SIZES, pool_bytes=100)
    assert packed_df.groupBy().sum("n_tokens").first()[0] == 1200
    assert packed_df.selectExpr("sequence_id % 20").distinct().count() > 1


def test_empty_table(spark):
    assert_rows(pack_documents(documents(spark, [])), [])


def test_query_padding_is_below_one_percent(spark, test_data):
    packed_pdf = packed_sequences(spark, str(test_data / "sf0.01")).toPandas()
    assert (
        packed_pdf.padding.min() >= 0
        and packed_pdf.padding.sum() < 0.01 * packed_pdf.capacity.sum()
    )
    assert packed_pdf.capacity.nunique() >= 3
