"""Test the pipeline end to end on the test corpus plus synthetic cases targeting each stage."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from linkloom.sources.scratch import materialize
from tests.llm.corpus import documents, apply_random_edits, generate_text, split_words

CLEAN, TOXIC, ORIGINAL, COPY, NEAR_COPY, QUOTING, QUOTING_TOO, NO_TEXT = range(
    10**6, 10**6 + 8
)
PASSAGE = generate_text(random.Random(0), 51)


@pytest.fixture(scope="module")
def stages(spark, test_data, tmp_path_factory):
    """Return the input DataFrame and each stage's output, keyed by stage name."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("pipeline")
    original = generate_text(rng, 300)
    texts = [
        generate_text(rng, 300),
        f"{generate_text(rng, 100)} stupid idiot moron",
        original,
        original,
    ]
    texts += [
        apply_random_edits(rng, original, 2),
        *(f"{generate_text(rng, 99)} {PASSAGE}" for _ in range(2)),
        None,
    ]
    base_table = pq.read_table(test_data / "sf0.01" / "documents.parquet")
    synthetic_rows = [
        {"doc_id": CLEAN + i, "text": text} for i, text in enumerate(texts)
    ]
    table = pa.concat_tables(
        [base_table, pa.Table.from_pylist(synthetic_rows, base_table.schema)]
    )
    pq.write_table(table, data_dir / "documents.parquet")
    (data_dir / "labels.parquet").symlink_to(test_data / "sf0.01" / "labels.parquet")

    docs_df = spark.read.parquet(str(data_dir / "documents.parquet"))
    results = {"input": docs_df}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs_df = results[name] = materialize(stage(spark, docs_df, str(data_dir)))
    return results


def get_stage_texts(stages, name):
    return dict(stages[name].select("doc_id", "text").collect())


def test_all_stages_except_last_preserve_input_schema(stages):
    assert all(df.dtypes == stages["input"].dtypes for df in list(stages.values())[:-1])


def test_filters_remove_targeted_content_and_preserve_clean_documents(stages):
    non_toxic, doc_deduped, substring_deduped = (
        get_stage_texts(stages, name) for name, _ in corpus_pipeline.PIPELINE_STAGES[:3]
    )
    synthetic_ids = set(range(CLEAN, NO_TEXT + 1))
    assert synthetic_ids - non_toxic.keys() == {TOXIC}
    assert (
        synthetic_ids - doc_deduped.keys()
        == synthetic_ids - substring_deduped.keys()
        == {TOXIC, COPY, NEAR_COPY}
    )
    assert (
        PASSAGE not in substring_deduped[QUOTING] + substring_deduped[QUOTING_TOO]
        and len(split_words(substring_deduped[QUOTING])) >= 98
    )
    assert all(
        substring_deduped[doc_id] == non_toxic[doc_id]
        for doc_id in (CLEAN, ORIGINAL, NO_TEXT)
    )


def test_mixture_samples_deduplicated_text_and_is_fully_packed(stages):
    deduped_texts = get_stage_texts(stages, "suffix_array_dedup")
    mixed_rows = stages["source_mixing"].collect()
    assert all(
        row.text in deduped_texts[row.doc_id] and row.n_chars == len(row.text)
        for row in mixed_rows
    )
    word_counts = Counter(word for row in mixed_rows for word in split_words(row.text))
    assert word_counts.total() == pytest.approx(
        sum(len(split_words(text)) for text in deduped_texts.values()), 0.01
    )
    packed_rows = stages["best_fit_packing"].collect()
    assert (
        Counter(
            word
            for row in packed_rows
            for text in row.texts
            for word in split_words(text)
        )
        == word_counts
    )


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(spark, test_data):
    long_text = generate_text(random.Random(2), 60_000)
    rows = [(1, None, None), (2, "", "a"), (None, "no id", None), (4, long_text, "a")]
    docs_df = documents(spark, rows + [(3, "one row twice", "a")] * 2)
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        docs_df = materialize(stage(spark, docs_df, str(test_data / "sf0.01")))
    piece_counts = Counter(
        doc_id for row in docs_df.collect() for doc_id in row.doc_ids
    )
    assert (
        piece_counts[None] == 3
        and piece_counts[3] <= 1
        and piece_counts[4] >= 15
        and piece_counts[1] == piece_counts[2] == 0
    )


def test_empty_tables(spark, test_data, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(test_data / "sf0.001" / name)[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
