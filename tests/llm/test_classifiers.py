"""Test the toxicity and quality classifiers on held-out data."""

from __future__ import annotations

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from linkloom.llm import queries
from linkloom.llm.quality import (
    QualityTrainingConfig,
    estimate_class_prior,
    fit_quality,
)
from linkloom.llm.toxicity import ToxicityTrainingConfig, fit_toxicity
from tests.comparing import assert_same_table
from tests.llm.corpus import documents, generate_text
from tests.made_up import make_df

# These insults and the low-quality texts below are synthetic test data.
INSULTS = ["blockhead", "nincompoop", "dunderpate"]


def score_texts(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return np.array([score for _, score in sorted(scored_df.collect())])


def generate_text_with_word(rng, word, num_words=80):
    return " ".join(
        [
            generate_text(rng, num_words // 2),
            word,
            word,
            generate_text(rng, num_words // 2),
        ]
    )


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy(spark, test_data, query, label):
    data_dir = test_data / "sf0.1"
    labels_pdf = pq.read_table(data_dir / "labels.parquet").to_pandas()
    scored_pdf = query(spark, str(data_dir)).toPandas()
    assert len(scored_pdf) == pq.read_metadata(data_dir / "documents.parquet").num_rows
    assert scored_pdf.score.between(0, 1).all()
    predicted_by_label = (
        scored_pdf[scored_pdf.held_out]
        .merge(labels_pdf)
        .groupby(label)
        .predicted.mean()
    )
    assert predicted_by_label[0] < 0.05 and predicted_by_label[1] > 0.9


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, test_data, tmp_path, query
):
    data_dir = str(test_data / "sf0.001")
    scored_df = query(spark, data_dir)
    flipped_labels = {
        name: when(col("held_out"), 1 - col(name)).otherwise(col(name))
        for name in ("toxic", "quality")
    }
    labels_df = (
        queries.read_table(spark, data_dir, "labels")
        .join(scored_df, "doc_id")
        .withColumns(flipped_labels)
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    texts_df = queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    texts_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_table(query(spark, str(tmp_path)), scored_df)


def test_toxicity_generalizes_to_misspellings_and_handles_edge_cases(spark):
    rng = random.Random(1)
    texts = [
        generate_text_with_word(rng, rng.choice(INSULTS) if n % 4 == 0 else "friend")
        for n in range(400)
    ]
    docs_df = documents(
        spark, [*enumerate(texts), (1, texts[1]), (None, "x"), (400, None), (401, "")]
    )
    labels = [(n, int(n % 4 == 0 and n < 400)) for n in range(402)] + [
        (0, 1),
        (None, 1),
        (3, None),
    ]
    model = fit_toxicity(docs_df, make_df(spark, "doc_id bigint, toxic int", labels))
    misspelled = [
        generate_text_with_word(rng, word)
        for word in ("BLOCKHEADS!", "nincompoopp", "dunderpaate")
    ]
    toxic_suffix_text = generate_text(rng, 50_000) + " blockhead" * 1500
    assert (
        score_texts(spark, model, [*misspelled, toxic_suffix_text, "blockhead"])
        >= queries.TOXICITY_THRESHOLD
    ).all()
    non_toxic = [
        None,
        "",
        " ",
        "read",
        "nine",
        generate_text(rng, 80),
        generate_text(rng, 50_000),
    ]
    assert (score_texts(spark, model, non_toxic) < 0.5).all()
    assert model.embeddings.shape == (
        len(model.subwords),
        ToxicityTrainingConfig.dimensions,
    )


def test_learns_quality_and_class_prior_without_negative_labels(spark):
    rng = random.Random(2)

    def generate_low_quality_text():
        text = generate_text(rng, 60)
        return rng.choice(
            [text.upper() + "!!!", text.replace(" ", " | "), text[:30] * 12]
        )

    texts = [
        (
            generate_low_quality_text()
            if n % 10 < 3
            else generate_text(rng, rng.randint(20, 200))
        )
        for n in range(2000)
    ]
    docs_df = documents(
        spark, [*enumerate(texts), (5, texts[5]), (None, "x"), (-1, None), (-2, "")]
    )
    positive_ids = [(doc_id,) for doc_id in range(1000) if doc_id % 10 >= 3] + [
        (5,),
        (None,),
        (9999,),
    ]
    model = fit_quality(
        docs_df,
        make_df(spark, "doc_id bigint", positive_ids),
        QualityTrainingConfig(1500),
    )
    assert model.prior == pytest.approx(0.7, abs=0.04)
    assert (
        score_texts(spark, model, [generate_low_quality_text() for _ in range(30)])
        < queries.QUALITY_THRESHOLD
    ).all()
    assert (
        score_texts(spark, model, [generate_text(rng, 100) for _ in range(30)]) > 0.5
    ).all()
    null_score, empty_score, long_score = score_texts(
        spark, model, [None, "", generate_text(rng, 200_000)]
    )
    assert 0 <= null_score == empty_score <= 1 and 0 <= long_score <= 1


def test_class_prior_is_estimated_from_positive_only_score_bins():
    positives = np.array([0, 1000, 9000])
    negatives = np.array([8000, 2000, 0])
    assert estimate_class_prior(
        positives, 6 * positives + 4 * negatives
    ) == pytest.approx(0.6)


@pytest.mark.parametrize("rows", [[], [(1, "the only labelled text")]])
def test_scores_default_to_half_with_insufficient_training_data(spark, rows):
    docs_df = documents(spark, rows)
    labels_df = make_df(spark, "doc_id bigint, toxic int", [(1, 1)])
    for model in fit_toxicity(docs_df, labels_df), fit_quality(docs_df, labels_df):
        assert score_texts(spark, model, ["any text", None]).tolist() == [0.5, 0.5]
        assert not len(score_texts(spark, model, []))
