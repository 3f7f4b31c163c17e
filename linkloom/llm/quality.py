"""A document quality classifier trained with positive-unlabelled (PU) learning.

No negative examples are required. The unlabelled corpus contains both classes, so the risk on
negatives has an unbiased estimate: the negative-class loss on the corpus, minus the class prior
times the same loss on the trusted (positive) documents. This estimate is clamped at zero to prevent
overfitting (Kiryo et al., 2017).

The class prior is estimated with a preliminary model that separates trusted from unlabelled
documents. Nearly all of its top-scoring documents are positive, so the ratio of unlabelled to
trusted density in that score range approximates the prior (Garg et al., 2021).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, xxhash64

from linkloom.llm.arrays import lists_to_matrix, matrix_to_lists, expand_runs
from linkloom.llm.sessions import in_corpus_session
from linkloom.llm.training import AdamOptimizer, sample_ids, sigmoid, with_texts
from linkloom.llm.words import CHUNK_BYTES, Bags, Words, make_chunked_udf, sanitize_text

# Byte classes whose frequencies are used as features. All other bytes form one more class: letters.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"|",
    b"#$%&*+=@^_`~",
    b"/<>[\\]{}",
)
_BYTE_CLASS_LOOKUP = np.array(
    [
        next((i + 1 for i, chars in enumerate(_BYTE_CLASSES) if byte in chars), 0)
        for byte in range(256)
    ]
)
_WORD_LENGTH_BIN_EDGES = (2, 4, 7, 11, 21)
_SHINGLE_WIDTHS = (1, 2, 5)
_SHORT_TEXT_WORDS = (10, 50)
NUM_FEATURES = (
    sum(
        map(
            len,
            (_BYTE_CLASSES, _WORD_LENGTH_BIN_EDGES, _SHINGLE_WIDTHS, _SHORT_TEXT_WORDS),
        )
    )
    + 3
)

_SCORE_BINS = 1000

# Weight decay for the ranking model. Small weights keep its scores spread across the bins.
_RANKER_DECAY = 0.1


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings. Features are collected for ``sample_rows`` documents from each input set.

    The L2 ``penalty`` is divided by the number of trusted documents, so it weakens with more data.
    """

    sample_rows: int = 20_000
    steps: int = 600
    rate: float = 0.05
    penalty: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Logistic ``weights`` for `extract_text_features` plus a bias, and the assumed class prior."""

    weights: np.ndarray
    prior: float

    def score(self, text: Column | str) -> Column:
        """Score how likely a whole text is high quality, from 0 to 1. Null is treated as empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.of_features(extract_text_features(texts)))

        return make_chunked_udf(score_batch, "double")(sanitize_text(text))

    def of_features(self, features: np.ndarray) -> np.ndarray:
        """Compute `score` for each row of a matrix from `extract_text_features`."""
        return sigmoid((features * self.weights[:-1]).sum(axis=1) + self.weights[-1])


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train on ``docs`` (``doc_id``, ``text``), using the IDs in ``trusted`` as positive examples.

    Weights are fitted on samples, while the prior is estimated on all of ``docs``. Other columns
    are ignored, as are duplicate and null IDs in ``trusted``. With fewer than two trusted
    documents, returns an untrained model that scores every text 0.5.
    """
    docs = in_corpus_session(docs.select("doc_id", "text"))
    positives, unlabelled = (
        _collect_sample_features(
            with_texts(sample_ids(ids, config.sample_rows, seed), docs)
        )
        for ids, seed in ((trusted, config.seed), (docs, config.seed + 1))
    )
    if len(positives) < 2:
        return QualityModel(np.zeros(NUM_FEATURES + 1), prior=0.5)
    ranker = train(positives[::2], unlabelled, None, config)
    score_bin = floor(ranker.score("text") * (_SCORE_BINS - 1)).alias("bin")
    corpus_hist = np.zeros(_SCORE_BINS)
    for bin_index, count in docs.select(score_bin).groupBy("bin").count().collect():
        corpus_hist[bin_index] = count
    held_out_bins = (ranker.of_features(positives[1::2]) * (_SCORE_BINS - 1)).astype(
        int
    )
    prior = estimate_class_prior(
        np.bincount(held_out_bins, minlength=_SCORE_BINS), corpus_hist
    )
    return train(positives, unlabelled, prior, config)


def estimate_class_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data from the two score histograms.

    Uses the ratio of their upper tails at the threshold that minimises its upper confidence bound.
    """
    positive_tail, unlabelled_tail = (
        h[::-1].cumsum() / h.sum() for h in (positives, unlabelled)
    )
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * h.sum())) for h in (positives, unlabelled)
    )
    valid = positive_tail > 0
    best_index = (
        (unlabelled_tail[valid] + error_bound) / positive_tail[valid]
    ).argmin()
    return min(
        1.0,
        float(unlabelled_tail[valid][best_index] / positive_tail[valid][best_index]),
    )


def train(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float | None,
    config: QualityTrainingConfig,
) -> QualityModel:
    """Fit a model by minimising the non-negative PU risk with the sigmoid loss.

    If ``prior`` is None, fit a plain positive-versus-unlabelled classifier instead.
    """
    mean = unlabelled.mean(axis=0)
    scale = unlabelled.std(axis=0) + 0.02
    x_positive, x_unlabelled = (
        np.column_stack([(features - mean) / scale, np.ones(len(features))])
        for features in (positives, unlabelled)
    )
    weights = np.zeros(NUM_FEATURES + 1)
    weight_decay = _RANKER_DECAY if prior is None else config.penalty / len(positives)
    optimiser = AdamOptimizer([weights], config.rate)
    for _ in range(config.steps):
        positive_loss, positive_grad = _negative_class_loss(x_positive, weights)
        unlabelled_loss, unlabelled_grad = _negative_class_loss(x_unlabelled, weights)
        if prior is None:
            gradient = unlabelled_grad - positive_grad
        elif unlabelled_loss >= prior * positive_loss:
            gradient = unlabelled_grad - 2 * prior * positive_grad
        else:
            gradient = -prior * positive_grad
        optimiser.step([gradient + weight_decay * np.append(weights[:-1], 0)])
    coefficients = weights[:-1] / scale
    return QualityModel(
        np.append(coefficients, weights[-1] - coefficients @ mean), prior or 0.5
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return byte class, word length, repetition and shortness features in [0, 1] for each text."""
    words = Words.of(texts)
    byte_hist = np.zeros((len(texts), len(_BYTE_CLASSES) + 1))
    for start in range(0, len(words.data), CHUNK_BYTES):
        byte_classes = _BYTE_CLASS_LOOKUP[words.data[start : start + CHUNK_BYTES]]
        bytes_per_text = np.diff(words.byte_offsets.clip(start, start + CHUNK_BYTES))
        byte_hist += _histograms(byte_classes, bytes_per_text, byte_hist.shape[1])
    length_bins = np.searchsorted(
        _WORD_LENGTH_BIN_EDGES, words.ends - words.starts, "right"
    )
    length_hist = _histograms(
        length_bins, words.counts, len(_WORD_LENGTH_BIN_EDGES) + 1
    )
    hashes = words.hashes()
    bags = (Bags.of_words(hashes, words.counts, width) for width in _SHINGLE_WIDTHS)
    _, position = expand_runs(words.counts)
    repeat_hist = _histograms(
        (hashes == np.roll(hashes, 1)) & (position > 0), words.counts, 2
    )
    return np.column_stack(
        [
            _sqrt_frequencies(byte_hist),
            _sqrt_frequencies(length_hist),
            _sqrt_frequencies(repeat_hist)[:, 1],
            *(1 - np.diff(bag.offsets) / bag.sizes for bag in bags),
            *(
                np.exp(-words.counts / length_scale)
                for length_scale in _SHORT_TEXT_WORDS
            ),
        ]
    )


def _histograms(bin_ids: np.ndarray, lengths: np.ndarray, num_bins: int) -> np.ndarray:
    flat_indexes = np.repeat(np.arange(len(lengths)) * num_bins, lengths) + bin_ids
    return np.bincount(flat_indexes, minlength=len(lengths) * num_bins).reshape(
        -1, num_bins
    )


def _sqrt_frequencies(histograms: np.ndarray) -> np.ndarray:
    return np.sqrt(histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1))


def _negative_class_loss(
    features: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean negative-class loss and its gradient. Positive-class loss is ``1 - loss``."""
    scores = sigmoid(features @ weights)
    return scores.mean(), (scores * (1 - scores)) @ features / len(features)


def _collect_sample_features(sample: DataFrame) -> np.ndarray:
    def extract_features(texts: pa.Array) -> pa.Array:
        return matrix_to_lists(extract_text_features(texts))

    features_col = make_chunked_udf(extract_features, "array<double>")("text").alias(
        "features"
    )
    table = sample.select(
        xxhash64("text", "doc_id").alias("order"), features_col
    ).toArrow()
    if not len(table):
        return np.zeros((0, NUM_FEATURES))
    return lists_to_matrix(table.sort_by("order")["features"])
