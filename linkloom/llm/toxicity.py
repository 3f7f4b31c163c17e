"""A bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Each text is represented by the mean embedding of its words' character n-grams, and a linear softmax
layer maps that vector to the two classes. Both layers are trained jointly. The model tolerates
misspellings because a misspelt word retains most of its n-grams.

A few words can make a long text toxic, so a model that embedded every n-gram would overfit to the
other words in its training examples. The vocabulary is therefore limited to n-grams that are
significantly more frequent in one class; all others map to the zero vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lit,
    log,
    try_divide,
    xxhash64,
    zeroifnull,
)

from linkloom.llm.arrays import lengths_to_offsets
from linkloom.llm.sessions import in_corpus_session
from linkloom.llm.training import AdamOptimizer, sample_ids, sigmoid, with_texts
from linkloom.llm.words import make_chunked_udf, iter_chunks, sanitize_text
from linkloom.sources.scratch import MaterializedResult, save

SHORTEST_SUBWORD, LONGEST_SUBWORD = 3, 7
_BUCKET_BITS = 22

# Short texts are padded with zero vectors to this many n-grams, about fifty words. Otherwise a
# single n-gram shared by a harmless word and a toxic one would dominate the prediction.
PADDED_SUBWORDS = 1000

_CHARACTERS_PER_STEP = 2**16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = 0x20

# Scale updates down because a predictive word has about twenty n-grams, all of which contribute
# to the text embedding.
_STEP_GAIN = 1 / 20


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for training the toxicity classifier.

    At most ``2 * rows_per_class * vocabulary`` feature values are collected to the driver. An
    n-gram qualifies for the vocabulary if the G statistic of its document frequencies exceeds
    ``min_evidence``; the default corresponds to the 1% significance level.
    """

    rows_per_class: int = 6000
    vocabulary: int = 4096
    min_evidence: float = 6.63
    dimensions: int = 16
    steps: int = 200
    rate: float = 0.03
    decay: float = 5e-4
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings for the n-gram hashes in ``subwords``, with a clean/toxic softmax layer."""

    subwords: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text as a whole is toxic.

        Null, empty and blank texts map to the zero vector, so they score the same as neutral text.
        """

        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return make_chunked_udf(toxicity, "double")(sanitize_text(text))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text in a chunk. See `score`."""
        return self.of_shares(
            len(texts), *compute_subword_frequencies(texts, self.subwords)
        )

    def of_shares(
        self,
        num_texts: int,
        text_idx: np.ndarray,
        subword_idx: np.ndarray,
        freqs: np.ndarray,
    ) -> np.ndarray:
        """Return the toxic-class probabilities from sparse subword frequencies.

        Both layers are linear, so the output layer is applied to the embeddings before pooling.
        """
        logits = self.embeddings @ self.output
        clean, toxic = (
            np.bincount(text_idx, freqs * column[subword_idx], num_texts)
            for column in logits.T
        )
        return sigmoid(toxic - clean + self.bias[1] - self.bias[0])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on a sample of full texts from ``docs`` whose ``toxic`` value in ``labels`` is 0 or 1.

    The inputs are joined on ``doc_id``; other columns, other label values and null ids are ignored.
    Duplicate labels count once. Training requires examples of both classes; without them, the model
    assigns every text the same score of at most 0.5.
    """
    clean_ids, toxic_ids = (
        sample_ids(
            labels.where(col("toxic") == label), config.rows_per_class, config.seed
        ).withColumn("toxic", lit(label))
        for label in (0, 1)
    )
    labeled_df = with_texts(clean_ids.union(toxic_ids), in_corpus_session(docs))
    # Deduplicate so that repeated texts are not counted as independent observations.
    sample = save(
        labeled_df.select("text", "toxic").distinct(), toxic=count_if(col("toxic") == 1)
    )
    subwords = _select_vocabulary(sample, config)
    examples = _collect_examples(sample.rows, subwords)
    sample.folder.remove()
    return train(examples, subwords, config)


def train(
    examples: pa.Table, subwords: np.ndarray, config: ToxicityTrainingConfig
) -> ToxicityModel:
    """Minimize class-balanced cross-entropy with full-batch gradient descent."""
    rng = np.random.default_rng(config.seed)
    model = ToxicityModel(
        subwords,
        embeddings=np.zeros((len(subwords), config.dimensions)),
        output=rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2)),
        bias=np.zeros(2),
    )
    if not len(subwords):
        return model

    labels = examples["toxic"].to_numpy()
    subword_lists = examples["subword"].combine_chunks()
    text_idx = subword_lists.value_parent_indices().to_numpy()
    subword_idx = subword_lists.flatten().to_numpy()
    freqs = examples["share"].combine_chunks().flatten().to_numpy()
    sample_weights = 0.5 / np.bincount(labels)[labels]
    scales = _step_scales(labels, text_idx, subword_idx, freqs, len(subwords))[:, None]

    unscaled_embeddings = np.zeros_like(model.embeddings)
    optimizer = AdamOptimizer(
        [unscaled_embeddings, model.output, model.bias], config.rate
    )
    for _ in range(config.steps):
        errors = sample_weights * (
            model.of_shares(len(labels), text_idx, subword_idx, freqs) - labels
        )
        logit_grads = np.outer(
            np.bincount(subword_idx, freqs * errors[text_idx], len(subwords)), [-1, 1]
        )
        optimizer.step(
            [
                scales * logit_grads @ model.output.T
                + config.decay * unscaled_embeddings,
                model.embeddings.T @ logit_grads + config.decay * model.output,
                errors.sum() * np.array([-1, 1]),
            ]
        )
        model.embeddings[:] = scales * unscaled_embeddings
    return model


def compute_subword_frequencies(
    texts: pa.Array, subwords: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nonzero relative n-gram frequencies of each text in sparse coordinate format.

    The arrays hold the text index, the index into the sorted ``subwords`` and the frequency.
    """
    in_vocabulary = np.zeros(2**_BUCKET_BITS, bool)
    in_vocabulary[subwords] = True
    totals, packed_keys = np.zeros(len(texts)), []
    for text_idx, hashes in _iter_subword_hashes(texts):
        totals += np.diff(
            text_idx.searchsorted(np.arange(len(texts) + 1, dtype=text_idx.dtype))
        )
        matches = np.flatnonzero(in_vocabulary.take(hashes))
        packed_keys.append(
            text_idx[matches].astype(np.int64) << _BUCKET_BITS | hashes[matches]
        )
    unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    text_idx, hashes = np.divmod(unique_keys, 2**_BUCKET_BITS)
    return (
        text_idx,
        subwords.searchsorted(hashes),
        counts / np.maximum(totals, PADDED_SUBWORDS)[text_idx],
    )


def _iter_subword_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and n-gram hashes for lowercased words, space-padded on both sides."""
    padded_texts = [f" {text.lower()} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded_texts])
    joined = "".join(padded_texts) + " " * LONGEST_SUBWORD
    for chunk_start in range(0, offsets[-1], _CHARACTERS_PER_STEP):
        chunk_size = min(_CHARACTERS_PER_STEP, offsets[-1] - chunk_start)
        encoded = joined[
            chunk_start : chunk_start + chunk_size + LONGEST_SUBWORD
        ].encode("utf-32-le")
        code_points = np.maximum(np.frombuffer(encoded, "<u4"), _SPACE)
        chars_per_text = np.diff(offsets.clip(chunk_start, chunk_start + chunk_size))
        text_idx = np.repeat(np.arange(len(texts), dtype=np.int32), chars_per_text)
        hashes = np.zeros(chunk_size, np.uint32)
        in_word = np.ones(chunk_size, bool)
        for length in range(1, LONGEST_SUBWORD + 1):
            last_chars = code_points[length - 1 : length - 1 + chunk_size]
            hashes = (hashes ^ hashes >> 15 ^ last_chars) * _HASH_MULTIPLIER
            if length >= SHORTEST_SUBWORD:
                starts = np.flatnonzero(in_word)
                yield text_idx.take(starts), hashes.take(starts) >> 32 - _BUCKET_BITS
            if length > 1:
                in_word &= last_chars != _SPACE


def _select_vocabulary(
    sample: MaterializedResult, config: ToxicityTrainingConfig
) -> np.ndarray:
    """Select the most predictive n-grams by G-test and return their sorted hashes."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros((2**_BUCKET_BITS, 2), np.int32)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunks(batch["text"])
        ):
            _update_document_frequencies(
                doc_freqs, chunk["text"], chunk["toxic"].to_numpy()
            )
        seen_hashes = np.flatnonzero(doc_freqs.view(np.int64))
        yield pa.record_batch(
            [seen_hashes, *doc_freqs[seen_hashes].T], ["hash", "clean", "toxic"]
        )

    def log_likelihood(clean: Column, toxic: Column) -> Column:
        terms = (
            zeroifnull(n * log(try_divide(n, clean + toxic))) for n in (clean, toxic)
        )
        return next(terms) + next(terms)

    clean_count = F.sum("clean")
    toxic_count = F.sum("toxic")
    total_toxic = lit(sample.figures["toxic"])
    total_clean = sample.count - total_toxic
    g_statistic = 2 * (
        log_likelihood(clean_count, toxic_count)
        + log_likelihood(total_clean - clean_count, total_toxic - toxic_count)
        - log_likelihood(total_clean, total_toxic)
    )
    top_subwords = (
        sample.rows.mapInArrow(
            count_document_frequencies, "hash bigint, clean int, toxic int"
        )
        .groupBy("hash")
        .agg(g_statistic.alias("evidence"))
        .where(col("evidence") > config.min_evidence)
        .orderBy(desc("evidence"), "hash")
        .take(config.vocabulary)
    )
    return np.array(sorted(row.hash for row in top_subwords), np.int64)


def _update_document_frequencies(
    doc_freqs: np.ndarray, texts: pa.Array, labels: np.ndarray
) -> None:
    """Update per-class document frequencies in place, counting each n-gram once per text."""
    batches = _iter_subword_hashes(texts)
    packed_keys = [
        _distinct(text_idx.astype(np.uint32) << _BUCKET_BITS | hashes)
        for text_idx, hashes in batches
    ]
    text_idx, hashes = np.divmod(
        _distinct(np.concatenate(packed_keys)), 2**_BUCKET_BITS
    )
    np.add.at(doc_freqs.ravel(), 2 * hashes + labels[text_idx], np.int32(1))


def _distinct(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_counts=True)[0]


def _collect_examples(sample: DataFrame, subwords: np.ndarray) -> pa.Table:
    """Collect labels and sparse features to the driver in an order independent of partitioning."""

    def extract_features(texts: pa.Array) -> pa.Array:
        text_idx, subword_idx, freqs = compute_subword_frequencies(texts, subwords)
        offsets = pa.array(text_idx.searchsorted(np.arange(len(texts) + 1)), pa.int32())
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values) for values in (subword_idx, freqs)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["subword", "share"])

    features = make_chunked_udf(
        extract_features, "subword array<bigint>, share array<double>"
    )("text")
    examples_df = sample.withColumns(
        {"order": xxhash64("text", "toxic"), "sparse": features}
    )
    return examples_df.select("order", "toxic", "sparse.*").toArrow().sort_by("order")


def _step_scales(
    labels: np.ndarray,
    text_idx: np.ndarray,
    subword_idx: np.ndarray,
    freqs: np.ndarray,
    vocab_size: int,
) -> np.ndarray:
    """Return per-embedding step scales, proportional to each n-gram's absolute log-count ratio."""
    clean_rate, toxic_rate = (
        np.bincount(subword_idx[labels[text_idx] == label], minlength=vocab_size)
        / (labels == label).sum()
        for label in (0, 1)
    )
    smoothing = 1 / len(labels)
    return (
        np.abs(np.log((toxic_rate + smoothing) / (clean_rate + smoothing)))
        * _STEP_GAIN
        / np.median(freqs)
    )
