"""Training utilities shared by the two text classifiers: bounded sampling and an optimizer."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, xxhash64

from linkloom.llm.words import sanitize_text
from linkloom.operators.skew import top_per_group


def sample_ids(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample up to ``limit`` distinct ``doc_id`` values deterministically by seeded hash."""
    ids = df.select("doc_id").dropna().distinct()
    return ids.orderBy(xxhash64("doc_id", lit(seed)), "doc_id").limit(limit)


def with_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join one ``text`` to each row from `sample_ids`. The sample is small enough to broadcast."""
    texts_df = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    deduplicated_df = top_per_group(texts_df, sample.columns, ["text"], 1)
    return deduplicated_df.select(*sample.columns, sanitize_text("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


class AdamOptimizer:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray], learning_rate: float) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._steps = 0

    def step(self, gradients: list[np.ndarray]) -> None:
        """Perform one optimization step, given a gradient for each parameter."""
        self._steps += 1
        step_size = self._rate * np.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
