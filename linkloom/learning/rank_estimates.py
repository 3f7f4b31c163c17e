"""Estimate PageRank for documents crawled since the last PageRank run."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    avg,
    col,
    count,
    exp,
    explode,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    sqrt,
    try_divide,
    when,
)

from linkloom.figures import log_metrics
from linkloom.functions.urls import path_depth
from linkloom.graph.pagerank import DAMPING, RESET_PROBABILITY
from linkloom.learning.fitting import (
    feature_array,
    fit_regression,
    prediction,
    assign_split,
)
from linkloom.sources.scratch import save

# Imputed for a referrer whose rank is unknown or would leak the label.
_TYPICAL_RANK = 0.4

# Bound on the absolute log rank that keeps exp() a positive, finite double.
_MAX_LOG_RANK = 700.0


def learn_ranks(documents: DataFrame, model_path: str) -> DataFrame:
    """Train and save a log-rank model; return ``id``, ``role`` and ``estimated_rank``.

    The ranks of test documents are used only for evaluation.
    """
    log_rank = log("pagerank")
    is_train = col("role") == "train"
    examples = save(_build_examples(documents), mean=avg(when(is_train, log_rank)))
    model = fit_regression(
        examples.rows.where(is_train), log_rank, len(_build_features())
    )
    model.save(model_path)

    estimates = _predict_ranks(model, examples.rows)
    predictions = {
        "test_error": log("estimated_rank"),
        "baseline_error": lit(examples.figures["mean"]),
    }
    metrics = estimates.where(col("role") == "test").agg(
        count("*").alias("test_documents"),
        *(
            sqrt(avg((pred - log_rank) ** 2)).alias(name)
            for name, pred in predictions.items()
        ),
    )
    log_metrics("learn_ranks", **metrics.first().asDict())
    return estimates.select("id", "role", "estimated_rank")


def estimate_ranks(documents: DataFrame, model_path: str) -> DataFrame:
    """Return ``id``, ``role`` and ``estimated_rank`` using a model saved by `learn_ranks`."""
    estimates = _predict_ranks(
        LinearRegressionModel.load(model_path), _build_examples(documents)
    )
    return estimates.select("id", "role", "estimated_rank")


def _build_features() -> dict[str, Column]:
    return {
        "rank_if_referrers_were_equal": log(
            RESET_PROBABILITY + DAMPING * _TYPICAL_RANK * col("shares")
        ),
        "rank_by_known_referrers": log(
            RESET_PROBABILITY + DAMPING * col("ranked_shares")
        ),
        "in_links": log1p("in_links"),
        "out_links": log1p(array_size("targets")),
        "path_depth": log1p(path_depth("url")),
        "is_stub": isnull("url"),
    }


def _build_examples(documents: DataFrame) -> DataFrame:
    pages = documents.select(
        "id",
        "url",
        "pagerank",
        assign_split(col("pagerank") > 0, col("id"), "unranked").alias("role"),
        array_compact("children").alias("targets"),
    )
    links = pages.withColumn("share", try_divide(lit(1), array_size("targets"))).select(
        "id", "role", "pagerank", "share", explode("targets").alias("child")
    )
    is_rank_usable = (col("role") == "train") & (col("id") != col("child"))
    referrer_rank = when(is_rank_usable, col("pagerank")).otherwise(_TYPICAL_RANK)
    ranked_shares = F.sum(col("share") * referrer_rank)
    in_link_stats = links.groupBy(col("child").alias("id")).agg(
        count("*").alias("in_links"),
        F.sum("share").alias("shares"),
        least(ranked_shares, exp(lit(_MAX_LOG_RANK))).alias("ranked_shares"),
    )
    return (
        pages.join(in_link_stats, "id", "left")
        .fillna(0, in_link_stats.columns)
        .select("id", "role", "pagerank", feature_array(_build_features()))
    )


def _predict_ranks(model: LinearRegressionModel, examples: DataFrame) -> DataFrame:
    clipped = greatest(
        least(prediction(model), lit(_MAX_LOG_RANK)), lit(-_MAX_LOG_RANK)
    )
    return examples.withColumn("estimated_rank", exp(clipped))
