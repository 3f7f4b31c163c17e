"""Predict whether a page will have changed when it is recrawled."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnotnull, lit, log1p, size, struct

from linkloom.figures import log_metrics
from linkloom.functions.text import media_type_of
from linkloom.functions.times import to_micros, micros_between
from linkloom.functions.urls import host_of, path_depth
from linkloom.learning.fitting import (
    area_under_roc,
    feature_array,
    fit_classifier,
    log_odds,
    probability,
)
from linkloom.operators.messages import deduplicate_by_seq, get_valid_messages
from linkloom.operators.ordered import SkewAwareWindow
from linkloom.reports.crawls import content_fingerprint
from linkloom.sources.scratch import materialize, save


def learn_changes(
    messages: DataFrame, train_before: datetime, model_path: str
) -> DataFrame:
    """Train and save a model on recrawls before ``train_before``, then score the remaining ones.

    Returns ``seq``, ``url``, the ``changed`` label and ``change_score`` for each held-out recrawl.
    """
    recrawls = materialize(_build_recrawl_examples(messages))
    is_train = col("arrived_at") < train_before
    model = fit_classifier(
        recrawls.where(is_train), col("changed"), len(_build_features())
    )
    model.save(model_path)
    scored = _score(model, recrawls.where(~is_train))
    log_metrics(
        "learn_changes",
        area_under_roc=area_under_roc(scored, "change_score", "changed"),
    )
    return scored


def score_changes(messages: DataFrame, model_path: str) -> DataFrame:
    """Score every recrawl with a model saved by `learn_changes`."""
    return _score(
        LogisticRegressionModel.load(model_path), _build_recrawl_examples(messages)
    )


def _build_features() -> dict[str, Column]:
    """Build features from data available before a fetch: its URL, time and earlier messages."""
    hours = micros_between("previous.arrived_at", "arrived_at") / to_micros(
        timedelta(hours=1)
    )
    return {
        "page_change_rate": log_odds(col("page_changes"), col("page_recrawls")),
        "host_change_rate": log_odds(col("host_changes"), col("host_recrawls")),
        "page_recrawls": log1p("page_recrawls"),
        "host_recrawls": log1p("host_recrawls"),
        "hours_since_last_crawl": log1p(greatest(hours, lit(0.0))),
        "path_depth": log1p(path_depth("url")),
        "links_last_time": log1p("previous.links"),
        "was_html": col("previous.is_html"),
    }


def _build_recrawl_examples(messages: DataFrame) -> DataFrame:
    crawls = save(
        deduplicate_by_seq(
            get_valid_messages(messages).select(
                "seq",
                "url",
                "arrived_at",
                content_fingerprint().alias("content"),
                size("urls").alias("links"),
                (media_type_of("document_type") == "text/html").alias("is_html"),
            )
        )
    )
    changed = col("changed").cast("int")
    one = lit(1)
    page_window = SkewAwareWindow(crawls.rows, "url", "seq", largest=crawls.count)
    previous = struct("seq", "arrived_at", "content", "links", "is_html")
    recrawls = (
        page_window.with_preceding(crawls.rows, maxima={"previous": previous})
        .where(isnotnull("previous"))
        .withColumn("changed", col("content") != col("previous.content"))
        .withColumn("host", host_of("url"))
    )
    page_history = save(
        page_window.with_preceding(
            recrawls, {"page_changes": changed, "page_recrawls": one}
        )
    )
    return (
        SkewAwareWindow(page_history.rows, "host", "seq", largest=page_history.count)
        .with_preceding(
            page_history.rows, {"host_changes": changed, "host_recrawls": one}
        )
        .select("seq", "url", "arrived_at", "changed", feature_array(_build_features()))
    )


def _score(model: LogisticRegressionModel, recrawls: DataFrame) -> DataFrame:
    return recrawls.select(
        "seq", "url", "changed", probability(model).alias("change_score")
    )
