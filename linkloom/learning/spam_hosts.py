"""Classify hosts as link farms or legitimate sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    md5,
    stack,
    when,
)

from linkloom.figures import log_metrics
from linkloom.learning.fitting import (
    area_under_roc,
    feature_array,
    fit_classifier,
    log_odds,
    probability,
    assign_split,
)
from linkloom.operators.skew import skew_join_endpoints
from linkloom.reports.sites import site_links, site_summaries
from linkloom.sources.scratch import materialize


def spam_scores(
    documents: DataFrame, links: DataFrame, host_labels: DataFrame
) -> DataFrame:
    """Return ``host``, ``role`` and a ``spam_score`` from 0 to 1 for every host with a stored URL.

    Link farms have many cross-site links, many reciprocal links, and other farms as neighbours.
    The labels of test hosts are used only for evaluation.
    """
    split = assign_split(isnotnull("is_spam"), md5("host"), "unlabelled")
    neighbour_stats = _aggregate_neighbour_stats(
        site_links(links, documents), host_labels.where(split == "train")
    )
    examples = materialize(
        site_summaries(documents)
        .join(neighbour_stats, "host", "left")
        .fillna(0)
        .join(host_labels, "host", "left")
        .select(
            "host", split.alias("role"), "is_spam", feature_array(_build_features())
        )
    )
    training = examples.where(col("role") == "train")
    model = fit_classifier(training, col("is_spam"), len(_build_features()))
    scored = examples.withColumn("spam_score", probability(model))
    test_auc = area_under_roc(
        scored.where(col("role") == "test"), "spam_score", "is_spam"
    )
    log_metrics("spam_scores", test_area_under_roc=test_auc)
    return scored.select("host", "role", "spam_score")


def _build_features() -> dict[str, Column]:
    per_page_cols = (
        "total_rank",
        "internal_links",
        "external_links",
        "unknown_links",
        "in_links",
    )
    return {
        "pages": log("pages"),
        **{
            f"{name}_per_page": log1p(col(name) / col("pages"))
            for name in per_page_cols
        },
        "linked_hosts": log1p("out_hosts"),
        "referring_hosts": log1p("in_hosts"),
        "returned_links": log_odds(col("out_returned"), col("out_links")),
        "links_to_spam": col("out_spam") / (col("out_links") + 1),
        "links_from_spam": col("in_spam") / (col("in_links") + 1),
        "links_from_trusted": col("in_trusted") / (col("in_links") + 1),
    }


def _aggregate_neighbour_stats(
    host_links: DataFrame, host_labels: DataFrame
) -> DataFrame:
    """Count neighbours and total, reciprocal, spam and trusted links per host and direction."""
    labels = host_labels.select("host", "is_spam")
    labelled_links = skew_join_endpoints(
        host_links, ("from_host", "to_host"), labels, "left"
    )
    endpoints = stack(
        lit(2),
        *("from_host", lit("out"), "to_host_is_spam"),
        *("to_host", lit("in"), "from_host_is_spam"),
    )
    link_count = col("links")
    measures = {
        "hosts": lit(1),
        "links": link_count,
        "returned": least(link_count, "links_back"),
        "spam": when(col("partner_is_spam"), link_count),
        "trusted": when(~col("partner_is_spam"), link_count),
    }
    return (
        labelled_links.select(
            endpoints.alias("host", "direction", "partner_is_spam"),
            "links",
            "links_back",
        )
        .groupBy("host")
        .agg(
            *(
                F.sum(when(col("direction") == direction, value)).alias(
                    f"{direction}_{name}"
                )
                for direction in ("in", "out")
                for name, value in measures.items()
            )
        )
    )
