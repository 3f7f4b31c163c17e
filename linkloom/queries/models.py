"""Queries that train machine learning models and evaluate them on held-out data."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from linkloom.learning.link_suggestions import suggest_and_judge
from linkloom.learning.page_changes import learn_changes
from linkloom.learning.rank_estimates import learn_ranks
from linkloom.learning.spam_hosts import spam_scores
from linkloom.queries.dataset import Dataset


def estimate_missing_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate every document's PageRank as a fallback while a new crawl's rank is still 0."""
    data = Dataset(spark, folder)
    return learn_ranks(data.read("document_store"), data.new_location("model"))


def classify_spam_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Train on labelled hosts and predict the probability that each host is a link farm."""
    data = Dataset(spark, folder)
    return spam_scores(
        *map(data.read, ("document_store", "relationships", "host_labels"))
    )


def predict_page_change(
    spark: SparkSession,
    folder: str,
    train_before: datetime = datetime(2024, 3, 22, tzinfo=UTC),
) -> DataFrame:
    """Train on recrawls before ``train_before`` and predict change probability for later ones."""
    data = Dataset(spark, folder)
    return learn_changes(
        data.read("crawl_messages"), train_before, data.new_location("model")
    )


def suggest_links(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the ten most likely new link targets for each page."""
    return suggest_and_judge(Dataset(spark, folder).read("relationships"))
