"""Test helpers for measuring shuffle volume."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total shuffle bytes written while ``action`` runs."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def generate_random_links(spark: SparkSession, pages: int, each: int) -> DataFrame:
    """Links made up for the tests: every page has so many children, anywhere among the pages."""
    return spark.range(pages * each, numPartitions=2).selectExpr(
        f"md5(string(id DIV {each})) AS father",
        f"md5(string(pmod(xxhash64(id), {pages}))) AS child",
    )
