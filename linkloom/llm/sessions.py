"""Spark session configuration for the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkloom.session import bind_to_session, clone_session

_CORPUS_SETTINGS = {
    # Rows are whole documents, so default-sized batches would take hundreds of megabytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Shuffle files only waste disk space once a step's result has been materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def in_corpus_session(df: DataFrame) -> DataFrame:
    """Bind ``df`` to a session tuned for long texts, leaving the caller's session unchanged."""
    spark = df.sparkSession
    if all(spark.conf.get(key) == value for key, value in _CORPUS_SETTINGS.items()):
        return df
    # Rebinding uncaches the exact plan it receives, so add a no-op filter to preserve the input's cache.
    return bind_to_session(df.where("true"), clone_session(spark, _CORPUS_SETTINGS))
