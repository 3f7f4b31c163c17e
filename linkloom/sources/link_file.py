"""Link text files: one ``father<white space>child`` pair per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.sources.exports import publish_lines


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory of text files, into a single ``line`` column."""
    return spark.read.text(path).toDF("line")


def write_lines(lines: DataFrame, path: str) -> int:
    """Replace the export at ``path`` and return the line count."""
    return publish_lines(lines.select("line"), path)["count"]
