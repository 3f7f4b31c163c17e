"""Catalog helpers for bucketed Parquet files and for inspecting externally defined tables."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from linkloom.settings import table_codec
from linkloom.sources import files

BUCKET_BYTES = 256 * 2**20


class BucketSpec(NamedTuple):
    """A Parquet layout of ``number`` buckets, one file each, hashed and sorted by ``key``.

    Spark supports bucketing only through its catalog, so reads and writes use a temporary table.
    """

    key: str
    number: int

    @classmethod
    def for_size(cls, spark: SparkSession, key: str, total_bytes: int) -> BucketSpec:
        """Choose enough buckets to use every core and keep each bucket near `BUCKET_BYTES`."""
        num_buckets = max(
            spark.sparkContext.defaultParallelism, math.ceil(total_bytes / BUCKET_BYTES)
        )
        return cls(
            key,
            min(
                num_buckets,
                int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
            ),
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by the bucket key to match the bucket layout."""
        return rows.repartition(self.number, self.key)

    def write(self, rows: DataFrame, path: str) -> int:
        """Write bucketed Parquet files to a new directory and return the row count."""
        spark = rows.sparkSession
        writer = self.deal(rows).write.bucketBy(self.number, self.key).sortBy(self.key)
        writer = writer.option("compression", table_codec(spark))
        with passing_name(spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=files.qualify_path(spark, path)
            )
            return spark.table(table_name).count()

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read the output of `write` at ``path`` as a bucketed table."""
        with passing_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({self.key}) "
                f"SORTED BY ({self.key}) INTO {self.number} BUCKETS {location_clause(spark, path)}"
            )
            return spark.table(table_name)


@contextmanager
def passing_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table. Drop the table on exit, keeping its files."""
    table_name = f"linkloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def describe_table(spark: SparkSession, table_or_partition: str) -> dict[str, str]:
    """Return the catalog metadata, such as ``Location``, for a table or partition."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table_or_partition}").collect()
    details_start = next(
        i for i, row in enumerate(rows) if row[0].startswith("# Detailed")
    )
    return {name: value for name, value, _ in reversed(rows[details_start:])}


def location_clause(spark: SparkSession, path: str) -> str:
    """Build a ``LOCATION`` clause with a fully qualified path."""
    return f"LOCATION {sql_string(files.qualify_path(spark, path))}"


def sql_string(text: str) -> str:
    """Quote ``text`` as a SQL string literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
