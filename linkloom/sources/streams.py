"""Input streams from landing directories or any other Structured Streaming source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkloom.settings import BYTES_PER_BATCH
from linkloom.sources import files

# File source formats. Unlike message broker connectors, these require an explicit schema.
FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet", "xml")


@dataclass(frozen=True)
class Feed:
    """A streaming source's ``format`` and reader ``options``, including ``path`` for file sources.

    ``columns`` maps target columns to SQL expressions where the source uses different names, such
    as ``{"payload": "value"}`` for a broker. Set starting offsets through the connector's options.
    """

    format: str
    options: Mapping[str, str]
    columns: Mapping[str, str] = field(default_factory=dict)


Source = str | Feed | DataFrame | Sequence[str | Feed | DataFrame]


def open_stream(spark: SparkSession, source: Source, schema: str) -> DataFrame:
    """Open a stream with the columns of ``schema``, unioning multiple sources such as shards.

    A plain path is treated as a landing directory of Parquet files.
    """
    column_names = StructType.fromDDL(schema).names
    if isinstance(source, str):
        source = Feed("parquet", {"path": source})
    if isinstance(source, Feed):
        select_exprs = (
            f"{source.columns.get(name, name)} AS {name}" for name in column_names
        )
        return _load(spark, source, schema).selectExpr(*select_exprs)
    if isinstance(source, DataFrame):
        return source.select(*column_names)
    return reduce(
        DataFrame.unionByName, (open_stream(spark, src, schema) for src in source)
    )


def _load(spark: SparkSession, config: Feed, schema: str) -> DataFrame:
    reader = spark.readStream.format(config.format).options(**config.options)
    if config.format not in FILE_FORMATS:
        return reader.load()
    if not {"maxfilespertrigger", "maxbytespertrigger"} & set(
        map(str.lower, config.options)
    ):
        reader.option("maxBytesPerTrigger", BYTES_PER_BATCH.of(spark))
    if files.is_file(spark, config.options["path"]):
        # Spark's file source requires a directory or glob, so match a single file with a glob.
        folder, _, name = files.qualify_path(spark, config.options["path"]).rpartition(
            "/"
        )
        reader.option("path", f"{folder}/{{{name}}}")
    return reader.schema(schema).load()
