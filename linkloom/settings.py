"""Library-specific Spark settings. They control how work is partitioned and never affect results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting that can be passed with ``--conf`` or set on the session."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default if unset."""
        value = int(spark.conf.get(self.name, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.name} must be at least 1, not {value}")
        return value


def table_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec, defaulting to zstd as Snappy cannot compress hex IDs."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


# Row count above which a key is treated as hot and split across multiple tasks.
HOT_KEY_ROWS = Setting("spark.linkloom.hotKeyRows", 100_000)

# Graph algorithms choose their partition count to stay under this many links per partition.
LINKS_PER_TASK = Setting("spark.linkloom.linksPerTask", 4_000_000)

# Maximum micro-batch size per landing folder when a stream processes a backlog.
BYTES_PER_BATCH = Setting("spark.linkloom.bytesPerBatch", 8 * 2**30)
