"""Skew-resistant joins, deduplication and top-N selection.

Skew is normal in web data: one page receives a tenth of all links, and one component contains most
pages. Plain aggregations need no special handling, as Spark partially aggregates before the shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from linkloom.settings import HOT_KEY_ROWS
from linkloom.sources.scratch import materialize, save

# Maximum number of hot keys to broadcast, largest first. Each remaining key has under a millionth
# of the rows, so it can be looked up in a shuffle join.
BROADCAST_KEYS = 2**20

# Splits are hash-partitioned across tasks, which balances well only with several splits per task.
SPLITS_PER_TASK = 8
MAX_SPLITS = 100_000

# Key sizes are estimated from a sample in which a key at the threshold has about this many rows.
_SAMPLED_ROWS_PER_HOT_KEY = 100

SALT_COLUMN = "_salt"
NUM_SPLITS_COLUMN = "_pieces"


@dataclass(frozen=True)
class HotKeys:
    """A materialized ``table`` with the hash and split count of each of the ``count`` hot keys.

    It only affects partitioning: results are the same regardless of which keys it contains.
    """

    table: DataFrame | None = None
    count: int = 0
    total_pieces: int = 0

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        key: Column | str,
        largest: int | None = None,
        task_rows: int = 0,
    ) -> HotKeys:
        """Detect hot keys by sampling the key column.

        The scan is skipped if ``largest``, a known upper bound on rows per key, is within the
        threshold. Callers whose tasks already process ``task_rows`` rows can raise the threshold
        to that value.
        """
        threshold = max(HOT_KEY_ROWS.of(rows.sparkSession), task_rows)
        if largest is not None and largest <= threshold:
            return cls()
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        num_splits = least(
            ceil(col("size") * SPLITS_PER_TASK / threshold), lit(MAX_SPLITS)
        )
        hot_keys = save(
            rows.select(xxhash64(key).alias("_hash"))
            .sample(fraction, seed=0)
            .groupBy("_hash")
            .agg((F.count("*") / fraction).alias("size"))
            .where(col("size") > threshold)
            .select("_hash", num_splits.cast("int").alias(NUM_SPLITS_COLUMN)),
            pieces=zeroifnull(F.sum(NUM_SPLITS_COLUMN)),
        )
        return cls(hot_keys.rows, hot_keys.count, hot_keys.figures["pieces"])

    def __bool__(self) -> bool:
        return bool(self.count)

    def with_pieces(self, rows: DataFrame, key: str) -> DataFrame:
        """Add `NUM_SPLITS_COLUMN` with each key's split count, which is 1 unless the key is hot."""
        key_hash = xxhash64(key)
        broadcast_df = self.table
        exceeds_broadcast_limit = self.count > BROADCAST_KEYS
        if exceeds_broadcast_limit:
            broadcast_df = materialize(
                broadcast_df.orderBy(desc(NUM_SPLITS_COLUMN), "_hash").limit(
                    BROADCAST_KEYS
                )
            )
        rows = rows.withColumn("_hash", key_hash).join(
            broadcast(broadcast_df), "_hash", "left"
        )
        if exceeds_broadcast_limit:
            # Salt the rows already matched by the broadcast join so they don't skew this join.
            join_key = when(isnull(NUM_SPLITS_COLUMN), key_hash).otherwise(
                _salt_hash(rows)
            )
            fallback_df = self.table.toDF("_hash", "_other").hint("merge")
            rows = rows.withColumn("_hash", join_key).join(fallback_df, "_hash", "left")
            rows = rows.withColumn(
                NUM_SPLITS_COLUMN, coalesce(NUM_SPLITS_COLUMN, "_other")
            )
        return rows.withColumn(
            NUM_SPLITS_COLUMN, coalesce(NUM_SPLITS_COLUMN, lit(1))
        ).drop("_hash", "_other")

    def spread(self, rows: DataFrame, key: str) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its splits."""
        salted_df = self.with_pieces(
            rows.withColumn(SALT_COLUMN, _salt_hash(rows)), key
        )
        return salted_df.withColumn(
            SALT_COLUMN, pmod(SALT_COLUMN, col(NUM_SPLITS_COLUMN))
        ).drop(NUM_SPLITS_COLUMN)

    def replicate(self, table: DataFrame, key: str) -> DataFrame:
        """Replicate each hot key's row once per salt value."""
        salt_values = explode(sequence(lit(0), col(NUM_SPLITS_COLUMN) - 1))
        return (
            self.with_pieces(table, key)
            .withColumn(SALT_COLUMN, salt_values)
            .drop(NUM_SPLITS_COLUMN)
        )


def _salt_hash(rows: DataFrame) -> Column:
    """Hash each row with its input partition ID, so even identical rows can get different salts.

    The salt must be deterministic across task retries, so it uses no randomness and excludes
    floating-point columns, whose sums can differ between attempts.
    """
    deterministic_cols = [
        name for name, dtype in rows.dtypes if not re.search("double|float|map<", dtype)
    ]
    return F.hash(*deterministic_cols, spark_partition_id())


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, salting the hot keys.

    ``how`` is inner, left, left_semi or left_anti. Unless ``hot`` is given, detecting hot keys
    takes an extra scan of ``rows``, so it should be materialized or cheap to compute.
    """
    if hot is None:
        hot = HotKeys.find(rows, key)
    if not hot:
        return rows.join(table, key, how)
    return (
        hot.spread(rows, key)
        .join(hot.replicate(table, key), [key, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def skew_join_endpoints(
    links_df: DataFrame,
    endpoint_cols: Sequence[str],
    table: DataFrame,
    how: str = "inner",
    largest: int | None = None,
) -> DataFrame:
    """Use `skew_join` to join each link endpoint to a table whose first column is the join key.

    The table's other columns are added once per endpoint, as ``<endpoint>_<column>``.
    """
    hot_keys = HotKeys.find(
        links_df.select(explode(array(*endpoint_cols)).alias("end")), "end", largest
    )
    for endpoint in endpoint_cols:
        lookup_df = table.toDF(
            endpoint, *(f"{endpoint}_{name}" for name in table.columns[1:])
        )
        links_df = skew_join(links_df, lookup_df, endpoint, how, hot_keys)
    return links_df


def disable_broadcast(exploded_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, because Spark's size estimate does not account for ``explode``."""
    return exploded_df.hint("merge")


def deduplicate_by_key(rows: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame by key.

    In batch mode, Spark drops most duplicates before the shuffle. In streaming mode it would send
    them all to the task that holds the key's state, so each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column("_row", [np.arange(len(batch))])
            first_indices = indexed.group_by(key, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    if rows.isStreaming:
        rows = rows.mapInArrow(deduplicate_batches, rows.schema)
    return rows.dropDuplicates(key)


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    places: int,
) -> DataFrame:
    """Return the top ``places`` rows of each group, numbered from 1 in a ``place`` column.

    Spark plans a row number with a constant limit as a partial ``WindowGroupLimit`` before the
    shuffle, so each task sends at most ``places`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    top_df = rows.withColumn("place", row_number).where(col("place") <= places)
    return top_df.withColumn("place", col("place").cast("bigint"))


def latest_per_key(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest ``order`` value for each key."""
    return top_per_group(rows, key, [desc(order)], 1).drop("place")
