"""Tests that skew handling distributes hot keys across tasks without changing results."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    md5,
    nullif,
    raise_error,
    when,
    zeroifnull,
)

from linkloom.operators.ordered import SkewAwareWindow, with_ordered_key
from linkloom.operators.skew import (
    SALT_COLUMN,
    HotKeys,
    deduplicate_by_key,
    skew_join,
    top_per_group,
)
from linkloom.session import clone_session
from linkloom.settings import HOT_KEY_ROWS
from linkloom.sources.scratch import materialize
from tests import made_up
from tests.comparing import assert_rows, assert_same_table, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed(strained):
    """Return skewed data: key 0 has a third of the rows, null a sixth and other keys a few each."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 200)
    value = nullif(F.hash("id") % 5, lit(0))
    return strained.range(0, 1200, 1, 8).select(
        key.alias("key"), "id", value.alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(strained, skewed, how):
    lookup_df = strained.range(0, 200, 2).select(
        col("id").alias("key"), F.hex("id").alias("name")
    )
    assert_same_table(
        skew_join(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


def test_salt_bucket_size_is_at_most_twice_hot_key_threshold(skewed):
    hot_keys = HotKeys.find(skewed, "key")
    bucket_sizes_df = hot_keys.spread(skewed, "key").groupBy("key", SALT_COLUMN).count()
    assert hot_keys.count == 2
    assert bucket_sizes_df.agg(F.max("count")).first()[0] <= 2 * HOT_KEY_ROWS.of(
        skewed.sparkSession
    )


@pytest.mark.parametrize("broadcast_keys", [10, 10_000])
def test_salts_thousands_of_hot_keys(strained, monkeypatch, broadcast_keys):
    monkeypatch.setattr("linkloom.operators.skew.BROADCAST_KEYS", broadcast_keys)
    df = strained.range(3000 * 40).withColumn("key", col("id") % 3000)
    hot_keys = HotKeys.find(df, "key")
    bucket_sizes_df = hot_keys.spread(df, "key").groupBy("key", SALT_COLUMN).count()
    assert bucket_sizes_df.agg(F.max("count")).first()[0] <= HOT_KEY_ROWS.of(strained)
    assert (
        skew_join(df, strained.range(3000).toDF("key"), "key", hot=hot_keys).count()
        == df.count()
    )


def test_identical_rows_are_distributed_across_salt_buckets(skewed):
    keys_df = skewed.select("key")
    salted_df = HotKeys.find(keys_df, "key").spread(keys_df, "key")
    assert salted_df.where("key = 0").distinct().count() > 4


def test_hot_key_detection_skips_scan_when_upper_bound_is_below_threshold(skewed):
    failing_df = skewed.where(raise_error("scanned").isNull())
    assert not HotKeys.find(failing_df, "key", largest=10)


def test_skew_aware_window_matches_standard_window(skewed):
    value = col("value")
    actual_df = SkewAwareWindow(skewed, "key", "id").with_preceding(
        skewed, {"sum": value}, {"max": value}
    )
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumns(
        {"sum": zeroifnull(F.sum(value).over(window)), "max": F.max(value).over(window)}
    )
    assert_same_table(actual_df, expected_df)


def test_streaming_duplicates_are_removed_before_stateful_operator(spark, tmp_path):
    schema = "key bigint, name string"
    unique_rows = [(2**62 + 1, "a"), (2**62, "a"), (None, None)]
    input_dir = made_up.append_parquet_file(tmp_path / "in", schema, unique_rows * 500)
    deduped_df = deduplicate_by_key(
        spark.readStream.schema(schema).parquet(input_dir), ["key", "name"]
    )
    output_dir = str(tmp_path / "out")
    checkpoint_dir = str(tmp_path / "progress")
    query = deduped_df.writeStream.trigger(availableNow=True).start(
        output_dir, checkpointLocation=checkpoint_dir
    )
    query.awaitTermination()
    assert_rows(spark.read.parquet(output_dir), unique_rows)
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        == 0
    )


def test_top_per_group_returns_top_rows_with_row_numbers(skewed):
    top_df = top_per_group(skewed.where("key = 0"), ["key"], [desc("id")], 2)
    assert_rows(top_df.select("place", "id"), [(1, 1197), (2, 1194)])


def test_ordered_keys_are_unique_and_preserve_sort_order(strained):
    names_df = strained.range(5000).select(md5(F.hex("id")).alias("name"))
    keyed_rows = sorted(
        collect_sorted_rows(materialize(with_ordered_key(names_df, "name")))
    )
    keys = [key for _, key in keyed_rows]
    assert keys == sorted(set(keys))


def test_rejects_zero_hot_key_threshold(spark):
    with pytest.raises(ValueError, match="at least 1"):
        HOT_KEY_ROWS.of(clone_session(spark, {HOT_KEY_ROWS.name: "0"}))
