"""Running aggregates and ordered ids that avoid processing a large group in a single task."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from linkloom.operators.skew import NUM_SPLITS_COLUMN, HotKeys

MAX_SLICES = 4096

_SLICE_COLUMN = "_slice"


class SkewAwareWindow:
    """A window partitioned by ``key`` and ordered by a numeric column that is unique per key.

    Partitioning by key alone would send all rows of a hot key to one task. Instead, hot keys are
    range-partitioned into slices. Each slice is aggregated independently and then combined with
    the totals of the preceding slices. ``rows`` is scanned to compute the slice boundaries, so it
    should be materialized.
    """

    def __init__(
        self, rows: DataFrame, key: str, order: str, largest: int | None = None
    ) -> None:
        self._key = key
        self._order = order
        self._hot = HotKeys.find(rows, key, largest)
        self._cuts = self._place_cuts(rows) if self._hot else []

    def with_preceding(
        self,
        rows: DataFrame,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running sums and maxima within each group, excluding the current row.

        For the first row in a group, sums are 0 and maxima are null. To get the previous row, take
        the maximum of a struct whose first field is the order column.
        """
        sums, maxima = sums or {}, maxima or {}
        aggregates = [(name, F.sum, value) for name, value in sums.items()]
        aggregates += [(name, F.max, value) for name, value in maxima.items()]
        if not self._cuts:
            row_window = _preceding_rows_window([self._key], self._order)
            windowed_df = rows.withColumns(
                {n: fn(value).over(row_window) for n, fn, value in aggregates}
            )
            return windowed_df.withColumns({name: zeroifnull(name) for name in sums})

        sliced_df = self._sliced(rows)
        partition_cols = [self._key, _SLICE_COLUMN]
        slice_window = _preceding_rows_window([self._key], _SLICE_COLUMN)
        preceding_totals = struct(
            *(fn(n).over(slice_window).alias(n) for n, fn, _ in aggregates)
        )
        preceding_totals_df = (
            sliced_df.where(_is_hot_key())
            .groupBy(*partition_cols)
            .agg(*(fn(value).alias(n) for n, fn, value in aggregates))
            .select(
                struct(*partition_cols).alias("_piece"),
                preceding_totals.alias("_before"),
            )
        )
        row_window = _preceding_rows_window(partition_cols, self._order)
        join_condition = [
            col(name).eqNullSafe(col("_piece")[name]) for name in partition_cols
        ]
        return (
            sliced_df.withColumns(
                {n: fn(value).over(row_window) for n, fn, value in aggregates}
            )
            .join(preceding_totals_df, join_condition, "left")
            .withColumns({n: zeroifnull(n) + zeroifnull(f"_before.{n}") for n in sums})
            .withColumns({n: greatest(n, f"_before.{n}") for n in maxima})
            .drop(_SLICE_COLUMN, NUM_SPLITS_COLUMN, "_piece", "_before")
        )

    def _place_cuts(self, rows: DataFrame) -> list[float]:
        num_slices = min(self._hot.total_pieces, MAX_SLICES)
        probabilities = [index / num_slices for index in range(1, num_slices)]
        hot_rows = self._hot.with_pieces(rows, self._key).where(_is_hot_key())
        return sorted(
            set(hot_rows.approxQuantile(self._order, probabilities, 0.25 / num_slices))
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        splits = [-math.inf, *self._cuts, math.inf]
        sliced_df = Bucketizer(
            splits=splits, inputCol=self._order, outputCol=_SLICE_COLUMN
        ).transform(rows)
        slice_id = when(_is_hot_key(), col(_SLICE_COLUMN).cast("int")).otherwise(0)
        return self._hot.with_pieces(sliced_df, self._key).withColumn(
            _SLICE_COLUMN, slice_id
        )


def with_ordered_key(rows: DataFrame, order: str, output_col: str = "key") -> DataFrame:
    """Add unique ids that increase with ``order`` but are not necessarily consecutive.

    The ids are nondeterministic across evaluations, so materialize the result before using it.
    """
    sorted_df = rows.repartitionByRange(order).sortWithinPartitions(order)
    return sorted_df.withColumn(output_col, monotonically_increasing_id())


def _is_hot_key() -> Column:
    return col(NUM_SPLITS_COLUMN) > 1


def _preceding_rows_window(partition_cols: list[str], order: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
