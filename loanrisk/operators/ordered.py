"""Row numbers, running sums and lag/lead lookups for groups too large for one task.

A window function processes each window partition in a single task. This module instead sorts the
rows into evenly sized range partitions (slices), so a large group spans many slices. The window
runs within each slice, and the contribution of earlier slices comes from a summary with one row
per slice. That size bound makes the summary safe to window in one task and to broadcast.

The sort key should be unique or nearly so, because rows with equal keys share a slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loanrisk.session import checkpoint

_SLICE = "_slice"
_POSITION = "_position"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1
_QUANTILE_ACCURACY = 10_000


def sort_within_groups(
    df: DataFrame, order_by: Sequence[str | Column], within: Sequence[str] = ()
) -> OrderedRows:
    """Sort each ``within`` group by ``order_by`` in preparation for window calculations."""
    sliced = _checkpoint_with_positions(df.orderBy(*within, *order_by))
    num_slices = sliced.rdd.getNumPartitions()
    # AQE reduces a small input to one partition. An explicit coalesce(1) avoids window shuffles.
    return OrderedRows(
        sliced.coalesce(1) if num_slices == 1 else sliced, tuple(within), num_slices
    )


def with_row_numbers(
    df: DataFrame, name: str, order_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Add consecutive row numbers from 1. Without ``order_by``, rows are not sorted or shuffled."""
    sliced = _checkpoint_with_positions(df.orderBy(*order_by) if order_by else df)
    row_number = F.col(_POSITION) + 1
    if sliced.rdd.getNumPartitions() > 1:
        rows_before = F.sum("count").over(
            _preceding_rows_window(Window.orderBy(_SLICE))
        )
        offsets = (
            sliced.groupBy(_SLICE).count().select(_SLICE, rows_before.alias("_offset"))
        )
        sliced = sliced.join(F.broadcast(offsets), _SLICE)
        row_number += F.coalesce("_offset", F.lit(0))
    return sliced.withColumn(name, row_number).drop(_SLICE, _POSITION, "_offset")


def take_lowest_by_key(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest values of a unique numeric ``key``.

    ``orderBy().limit()`` would send ``limit`` rows from every partition to one task. This finds the
    cutoff from the key column alone, then applies a filter that can be pushed down to the scan.
    """
    if limit <= 0:
        return df.limit(0)
    row_count = df.count()
    if row_count <= limit:
        return df
    quantile = min(1.0, (limit + 1) / row_count + 2 / _QUANTILE_ACCURACY)
    bound = df.agg(F.percentile_approx(key, quantile, _QUANTILE_ACCURACY)).first()[0]
    # The quantile sketch uses doubles, so its bound only holds if keys are compared as doubles.
    ranked = with_row_numbers(
        df.select(key).where(F.col(key) <= float(bound)), "_rank", [key]
    )
    cutoff_key = ranked.where(F.col("_rank") == limit).first()[key]
    return df.where(F.col(key) <= cutoff_key)


@dataclass(frozen=True)
class OrderedRows:
    """Sorted, range-partitioned rows. Chain calculations, then call ``frame`` for the result."""

    sliced: DataFrame
    within: tuple[str, ...]
    slices: int

    def frame(self) -> DataFrame:
        """Return the DataFrame with the calculated columns, dropping the internal ones."""
        return self.sliced.drop(_SLICE, _POSITION)

    def where(self, condition: Column) -> OrderedRows:
        """Filter the rows, preserving their order."""
        return replace(self, sliced=self.sliced.where(condition))

    def numbered(self, name: str) -> OrderedRows:
        """Add a 1-based row number within each group."""
        return self.running_sum(name, F.lit(1))

    def running_sum(self, name: str, value: Column) -> OrderedRows:
        """Add the per-group running sum of a non-null ``value``, including the current row."""
        window = self._slice_window(F.asc).rowsBetween(Window.unboundedPreceding, 0)
        df = self.sliced.withColumn(name, F.sum(value).over(window))
        if self.slices > 1:
            df = self._with_carried(df, self._open_sums(value))
            df = df.withColumn(name, F.col(name) + F.coalesce("_carried", F.lit(0)))
        return replace(self, sliced=df.drop("_carried"))

    def previous(self, name: str, value: Column) -> OrderedRows:
        """Add the previous non-null ``value`` within the group."""
        return self._nearest(name, value, F.asc, F.max_by)

    def following(self, name: str, value: Column) -> OrderedRows:
        """Add the next non-null ``value`` within the group."""
        return self._nearest(name, value, F.desc, F.min_by)

    def _nearest(
        self, name: str, value: Column, direction, boundary_agg
    ) -> OrderedRows:
        window = _preceding_rows_window(self._slice_window(direction))
        df = self.sliced.withColumn(name, F.last(value, ignorenulls=True).over(window))
        if self.slices > 1:
            boundary = boundary_agg(
                self._carry(value), F.when(value.isNotNull(), F.col(_POSITION))
            )
            across_slices = _preceding_rows_window(Window.orderBy(direction(_SLICE)))
            carry_df = (
                self.sliced.groupBy(_SLICE)
                .agg(boundary.alias("_carry"))
                .withColumn(
                    "_carry", F.last("_carry", ignorenulls=True).over(across_slices)
                )
            )
            df = self._with_carried(df, carry_df).withColumn(
                name, F.coalesce(name, "_carried")
            )
        return replace(self, sliced=df.drop("_carried"))

    def _open_sums(self, value: Column) -> DataFrame:
        """For each slice, return the running total of the last group in the previous slice."""
        group_window = Window.partitionBy("_carry.group").orderBy(_SLICE)
        running_total = F.col("_carry").withField(
            "value", F.sum("_carry.value").over(group_window)
        )
        return (
            self.sliced.groupBy(_SLICE, *self.within)
            .agg(F.sum(value).alias("_sum"), F.max(_POSITION).alias(_POSITION))
            .groupBy(_SLICE)
            .agg(F.max_by(self._carry(F.col("_sum")), _POSITION).alias("_carry"))
            .withColumn("_carry", running_total)
            .withColumn("_carry", F.lag("_carry").over(Window.orderBy(_SLICE)))
        )

    def _with_carried(self, df: DataFrame, carry_df: DataFrame) -> DataFrame:
        """Add ``_carried``: the slice's carry-over value, if it belongs to the row's group."""
        carried = F.when(F.col("_carry.group") == self._group(), F.col("_carry.value"))
        joined = df.join(F.broadcast(carry_df), _SLICE)
        return joined.withColumn("_carried", carried).drop("_carry")

    def _carry(self, value: Column) -> Column:
        return F.struct(self._group().alias("group"), value.alias("value"))

    def _group(self) -> Column:
        return F.struct(*self.within) if self.within else F.lit(True)

    def _slice_window(self, direction) -> WindowSpec:
        return Window.partitionBy(_SLICE, *self.within).orderBy(direction(_POSITION))


def _checkpoint_with_positions(df: DataFrame) -> DataFrame:
    # Range partition boundaries are sampled, so checkpoint to keep positions stable across reads.
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return checkpoint(
        df.withColumns({_SLICE: F.spark_partition_id(), _POSITION: position})
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
